"""Convert GPS tags to coordinates and compute distances between coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    get,
    radians,
    sin,
    size,
    sqrt,
    try_divide,
    when,
)

from citeplate.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def dms_to_degrees(dms: ColumnOrName) -> Column:
    """Convert degrees, minutes and seconds, given as ``(num, den)`` rationals, to decimal degrees.

    Returns null if any of the three is missing or has a zero denominator. Extra elements are ignored.
    """
    parts = (get(dms, index) for index in range(3))
    degrees, minutes, seconds = (try_divide(part["num"], part["den"]) for part in parts)
    return degrees + minutes / 60 + seconds / 3600


def position(gps: ColumnOrName) -> dict[str, Column]:
    """Return the ``status``, ``lat`` and ``lon`` columns for GPS tags of type ``schemas.GPS_TYPE``.

    The status is ``no_gps`` if any of the four tags is missing or empty, ``error`` if a coordinate
    can't be computed, and ``ok`` otherwise. Coordinates are null unless the status is ``ok``. Any
    reference other than exactly ``N`` or ``E`` means south or west respectively. Ranges aren't validated.
    """
    gps = as_column(gps)
    lat_dms = gps["latitude"]
    lat_ref = gps["latitude_ref"]
    lon_dms = gps["longitude"]
    lon_ref = gps["longitude_ref"]
    has_tags = (
        (size(lat_dms) > 0) & (size(lon_dms) > 0) & (lat_ref != "") & (lon_ref != "")
    )
    lat = dms_to_degrees(lat_dms) * when(lat_ref == "N", 1).otherwise(-1)
    lon = dms_to_degrees(lon_dms) * when(lon_ref == "E", 1).otherwise(-1)
    is_valid = has_tags & lat.isNotNull() & lon.isNotNull()
    return {
        "status": when(is_valid, "ok").when(has_tags, "error").otherwise("no_gps"),
        "lat": when(is_valid, lat),
        "lon": when(is_valid, lon),
    }


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def great_circle_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine distance in kilometres, or null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere, avoiding discontinuities at the antimeridian and poles."""
    lat, lon = radians(lat), radians(lon)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
