"""Geospatial analysis of plate sightings: tracks, last known positions, density grids and co-occurrences.

Photos are deduplicated by digest, keeping the first scan. Coordinates outside the valid latitude and
longitude ranges are treated as missing.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    greatest,
    ifnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from citeplate.functions import geo
from citeplate.functions.reports import extract_plates
from citeplate.functions.times import to_micros, micros_between, utc_date
from citeplate.operators.joins import tiled_join
from citeplate.operators.ordering import Preceding, with_preceding_aggregates
from citeplate.plates.sightings import get_first_scans, sightings
from citeplate.workspace import materialize

# Movement between photos is flagged as impossible if it exceeds both this speed and the GPS noise distance.
MAX_SPEED_KMH = 300
GPS_NOISE_KM = 1

ZOOM_LEVELS = (1, 10, 100)
# Prevents floating-point error from assigning a point on a cell boundary to the lower cell.
BOUNDARY_TOLERANCE = 0.000001

# Cell width as a multiple of the search radius, so most photos are replicated to few neighbouring cells.
CELL_WIDTH_IN_RADII = 4


def scan_positions(scans: DataFrame) -> DataFrame:
    """Return ``seq, status, lat, lon`` for each scan using ``geo.position``, without range validation."""
    return scans.select("seq", "gps").withColumns(geo.position("gps")).drop("gps")


def with_place(scans: DataFrame) -> DataFrame:
    """Replace ``gps`` with ``place``, a ``lat, lon`` struct that is null for missing or invalid coordinates."""
    place = when(geo.is_valid_coordinate("lat", "lon"), struct("lat", "lon"))
    return (
        scans.withColumns(geo.position("gps"))
        .withColumn("place", place)
        .drop("gps", "status", "lat", "lon")
    )


def geotagged_photos(scans: DataFrame, with_plates: bool = True) -> DataFrame:
    """Return ``digest, seq, taken_at, lat, lon`` for each geotagged photo, optionally with its distinct ``plates``."""
    plate_cols = (
        [array_distinct(extract_plates("report")["plate"]).alias("plates")]
        if with_plates
        else []
    )
    photos = get_first_scans(
        with_place(scans).select("digest", "seq", "taken_at", "place", *plate_cols)
    )
    return photos.filter(col("place").isNotNull()).select("*", "place.*").drop("place")


def tracks(scans: DataFrame) -> DataFrame:
    """Number each plate's geotagged photos in time order, with the distance and time since the previous one.

    A step is ``impossible`` if no vehicle could have travelled that fast, which suggests a misread or cloned plate.
    """
    point_cols = ["taken_at", "seq", "lat", "lon"]
    points = (
        geotagged_photos(scans)
        .filter(col("taken_at").isNotNull())
        .select(explode("plates").alias("plate"), *point_cols)
    )
    with_previous = with_preceding_aggregates(
        points,
        ["plate"],
        ["taken_at", "seq"],
        n_before=Preceding.count(),
        previous=Preceding.max(struct(*point_cols)),
    )
    segments = with_previous.select(
        "plate",
        (col("n_before") + 1).alias("step_no"),
        "seq",
        "taken_at",
        "lat",
        "lon",
        geo.great_circle_km("previous.lat", "previous.lon", "lat", "lon").alias("km"),
        (micros_between("previous.taken_at", "taken_at") / 1e6).alias("gap_seconds"),
    )
    max_plausible_km = greatest(
        col("gap_seconds") * MAX_SPEED_KMH / 3600, lit(GPS_NOISE_KM)
    )
    return segments.withColumn(
        "impossible", ifnull(col("km") > max_plausible_km, lit(False))
    )


def last_positions(scans: DataFrame) -> DataFrame:
    """Return each plate's photo count, highest confidence, and latest scan with a timestamp and coordinates."""
    has_gps_fix = col("place").isNotNull() & col("taken_at").isNotNull()
    gps_fix = when(has_gps_fix, struct("taken_at", "seq", "place.lat", "place.lon"))
    summary = (
        sightings(with_place(scans))
        .groupBy("plate")
        .agg(
            count_distinct("digest").alias("n_photos"),
            F.max("confidence").alias("best_confidence"),
            F.max(gps_fix).alias("fix"),
        )
    )
    latest_cols = {
        f"last_{name}": col(f"fix.{name}") for name in ("seq", "taken_at", "lat", "lon")
    }
    return summary.withColumns(latest_cols).drop("fix")


def density_grid(
    scans: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count photos, photos with a plate, and distinct plates per grid cell at each zoom level (cells per degree)."""

    def to_cell_index(coord_col: str) -> Column:
        scaled = col(coord_col) * col("cells_per_degree")
        return floor(scaled + BOUNDARY_TOLERANCE).cast("int").alias(f"cell_{coord_col}")

    return (
        geotagged_photos(scans)
        .select("lat", "lon", posexplode_outer("plates").alias("pos", "plate"))
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy("cells_per_degree", to_cell_index("lat"), to_cell_index("lon"))
        .agg(
            count_if(zeroifnull("pos") == 0).alias("n_photos"),
            count_if(col("pos") == 0).alias("n_with_plate"),
            count_distinct("plate").alias("n_plates"),
        )
    )


def find_co_occurrences(
    scans: DataFrame, max_km: float = 0.2, max_gap: timedelta = timedelta(seconds=300)
) -> DataFrame:
    """Return ``plate_a, plate_b, n_meetings, n_days`` for vehicles photographed close together in space and time.

    Only the first plate in each photo is used. The join key is a grid cell over time and three Cartesian
    axes, so the antimeridian and the poles need no special handling. Photos with the same plate, position
    and timestamp are pre-aggregated into one weighted row, and skewed cells are joined in tiles.
    """
    points = materialize(
        geotagged_photos(scans)
        .groupBy(get("plates", 0).alias("plate"), "taken_at", "lat", "lon")
        .agg(count("*").alias("n_photos"))
        .dropna()
    )
    # An arc is never shorter than its chord, so its length bounds the difference along every axis.
    axes = {
        name: (value, max_km / geo.EARTH_RADIUS_KM)
        for name, value in geo.unit_vector("lat", "lon").items()
    }
    axes["t"] = (unix_micros("taken_at"), to_micros(max_gap) + 1)

    # Assign one side of the join to its own cell and replicate the other to every cell within the search radius.
    binned = replicated = points
    for name, (value, radius) in axes.items():
        width = CELL_WIDTH_IN_RADII * radius
        cell_range = sequence(
            floor((value - radius) / width), floor((value + radius) / width)
        )
        binned = binned.withColumn(name, floor(value / width))
        replicated = replicated.withColumn(name, explode(cell_range))

    point = struct(*points.columns)
    return (
        tiled_join(
            binned.select(*axes, point.alias("a")),
            replicated.select(*axes, point.alias("b")),
            list(axes),
        )
        .filter("a.plate < b.plate")
        .filter(F.abs(micros_between("a.taken_at", "b.taken_at")) <= to_micros(max_gap))
        .filter(geo.great_circle_km("a.lat", "a.lon", "b.lat", "b.lon") <= max_km)
        .groupBy(col("a.plate").alias("plate_a"), col("b.plate").alias("plate_b"))
        .agg(
            F.sum(col("a.n_photos") * col("b.n_photos")).alias("n_meetings"),
            count_distinct(utc_date(least("a.taken_at", "b.taken_at"))).alias("n_days"),
        )
    )
