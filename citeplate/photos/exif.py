"""Extract EXIF tags and GPS positions from a DataFrame of photos. Corrupt files never fail the job."""

import re
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from citeplate import schemas
from citeplate.functions import geo
from citeplate.functions.images import apply_content_udf, image_format
from citeplate.photos.jpeg import DamagedFile, Tag, parse_exif_tags
from citeplate.photos.tag_names import GPS_TAG_NAMES, MAIN_TAG_NAMES

EXIF_SCHEMA = "struct<main: map<int, string>, gps: map<int, string>, damage: string>"
CAMERA_SCHEMA = f"struct<taken_at: timestamp, gps: {schemas.GPS_TYPE}, damage: string>"
TAG_NAMES = {"main": MAIN_TAG_NAMES, "gps": GPS_TAG_NAMES}

# Capture time and GPS position tags. The position tags follow the field order of ``schemas.GPS_TYPE``.
DATE_TIME_ORIGINAL = 36867
POSITION_TAGS = ((2, Tag.fractions), (1, Tag.text), (4, Tag.fractions), (3, Tag.text))
EXIF_DATETIME_PATTERN = re.compile(
    r"(\d{4}):(\d\d):(\d\d) (\d\d):(\d\d):(\d\d)", re.ASCII
)


def with_exif(photos: DataFrame) -> DataFrame:
    """Add an ``exif`` struct with ``main`` and ``gps`` values keyed by tag ID, and any parse error in ``damage``.

    Numbers are formatted in decimal and fractions as ``num/den``, separated by spaces. A JPEG without EXIF
    data has empty maps. Tags of an unknown type are listed in ``damage``, and the rest are still parsed.
    For non-JPEG files, ``exif`` is null and the content never leaves the JVM.
    """
    return photos.withColumn(
        "exif",
        apply_content_udf(_read_tags, EXIF_SCHEMA, image_format("content") == "JPEG"),
    )


def read_camera(content: bytes) -> tuple:
    """Extract the ``CAMERA_SCHEMA`` fields from a JPEG.

    The capture time is interpreted as UTC. ``gps`` is None if all four position tags are missing.
    """
    try:
        main, gps, _ = parse_exif_tags(content)
    except DamagedFile as error:
        return None, None, str(error)
    position = tuple(
        decode(gps[tag_id]) if tag_id in gps else None
        for tag_id, decode in POSITION_TAGS
    )
    taken_at = (
        _parse_exif_datetime(main[DATE_TIME_ORIGINAL].text())
        if DATE_TIME_ORIGINAL in main
        else None
    )
    return (
        taken_at,
        None if all(field is None for field in position) else position,
        None,
    )


def explode_tags(exif_df: DataFrame) -> DataFrame:
    """Return ``seq, tag_group, tag_id, tag_name, tag_value`` per tag. Tags with no standard name use their ID."""
    groups = create_map(
        *(expr for group in TAG_NAMES for expr in (lit(group), col(f"exif.{group}")))
    )
    tags = exif_df.select("seq", explode(groups).alias("tag_group", "tags"))
    tags = tags.select("seq", "tag_group", explode("tags").alias("tag_id", "tag_value"))
    tag_names = pa.Table.from_pylist(
        [
            {"tag_group": group, "tag_id": tag_id, "name": name}
            for group, group_names in TAG_NAMES.items()
            for tag_id, name in group_names.items()
        ]
    )
    joined_df = tags.join(
        broadcast(exif_df.sparkSession.createDataFrame(tag_names)),
        ["tag_group", "tag_id"],
        "left",
    )
    tag_name = coalesce("name", col("tag_id").cast("string"))
    return joined_df.select(
        "seq", "tag_group", "tag_id", tag_name.alias("tag_name"), "tag_value"
    )


def get_corrupt_files(exif_df: DataFrame) -> DataFrame:
    """Return ``seq, filename, damage`` for JPEGs whose EXIF segment is partly or entirely unreadable."""
    return exif_df.select("seq", "filename", "exif.damage").filter(
        col("damage").isNotNull()
    )


def with_geotag(photos: DataFrame) -> DataFrame:
    """Replace ``camera`` with a ``geotag`` struct holding the status, lat and lon from ``geo.position``.

    The status is ``error`` for non-JPEG files and files with a corrupt EXIF segment.
    """
    position = geo.position("camera.gps")
    is_readable = col("camera").isNotNull() & col("camera.damage").isNull()
    position["status"] = when(is_readable, position["status"]).otherwise("error")
    geotag = struct(*(value.alias(name) for name, value in position.items()))
    return photos.withColumn("geotag", geotag).drop("camera")


def geotags(photos: DataFrame) -> DataFrame:
    """Extract each file's geotag from its binary content and return ``seq, status, lat, lon``."""
    camera = apply_content_udf(
        read_camera, CAMERA_SCHEMA, image_format("content") == "JPEG"
    )
    return with_geotag(photos.select("seq", camera.alias("camera"))).select(
        "seq", "geotag.*"
    )


def _read_tags(content: bytes) -> tuple:
    try:
        *groups, skipped_ids = parse_exif_tags(content)
    except DamagedFile as error:
        return None, None, str(error)
    warning = (
        f"tags of unknown type were skipped: {' '.join(map(str, skipped_ids))}"
        if skipped_ids
        else None
    )
    return (
        *({tag_id: tag.text() for tag_id, tag in tags.items()} for tags in groups),
        warning,
    )


def _parse_exif_datetime(text: str) -> datetime | None:
    match = EXIF_DATETIME_PATTERN.fullmatch(text)
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=UTC)
    except ValueError:
        return None
