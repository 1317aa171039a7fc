"""Fuzzy matching and alias grouping for misread or mistyped plates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    get,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from citeplate.functions.reports import DEFAULT_THRESHOLD, extract_plates
from citeplate.operators.components import label_components
from citeplate.operators.joins import lookup_join
from citeplate.workspace import materialize


def count_photos_per_plate(sightings: DataFrame) -> DataFrame:
    """Count distinct photos per plate, returning ``plate, n_photos``."""
    return sightings.groupBy("plate").agg(count_distinct("digest").alias("n_photos"))


def find_fuzzy_matches(sightings: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``asked_plate, plate, distance, n_photos`` for sighted plates within one edit of each query ``plate``.

    An edit inserts, deletes or substitutes one code point. The join key hashes each string and its
    single-character deletions so that only true matches join: equal-length strings must have
    the deletion at the same position. The cost therefore scales with the output size.
    """
    plate_counts = materialize(count_photos_per_plate(sightings))
    max_length = plate_counts.agg(F.max(length("plate"))).scalar()
    query_plates = (
        queries.filter(length("plate") <= max_length + 1)
        .select(col("plate").alias("asked_plate"))
        .distinct()
    )
    matches = _with_blocking_keys(query_plates, "asked_plate", other="plate").join(
        _with_blocking_keys(plate_counts, "plate", other="asked_plate"), "signature"
    )
    distance = levenshtein("asked_plate", "plate", threshold=1).alias("distance")
    # levenshtein returns -1 above the threshold, which here indicates a hash collision.
    return (
        matches.select("asked_plate", "plate", distance, "n_photos")
        .filter("distance >= 0")
        .distinct()
    )


def build_alias_groups(
    scans: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Group alternative readings of each sighted plate, returning ``plate, n_photos, main_plate, group_size``.

    Groups are the connected components of plates that co-occur in a scan. A group's main plate
    is the one with the most photos, with ties broken by byte order.
    """
    candidates = scans.select(
        "digest",
        array_distinct(extract_plates("report", threshold)["plate"]).alias("plates"),
    )
    readings = materialize(candidates).withColumn("plate", explode("plates"))
    # Linking each reading to the first in its scan yields the same components as linking every pair.
    edges = (
        readings.select(get("plates", 0).alias("first"), "plate")
        .filter("first != plate")
        .distinct()
    )
    members = label_components(count_photos_per_plate(readings), "plate", edges)
    groups = members.groupBy("component").agg(
        min_by("plate", struct(-col("n_photos"), "plate")).alias("main_plate"),
        count("*").alias("group_size"),
    )
    return lookup_join(members, groups, "component").drop("component")


def _with_blocking_keys(df: DataFrame, column: str, other: str) -> DataFrame:
    """Emit one row per blocking key (``signature``) for matching ``column`` to column ``other`` within one edit."""
    exploded = df.withColumn("place", explode(sequence(lit(0), length(column))))
    deletion_variant = overlay(column, lit(""), "place", 1)
    full_string_keys = array(
        xxhash64(lit("equal"), column), xxhash64(lit(f"{other} is longer"), column)
    )
    deletion_keys = array(
        xxhash64("place", deletion_variant),
        xxhash64(lit(f"{column} is longer"), deletion_variant),
    )
    signatures = when(col("place") == 0, full_string_keys).otherwise(deletion_keys)
    return exploded.select(*df.columns, explode(signatures).alias("signature"))
