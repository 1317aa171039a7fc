"""Jobs that build the plate indexes from the scan log and answer lookups against them."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when

from citeplate import schemas
from citeplate.functions.reports import DEFAULT_THRESHOLD
from citeplate.jobs import quarantine
from citeplate.operators import key_filter
from citeplate.plates import sightings
from citeplate.plates.indexes import (
    INDEXES,
    LIST_KEY,
    LISTS_SCHEMA,
    build_lists,
    build_postings,
    write_lists,
)
from citeplate.plates.photo_index import PhotoIndex, with_merge_actions
from citeplate.plates.requests import look_up, build_response_fragments
from citeplate.sources.filesystem import fail_if_exists
from citeplate.sources.sinks import append_fragmented_lines, write_table
from citeplate.sources.tables import read_table
from citeplate.workspace import materialize


def extract_sightings(
    spark: SparkSession, scans: str, output: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Write one row per high-confidence plate to ``sightings``, and unparseable reports to ``rejected``."""
    fail_if_exists(spark, output)
    parsed = sightings.with_parsed_report(
        read_table(spark, scans, schemas.SCANS_SCHEMA), threshold
    )
    malformed_report = when(~col("is_readable"), col("report")).alias("report")
    parsed = materialize(
        parsed.select(
            "seq", "filename", "digest", "is_readable", "plates", malformed_report
        )
    )

    sightings_df = sightings.explode_plates(parsed).select(*sightings.SIGHTING_COLUMNS)
    rejected = parsed.filter("NOT is_readable").drop("is_readable", "plates")
    return quarantine.run_with_quarantine(
        lambda: write_table(sightings_df, f"{output}/sightings"), rejected, output
    )


def build_indexes(
    spark: SparkSession,
    scans: str,
    output: str,
    only: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rebuild all four indexes, or the one named by ``only``, from the scan log and write to ``indexes``."""
    fail_if_exists(spark, output)
    selected_indexes = [index for index in INDEXES if only in (None, index.name)]
    if not selected_indexes:
        raise ValueError(f"there is no index named {only!r}")
    sightings_df = sightings.sightings(
        read_table(spark, scans, schemas.SCANS_SCHEMA), threshold
    )
    return write_lists(build_lists(sightings_df, selected_indexes), f"{output}/indexes")


def answer_lookups(
    spark: SparkSession, indexes: str, requests: str, output: str
) -> DataFrame:
    """Look up a table of requests in stored indexes and write one JSON line per distinct lookup to ``responses``."""
    fail_if_exists(spark, output)
    requests_df = read_table(spark, requests, schemas.INDEX_REQUESTS_SCHEMA)
    return write_responses(
        look_up(read_table(spark, indexes, LISTS_SCHEMA), requests_df), output
    )


def write_responses(results: DataFrame, output: str) -> DataFrame:
    """Write a lookup job's results as JSON responses and return the results unchanged."""
    fragments = build_response_fragments(results)
    is_complete = col("is_last") & (col("fragment_no") == 0)
    observation = Observation()
    observed = fragments.observe(observation, count_if(~is_complete).alias("n_partial"))
    observed.filter(is_complete).select("fragment").write.text(f"{output}/responses")
    if observation.get["n_partial"]:
        append_fragmented_lines(
            fragments.filter(~is_complete), f"{output}/responses", LIST_KEY
        )
    return results


def build_key_filters(
    spark: SparkSession, scans: str, output: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Write a Bloom filter of each index's keys to ``filters``, using about three bytes per key."""
    fail_if_exists(spark, output)
    sightings_df = sightings.sightings(
        read_table(spark, scans, schemas.SCANS_SCHEMA), threshold
    )
    keys = materialize(build_postings(sightings_df).select(*LIST_KEY).distinct())
    return write_table(
        key_filter.build_key_filters(keys, *LIST_KEY), f"{output}/filters"
    )


def screen_lookups(
    spark: SparkSession, filters: str, requests: str, output: str
) -> DataFrame:
    """Flag distinct lookups that may be indexed, using only the stored Bloom filters, and write to ``screened``."""
    fail_if_exists(spark, output)
    lookup_keys = (
        read_table(spark, requests, schemas.INDEX_REQUESTS_SCHEMA)
        .select(*LIST_KEY)
        .distinct()
    )
    filters_df = read_table(
        spark, filters, f"index_name string, {key_filter.BLOCKS_SCHEMA}"
    )
    return write_table(
        key_filter.probe_key_filters(
            lookup_keys, filters_df, *LIST_KEY, "maybe_indexed"
        ),
        f"{output}/screened",
    )


def merge_index_increment(
    spark: SparkSession, scans: str, photo_index: str, where: str = "true"
) -> DataFrame:
    """Upsert the scans matching the SQL predicate ``where`` into a stored plate-to-photo index.

    Reprocessing a scan is a no-op. Returns the index with each entry's merge action.
    """
    index = PhotoIndex(spark, photo_index)
    previous_snapshot = index.read()
    index.apply(read_table(spark, scans, schemas.SCANS_SCHEMA).filter(where))
    return with_merge_actions(previous_snapshot, index.read())
