"""Result tables that the streaming jobs maintain in their ``store`` directory. They can be read at any time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeplate.citations import locality
from citeplate.functions.reports import CANDIDATES_SCHEMA
from citeplate.operators.dedupe import first_per_key
from citeplate.plates import activity, indexes
from citeplate.plates.sightings import (
    SIGHTINGS_SCHEMA,
    distinct_sightings,
    explode_plates,
)
from citeplate.sources.stored import (
    MergeRule,
    StoredTable,
    aggregate_with,
    keep_all,
    upsert_by,
)

# A reader's snapshot of a table stays valid while the stream writes up to this many more batches.
HISTORY_LIMIT = 256


def adjusted_totals(spark: SparkSession, store: str) -> StoredTable:
    """Open the table of running record counts and lookup-adjusted totals per key."""

    def sum_by_key(totals: DataFrame) -> DataFrame:
        return totals.groupBy("record_key").agg(
            F.sum("n_records").alias("n_records"), F.sum("total").alias("total")
        )

    schema = "record_key string, n_records bigint, total bigint"
    return _open_table(
        spark, store, "adjusted_totals", schema, aggregate_with(sum_by_key)
    )


def rejected_records(spark: SparkSession, store: str) -> StoredTable:
    return _open_table(
        spark, store, "rejected_records", "file_name string, line string, reason string"
    )


def rejected_listings(spark: SparkSession, store: str) -> StoredTable:
    """Open the table of invalid lines from the lookup file that the job was last started with."""
    return _open_table(
        spark,
        store,
        "rejected_listings",
        "file_name string, line string, reason string",
    )


def state_counts(spark: SparkSession, store: str) -> StoredTable:
    """Open the running domestic citation counts per cited state. ``locality.with_percentage`` adds the percentage."""
    return _open_table(
        spark,
        store,
        "state_counts",
        locality.STATE_COUNTS_SCHEMA,
        aggregate_with(locality.add_counts),
    )


def worker_log(spark: SparkSession, store: str) -> StoredTable:
    """Open the photo worker's log, which holds each message's recognition report or error, and its geotag."""
    schema = (
        "seq bigint, filename string, digest string, image_format string, report string, error string, "
        f"status string, plates {CANDIDATES_SCHEMA}, geotag struct<status: string, lat: double, lon: double>"
    )
    return _open_table(spark, store, "worker_log", schema, upsert_by("seq"))


def sightings(spark: SparkSession, store: str) -> StoredTable:
    """Open the worker's deduplicated sightings table. ``indexes.build_lists`` builds the four indexes from it."""
    return _open_table(
        spark, store, "sightings", SIGHTINGS_SCHEMA, aggregate_with(distinct_sightings)
    )


def merge_new_sightings(
    spark: SparkSession, store: str, log_table: StoredTable
) -> None:
    """Incrementally merge the sightings from new worker log entries."""
    sightings(spark, store).follow(
        log_table, lambda new_entries: distinct_sightings(explode_plates(new_entries))
    )


def index_items(spark: SparkSession, store: str) -> StoredTable:
    """Open the table of items in the four indexes. ``indexes.assign_list_positions`` numbers them.

    Positions aren't stored, because inserting one item would shift every position in its list.
    """
    return _open_table(
        spark,
        store,
        "index_items",
        indexes.ITEMS_SCHEMA,
        aggregate_with(indexes.first_appearances),
    )


def hourly_counts(spark: SparkSession, store: str) -> StoredTable:
    return _open_table(
        spark,
        store,
        "hourly_counts",
        activity.HOURLY_COUNTS_SCHEMA,
        upsert_by("hour_start"),
    )


def visits(spark: SparkSession, store: str) -> StoredTable:
    return _open_table(
        spark,
        store,
        "visits",
        activity.VISITS_SCHEMA,
        aggregate_with(activity.merge_visits),
    )


def watch_events(spark: SparkSession, store: str) -> StoredTable:
    """Open the table of watches and sightings. All are retained, since a match for either may still arrive."""
    schema = "plate string, at timestamp, request_id bigint, seq bigint, digest string"
    return _open_table(spark, store, "watch_events", schema)


def alerts(spark: SparkSession, store: str) -> StoredTable:
    """Open the alerts table: one row per matched request, with the earliest matching photo so far."""
    schema = "request_id bigint, plate string, seq bigint, digest string, uploaded_at timestamp"
    keep_earliest = aggregate_with(
        lambda matches: first_per_key(matches, ["request_id"], "uploaded_at", "seq")
    )
    return _open_table(spark, store, "alerts", schema, keep_earliest)


def _open_table(
    spark: SparkSession, store: str, name: str, schema: str, rule: MergeRule = keep_all
) -> StoredTable:
    return StoredTable(spark, f"{store}/{name}", schema, rule, history=HISTORY_LIMIT)


# Tables intended for downstream consumers, keyed by name.
TABLES = {
    "adjusted_totals": adjusted_totals,
    "rejected_records": rejected_records,
    "rejected_listings": rejected_listings,
    "state_counts": state_counts,
    "worker_log": worker_log,
    "sightings": sightings,
    "index_items": index_items,
    "hourly_counts": hourly_counts,
    "visits": visits,
    "alerts": alerts,
}
