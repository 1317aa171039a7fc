"""Streaming jobs over the scan log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size
from pyspark.sql.streaming import StreamingQuery

from citeplate import schemas
from citeplate.functions import geo
from citeplate.functions.reports import DEFAULT_THRESHOLD, extract_plates
from citeplate.functions.times import time_bucket
from citeplate.operators.joins import lookup_join
from citeplate.plates import activity, indexes
from citeplate.plates.requests import find_next_sightings, get_plate_requests
from citeplate.plates.sightings import SIGHTING_COLUMNS, sightings
from citeplate.session import session_settings
from citeplate.sources.tables import stream_table
from citeplate.streaming import results
from citeplate.streaming.runner import MicroBatch, start_append_query, for_each_batch

SUBSCRIBERS = ("plates", "geotags")
DELIVERIES_SCHEMA = "subscriber string, seq bigint, digest string, has_result boolean"

# Kept low: tasks pre-aggregate scans to one row per hour, and each state partition writes a file per batch.
HOURLY_STATE_PARTITIONS = 8


def stream_index_append(
    spark: SparkSession,
    scans: str,
    store: str,
    restart: str,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Incrementally update the four indexes. An item that is already in its list keeps its original position."""
    sighting_stream = sightings(_stream_scans(spark, scans), threshold).select(
        *SIGHTING_COLUMNS
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge_once(
            results.index_items(spark, store), indexes.index_items(batch.rows)
        )

    return [for_each_batch(sighting_stream, process_batch, restart, interval)]


def stream_subscriber(
    spark: SparkSession,
    subscriber: str,
    scans: str,
    store: str,
    restart: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Run one subscriber, ``plates`` or ``geotags``, which records whether each scan has a result.

    Each subscriber has its own directory under ``store`` and its own checkpoint, so they can stop independently.
    """
    deliveries = _stream_scans(spark, scans).select(
        lit(subscriber).alias("subscriber"),
        "seq",
        "digest",
        _has_result(subscriber).alias("has_result"),
    )
    return [
        start_append_query(
            deliveries, f"{store}/{subscriber}", f"{restart}/{subscriber}", interval
        )
    ]


def stream_hourly_scan_counts(
    spark: SparkSession,
    scans: str,
    store: str,
    restart: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Count scans, scans with plates and unreadable reports per hour. A late scan updates its hour's counts.

    The query's state is one row per hour, so it stays small without a watermark.
    """
    hourly_updates = activity.hourly_counts(_stream_scans(spark, scans))
    counts = results.hourly_counts(spark, store)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": HOURLY_STATE_PARTITIONS}
    ):
        # A replayed batch must be reprocessed to rebuild the query's state. This is safe: the upsert is idempotent.
        return [
            for_each_batch(
                hourly_updates,
                lambda batch: counts.merge(batch.rows),
                restart,
                interval,
                "update",
            )
        ]


def stream_plate_visits(
    spark: SparkSession,
    scans: str,
    store: str,
    restart: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Sessionize sightings into visits per plate. A late scan may extend a visit or merge two visits."""
    scan_stream = _stream_scans(spark, scans).select("report", "taken_at")

    def process_batch(batch: MicroBatch) -> None:
        batch.merge_once(results.visits(spark, store), activity.visits(batch.rows))

    return [for_each_batch(scan_stream, process_batch, restart, interval)]


def stream_plate_watch(
    spark: SparkSession,
    scans: str,
    requests: str,
    store: str,
    restart: str,
    watch_hours: float = 24,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Treat each plate lookup as a watch, and alert on the next photo of that plate within ``watch_hours``.

    A stream-stream join would pair every watch on a plate with every photo of it, in a single task.
    Instead, both streams are unioned into one event table, and each batch is matched against events close in time.
    """
    duration = timedelta(hours=watch_hours)
    plate_requests = get_plate_requests(
        stream_table(spark, requests, schemas.INDEX_REQUESTS_SCHEMA)
    )
    watches = plate_requests.withColumnRenamed("requested_at", "at")
    timestamped_scans = _stream_scans(spark, scans).filter(
        col("uploaded_at").isNotNull()
    )
    photos = sightings(timestamped_scans).select(
        "plate", col("uploaded_at").alias("at"), "seq", "digest"
    )
    events = results.watch_events(spark, store)
    alerts = results.alerts(spark, store)

    def process_batch(batch: MicroBatch) -> None:
        batch.merge_once(events, batch.rows)
        alerts.follow(
            events,
            lambda new_events: find_next_sightings(
                _filter_nearby_events(events.read(), new_events, duration), duration
            ),
        )

    return [
        for_each_batch(
            watches.unionByName(photos, allowMissingColumns=True),
            process_batch,
            restart,
            interval,
        )
    ]


def _stream_scans(spark: SparkSession, path: str) -> DataFrame:
    return stream_table(spark, path, schemas.SCANS_SCHEMA)


def _has_result(subscriber: str) -> Column:
    if subscriber == "plates":
        return size(extract_plates("report")) > 0
    if subscriber == "geotags":
        return geo.position("gps")["status"] == "ok"
    raise ValueError(f"the subscriber must be one of {SUBSCRIBERS}, not {subscriber!r}")


def _filter_nearby_events(
    events: DataFrame, new_events: DataFrame, duration: timedelta
) -> DataFrame:
    """Return a superset of the ``events`` that are within ``duration`` of a new event for the same plate."""
    # Filtering on the overall time range lets the scan skip old data. The extra day covers clock changes such as DST.
    margin = duration + timedelta(days=1)
    earliest = new_events.agg(F.min("at") - margin).scalar()
    latest = new_events.agg(F.max("at") + margin).scalar()
    period = time_bucket("at", duration)
    events_in_range = events.filter(col("at").between(earliest, latest)).withColumn(
        "period", period
    )
    affected_keys = new_events.select(
        "plate", explode(sequence(period - 1, period + 1)).alias("period")
    ).distinct()
    return lookup_join(
        events_in_range, affected_keys, ["plate", "period"], "left_semi"
    ).drop("period")
