"""Plans that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from citeplate import schemas
from citeplate.citations.locality import with_percentage
from citeplate.photos.recognizers import embedded_report
from citeplate.plans import common_sql as sql
from citeplate.plans.locality import SAME_STATE_PERCENT_SQL
from citeplate.plates.indexes import assign_list_positions
from citeplate.sources.tables import read_table, table_path
from citeplate.streaming import photos, results, scans, totals
from citeplate.streaming.runner import await_queries
from citeplate.workspace import new_scratch_path


def stream_lookup_adjusted_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all records and return the final lookup-adjusted totals."""
    store_dir, checkpoint_dir = _new_stream_paths(spark)
    records_path = table_path(sf_dir, "record_lines")
    lookup_path = table_path(sf_dir, "lookup_lines")
    await_queries(
        totals.stream_lookup_adjusted_sum(
            spark, records_path, lookup_path, store_dir, checkpoint_dir
        )
    )
    return results.adjusted_totals(spark, store_dir).read()


STREAM_LOOKUP_ADJUSTED_SUM_SQL = sql.ADJUSTED_TOTALS


def stream_same_state_percent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all citations and return the final same-state percentages."""
    store_dir, checkpoint_dir = _new_stream_paths(spark)
    patents_path = table_path(sf_dir, "patents")
    citations_path = table_path(sf_dir, "citations")
    await_queries(
        totals.stream_same_state_percent(
            spark, patents_path, citations_path, store_dir, checkpoint_dir
        )
    )
    return with_percentage(results.state_counts(spark, store_dir).read())


STREAM_SAME_STATE_PERCENT_SQL = SAME_STATE_PERCENT_SQL


def stream_upload_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the messages in the landing table after all uploads have been accepted or rejected."""
    messages = read_table(spark, _publish(spark, sf_dir), schemas.MESSAGES_SCHEMA)
    return messages.select(
        "seq", "filename", "digest", length("content").cast("bigint").alias("n_bytes")
    )


STREAM_UPLOAD_PUBLISH_SQL = f"SELECT seq, filename, digest, octet_length(content) AS n_bytes FROM ({sql.MESSAGES})"


def stream_photo_worker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the worker's distinct sightings after it has consumed all published uploads."""
    sightings = results.sightings(spark, _publish_and_consume(spark, sf_dir)).read()
    return sightings.withColumnsRenamed({"seq": "first_seq", "pos": "first_pos"})


def stream_consume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the worker log: one row per published message, with its status and coordinates."""
    worker_log = results.worker_log(spark, _publish_and_consume(spark, sf_dir)).read()
    return worker_log.select(
        "seq", "filename", "digest", "status", "error", "geotag.lat", "geotag.lon"
    )


def stream_index_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four indexes after all scans have been merged into them."""
    store_dir, checkpoint_dir = _new_stream_paths(spark)
    await_queries(
        scans.stream_index_append(
            spark, table_path(sf_dir, "scans"), store_dir, checkpoint_dir
        )
    )
    return assign_list_positions(results.index_items(spark, store_dir).read())


STREAM_INDEX_APPEND_SQL = sql.INDEX_LISTS


def stream_fanout_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan out the scans to the plate and geotag subscribers and union their delivery records."""
    store_dir, checkpoint_dir = _new_stream_paths(spark)
    scans_path = table_path(sf_dir, "scans")
    plate_queries, geotag_queries = (
        scans.stream_subscriber(spark, name, scans_path, store_dir, checkpoint_dir)
        for name in scans.SUBSCRIBERS
    )
    await_queries(plate_queries + geotag_queries)
    plates, geotags = (
        read_table(spark, f"{store_dir}/{name}", scans.DELIVERIES_SCHEMA)
        for name in scans.SUBSCRIBERS
    )
    return plates.union(geotags)


STREAM_FANOUT_SUBSCRIBERS_SQL = f"""
SELECT 'plates' AS subscriber, seq, digest, seq IN (SELECT seq FROM ({sql.SIGHTINGS})) AS has_result FROM scans
UNION ALL SELECT 'geotags', seq, digest, status = 'ok' FROM scans JOIN ({sql.POSITIONS}) USING (seq)
"""


def stream_hourly_scan_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly scan volume, plate detection rate and unreadable report count."""
    store_dir, checkpoint_dir = _new_stream_paths(spark)
    await_queries(
        scans.stream_hourly_scan_counts(
            spark, table_path(sf_dir, "scans"), store_dir, checkpoint_dir
        )
    )
    return results.hourly_counts(spark, store_dir).read()


STREAM_HOURLY_SCAN_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(uploaded_at) / 3600) * 3600) AS hour_start, count(*) AS n_scans,
    count(sighted.seq) AS n_with_plate, count(*) FILTER (NOT {sql.IS_VALID_REPORT}) AS n_unreadable,
    n_with_plate / n_scans AS plate_rate
FROM scans LEFT JOIN (SELECT DISTINCT seq FROM ({sql.SIGHTINGS})) sighted ON scans.seq = sighted.seq
WHERE uploaded_at IS NOT NULL GROUP BY hour_start
"""


def stream_plate_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plate's visits, as sessions with a 30-minute inactivity gap."""
    store_dir, checkpoint_dir = _new_stream_paths(spark)
    await_queries(
        scans.stream_plate_visits(
            spark, table_path(sf_dir, "scans"), store_dir, checkpoint_dir
        )
    )
    return results.visits(spark, store_dir).read()


STREAM_PLATE_VISITS_SQL = f"""
SELECT plate, min(taken_at) AS first_at, max(taken_at) AS last_at, count(DISTINCT seq) AS n_scans,
    max(confidence) AS best_confidence
FROM (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY plate ORDER BY taken_at) AS visit
    FROM (
        SELECT *, epoch_us(taken_at) - lag(epoch_us(taken_at)) OVER (PARTITION BY plate ORDER BY taken_at) AS gap
        FROM ({sql.SIGHTINGS}) WHERE taken_at IS NOT NULL
    )
)
GROUP BY plate, visit
"""


def stream_plate_watch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each plate lookup, return the next photo of that plate uploaded within 24 hours."""
    store_dir, checkpoint_dir = _new_stream_paths(spark)
    scans_path = table_path(sf_dir, "scans")
    requests_path = table_path(sf_dir, "index_requests")
    await_queries(
        scans.stream_plate_watch(
            spark, scans_path, requests_path, store_dir, checkpoint_dir
        )
    )
    return results.alerts(spark, store_dir).read()


STREAM_PLATE_WATCH_SQL = f"""
SELECT DISTINCT ON (request_id) request_id, plate, seq, digest, uploaded_at
FROM index_requests JOIN ({sql.SIGHTINGS}) ON plate = index_key
WHERE index_name IN ('digests_by_plate', 'names_by_plate')
    AND epoch_us(uploaded_at) - epoch_us(requested_at) BETWEEN 1 AND 86400000000
ORDER BY request_id, uploaded_at, seq
"""


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "store"), new_scratch_path(spark, "restart")


def _publish(spark: SparkSession, sf_dir: str) -> str:
    """Publish the uploads and return the landing table's path."""
    landing_path = new_scratch_path(spark, "landing")
    await_queries(
        photos.stream_upload_publish(
            spark,
            table_path(sf_dir, "uploads"),
            landing_path,
            *_new_stream_paths(spark),
        )
    )
    return landing_path


def _publish_and_consume(spark: SparkSession, sf_dir: str) -> str:
    """Publish the uploads, run a worker to consume them and return its store directory."""
    store_dir, checkpoint_dir = _new_stream_paths(spark)
    await_queries(
        photos.stream_photo_worker(
            spark, _publish(spark, sf_dir), store_dir, checkpoint_dir, embedded_report
        )
    )
    return store_dir
