"""Jobs for index stores that are updated incrementally by a streaming job or ``merge_scans``.

Read-only jobs can run concurrently with the stream and see its last committed batch.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, ifnull, lit

from citeplate import schemas
from citeplate.functions.reports import DEFAULT_THRESHOLD
from citeplate.jobs import upkeep
from citeplate.jobs.indexes import write_responses
from citeplate.plates import indexes
from citeplate.plates.requests import (
    filter_requested_items,
    look_up,
    get_slices_with_key_status,
)
from citeplate.plates.sightings import SIGHTING_COLUMNS, sightings
from citeplate.sources.filesystem import exists, fail_if_exists
from citeplate.sources.sinks import write_table
from citeplate.sources.stored import StoredTable
from citeplate.sources.tables import read_table
from citeplate.streaming import results
from citeplate.workspace import materialize, materialize_and_measure


def merge_scans(
    spark: SparkSession,
    scans: str,
    store: str,
    where: str = "true",
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Merge scans matching the SQL predicate ``where`` into a store's four indexes, creating a new version.

    The merge is idempotent and order-independent: the posting lists always match a full rebuild.
    """
    table = results.index_items(spark, store)
    sightings_df = sightings(
        read_table(spark, scans, schemas.SCANS_SCHEMA).filter(where), threshold
    )
    table.merge(
        indexes.index_items(sightings_df),
        {"merges": table.manifest().progress.get("merges", 0) + 1},
    )


def serve_lookups(
    spark: SparkSession, store: str, requests: str, output: str, where: str = "true"
) -> DataFrame:
    """Serve key existence checks and paginated lookups using only stored indexes, and write them to ``answers``.

    ``store`` is written by ``merge-scans``, an index stream or a photo worker, or is the output of a job
    that builds ``indexes``. Only requests matching the SQL predicate ``where`` are served.
    """
    fail_if_exists(spark, output)
    requests_df = read_table(spark, requests, schemas.INDEX_REQUESTS_SCHEMA).filter(
        where
    )
    version, posting_lists_df = _read_requested_posting_lists(spark, store, requests_df)
    answers_df = get_slices_with_key_status(posting_lists_df, requests_df).select(
        lit(version).alias("index_version"), "*"
    )
    return write_table(answers_df, f"{output}/answers")


def answer_live_lookups(
    spark: SparkSession, store: str, requests: str, output: str
) -> DataFrame:
    """Serve a table of lookup requests from the store of a photo worker or an index stream.

    Writes one JSON line per distinct lookup to ``responses``. Only the requested posting lists are built.
    """
    fail_if_exists(spark, output)
    requests_df = read_table(spark, requests, schemas.INDEX_REQUESTS_SCHEMA)
    _, posting_lists_df = _read_requested_posting_lists(spark, store, requests_df)
    return write_responses(look_up(posting_lists_df, requests_df), output)


def expire_scans(
    spark: SparkSession,
    store: str,
    scans: str,
    before: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Remove index items that appear only in scans uploaded ``before`` an ISO date or timestamp.

    The cutoff is in UTC unless it includes an offset. Scans without an upload time are retained. Returns each
    item with its old position and its new position, or null. Rerunning with the same cutoff is a no-op. Old files
    are deleted if this application wrote them; otherwise a warning lists the directories with expired items.
    """
    table = results.index_items(spark, store)
    scans_df = read_table(spark, scans, schemas.SCANS_SCHEMA)
    cutoff = _parse_timestamp(before)
    is_expired = ifnull(col("uploaded_at") < cutoff, lit(False))
    items_df = _read_existing(table)
    expired_df = materialize(scans_df.filter(is_expired).select("seq").distinct())
    # Materialize a copy so the result remains readable after the old files are deleted.
    flagged_df, metrics = materialize_and_measure(
        indexes.mark_expired(items_df, expired_df), n_expired=count_if("is_expired")
    )
    renewed_df = flagged_df.drop("is_expired").limit(0)
    if metrics["n_expired"]:
        retained_df = materialize(
            sightings(scans_df.filter(~is_expired), threshold).select(*SIGHTING_COLUMNS)
        )
        renewed_df = materialize(indexes.get_renewed_items(flagged_df, retained_df))
        table.replace(indexes.apply_expiry(flagged_df, renewed_df))
    upkeep.drop_history(table)
    return indexes.compute_position_changes(flagged_df, renewed_df)


def export_stream_table(
    spark: SparkSession, store: str, table: str, output: str
) -> DataFrame:
    """Export the current snapshot of a store's table, such as ``visits``, to a plain Parquet table."""
    fail_if_exists(spark, output)
    if table not in results.TABLES:
        raise ValueError(
            f"a store has no table named {table!r}; choose from {', '.join(results.TABLES)}"
        )
    return write_table(
        _read_existing(results.TABLES[table](spark, store)), f"{output}/{table}"
    )


def _read_requested_posting_lists(
    spark: SparkSession, store: str, requests_df: DataFrame
) -> tuple[int, DataFrame]:
    """Return a store's index version and the requested posting lists. Other lists may also be included."""
    if exists(spark, f"{store}/indexes"):
        return 1, read_table(spark, f"{store}/indexes", indexes.LISTS_SCHEMA)
    sightings_table = results.sightings(spark, store)
    items_table = results.index_items(spark, store)
    if version := sightings_table.manifest().version:
        postings_df = indexes.build_postings(
            sightings_table.read(version), "seq", "pos"
        )
        return version, indexes.assign_list_positions(
            indexes.first_appearances(filter_requested_items(postings_df, requests_df))
        )
    version = items_table.manifest().version
    return version, indexes.assign_list_positions(
        filter_requested_items(_read_existing(items_table, version), requests_df)
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_existing(table: StoredTable, version: int | None = None) -> DataFrame:
    """Read a table, raising if it was never written so that a mistyped path isn't treated as an empty store."""
    if not table.manifest(version).version:
        raise FileNotFoundError(f"no job has written {table.path}")
    return table.read(version)
