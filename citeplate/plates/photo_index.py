"""A persistent plate-to-photo index, updated incrementally from batches of scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from citeplate.functions.reports import DEFAULT_THRESHOLD
from citeplate.plates.sightings import plates_per_scan
from citeplate.sources.stored import StoredTable, aggregate_with

KEY_COLUMNS = ["plate", "digest"]
ENTRIES_SCHEMA = "plate string, digest string, first_seq bigint, n_scans bigint, best_confidence double"


class PhotoIndex:
    """Stores the first scan, scan count and highest confidence for each ``plate, digest``.

    Counting is not idempotent, so a separate ledger records the entries of every processed scan. Each
    batch first appends its new scans to the ledger, then the new ledger rows are merged into the index.
    Batches can therefore be replayed, overlap or be interrupted at any point.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = StoredTable(spark, f"{path}/ledger", ENTRIES_SCHEMA)
        self._index = StoredTable(
            spark, f"{path}/index", ENTRIES_SCHEMA, aggregate_with(_aggregate_entries)
        )

    def read(self) -> DataFrame:
        return self._index.read()

    def apply(self, scans: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> None:
        entries = plates_per_scan(scans, threshold).selectExpr(
            *KEY_COLUMNS,
            "seq AS first_seq",
            "1L AS n_scans",
            "confidence AS best_confidence",
        )
        # The semi join lets Spark broadcast a small batch and avoid shuffling the ledger.
        processed = self._ledger.read().join(
            scans.selectExpr("seq AS first_seq"), "first_seq", "left_semi"
        )
        self._ledger.merge(entries.join(processed, "first_seq", "left_anti"))
        self._index.follow(self._ledger, _aggregate_entries)


def with_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two index snapshots and add each entry's merge ``action`` to ``after``: inserted, updated or kept."""
    old_count = col("earlier_scans")
    action = (
        when(old_count.isNull(), "inserted")
        .when(old_count < col("n_scans"), "updated")
        .otherwise("kept")
    )
    joined = after.join(
        before.select(*KEY_COLUMNS, col("n_scans").alias("earlier_scans")),
        KEY_COLUMNS,
        "left",
    )
    return joined.select(*after.columns, action.alias("action"))


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*KEY_COLUMNS).agg(
        F.min("first_seq").alias("first_seq"),
        F.sum("n_scans").alias("n_scans"),
        F.max("best_confidence").alias("best_confidence"),
    )
