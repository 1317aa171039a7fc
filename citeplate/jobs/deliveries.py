"""Jobs that ingest supplier deliveries and maintain a store of patents, citations and their counts.

A store is a folder with the versioned tables ``patents``, ``citations`` and ``same_state_counts``.
Table updates are atomic, so every job on a store is safe to rerun or interrupt.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from citeplate import schemas
from citeplate.citations import deliveries
from citeplate.jobs import quarantine
from citeplate.sources.filesystem import fail_if_exists
from citeplate.sources.sinks import write_table
from citeplate.sources.tables import read_table
from citeplate.sources.text import read_numbered_lines

LINE_COLUMNS = ["line_no", "file_name", "line"]


def load_patent_files(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Parse a delivery of patent files into the ``patents`` table. Invalid values become null.

    Headers and other lines without a patent number are written to ``rejected``.
    """
    fail_if_exists(spark, output)
    parsed = deliveries.parse_patent_lines(read_numbered_lines(spark, delivery))
    valid = parsed.filter(col("ipatent").isNotNull()).select(
        "line_no", *schemas.PATENT_FIELDS
    )
    return quarantine.run_with_quarantine(
        lambda: write_table(valid, f"{output}/patents"),
        _get_lines_missing_id(parsed),
        output,
    )


def load_citation_files(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Parse a delivery of citation files into the ``citations`` table, partitioned by status.

    Valid pairs are in the ``status=ok`` partition. All other rows also keep the raw line.
    """
    fail_if_exists(spark, output)
    parsed = deliveries.parse_citation_lines(read_numbered_lines(spark, delivery))
    records = parsed.withColumn("line", when(col("status") != "ok", col("line")))
    return write_table(records, f"{output}/citations", partition_by=["status"]).drop(
        "line"
    )


def import_patents(spark: SparkSession, patents: str, store: str) -> None:
    """Initialize a store's patent table from a typed Parquet table."""
    deliveries.CitationStore(spark, store).import_patents(
        read_table(spark, patents, schemas.PATENTS_SCHEMA)
    )


def import_citations(spark: SparkSession, citations: str, store: str) -> None:
    """Initialize a store's citation table from a typed Parquet table."""
    deliveries.CitationStore(spark, store).import_citations(
        read_table(spark, citations, schemas.CITATIONS_SCHEMA)
    )


def merge_patent_delivery(
    spark: SparkSession, delivery: str, store: str, output: str
) -> DataFrame:
    """Upsert a delivery of new and corrected patent records, keeping the last record per patent number.

    Lines without a patent number are written to ``rejected``.
    """
    fail_if_exists(spark, output)
    parsed = deliveries.parse_patent_lines(read_numbered_lines(spark, delivery))
    citation_store = deliveries.CitationStore(spark, store)
    return quarantine.run_with_quarantine(
        lambda: citation_store.merge_patents(parsed),
        _get_lines_missing_id(parsed),
        output,
    )


def merge_citation_delivery(
    spark: SparkSession, delivery: str, store: str, output: str
) -> DataFrame:
    """Insert a delivery's new citations into the store. Lines missing either patent number go to ``rejected``."""
    fail_if_exists(spark, output)
    parsed = deliveries.parse_citation_lines(read_numbered_lines(spark, delivery))
    rejected = parsed.filter(col("status") != "ok").select(
        *LINE_COLUMNS, col("status").alias("reason")
    )
    citation_store = deliveries.CitationStore(spark, store)
    return quarantine.run_with_quarantine(
        lambda: citation_store.merge_citations(parsed), rejected, output
    )


def refresh_same_state_counts(spark: SparkSession, store: str) -> DataFrame:
    """Update a store's same-state counts with the deliveries merged since the last refresh."""
    return deliveries.CitationStore(spark, store).refresh_counts()


def _get_lines_missing_id(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("ipatent").isNull()).select(
        *LINE_COLUMNS, lit("no number").alias("reason")
    )
