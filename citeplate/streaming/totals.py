"""Running totals over incoming records and citations. Each micro-batch reuses the batch job's transformations."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeplate import schemas
from citeplate.citations import locality
from citeplate.lookups import totals
from citeplate.sources.sinks import write_concurrently
from citeplate.sources.tables import read_table, stream_table
from citeplate.sources.text import read_numbered_lines, stream_lines
from citeplate.streaming import results
from citeplate.streaming.runner import MicroBatch, for_each_batch
from citeplate.workspace import materialize


def stream_lookup_adjusted_sum(
    spark: SparkSession,
    records: str,
    side_file: str,
    store: str,
    restart: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain lookup-adjusted totals per key as record files arrive, and quarantine invalid lines.

    The lookup file, ``side_file``, is read once at job startup.
    """
    lookup_lines = totals.parse_lookup_lines(read_numbered_lines(spark, side_file))
    amounts, _ = write_concurrently(
        spark,
        lambda: materialize(totals.get_latest_amounts(lookup_lines)),
        lambda: results.rejected_listings(spark, store).replace(
            totals.get_invalid_lookup_lines(lookup_lines)
        ),
    )
    totals_table = results.adjusted_totals(spark, store)
    rejected_table = results.rejected_records(spark, store)

    def process_batch(batch: MicroBatch) -> None:
        sums, bad_records = totals.aggregate_with_bad_records(batch.rows)
        write_concurrently(
            spark,
            lambda: batch.merge_once(
                totals_table, totals.adjusted_totals(sums, amounts)
            ),
            lambda: batch.merge_once(rejected_table, bad_records),
        )

    return [
        for_each_batch(
            totals.parse_records(stream_lines(spark, records)),
            process_batch,
            restart,
            interval,
        )
    ]


def stream_same_state_percent(
    spark: SparkSession,
    patents: str,
    citations: str,
    store: str,
    restart: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Incrementally update the same-state counts as citations arrive.

    The patents table is read once at job startup.
    """
    domestic_counts = materialize(
        locality.count_domestic_records(
            read_table(spark, patents, schemas.PATENTS_SCHEMA)
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge_once(
            results.state_counts(spark, store),
            locality.count_pairings(batch.rows, domestic_counts),
        )

    return [
        for_each_batch(
            stream_table(spark, citations, schemas.CITATIONS_SCHEMA),
            process_batch,
            restart,
            interval,
        )
    ]
