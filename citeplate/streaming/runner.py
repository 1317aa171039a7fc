"""Helpers for starting streaming queries and writing their micro-batches exactly once."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citeplate.sources import filesystem
from citeplate.sources.stored import StoredTable
from citeplate.workspace import scratch_scope


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Spark may replay the same batch after a restart."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """An identifier that is stable across replays and unique across all batches and streams."""
        return f"{self.stream_id}-{self.number}"

    def merge_once(self, table: StoredTable, updates: DataFrame) -> None:
        """Merge ``updates`` into a table idempotently, skipping the merge if this batch was already applied.

        For stateless queries only: a stateful query can't continue after a skipped batch.
        """
        if table.manifest().progress.get(self.stream_id, -1) < self.number:
            table.merge(updates, {self.stream_id: self.number})


def for_each_batch(
    df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` per micro-batch. Select columns first: batches aren't column-pruned."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stream_id = json.loads(
            filesystem.read_text(spark, f"{checkpoint_dir}/metadata")
        )["id"]
        with scratch_scope(spark):
            handler(MicroBatch(batch_df, stream_id, batch_id))

    return _start_query(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_dir,
        interval,
    )


def on_each_trigger(
    spark: SparkSession,
    callback: Callable[[], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``callback`` at every interval, or once. The callback must track its own progress."""
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(ticks, lambda _: callback(), checkpoint_dir, interval)


def start_append_query(
    df: DataFrame,
    path: str,
    checkpoint_dir: str,
    interval: str | None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start a query that appends to a file sink. Spark readers see each row exactly once."""
    return _start_query(
        df.writeStream.format(file_format).option("path", path),
        checkpoint_dir,
        interval,
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
