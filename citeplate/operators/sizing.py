"""File size heuristics for choosing an operator's execution strategy and partition count.

"Small" means at most ``spark.sql.autoBroadcastJoinThreshold``; if that is -1, nothing counts as small.
"""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from citeplate.session import session_settings
from citeplate.workspace import materialize

# Sizes are in compressed bytes. Narrow rows, such as edges, take only a few bytes each.
INPUT_BYTES_PER_TASK = 4 * 1024 * 1024
SMALL_BYTES_PER_TASK = 128 * 1024
# Narrow rows expand to about ten times their compressed size in a sort or hash table.
NARROW_BYTES_PER_TASK = 8 * 1024 * 1024

MAX_BROADCAST_ROWS = 3_000_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table of distinct rows is small enough to broadcast, by both estimated size and row count.

    Spark's estimate scales compressed file sizes by the columns read, so it can be under one byte per row.
    The rows are therefore also counted, unless the input size in bytes is already within the row limit.
    """
    return is_estimated_small(rows) and (
        input_bytes(rows) <= MAX_BROADCAST_ROWS or rows.count() <= MAX_BROADCAST_ROWS
    )


def is_estimated_small(rows: DataFrame) -> bool:
    """Return whether the estimated result size is small. Spark tends to overestimate it after a join."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(rows.sparkSession)
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Return ``rows``, materializing it first if it is a derived result with a large estimated size.

    Spark estimates an aggregate to be as large as its input. Materializing one that is likely to be tiny
    exposes its actual size, so a join can broadcast it instead of shuffling the other side.
    """
    is_leaf_plan = rows._jdf.queryExecution().optimizedPlan().children().isEmpty()
    return rows if is_leaf_plan or is_estimated_small(rows) else materialize(rows)


def is_file_backed(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a direct file scan, in which case a retried task reads it in the same order."""
    return (
        rows._jdf.queryExecution().optimizedPlan().children().isEmpty()
        and len(rows._jdf.inputFiles()) > 0
    )


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the total input of ``rows`` is small enough that key skew can't cause straggler tasks."""
    return input_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(rows: DataFrame) -> int:
    """Choose a partition count for a shuffle AQE won't coalesce: the session setting, or fewer for small inputs."""
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes(rows) // INPUT_BYTES_PER_TASK
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def limit_partitions_if_small(rows: DataFrame) -> AbstractContextManager:
    """Return a context manager that disables AQE and caps shuffle partitions if the input is small.

    Intended for iterative jobs on small tables, where planning and idle task overhead dominate the runtime.
    """
    if not has_small_input(rows):
        return nullcontext()
    n_partitions = min(
        choose_partition_count(rows), 1 + input_bytes(rows) // SMALL_BYTES_PER_TASK
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": n_partitions,
    }
    return session_settings(rows.sparkSession, settings)


def limit_partition_size(*tables: DataFrame) -> AbstractContextManager:
    """Return a context manager that caps partition size, so more input yields more tasks rather than larger ones.

    Intended for materialized steps over narrow rows. Session settings that already give smaller tasks are
    preserved, and the shuffle partition count is unchanged if any table's size is unknown.
    """
    spark = tables[0].sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    # Shuffle data is about four times the size of the Parquet files.
    n_partitions = 4 * sum(map(input_bytes, tables)) // NARROW_BYTES_PER_TASK
    if any(input_bytes(table) >= conf.defaultSizeInBytes() for table in tables):
        n_partitions = 0
    settings = {
        "spark.sql.shuffle.partitions": max(get_shuffle_partitions(spark), n_partitions)
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for conf_key in (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
    ):
        settings[conf_key] = min(
            parse_bytes(spark.conf.get(conf_key)), NARROW_BYTES_PER_TASK
        )
    return session_settings(spark, settings)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``rows``, counting each table once."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(table.stats().sizeInBytes() for table in tables.values())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
