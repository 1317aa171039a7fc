"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from citeplate.session import session_settings
from citeplate.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Writers and readers buffer a whole Parquet row group, and each reader thread keeps an off-heap copy.
ROW_GROUP_BYTES = 8 * 1024 * 1024

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="citeplate-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, valid until the application or the ``scratch_scope`` ends."""
    scratch_dir = _scoped_folder.get() or _get_application_folder(
        spark.sparkContext, get_shared_folder(spark)
    )
    return f"{scratch_dir.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch paths on exit, so that they don't accumulate in a long-running application."""
    scratch_dir = TemporaryFolder(spark.sparkContext, get_shared_folder(spark))
    token = _scoped_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        scratch_dir.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete each step's shuffle files as soon as it completes. Use for a series of materialized steps."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet and reading it back.

    This truncates the lineage, allows column pruning downstream, and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, as a reliable checkpoint.

    This is faster than writing a table, which suits small reports and the steps of iterative algorithms.
    """
    context = rows.sparkSession.sparkContext
    shared_dir = get_shared_folder(rows.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    return _save_with_metrics(materialize, rows, aggregates)


@contextmanager
def temporary_table(
    rows: DataFrame, **aggregates: Column
) -> Iterator[tuple[DataFrame, dict]]:
    """Run ``materialize_and_measure`` in a new directory that is deleted on exit. Other tables are unaffected."""
    scratch_dir = TemporaryFolder(
        rows.sparkSession.sparkContext, get_shared_folder(rows.sparkSession)
    )
    scope = copy_context()
    scope.run(_scoped_folder.set, scratch_dir)
    try:
        yield scope.run(materialize_and_measure, rows, **aggregates)
    finally:
        scratch_dir.remove()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute global aggregates in the same pass."""
    return _save_with_metrics(checkpoint, rows, aggregates)


def _save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: dict[str, Column],
) -> tuple[DataFrame, dict]:
    observation = Observation()
    saved_df = save_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return saved_df, observation.get


@functools.cache
def _get_application_folder(context: SparkContext, parent: str) -> TemporaryFolder:
    return TemporaryFolder(context, parent)
