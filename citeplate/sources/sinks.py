"""Writers for job outputs. None overwrite files, and non-appending writers fail if the path already exists."""

import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from citeplate.functions.text import join_fields
from citeplate.sources import filesystem
from citeplate.sources.folders import resolve_executor_filesystem
from citeplate.sources.text import CSV_DIALECT, LINE_BREAKS_MARKER


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps don't recompute it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_delimited(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write headerless delimited text without quoting or escaping. Nulls become empty fields."""
    rows.select(join_fields(rows.columns, separator)).write.text(path)


def write_key_value(rows: DataFrame, path: str) -> None:
    """Write ``key<TAB>value`` lines, globally sorted by key (byte order) across part files in name order."""
    key, value = rows.columns
    write_delimited(rows.select(key, value).orderBy(key), path, separator="\t")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write headerless CSV that ``text.read_csv`` can read back.

    Unlike ``write_delimited``, this quotes values containing a comma, a quote or a line break. Files with
    multiline values aren't splittable, so a marker file tells the reader when any are present.
    """
    observation = Observation()
    n_multiline = count_if(join_fields(rows.columns).rlike(r"[\r\n]")).alias("n_broken")
    rows.observe(observation, n_multiline).write.options(**CSV_DIALECT).csv(
        path, emptyValue=""
    )
    if observation.get["n_broken"]:
        filesystem.publish_text(rows.sparkSession, f"{path}/{LINE_BREAKS_MARKER}", "")


def append_once(
    rows: DataFrame, path: str, batch_id: str, file_format: str = "parquet"
) -> DataFrame:
    """Idempotently append a batch to a folder of plain files, and return the batch as stored.

    Files are written to a hidden staging folder, committed under ``batch_id``, and only then moved into
    place. A retry completes an interrupted call, and any number of writers can share the folder.
    """
    spark = rows.sparkSession
    commit_path = f"{path}/_batches/{batch_id}.json"
    staging_folder = (
        None
        if filesystem.exists(spark, commit_path)
        else filesystem.ManagedFolder(spark.sparkContext, f"{path}/_drafts")
    )
    if staging_folder:
        rows.write.format(file_format).mode("append").save(staging_folder.path)
        files = filesystem.list_matching_names(spark, staging_folder.path, "part-*")
        filesystem.publish_text(
            spark,
            commit_path,
            json.dumps({"draft": staging_folder.name, "files": files}),
        )

    commit = json.loads(filesystem.read_text(spark, commit_path))
    staging_path = f"{path}/_drafts/{commit['draft']}"
    for name in filesystem.list_matching_names(spark, staging_path, "part-*"):
        filesystem.move_into(spark, f"{staging_path}/{name}", path)
    if staging_folder:
        staging_folder.remove()
    return (
        spark.read.format(file_format)
        .schema(rows.schema)
        .load([f"{path}/{name}" for name in commit["files"]])
    )


def append_fragmented_lines(
    fragments: DataFrame, path: str, key_cols: Sequence[str]
) -> None:
    """Append one line per key to a text folder, assembled from rows of ``fragment_no, is_last, fragment``.

    Each line is streamed to its file one fragment at a time, so it can exceed the maximum row size.
    """
    folder = filesystem.qualify_path(fragments.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        fs, output_path = resolve_executor_filesystem(
            f"{folder}/part-long-{task_context.partitionId():05}.txt"
        )
        _, temp_path = resolve_executor_filesystem(
            f"{folder}/_attempt-{task_context.taskAttemptId()}"
        )
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in batches:
                for fragment, is_last in zip(
                    batch["fragment"], batch["is_last"].to_pylist()
                ):
                    file.write(fragment.as_py().encode() + b"\n" * is_last)
                yield batch.select(["is_last"])
        fs.move(temp_path, output_path)

    sorted_fragments = (
        fragments.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "fragment_no")
        .select("fragment", "is_last")
    )
    sorted_fragments.mapInArrow(write_partition, "is_last boolean").write.format(
        "noop"
    ).mode("append").save()


def print_rows(rows: DataFrame) -> None:
    """Print every row as ``(a,b,c)``, fetching one partition at a time."""
    for (line,) in rows.select(join_fields(rows.columns)).toLocalIterator():
        print(f"({line})")


def write_concurrently(spark: SparkSession, *write_fns: Callable[[], object]) -> list:
    """Run independent writes concurrently, so none waits on another's straggler tasks.

    Returns their results in order. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(fn))
            for fn in write_fns
        ]
    return [future.result() for future in futures]
