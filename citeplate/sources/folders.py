"""Read a folder into a DataFrame with one row per file.

Spark's built-in readers skip empty files and names starting with an underscore or a dot, which cameras
do produce (``_DSC0001.JPG``). Instead, the folder listing is written to a table and executors read the files.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from citeplate.sources import filesystem
from citeplate.sources.tables import read_table
from citeplate.workspace import new_scratch_path

PATHS_PER_PAGE = 100_000
FILES_PER_TASK = 500
BYTES_PER_BATCH = 32 * 1024 * 1024


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, filename`` for each entry directly in ``folder``, via a scratch table written page by page."""
    listing_path = new_scratch_path(spark, "paths")
    filesystem.make_folder(spark, listing_path)
    for page in filesystem.iter_entry_pages(spark, folder, PATHS_PER_PAGE):
        spark.createDataFrame(pa.table({"path": page})).write.mode("append").parquet(
            listing_path
        )
    return read_table(spark, listing_path, "path string").withColumn(
        "filename", substring_index("path", "/", -1)
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file directly in ``folder`` in full, returning ``filename, content``."""
    return with_content(list_files(spark, folder))


def with_content(files: DataFrame) -> DataFrame:
    """Replace ``path`` with the file's ``content``, read on the executors.

    A row is dropped if its path is a folder, or if the file was removed after it was listed.
    """
    passthrough_schema = files.drop("path").schema

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(_read_file_bytes(path))
                n_bytes += len(contents[-1] or b"")
                if n_bytes > BYTES_PER_BATCH or end == batch.num_rows:
                    chunk = batch[end - len(contents) : end].select(
                        passthrough_schema.names
                    )
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    n_files = files.count()
    n_partitions = max(
        1,
        n_files // FILES_PER_TASK,
        min(n_files, files.sparkSession.sparkContext.defaultParallelism),
    )
    repartitioned = files.repartition(n_partitions, "path")
    return repartitioned.mapInArrow(
        read_partition,
        StructType(passthrough_schema.fields[:]).add("content", "binary"),
    ).filter("content IS NOT NULL")


def resolve_executor_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified file path to a PyArrow file system and the path within it."""
    folder, _, name = path.rpartition("/")
    fs, folder_path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", folder), safe="/:@")
    )
    return fs, f"{folder_path}/{name}"


def _read_file_bytes(path: str) -> bytes | None:
    fs, file_path = resolve_executor_filesystem(path)
    if fs.get_file_info(file_path).type != pyarrow.fs.FileType.File:
        return None
    with fs.open_input_stream(file_path, compression=None) as stream:
        return stream.read()
