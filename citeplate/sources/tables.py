"""Batch and streaming readers for Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from citeplate import schemas
from citeplate.sources import filesystem

TABLE_SUFFIX = ".parquet"

STREAM_OPTIONS = {
    # Limit the micro-batch size while a stream catches up on a backlog.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default, a stream ignores new files with a timestamp over a week older than the latest file it has seen.
    "maxFileAge": "36500d",
}


def table_path(data_folder: str, name: str) -> str:
    """Return the path under ``data_folder`` of a table in ``schemas.TABLE_SCHEMAS``."""
    return f"{str(data_folder).rstrip('/')}/{name}{TABLE_SUFFIX}"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read a table from ``data_folder`` by name."""
    return read_table(spark, table_path(data_folder, name), schemas.TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table as a stream, picking up files as they are added."""
    if filesystem.is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**STREAM_OPTIONS).parquet(path)
