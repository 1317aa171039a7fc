"""Readers for text inputs.

A text input is a file, a directory of UTF-8 files, or a line archive: the same lines stored as a Parquet
table with ``schemas.LINES_SCHEMA``, at a path ending in ``.parquet``. An unreadable path raises an
error; it is never treated as an empty input.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    monotonically_increasing_id,
)

from citeplate import schemas
from citeplate.functions.filenames import filename_from_uri
from citeplate.functions.text import parse_field, split_fields, unquote_fields
from citeplate.operators.joins import lookup_join
from citeplate.operators.ordering import Preceding, with_preceding_aggregates
from citeplate.operators.sizing import materialize_if_large
from citeplate.sources import filesystem
from citeplate.sources.tables import (
    STREAM_OPTIONS,
    TABLE_SUFFIX,
    read_table,
    stream_table,
)
from citeplate.workspace import materialize

# Quote values only when needed and preserve whitespace, so that rows round-trip unchanged.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINE_BREAKS_MARKER = "_LINE_BREAKS"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text input as ``file_name, line`` rows, in no particular order."""
    if _is_archive(path):
        return read_table(spark, path, schemas.LINES_SCHEMA).select("file_name", "line")
    return spark.read.text(path).select(*_line_columns())


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from incoming files, with the same columns as ``read_lines``."""
    if _is_archive(path):
        return stream_table(spark, path, schemas.LINES_SCHEMA).select(
            "file_name", "line"
        )
    return (
        spark.readStream.options(**STREAM_OPTIONS).text(path).select(*_line_columns())
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no, file_name, line`` rows, numbered from 1 across all files in name order.

    Large files are still read in parallel splits. Lines are numbered within each split, then offset by
    the line counts of the preceding splits. This requires materializing the lines, so
    prefer ``read_lines`` when order doesn't matter.
    """
    if _is_archive(path):
        return read_table(spark, path, schemas.LINES_SCHEMA)
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).select(
            *_line_columns(),
            *(f"_metadata.{name}" for name in split_keys),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("n_lines"), F.min("row_id").alias("first_id")
    )
    offsets = with_preceding_aggregates(
        split_stats, [], split_keys, lines_before=Preceding.sum("n_lines")
    )
    line_no = col("lines_before") + col("row_id") - col("first_id") + 1
    return lookup_join(lines, materialize_if_large(offsets), split_keys).select(
        line_no.alias("line_no"), "file_name", "line"
    )


def parse_delimited(
    lines: DataFrame, fields: Mapping[str, str], keep_quotes: bool = False
) -> DataFrame:
    """Add one typed column per declared field of the comma-separated ``line``.

    Empty, missing and unparsable fields become null and extra fields are ignored, so malformed lines never
    fail a job. Every comma is a delimiter, even inside quotes. One pair of enclosing quotes is stripped
    from each field unless ``keep_quotes`` is set, in which case quotes are literal characters.
    """
    # The explode ensures each line is split only once. Otherwise every filter on a field would repeat the split.
    raw_fields = split_fields("line" if keep_quotes else unquote_fields("line"))
    split_lines = lines.withColumn("_fields", explode(array(raw_fields)))
    typed_cols = {
        name: parse_field(get("_fields", i), dtype)
        for i, (name, dtype) in enumerate(fields.items())
    }
    return split_lines.withColumns(typed_cols).drop("_fields")


def read_delimited(
    spark: SparkSession, path: str, fields: Mapping[str, str], keep_quotes: bool = False
) -> DataFrame:
    """Read one typed record per line using ``parse_delimited``. A header becomes a row with null numeric fields."""
    return parse_delimited(read_lines(spark, path), fields, keep_quotes).select(*fields)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by ``sinks.write_csv``. Empty fields become null."""
    has_line_breaks = filesystem.exists(spark, f"{path}/{LINE_BREAKS_MARKER}")
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema=schema, multiLine=has_line_breaks, lineSep="\n"
    )


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(TABLE_SUFFIX)


def _line_columns() -> list[Column]:
    return [
        filename_from_uri("_metadata.file_path").alias("file_name"),
        col("value").alias("line"),
    ]
