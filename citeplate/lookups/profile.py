"""Profile raw text files before a run: field counts and hot keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, size, spark_partition_id

from citeplate.functions.text import split_fields_drop_trailing_empty, split_key_value

# A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the total row count.
SKETCH_ERROR_FACTOR = 3.5
# Per-task sketches are first merged into this many groups to bound the input of the final merge.
SKETCH_GROUPS = 1_024


def with_field_counts(lines: DataFrame, expected_count: int = 2) -> DataFrame:
    """Add ``fields`` (without trailing empty fields), ``n_fields``, and ``accepted`` (whether the count matches)."""
    with_counts = lines.withColumn(
        "fields", split_fields_drop_trailing_empty("line")
    ).withColumn("n_fields", size("fields"))
    return with_counts.withColumn("accepted", col("n_fields") == expected_count)


def field_count_report(profiled_lines: DataFrame) -> DataFrame:
    """Return the line count and first line number for each source, file and field count."""
    return (
        profiled_lines.groupBy("source", "file_name", "n_fields", "accepted")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
        .select(
            "source", "file_name", "n_fields", "n_lines", "first_line_no", "accepted"
        )
    )


def frequent_keys(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return ``record_key, est_lines`` for keys that occur in at least a ``min_support`` fraction of all lines.

    A single pass builds a fixed-size sketch per task, so rare keys are never shuffled. The estimation
    error is at most a quarter of that threshold: every key that reaches the threshold is reported, and
    no key below half of it is.
    """
    max_error = min_support / 4
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / max_error)
    top_k = math.ceil(2 / min_support)
    key, _ = split_key_value("line")
    keys = lines.select(
        key.alias("record_key"), (spark_partition_id() % SKETCH_GROUPS).alias("group")
    )
    partial_sketches = keys.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(record_key, {max_items_tracked}) AS sketch"),
        count("*").alias("n_lines"),
    )
    # Use a grouped aggregation so that empty input yields no rows: Spark can't combine zero sketches.
    merged_sketch = (
        partial_sketches.groupBy((col("n_lines") > 0).alias("has_lines"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n_lines").alias("n_lines"),
        )
        .withColumn("top", expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return (
        merged_sketch.select(inline("top").alias("record_key", "est_lines"), "n_lines")
        .filter(col("est_lines") >= col("n_lines") * (min_support - max_error))
        .drop("n_lines")
    )
