"""Jobs that process directories of ``key,value`` records."""

from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from citeplate.jobs import quarantine
from citeplate.lookups import profile, totals
from citeplate.sources.filesystem import fail_if_exists
from citeplate.sources.sinks import write_key_value, write_table
from citeplate.sources.text import read_lines, read_numbered_lines


def lookup_adjusted_sum(
    spark: SparkSession, records: str, side_file: str, output: str, strict: bool = False
) -> DataFrame:
    """Add the matching lookup amount from ``side_file`` to each record's value, and sum by key.

    Writes key<TAB>total lines to ``totals``, sorted by key in byte order. Invalid lines from either input
    are written to ``rejected``, or raise an error in strict mode.
    """
    fail_if_exists(spark, output)
    lookup_df = totals.parse_lookup_lines(read_numbered_lines(spark, side_file))
    sums_df, bad_records_df = totals.aggregate_with_bad_records(
        totals.parse_records(read_lines(spark, records))
    )
    rejected_df = totals.get_invalid_lookup_lines(lookup_df).union(bad_records_df)
    if strict:
        quarantine.raise_if_rejected(rejected_df)

    adjusted_df = totals.adjusted_totals(
        sums_df, totals.get_latest_amounts(lookup_df)
    ).select("record_key", "total")
    quarantine.run_with_quarantine(
        lambda: write_key_value(adjusted_df, f"{output}/totals"), rejected_df, output
    )
    return adjusted_df


def check_field_counts(
    spark: SparkSession, inputs: list[str], output: str, expected: int = 2
) -> DataFrame:
    """Validate the field count of every line in the text inputs, and report line counts per file.

    Writes the ``lines`` table in a single pass: valid lines as positional fields in the ``accepted=true``
    partition, and invalid lines as raw text in ``accepted=false``. Trailing empty fields are ignored.
    """
    fail_if_exists(spark, output)
    source_dfs = [
        read_numbered_lines(spark, path).withColumn(
            "source", lit(PurePosixPath(path).stem)
        )
        for path in inputs
    ]
    lines_df = profile.with_field_counts(reduce(DataFrame.union, source_dfs), expected)
    is_accepted = col("accepted")
    columns = {
        f"field_{index}": when(is_accepted, get("fields", index))
        for index in range(expected)
    }
    columns["line"] = when(~is_accepted, col("line"))
    stored_df = write_table(
        lines_df.withColumns(columns).drop("fields"),
        f"{output}/lines",
        partition_by=["accepted"],
    )
    return profile.field_count_report(stored_df)
