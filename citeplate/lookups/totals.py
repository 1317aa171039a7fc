"""Lookup-adjusted totals: each record's value plus its key's amount from a lookup file, summed per key.

Keys must match exactly, including case, whitespace and Unicode normalization form. The empty string is a valid key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from citeplate.functions import ColumnOrName
from citeplate.functions.text import parse_field, split_fields, split_key_value, strip
from citeplate.operators.joins import lookup_with_defaults
from citeplate.workspace import materialize


def parse_records(lines: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``value`` by splitting each line at the first comma, without trimming.

    A value that is not a 32-bit integer becomes null, which marks the line as invalid.
    """
    key, value = split_key_value("line")
    return lines.withColumns({"record_key": key, "value": parse_field(value, "int")})


def parse_lookup_lines(lines: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``amount`` from the first two fields of each lookup line, trimmed.

    An amount that is not a 32-bit integer becomes null, which marks the line as invalid.
    """
    fields = split_fields("line")
    key = strip(get(fields, 0))
    amount = strip(get(fields, 1))
    return lines.withColumns(
        {"record_key": key, "amount": parse_field(amount, "int").cast("bigint")}
    )


def get_invalid_lookup_lines(lookup_lines: DataFrame) -> DataFrame:
    return lookup_lines.filter(col("amount").isNull()).select(
        "file_name", "line", lit("bad amount").alias("reason")
    )


def get_latest_amounts(lookup_lines: DataFrame) -> DataFrame:
    """Return ``record_key, amount, n_listings``, taking the amount from each key's last valid lookup line."""
    return (
        lookup_lines.filter(col("amount").isNotNull())
        .groupBy("record_key")
        .agg(
            max_by("amount", "line_no").alias("amount"), count("*").alias("n_listings")
        )
    )


def sum_by_key(records: DataFrame) -> DataFrame:
    """Aggregate valid records into ``record_key, n_records, value_sum``. Sums are 64-bit integers."""
    # The aggregates skip null values; filtering them out first would parse every line twice.
    return _sum_values(records, "record_key").filter("n_records > 0")


def aggregate_with_bad_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``sum_by_key`` result and the invalid lines (``file_name, line, reason``) in a single pass.

    Each invalid line forms its own group in the aggregation.
    """
    line_cols = {
        "file_name": col("file_name"),
        "line": col("line"),
        "line_id": monotonically_increasing_id(),
    }
    invalid_line_cols = (
        when(col("value").isNull(), column).alias(name)
        for name, column in line_cols.items()
    )
    aggregated = materialize(_sum_values(records, "record_key", *invalid_line_cols))
    invalid_lines = aggregated.filter("n_records = 0").select(
        "file_name", "line", lit("bad value").alias("reason")
    )
    return aggregated.filter("n_records > 0").drop(*line_cols), invalid_lines


def with_amounts(df: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add each key's ``amount``, defaulting to 0 for unmatched keys. No rows are added or dropped."""
    return lookup_with_defaults(
        df, amounts.select("record_key", "amount"), "record_key", amount=0
    )


def adjusted_totals(sums: DataFrame, amounts: DataFrame) -> DataFrame:
    """Compute ``record_key, n_records, total`` from the output of ``sum_by_key``.

    The amount applies once per record. Pre-aggregating and adding ``n_records * amount`` gives the same
    total, and the join sees only one row per key regardless of skew.
    """
    total = col("value_sum") + col("n_records") * zeroifnull("amount")
    return sums.join(amounts, "record_key", "left").select(
        "record_key", "n_records", total.alias("total")
    )


def compute_lookup_coverage(records: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return the record totals, latest amount and match status for every key in either input.

    The ``status`` is ``matched``, ``missed`` (records but no amount) or ``unused`` (an amount but no records).
    """
    status = (
        when(col("n_listings").isNull(), "missed")
        .when(col("n_records").isNull(), "unused")
        .otherwise("matched")
    )
    return (
        sum_by_key(records)
        .join(amounts, "record_key", "full")
        .select(
            "record_key",
            "n_records",
            "value_sum",
            "n_listings",
            "amount",
            status.alias("status"),
        )
        .fillna(0, ["n_records", "value_sum", "n_listings"])
    )


def _sum_values(records: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    return records.groupBy(*group_cols).agg(
        count("value").alias("n_records"), F.sum("value").alias("value_sum")
    )
