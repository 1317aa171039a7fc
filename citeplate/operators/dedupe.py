"""Deduplicate rows by key. These operators use aggregations, so hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``. There must be no ties within a key."""
    return _select_row_per_key(df, key_cols, order_cols, min_by)


def last_per_key(df: DataFrame, key_cols: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols``. There must be no ties within a key."""
    return _select_row_per_key(df, key_cols, order_cols, max_by)


def min_pair_per_key(
    df: DataFrame, key_cols: Sequence[str], major_col: str, minor_col: str
) -> DataFrame:
    """Return the minimum ``(major_col, minor_col)`` per key. The columns must be a bigint and a non-negative int.

    The pair is packed into one fixed-width decimal so that Spark can use hash aggregation. The minimum
    of a struct would require sort-based aggregation.
    """
    packed = col(major_col).cast("decimal(19, 0)") * 2**31 + col(minor_col)
    min_packed = df.groupBy(*key_cols).agg(F.min(packed).alias("_packed"))
    minor_expr = f"pmod(_packed, {2**31})"
    return min_packed.selectExpr(
        *key_cols,
        f"(_packed - {minor_expr}) div {2**31} AS {major_col}",
        f"int({minor_expr}) AS {minor_col}",
    )


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return deduplicated.select(*key_cols, "_row.*")
