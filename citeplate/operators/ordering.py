"""Row numbers and running aggregates over ordered groups of any size.

A window partitioned by a key sorts each group in a single task. To avoid that, large inputs are
range-partitioned into evenly sized blocks. The window runs within each block, and the few groups that
span a block boundary are adjusted by an offset computed from their preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from citeplate.functions import ColumnOrName
from citeplate.operators.sizing import has_small_input, choose_partition_count
from citeplate.workspace import materialize

_GROUP_COL = "_group"
_BLOCK_COL = "_block"


@dataclass(frozen=True)
class Preceding:
    """An aggregate over the rows preceding the current row in its group. Nulls are ignored."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: ColumnOrName) -> "Preceding":
        """Sum the preceding values, defaulting to 0 if there are none."""
        return cls(
            value,
            F.sum,
            lambda block_sum, offset: zeroifnull(block_sum) + zeroifnull(offset),
        )

    @classmethod
    def count(cls) -> "Preceding":
        """Count the preceding rows, which gives the zero-based row number."""
        return cls.sum(lit(1))

    @classmethod
    def max(cls, value: ColumnOrName) -> "Preceding":
        """Take the maximum preceding value. Acts like ``lag`` on a struct that starts with the sort columns."""
        return cls(value, F.max, greatest)

    @classmethod
    def min(cls, value: ColumnOrName) -> "Preceding":
        return cls(value, F.min, least)


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Preceding
) -> DataFrame:
    """Add ``aggregates`` computed over the preceding rows, partitioned by ``key`` and sorted by ``order``.

    Ties in ``order`` are broken arbitrarily. Null keys form their own group.
    """
    if has_small_input(df):
        return _aggregate_within_blocks(
            df, key or [lit(0)], order, aggregates, carry=lambda name: lit(None)
        )

    # Range boundaries are sampled, so materialize the blocks to ensure every consumer sees the same ones.
    partitioned_df = df.repartitionByRange(choose_partition_count(df), *key, *order)
    blocks_df = materialize(partitioned_df.withColumn(_BLOCK_COL, spark_partition_id()))
    blocks_df = blocks_df.withColumn(_GROUP_COL, struct(*key or [lit(0)]))

    # There are at most two offset rows per block, so the broadcast size doesn't depend on the data.
    joined_df = blocks_df.join(
        broadcast(_compute_block_offsets(blocks_df, aggregates)),
        [_GROUP_COL, _BLOCK_COL],
        "left",
    )
    result_df = _aggregate_within_blocks(
        joined_df.drop(_GROUP_COL), [*key, _BLOCK_COL], order, aggregates, carry=col
    )
    return result_df.select(*df.columns, *aggregates)


def with_row_number(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    **subsets: Column
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group.

    Each entry in ``subsets`` adds another row number column that reuses the same sort. It numbers only
    the rows that match its condition and is null for the rest.
    """
    counts = {
        subset: Preceding.sum(condition.cast("int"))
        for subset, condition in subsets.items()
    }
    numbered_df = with_preceding_aggregates(
        df, key, order, **{name: Preceding.count()}, **counts
    )
    return numbered_df.withColumns(
        {subset: when(condition, col(subset)) for subset, condition in subsets.items()}
    )


def _compute_block_offsets(
    blocks_df: DataFrame, aggregates: dict[str, Preceding]
) -> DataFrame:
    """Aggregate the preceding blocks for each block of a group. Only a block's last group can extend into the next."""
    last_groups_df = (
        blocks_df.groupBy(_BLOCK_COL)
        .agg(F.max(_GROUP_COL).alias(_GROUP_COL))
        .select(_GROUP_COL)
    )
    subtotals_df = (
        blocks_df.join(broadcast(last_groups_df), _GROUP_COL, "left_semi")
        .groupBy(_GROUP_COL, _BLOCK_COL)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    window = _preceding_rows_window([_GROUP_COL], [_BLOCK_COL])
    return subtotals_df.withColumns(
        {name: spec.aggregate(name).over(window) for name, spec in aggregates.items()}
    )


def _aggregate_within_blocks(
    df: DataFrame,
    partition_cols: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    aggregates: dict[str, Preceding],
    carry: Callable[[str], Column],
) -> DataFrame:
    window = _preceding_rows_window(partition_cols, order)
    return df.withColumns(
        {
            name: spec.combine(spec.aggregate(spec.value).over(window), carry(name))
            for name, spec in aggregates.items()
        }
    )


def _preceding_rows_window(
    partition_cols: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
