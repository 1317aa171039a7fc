"""Split-block Bloom filters stored as a DataFrame.

A key hashes to one block and sets one bit in each of the block's words. Every block is a row, so a
filter is built by an aggregation and probed by a join, and never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count, expr, ifnull, lit, pmod, xxhash64

from citeplate.operators.joins import lookup_join
from citeplate.operators.sizing import materialize_if_large

# A 64-byte bitset and a block number per 24 keys: 3 bytes per key, with a false positive rate of about 0.03%.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 24

# Each word uses six bits of the key's hash to select which bit to set.
_BIT_MASK_EXPRS = {
    f"word_{i}": f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
    for i in range(WORDS_PER_BLOCK)
}

# The filter columns that follow the filter ID column.
BLOCKS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("n_blocks", "block_no", *_BIT_MASK_EXPRS)
)


def build_key_filters(keys: DataFrame, filter_id_col: str, key_col: str) -> DataFrame:
    """Build one Bloom filter per value of ``filter_id_col``, sized by its row count. ``keys`` is read twice."""
    block_counts = keys.groupBy(filter_id_col).agg(
        ceil(count("*") / KEYS_PER_BLOCK).alias("n_blocks")
    )
    return (
        lookup_join(keys, materialize_if_large(block_counts), filter_id_col)
        .withColumns(_build_hash_columns(key_col))
        .groupBy(filter_id_col, "n_blocks", "block_no")
        .agg(
            *(
                expr(f"bit_or({mask}) AS {word}")
                for word, mask in _BIT_MASK_EXPRS.items()
            )
        )
    )


def probe_key_filters(
    probes: DataFrame,
    filters: DataFrame,
    filter_id_col: str,
    key_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: false if the key is definitely absent or has no filter. ``probes`` must be distinct."""
    with_block_counts = lookup_join(
        probes,
        materialize_if_large(filters.select(filter_id_col, "n_blocks").distinct()),
        filter_id_col,
        "left",
    )
    joined = with_block_counts.withColumns(_build_hash_columns(key_col)).join(
        filters.drop("n_blocks"), [filter_id_col, "block_no"], "left"
    )
    all_bits_set = expr(
        " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
        )
    )
    return joined.select(
        *probes.columns, ifnull(all_bits_set, lit(False)).alias(output_col)
    )


def _build_hash_columns(key_col: str) -> dict[str, Column]:
    return {
        "block_no": pmod(xxhash64(key_col, lit("block")), "n_blocks"),
        "_hash": xxhash64(key_col),
    }
