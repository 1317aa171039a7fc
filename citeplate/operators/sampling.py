"""Deterministic hash-based sampling and random row sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, conv, lit, md5, substring

from citeplate.functions import ColumnOrName, as_column
from citeplate.workspace import materialize

DEFAULT_FRACTION = 0.05
DEFAULT_SEED = 42


def in_hash_sample(
    key: ColumnOrName, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether the first 32 bits of the MD5 of ``seed:key`` fall in the lowest ``fraction`` of their range.

    Membership depends only on the key, so it is consistent across tables, runs and tools, and a smaller
    fraction selects a subset of a larger one. The result is null for a null key.
    """
    _validate_fraction(fraction)
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") < round(
        fraction * 2**32
    )


def random_sample(
    df: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int | None = None
) -> DataFrame:
    """Sample each row independently with probability ``fraction``.

    Even a seeded sample depends on partitioning, so it is materialized to give all consumers the same rows.
    """
    _validate_fraction(fraction)
    return materialize(df.sample(fraction=float(fraction), seed=seed))


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the sampled fraction must lie between 0 and 1, not {fraction}"
        )
