"""Joins that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from citeplate.operators.sizing import (
    fits_broadcast,
    has_small_input,
    is_estimated_small,
    get_shuffle_partitions,
    choose_partition_count,
)
from citeplate.workspace import materialize_and_measure

SALT_COL = "_salt"

# Hot keys are detected from a sample. Sampling only affects partitioning, never the join result.
PROFILE_FRACTION = 0.01
HOT_KEY_MIN_ROWS = 10_000
# A hot key must also have at least this fraction of the rows, which limits the broadcast to a million keys.
HOT_KEY_MIN_SHARE = 1e-6
# Salts are hash-partitioned, so even the smallest hot key needs this many to spread reliably across partitions.
MIN_SALTS = 16

# Rows per side in one tile of a many-to-many join.
TILE_ROWS = 2_000


@dataclass(frozen=True)
class Salting:
    """Distribute each hot key's rows over several salted join keys, with more salts for more frequent keys.

    ``hot_keys`` is a materialized DataFrame of ``_key_hash, _n_salts``. If it is None, salting is a no-op.
    """

    key: Sequence[str]
    key_types: Sequence[DataType] = ()
    hot_keys: DataFrame | None = None

    @classmethod
    def profile(cls, df: DataFrame, key_cols: Sequence[str]) -> "Salting":
        """Detect the hot keys in ``df``, including null keys."""
        if has_small_input(df):
            return cls(key_cols)
        salting = cls(key_cols, [df.schema[name].dataType for name in key_cols])
        frequent_keys, metrics = materialize_and_measure(
            df.select(salting._key_hash.alias("_key_hash"))
            .sample(PROFILE_FRACTION, seed=0)
            .groupBy("_key_hash")
            .agg((count("*") / PROFILE_FRACTION).alias("n_rows"))
            .filter(col("n_rows") >= HOT_KEY_MIN_ROWS),
            n_rows=F.sum("n_rows"),
        )
        if not metrics["n_rows"]:
            return cls(key_cols)
        min_rows = max(HOT_KEY_MIN_ROWS, metrics["n_rows"] * HOT_KEY_MIN_SHARE)
        max_salts = max(MIN_SALTS, 4 * get_shuffle_partitions(df.sparkSession))
        n_salts = least(
            ceil(MIN_SALTS * col("n_rows") / min_rows), lit(max_salts)
        ).cast("int")
        hot_keys = frequent_keys.filter(col("n_rows") >= min_rows).select(
            "_key_hash", n_salts.alias("_n_salts")
        )
        return replace(salting, hot_keys=hot_keys)

    @classmethod
    def profile_each(
        cls, df: DataFrame, columns: Sequence[str]
    ) -> dict[str, "Salting"]:
        """Build a ``Salting`` per column in one pass, from their combined key counts. The columns must share a type."""
        combined = cls.profile(
            df.select(explode(array(*columns)).alias("key")), ["key"]
        )
        return {name: replace(combined, key=[name]) for name in columns}

    @property
    def join_key(self) -> list[str]:
        return list(self.key) if self.hot_keys is None else [*self.key, SALT_COL]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign one salt to each row.

        The salt is a hash of the row and its input partition ID, so exact duplicates are distributed too,
        and the assignment is deterministic across task retries.
        """
        return self._with_salt(
            df, pmod(F.hash(spark_partition_id(), struct("*")), "_n_salts")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt that ``scatter`` can assign to its key."""
        return self._with_salt(df, explode(sequence(lit(0), col("_n_salts") - 1)))

    @property
    def _key_hash(self) -> Column:
        """Hash of the key, cast to the profiled types.

        Hashes depend on the data type, and both sides of a join must agree on which keys are hot.
        """
        return xxhash64(
            *(
                col(name).try_cast(data_type)
                for name, data_type in zip(self.key, self.key_types)
            )
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.hot_keys is None:
            return df
        with_salt_counts = df.withColumn("_key_hash", self._key_hash).join(
            broadcast(self.hot_keys), "_key_hash", "left"
        )
        salted = with_salt_counts.withColumn(
            "_n_salts", coalesce("_n_salts", lit(1))
        ).withColumn(SALT_COL, salt)
        return salted.drop("_key_hash", "_n_salts")


@dataclass(frozen=True)
class CountingSalting(Salting):
    """A ``Salting`` that also deduplicates rows and sums their ``copies``, reusing the join's shuffle and sort.

    Hot-key rows are salted by position, so they must be read directly from a materialized DataFrame, and
    duplicates are reduced to one row per salt. A later join with ``is_final`` set assigns the remaining
    duplicates the same salt, which merges the partial counts.
    """

    is_final: bool = False

    @classmethod
    def of(cls, salting: Salting, is_final: bool = False) -> "CountingSalting":
        return cls(salting.key, salting.key_types, salting.hot_keys, is_final)

    def scatter(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*self.key, "copies")]
        hash_cols = value_cols if self.is_final else [monotonically_increasing_id()]
        salted = self._with_salt(df, pmod(F.hash(*hash_cols), "_n_salts"))
        # Narrow rows compress well, so coalescing partitions by byte size would lead to large sorts.
        partitioned = salted.repartition(
            get_shuffle_partitions(df.sparkSession), *self.join_key
        )
        # Put the join key first so that the join can reuse the window's sort order.
        window = Window.partitionBy(*self.join_key, *value_cols).orderBy("copies")
        total_copies = F.sum("copies").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        with_counts = partitioned.withColumns(
            {"_copy": row_number().over(window), "copies": total_copies}
        )
        return with_counts.filter("_copy = 1").drop("_copy")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | Salting | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with at most a few rows per key.

    A small lookup table is broadcast. A larger one uses a shuffle join with the hot keys salted.
    Detecting them requires a scan of the key columns; if ``df`` is expensive to compute, set ``profile``
    to a cheaper DataFrame with the same keys or to a precomputed ``Salting``. ``how`` must be inner, left,
    left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join keeps rows of its left side only, so it can't be {how!r}"
        )
    key_cols = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key_cols, how)
    profile = df if profile is None else profile
    salting = (
        profile if isinstance(profile, Salting) else Salting.profile(profile, key_cols)
    )
    salted_lookup = salting.replicate(lookup)
    if is_estimated_small(lookup):
        # Force a sort-merge join: Spark's size estimate would trigger a broadcast that the row count has ruled out.
        salted_lookup = salted_lookup.hint("merge")
    return salting.scatter(df).join(salted_lookup, salting.join_key, how).drop(SALT_COL)


def lookup_with_defaults(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], **defaults
) -> DataFrame:
    """Left-join ``lookup`` to ``df`` and fill nulls with ``defaults``, so unmatched keys get the default values."""
    return lookup_join(df, lookup, on, "left").fillna(defaults)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key.

    A hot key's rows are split into tiles on each side, and every pair of tiles gets its own join key,
    so no task produces more than about ``TILE_ROWS`` squared rows for one key. The inputs must share no
    column names other than the join key. Both are read twice, and neither should contain duplicate rows.
    """
    key_cols = list(on)
    tagged_keys = left.select(*key_cols, lit(True).alias("is_left")).union(
        right.select(*key_cols, lit(False))
    )
    hot_keys, metrics = materialize_and_measure(
        tagged_keys.groupBy(*key_cols)
        .agg(
            ceil(count_if("is_left") / TILE_ROWS).alias("_left_tiles"),
            ceil(count_if(~col("is_left")) / TILE_ROWS).alias("_right_tiles"),
        )
        .filter("_left_tiles > 1 OR _right_tiles > 1"),
        n_keys=count("*"),
    )

    def assign_tiles(df: DataFrame, tile_col: str, other_tile_col: str) -> DataFrame:
        with_tile_counts = lookup_with_defaults(
            df, hot_keys, key_cols, _left_tiles=1, _right_tiles=1
        )
        return with_tile_counts.filter(col(f"{other_tile_col}s") > 0).select(
            *df.columns,
            pmod(xxhash64(*df.columns), f"{tile_col}s").alias(tile_col),
            explode(sequence(lit(0), col(f"{other_tile_col}s") - 1)).alias(
                other_tile_col
            ),
        )

    tile_cols = ["_left_tile", "_right_tile"] if metrics["n_keys"] else []
    if tile_cols:
        left = assign_tiles(left, *tile_cols)
        right = assign_tiles(right, *reversed(tile_cols))
    # The cost depends on the number of matches rather than input bytes, so partitions must not be coalesced by size.
    partitioned = left.repartition(choose_partition_count(left), *key_cols, *tile_cols)
    return partitioned.join(right.hint("merge"), key_cols + tile_cols).drop(
        "_left_tile", "_right_tile"
    )
