"""Tests for the generic operators, against brute-force references and on skewed input."""

import itertools
import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from citeplate.operators import components, joins, key_filter, sampling, walks
from citeplate.operators.logistic import fit_probability
from citeplate.operators.ordering import (
    Preceding,
    with_row_number,
    with_preceding_aggregates,
)
from citeplate.operators.sizing import fits_broadcast, materialize_if_large
from citeplate.operators.walks import EdgeCache, traverse
from citeplate.session import session_settings
from tests.builders import make_df
from tests.support import assert_same_rows, get_physical_plan, rows


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame with key 0 in half its rows. AQE coalescing is off so partition sizes can be compared."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(0, 200_000, 1, 8).selectExpr(
            "if(id % 2 = 0, 0, id % 5000) AS key", "id"
        )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_salts_hot_key_even_with_duplicate_rows(spark, skewed):
    lookup = spark.range(5000).selectExpr("id AS key", "id AS value")
    assert largest_partition_share(skewed.join(lookup, "key")) > 0.5
    assert largest_partition_share(joins.lookup_join(skewed, lookup, "key")) < 0.25
    assert (
        largest_partition_share(joins.lookup_join(skewed.select("key"), lookup, "key"))
        < 0.35
    )


def test_counting_salting_spreads_single_partition_duplicates_across_tasks(skewed):
    duplicates = skewed.coalesce(1).select("key", lit(1).alias("copies"))
    salted = joins.CountingSalting.of(
        joins.Salting.profile(duplicates, ["key"])
    ).scatter(duplicates)
    task_totals = [
        total
        for _, total in salted.groupBy(spark_partition_id()).sum("copies").collect()
    ]
    assert sum(task_totals) == 200_000
    assert max(task_totals) < 0.35 * 200_000


def test_table_over_row_limit_is_not_broadcast_despite_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("citeplate.operators.sizing.MAX_BROADCAST_ROWS", 999)
    spark.range(1_000).write.parquet(str(tmp_path / "keys"))
    keys = spark.read.parquet(str(tmp_path / "keys"))
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(spark.range(10), keys, "id", "left")
    )
    assert fits_broadcast(keys.filter("id > 0"))


def test_lookup_join_broadcasts_only_small_lookups(spark):
    facts = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(facts, spark.range(1_000), "id", "left")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(facts, spark.range(1_000_000_000), "id", "left")
    )


def test_small_aggregate_of_large_table_fits_broadcast_once_materialized(spark):
    parity_counts = spark.range(3_000_000).groupBy((col("id") % 2).alias("id")).count()
    assert not fits_broadcast(parity_counts)
    assert fits_broadcast(materialize_if_large(parity_counts))


def test_lookup_join_rejects_join_type_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_running_aggregates_span_block_boundaries(spark, either_size):
    rng = random.Random(0)
    keys = [rng.choice(["hot", "hot", "hot", None, f"k{n % 9}"]) for n in range(300)]
    data = [(key, n, rng.choice([None, n % 7 - 3])) for n, key in enumerate(keys)]
    result = with_preceding_aggregates(
        make_df(spark, data, "key string, n int, value int"),
        ["key"],
        [desc("n")],
        place=Preceding.count(),
        total=Preceding.sum("value"),
        highest=Preceding.max("value"),
        lowest=Preceding.min("value"),
    )

    expected = []
    for key, n, value in data:
        preceding = [row[2] for row in data if row[0] == key and row[1] > n]
        valid = [x for x in preceding if x is not None]
        expected.append(
            (
                key,
                n,
                value,
                len(preceding),
                sum(valid),
                max(valid, default=None),
                min(valid, default=None),
            )
        )
    assert_same_rows(rows(result), expected)


def test_row_numbering_distributes_hot_key_without_gaps(skewed):
    numbered = with_row_number(skewed, ["key"], ["id"], "place").filter("place >= 0")
    assert largest_partition_share(numbered) < 0.35
    assert numbered.filter("key = 0 AND place != id / 2").isEmpty()


def brute_force_components(edges):
    groups = []
    for edge in edges:
        connected = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in connected] + [
            set(edge).union(*connected)
        ]
    return {frozenset(group) for group in groups}


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_component_roots_match_brute_force(edges):
    roots = components._find_component_roots(20, *np.array(edges).T)
    assert all(
        roots[node] == min(group)
        for group in brute_force_components(edges)
        for node in group
    )


def test_clustering_millions_of_edges_uses_bounded_memory():
    node_ranges = (
        np.arange(start, start + 10_000) for start in range(0, 2_000_000, 10_000)
    )
    batches = (
        pa.record_batch([nodes, nodes + 1, nodes, nodes + 1], names=list("abcd"))
        for nodes in node_ranges
    )
    tracemalloc.start()
    try:
        n_members = sum(
            batch.num_rows for batch in components._cluster_partition(batches)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_members > 2_000_000
    assert peak_bytes < 64 * 1024 * 1024


def test_traverse_can_skip_visited_nodes(spark):
    edges = make_df(
        spark, [(0, 1), (0, 2), (1, 2), (2, 3), (3, 0)], "node int, target int"
    )
    with EdgeCache(edges) as cache:
        steps = traverse(
            make_df(spark, [(0,)], "node int"), cache.send, skip_visited=True
        )
    assert rows(steps) == [(0, 0), (1, 1), (2, 1), (3, 2)]


def test_long_chain_resolves_in_few_iterations(spark):
    edges = spark.range(1, 200).selectExpr("id", "id - 1")
    with patch.object(
        walks, "materialize_and_measure", wraps=walks.materialize_and_measure
    ) as materialize_spy:
        assert rows(walks.resolve_chains(edges)) == [(n, 0, n) for n in range(1, 200)]
    assert materialize_spy.call_count <= 9


@pytest.mark.parametrize(("n_steps", "last"), [(None, 9), (6, 6), (0, 0)])
def test_traverse_stops_at_empty_frontier_or_step_limit(
    spark, monkeypatch, n_steps, last
):
    monkeypatch.setattr("citeplate.operators.walks.MAX_SEPARATE_STEPS", 4)
    edges = make_df(spark, [(n, n + 1) for n in range(9)], "node int, target int")
    with EdgeCache(edges) as cache:
        steps = traverse(make_df(spark, [(0,)], "node int"), cache.send, n_steps)
    assert rows(steps) == [(n, n) for n in range(last + 1)]


def test_key_filter_is_compact_with_few_false_positives(spark, either_size, tmp_path):
    keys = spark.range(50_000).selectExpr("'a' AS name", "string(id) AS key")
    key_filter.build_key_filters(keys, "name", "key").write.parquet(
        str(tmp_path / "filters")
    )
    probes = spark.range(100_000).selectExpr(
        "explode(array('a', 'unknown')) AS name", "string(id) AS key"
    )
    probed = key_filter.probe_key_filters(
        probes, spark.read.parquet(str(tmp_path / "filters")), "name", "key", "maybe"
    )
    counts = probed.filter("maybe").groupBy("name", expr("key < 50000")).count()
    positives = {(name, is_member): count for name, is_member, count in rows(counts)}

    assert positives.pop(("a", True)) == 50_000
    assert positives.pop(("a", False), 0) < 50
    assert not positives
    assert (
        sum(part.stat().st_size for part in (tmp_path / "filters").glob("part-*"))
        < 4 * 50_000
    )


def test_hash_samples_are_nested_and_independent_of_partitioning(spark):
    def sample_ids(fraction, seed=42, n_partitions=1):
        return set(
            rows(
                spark.range(0, 4000, 1, n_partitions).filter(
                    sampling.in_hash_sample("id", fraction, seed)
                )
            )
        )

    assert set() == sample_ids(0) < sample_ids(0.05) < sample_ids(0.5) < sample_ids(1)
    assert len(sample_ids(1)) == 4000
    assert (
        sample_ids(0.05) == sample_ids(0.05, n_partitions=7) != sample_ids(0.05, seed=1)
    )


def test_unseeded_sample_is_stable_across_actions(spark):
    sample = sampling.random_sample(spark.range(1000), 0.5)
    assert (
        rows(sample)
        == rows(sample.repartition(3))
        != rows(sampling.random_sample(spark.range(1000), 0.5))
    )


def test_hash_sample_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.in_hash_sample("id", 5)


def test_fitted_probabilities_match_positive_rate_per_group(spark):
    examples = spark.range(2000).selectExpr(
        "if(id < 1000, NULL, 1) AS x", "id % 10 < if(id < 1000, 2, 7) AS label"
    )
    fitted = examples.select(
        "x", fit_probability(examples, [col("x")], "label")
    ).distinct()
    assert [probability for _, probability in rows(fitted)] == pytest.approx(
        [0.2, 0.7], abs=0.01
    )


def test_single_class_yields_constant_probability(spark):
    examples = spark.range(8).withColumn("label", lit(True))
    assert rows(
        examples.select(fit_probability(examples, [col("id")], "label")).distinct()
    ) == [(0.9,)]
