"""Iterative graph traversal and message passing."""

import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from citeplate.operators.joins import SALT_COL, Salting, lookup_join
from citeplate.operators.sizing import choose_partition_count
from citeplate.workspace import (
    checkpoint_with_metrics,
    materialize,
    materialize_and_measure,
)

# Beyond this many steps, the accumulated results are materialized as one table to keep the query plan small.
MAX_SEPARATE_STEPS = 64


class EdgeCache:
    """A cache of ``node -> target`` edges, partitioned and sorted once for an iterative job's repeated joins.

    Each join then shuffles only the node values. Edges of high-degree nodes are salted across several
    partitions; see ``lookup_join`` for ``profile``. Use the cache as a context manager, and
    checkpoint any results that are needed after it exits.
    """

    def __init__(self, edges: DataFrame, profile: DataFrame | None = None):
        self._salting = Salting.profile(edges if profile is None else profile, ["node"])
        key = self._salting.join_key
        self._edges = (
            self._salting.scatter(edges)
            .repartition(choose_partition_count(edges), *key)
            .sortWithinPartitions(*key)
        )

    def __enter__(self) -> "EdgeCache":
        self._edges.persist()
        return self

    def __exit__(self, *error) -> None:
        self._edges.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Propagate each row of ``values`` along its node's outgoing edges, replacing ``node`` with the target."""
        joined_df = self._edges.join(
            self._salting.replicate(values).hint("merge"), self._salting.join_key
        )
        return joined_df.drop("node", SALT_COL).withColumnRenamed("target", "node")


def traverse(
    start: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    max_steps: int | None = None,
    skip_visited: bool = False,
    keep: Column | str = "true",
) -> DataFrame:
    """Apply ``step_fn`` iteratively and return the union of ``start`` and each result, numbered by ``step_no``.

    Traversal stops when a step returns no rows, or after ``max_steps`` if set. With ``skip_visited``,
    rows output by an earlier step are dropped, so each row is stored once. Rows that don't match
    ``keep`` are passed to the next step but excluded from the output.
    """
    results = [start.filter(keep).withColumn("step_no", lit(0))]
    frontier = start
    for step_no in itertools.islice(itertools.count(1), max_steps):
        frontier = step_fn(frontier)
        if skip_visited:
            frontier = frontier.join(
                reduce(DataFrame.unionByName, results), start.columns, "left_anti"
            )
        frontier, metrics = checkpoint_with_metrics(frontier, n_rows=count("*"))
        if not metrics["n_rows"]:
            break
        results.append(frontier.filter(keep).withColumn("step_no", lit(step_no)))
        if len(results) > MAX_SEPARATE_STEPS:
            results = [materialize(reduce(DataFrame.unionByName, results))]
    return reduce(DataFrame.unionByName, results)


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``node, next`` links to ``node, end, length``: each node's terminal node and its distance in hops.

    Each node must have at most one outgoing link, with no cycles. Uses pointer jumping, so each iteration
    doubles the path length covered.
    """
    pending_df = links.toDF("node", "end").withColumn("length", lit(1))
    resolved_dfs = []
    while True:
        lookup_df = reduce(DataFrame.union, [pending_df, *resolved_dfs]).toDF(
            "end", "next_end", "more"
        )
        paths_df = lookup_join(pending_df, lookup_df, "end", "left").selectExpr(
            "node",
            "coalesce(next_end, end) AS end",
            "length + coalesce(more, 0) AS length",
            "more IS NULL AS is_over",
        )
        paths_df, metrics = materialize_and_measure(
            paths_df, n_going=count_if(~col("is_over"))
        )
        resolved_dfs.append(paths_df.filter("is_over").drop("is_over"))
        if not metrics["n_going"]:
            return reduce(DataFrame.union, resolved_dfs)
        pending_df = paths_df.filter("NOT is_over").drop("is_over")
