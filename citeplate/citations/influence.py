"""PageRank, citation generations and chain depths. Node IDs need not exist in the patent table."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from citeplate.citations import graph
from citeplate.operators.blocks import (
    Block,
    BlockGraph,
    Part,
    as_rows,
    deal,
    edge_parts,
    home_of,
    map_parts,
)
from citeplate.operators.joins import lookup_join
from citeplate.operators.walks import EdgeCache, resolve_chains, traverse
from citeplate.workspace import checkpoint, materialize, materialize_and_measure


def pagerank(
    citations: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``ipatent, score`` after exactly ``n_iterations`` of PageRank from a uniform start. Scores sum to 1.

    In each iteration, rank mass not propagated along an edge is redistributed uniformly, so a score is
    a weighted sum of the mass that reaches the node over 0, 1, 2, ... hops. Unit mass is therefore
    propagated from every node step by step, and the steps are weighted afterwards. Long citation chains
    are rare, so later steps send mostly zeros, which add almost nothing to the shuffle size.
    """
    with BlockGraph(
        edge_parts(graph.get_distinct_edges(citations).select("cited", "citing"))
    ) as matrix:
        contribute = partial(_compute_contributions, damping=damping)
        propagate = partial(_propagate_contributions, n_blocks=matrix.n_blocks)
        mass, steps, step_totals = (
            matrix.at_home(lambda nodes, _: [nodes, np.ones(len(nodes))]),
            [],
            {},
        )
        mass = map_parts(mass, lambda part: [part._replace(total=len(part.arrays[0]))])
        for step_no in range(n_iterations + 1):
            mass, metrics = materialize_and_measure(mass, total=F.sum("total"))
            steps.append(mass.withColumn("sender", lit(step_no)))
            if not metrics["total"]:
                break
            step_totals[step_no] = metrics["total"]
            mass = matrix.pull(mass, contribute, propagate)
        sum_steps = partial(
            _sum_weighted_steps,
            weights=_compute_step_weights(step_totals, n_iterations),
        )
        scores = matrix.by_block(reduce(DataFrame.union, steps), sum_steps)
        return materialize(as_rows(scores, ipatent=pa.int64(), score=pa.float64()))


def count_citation_generations(
    patents: DataFrame, citations: DataFrame, n_roots: int = 5
) -> DataFrame:
    """Return ``root, generation, n_patents, n_same_state`` for the most cited patents, breaking ties by lower ID.

    Runs a breadth-first search from each root: patents citing it are generation 1, unvisited patents citing
    those are generation 2, and so on. Only citations of lower patent IDs are followed.
    """
    forward_edges = materialize(_get_forward_edges(citations))
    roots = (
        forward_edges.groupBy("node")
        .count()
        .orderBy(desc("count"), "node")
        .limit(n_roots)
    )
    initial_frontier = checkpoint(roots.select("node", col("node").alias("root")))
    with EdgeCache(forward_edges) as cache:
        visited = traverse(
            initial_frontier,
            lambda frontier: cache.send(frontier).distinct(),
            skip_visited=True,
        )

    descendants = visited.filter("step_no > 0").selectExpr(
        "node AS citing", "root AS cited", "step_no AS generation"
    )
    return (
        graph.join_endpoints(
            descendants,
            graph.get_nodes_with_state(patents),
            citing="left",
            cited="left",
        )
        .groupBy(col("cited").alias("root"), "generation")
        .agg(
            count("*").alias("n_patents"),
            count_if(graph.is_same("state")).alias("n_same_state"),
        )
    )


def compute_chain_depths(citations: DataFrame) -> DataFrame:
    """Return ``ipatent, chain_depth, oldest_ancestor``, following citations of lower patent IDs to any depth.

    A node that cites exactly one other derives its values from the end of that linear chain, which is found
    by pointer jumping in a logarithmic number of rounds. Any other node is resolved once, after all the nodes
    it cites, so each edge is traversed once.
    """
    forward_edges = materialize(_get_forward_edges(citations))
    endpoints = forward_edges.selectExpr(
        "stack(2, target, node, node, bigint(NULL)) AS (node, cited)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            count("cited").alias("n_cited"), F.min("cited").alias("cited")
        )
    )
    chains = resolve_chains(nodes.filter("n_cited = 1").select("node", "cited"))

    # Contract linear chains: an edge into a node that cites several others starts at the end of its source's chain.
    branch_edges = lookup_join(
        forward_edges,
        nodes.filter("n_cited > 1").selectExpr("node AS target", "n_cited"),
        "target",
    )
    contracted_edges = lookup_join(
        branch_edges, chains, "node", "left", profile=forward_edges
    ).selectExpr(
        "coalesce(end, node) AS node",
        "target",
        "n_cited",
        "coalesce(length, 0) + 1 AS length",
    )
    roots = nodes.filter("n_cited = 0").selectExpr(
        "node", "0 AS depth", "node AS ancestor"
    )
    resolved = materialize(_propagate_depths(roots, materialize(contracted_edges)))
    chain_nodes = lookup_join(chains, resolved.withColumnRenamed("node", "end"), "end")
    return resolved.union(
        chain_nodes.selectExpr("node", "depth + length", "ancestor")
    ).selectExpr(
        "node AS ipatent",
        "depth AS chain_depth",
        "if(depth > 0, ancestor, NULL) AS oldest_ancestor",
    )


def _propagate_depths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, depth, ancestor`` for the ``roots`` and for every edge target.

    Each step holds the newly resolved nodes and those with messages from only some of the nodes they cite.
    """
    is_resolved = col("n_heard") == col("n_cited")
    with EdgeCache(edges) as cache:

        def run_step(current: DataFrame) -> DataFrame:
            sent = cache.send(current.filter(is_resolved).select(*roots.columns))
            messages = sent.selectExpr(
                "node",
                "depth + length AS depth",
                "ancestor",
                "n_cited",
                "1L AS n_heard",
            )
            grouped = messages.unionByName(current.filter(~is_resolved)).groupBy(
                "node", "n_cited"
            )
            return grouped.agg(
                *map(
                    expr,
                    [
                        "max(depth) depth",
                        "min(ancestor) ancestor",
                        "sum(n_heard) n_heard",
                    ],
                )
            )

        steps = traverse(
            roots.selectExpr("*", "0L AS n_cited", "0L AS n_heard"),
            run_step,
            keep=is_resolved,
        )
    return steps.select(*roots.columns)


def _get_forward_edges(citations: DataFrame) -> DataFrame:
    """Return edges directed forward in time, from a cited patent to each patent that cites it."""
    return graph.get_backward_edges(citations).select(
        col("cited").alias("node"), col("citing").alias("target")
    )


def _compute_contributions(
    nodes: np.ndarray, n_out: np.ndarray, held: list[Part], damping: float
) -> list[np.ndarray]:
    """Compute each node's damped contribution per outgoing edge from the ``node, amount`` parts in ``held``."""
    mass = np.zeros(len(nodes))
    for part_nodes, part_mass in (part.arrays for part in held):
        mass[np.searchsorted(nodes, part_nodes)] += part_mass
    return [np.divide(mass * damping, n_out, out=np.zeros(len(nodes)), where=n_out > 0)]


def _propagate_contributions(
    block: Block, shares: np.ndarray, n_blocks: int
) -> Iterator[Part]:
    mass = np.bincount(block.rows, shares[block.slots] * block.weights)
    nodes = block.nodes[mass != 0]
    mass = mass[mass != 0]
    return deal(home_of(nodes, n_blocks), block.number, nodes, mass, total=mass.sum())


def _sum_weighted_steps(steps: list[Part], weights: list[float]) -> Iterator[Part]:
    """Yield the scores of the nodes one block owns. A part's ``sender`` is its step number; step 0 has all nodes."""
    nodes = steps[0].arrays[0]
    scores = np.zeros(len(nodes))
    for step in steps:
        scores[np.searchsorted(nodes, step.arrays[0])] += (
            step.arrays[1] * weights[step.sender]
        )
    yield Part(steps[0].block, 0, [nodes, scores])


def _compute_step_weights(
    step_totals: dict[int, float], n_iterations: int
) -> list[float]:
    """Compute the weight of each step k: the teleport mass every node received k iterations before the end.

    Each iteration's teleport mass is the amount needed for the scores to sum to 1.
    """
    n_nodes = step_totals.get(0, 1.0)
    weights = []
    for _ in range(n_iterations + 1):
        propagated_mass = sum(
            weight * step_totals.get(step_no, 0.0)
            for step_no, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / n_nodes)
    return weights
