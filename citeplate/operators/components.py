"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In every
iteration each task clusters the nodes connected by the edges in its partition, and labels each cluster with
the member that has the lowest random priority. A node seen by several tasks connects their clusters, and
those edges form the next, smaller graph. The expected number of iterations is logarithmic in the number of
nodes, regardless of the graph's diameter.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    count,
    explode,
    lit,
    size,
    xxhash64,
)

from citeplate.operators.joins import Salting, lookup_join
from citeplate.operators.sizing import choose_partition_count
from citeplate.workspace import materialize, materialize_and_measure

MIN_EDGES_PER_TASK = 20_000
EDGES_PER_TASK = 200_000
# A partition with more rows than this is split into chunks that are clustered independently.
# Clustering uses about 100 bytes per row, in one Python worker per core.
MAX_ROWS_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the undirected ``edges``, given as two non-null columns.

    Each component is labelled with the ID of one of its nodes.
    """
    edges, metrics = materialize_and_measure(
        edges.toDF("node", "other"), n_links=count("*")
    )
    mappings = []
    for iteration in itertools.count():
        clusters, metrics = materialize_and_measure(
            _compute_local_clusters(edges, metrics["n_links"], seed=iteration),
            n_links=F.sum(size("clusters") - 1),
        )
        representative = array_min("clusters")
        mappings.append(clusters.select("node", representative.alias("component")))
        if not metrics["n_links"]:
            break
        contracted_edges = clusters.select(
            representative.alias("node"), explode("clusters").alias("other")
        )
        edges, metrics = materialize_and_measure(
            contracted_edges.filter("node != other").distinct(), n_links=count("*")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "merged_into"), "component", "left"
        )
        components = materialize(
            joined.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return components


def label_components(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with one row per node. An isolated node is its own component."""
    labelled = nodes.join(
        connected_components(edges).withColumnRenamed("node", id_col), id_col, "left"
    )
    return materialize(labelled.withColumn("component", coalesce("component", id_col)))


def _compute_local_clusters(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Return ``node, clusters``: the local clusters each node was assigned to, at most one per chunk."""
    n_tasks = max(
        1,
        math.ceil(n_edges / EDGES_PER_TASK),
        min(n_edges // MIN_EDGES_PER_TASK, choose_partition_count(edges)),
    )
    symmetric_edges = edges.union(edges.select("other", "node"))
    if n_tasks == 1:
        partitioned = symmetric_edges.coalesce(1)
    else:
        salting = Salting.profile(symmetric_edges, ["node"])
        partitioned = salting.scatter(symmetric_edges).repartition(
            n_tasks, *salting.join_key
        )
    if 2 * n_edges > MAX_ROWS_IN_MEMORY:
        # The graph only contracts if a node's edges are in the same chunk.
        partitioned = partitioned.sortWithinPartitions("node")
    with_priorities = partitioned.select(
        "node",
        "other",
        *(xxhash64(endpoint, lit(seed)) for endpoint in ("node", "other")),
    )
    node_type = edges.schema["node"].dataType.simpleString()
    assignments = with_priorities.mapInArrow(
        _cluster_partition, f"node {node_type}, cluster {node_type}"
    )
    return assignments.groupBy("node").agg(collect_set("cluster").alias("clusters"))


def _cluster_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, n_rows = [], 0
    for batch in batches:
        if chunk and n_rows + batch.num_rows > MAX_ROWS_IN_MEMORY:
            yield from _cluster_chunk(chunk)
            chunk, n_rows = [], 0
        chunk.append(batch)
        n_rows += batch.num_rows
    if chunk:
        yield from _cluster_chunk(chunk)


def _cluster_chunk(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    src, dst, src_priority, dst_priority = pa.Table.from_batches(batches).columns
    endpoints = pa.concat_arrays(src.chunks + dst.chunks).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[codes] = np.concatenate([src_priority.to_numpy(), dst_priority.to_numpy()])

    priority_order = np.argsort(priority)
    rank = np.argsort(priority_order)
    roots = _find_component_roots(len(nodes), *np.split(rank[codes], 2))
    yield from pa.table(
        {"node": nodes, "cluster": nodes.take(priority_order[roots[rank]])}
    ).to_batches(100_000)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component. Nodes are indexed from 0."""
    parent = np.arange(n_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent
