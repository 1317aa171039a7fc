"""Triangle counts, clustering coefficients and connected components of the undirected citation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
)

from citeplate.citations import graph
from citeplate.functions.ratios import share
from citeplate.operators.components import label_components
from citeplate.operators.joins import lookup_join
from citeplate.workspace import materialize


def count_triangles(citations: DataFrame) -> DataFrame:
    """Return ``ipatent, n_neighbours, n_triangles, clustering`` for every node with a neighbour.

    Each edge is oriented away from its lower-degree endpoint. A hub's adjacency list is then nearly empty,
    and no list can be longer than the square root of twice the edge count. Every triangle is found once,
    by intersecting the adjacency lists of an edge's two endpoints.
    """
    edges = materialize(graph.links(citations))
    endpoints = edges.select(explode(array("low", "high")).alias("ipatent"))
    degrees = materialize(
        endpoints.groupBy("ipatent").agg(count("*").alias("n_neighbours"))
    )

    with_degrees = lookup_join(edges, degrees.toDF("low", "low_degree"), "low")
    with_degrees = lookup_join(
        with_degrees, degrees.toDF("high", "high_degree"), "high", profile=edges
    )
    oriented_edges = with_degrees.selectExpr(
        "if(low_degree <= high_degree, low, high) AS first",
        "if(low_degree <= high_degree, high, low) AS second",
    )
    adjacency = materialize(
        oriented_edges.groupBy("first").agg(collect_list("second").alias("first_list"))
    )

    triangle_counts = (
        lookup_join(
            adjacency.withColumn("second", explode("first_list")),
            adjacency.toDF("second", "second_list"),
            "second",
        )
        .select(
            "first",
            "second",
            explode(array_intersect("first_list", "second_list")).alias("third"),
        )
        .select(explode(array("first", "second", "third")).alias("ipatent"))
        .groupBy("ipatent")
        .agg(count("*").alias("n_triangles"))
    )
    n_possible = col("n_neighbours") / 2 * (col("n_neighbours") - 1)
    return (
        degrees.join(triangle_counts, "ipatent", "left")
        .fillna(0)
        .withColumn("clustering", share("n_triangles", n_possible))
    )


def find_same_state_components(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Assign every patent with a state to its connected component, using same-state citations only.

    ``component_id`` is the component's lowest patent ID and ``component_size`` is its number of patents.
    """
    state_nodes = materialize(graph.get_nodes_with_state(patents))
    same_state_edges = (
        graph.join_endpoints(citations, state_nodes)
        .filter(graph.is_same("state"))
        .select("citing", "cited")
    )
    members = label_components(state_nodes, "ipatent", same_state_edges)
    components = members.groupBy("component").agg(
        F.min("ipatent").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(members, components, "component").drop("component")
