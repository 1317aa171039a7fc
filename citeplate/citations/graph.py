"""Node and edge definitions for the citation graph, shared by all analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, ifnull, least, lit, nullif

from citeplate.functions import ColumnOrName
from citeplate.functions.text import null_if_empty
from citeplate.operators.joins import CountingSalting, Salting, lookup_join
from citeplate.operators.sizing import (
    fits_broadcast,
    is_file_backed,
    materialize_if_large,
)

# A patent is domestic if its country contains this case-sensitive substring: "AUS" matches and "us" doesn't.
DOMESTIC_COUNTRY = "US"
# The supplier's assignee code for a patent without an owner.
NO_ASSIGNEE = "0"


def is_domestic(country_col: str = "country") -> Column:
    return col(country_col).contains(DOMESTIC_COUNTRY)


def state() -> Column:
    """Return a patent's ``state``: its ``postate`` unmodified, or null if that is empty."""
    return null_if_empty("postate").alias("state")


def owner() -> Column:
    """Return a patent's ``owner``: its ``assignee`` code, or null if it has none."""
    return nullif(null_if_empty("assignee"), lit(NO_ASSIGNEE)).alias("owner")


def is_same(attribute: str) -> Column:
    """Return whether both endpoints of a citation have the same non-null value for ``attribute``. Never null."""
    return ifnull(col(f"citing_{attribute}") == col(f"cited_{attribute}"), lit(False))


def nodes(patents: DataFrame, *attributes: ColumnOrName) -> DataFrame:
    """Return one row per non-null patent ID, with ``attributes``. Assumes rows with the same ID are duplicates."""
    return (
        patents.filter(col("ipatent").isNotNull())
        .select("ipatent", *attributes)
        .distinct()
    )


def get_nodes_with_state(patents: DataFrame, *attributes: ColumnOrName) -> DataFrame:
    """Return the ``nodes`` that have a ``state``, regardless of country."""
    return nodes(
        patents.filter(col("postate") != ""), col("postate").alias("state"), *attributes
    )


def get_distinct_edges(citations: DataFrame) -> DataFrame:
    """Return the distinct citations, excluding self-citations and those with a null endpoint."""
    return citations.filter("citing != cited").select("citing", "cited").distinct()


def get_backward_edges(citations: DataFrame) -> DataFrame:
    """Return the distinct citations from a higher to a lower patent ID. These edges form a DAG."""
    return get_distinct_edges(citations).filter("citing > cited")


def links(citations: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as ``low, high`` patent ID pairs, excluding self-citations."""
    endpoints = least("citing", "cited").alias("low"), greatest(
        "citing", "cited"
    ).alias("high")
    return citations.filter("citing != cited").select(*endpoints).distinct()


def prefix_node_columns(patent_nodes: DataFrame, endpoint: str) -> DataFrame:
    """Rename node columns for one endpoint, e.g. ``ipatent`` to ``cited`` and ``state`` to ``cited_state``."""
    return patent_nodes.toDF(
        *(
            endpoint if name == "ipatent" else f"{endpoint}_{name}"
            for name in patent_nodes.columns
        )
    )


def join_endpoints(
    citations: DataFrame,
    patent_nodes: DataFrame,
    citing: str = "inner",
    cited: str = "inner",
    profile: DataFrame | dict[str, Salting] | None = None,
) -> DataFrame:
    """Join the attributes of both patents to each citation, as ``citing_*`` and ``cited_*``.

    ``citing`` and ``cited`` are the join types: ``inner`` drops a citation with no matching node at that
    endpoint, ``left`` keeps it. For shuffle joins, the nodes are computed once and hot keys are detected
    in a single pass over ``profile``, which defaults to ``citations``. ``profile`` may also map each
    endpoint to its salting, in join order.
    """
    patent_nodes = materialize_if_large(patent_nodes)
    join_types = {"cited": cited, "citing": citing}
    # Run an inner join first to reduce the input to the second join.
    endpoints = sorted(join_types, key=lambda endpoint: join_types[endpoint] != "inner")
    saltings = {}
    if isinstance(profile, dict):
        endpoints, saltings = list(profile), profile
    elif not fits_broadcast(patent_nodes):
        saltings = Salting.profile_each(
            citations if profile is None else profile, ["citing", "cited"]
        )
    for endpoint in endpoints:
        citations = lookup_join(
            citations,
            prefix_node_columns(patent_nodes, endpoint),
            endpoint,
            join_types[endpoint],
            saltings.get(endpoint),
        )
    return citations


def count_and_join_endpoints(
    citations: DataFrame, patent_nodes: DataFrame
) -> DataFrame:
    """Deduplicate citations (nulls compare equal), count their ``copies`` and left-join the nodes at both endpoints.

    Shuffle joins over a file-backed table count duplicates as they join, avoiding a third shuffle of all citations.
    """
    pairs = citations.select("citing", "cited")
    patent_nodes = materialize_if_large(patent_nodes)
    if fits_broadcast(patent_nodes) or not is_file_backed(citations):
        pair_counts = pairs.groupBy(*pairs.columns).agg(count("*").alias("copies"))
        saltings = None
    else:
        base_saltings = Salting.profile_each(pairs, pairs.columns)
        pair_counts = pairs.withColumn("copies", lit(1).cast("bigint"))
        # A patent's references tend to be stored together, so shuffling by ``citing`` first compresses best.
        saltings = {
            endpoint: CountingSalting.of(
                base_saltings[endpoint], is_final=endpoint == "cited"
            )
            for endpoint in ("citing", "cited")
        }
    return join_endpoints(
        pair_counts, patent_nodes, citing="left", cited="left", profile=saltings
    )
