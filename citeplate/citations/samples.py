"""Citation graph sampling and sampling error estimates for the locality metrics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from citeplate.citations import graph
from citeplate.citations.locality import count_matches
from citeplate.functions.ratios import percentage
from citeplate.operators.joins import lookup_join
from citeplate.operators.sampling import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    in_hash_sample,
    random_sample,
)
from citeplate.operators.sizing import fits_broadcast
from citeplate.workspace import materialize

SAMPLING_METHODS = ("hash", "random")


def sample_patents(
    patents: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int | None = DEFAULT_SEED,
    method: str = "hash",
) -> DataFrame:
    """Return a materialized sample of the rows with a non-null patent number, keeping all columns.

    The ``hash`` method samples deterministically by patent number. The ``random`` method samples each
    row independently, and draws a new sample on each run if there is no seed.
    """
    if method == "hash":
        return materialize(patents.filter(in_hash_sample("ipatent", fraction, seed)))
    if method == "random":
        return random_sample(patents.filter(col("ipatent").isNotNull()), fraction, seed)
    raise ValueError(
        f"the sampling method must be one of {SAMPLING_METHODS}, not {method!r}"
    )


def get_citations_for_sample(
    citations: DataFrame,
    sample: DataFrame,
    once: bool = False,
    may_be_sampled: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Return ``citing, cited, matched_end`` with one row per citation endpoint that is in the sample.

    A citation with both endpoints in the sample appears twice, which doubles the sample's counts but
    doesn't affect its percentages. With ``once`` it appears only for its citing endpoint; duplicates in
    the input are still kept. Rows with a null ``citing``, such as headers, are dropped. Both endpoints
    are checked in a single scan.

    ``may_be_sampled`` is a predicate that must hold for every sampled patent number, such as the hash
    sampling predicate. If the sample is too large to broadcast, it filters citations before the shuffle.
    """
    valid_citations = citations.filter(col("citing").isNotNull())
    sampled_nodes = graph.nodes(sample)
    unpivot_expr = (
        "stack(2, 'citing', citing, 'cited', cited) AS (matched_end, ipatent)"
    )
    endpoints = valid_citations.selectExpr("citing", "cited", unpivot_expr)
    if may_be_sampled and not fits_broadcast(sampled_nodes):
        endpoints = materialize(endpoints.filter(may_be_sampled("ipatent")))
    matched = materialize(
        lookup_join(endpoints, sampled_nodes, "ipatent", "left_semi").select(
            "citing", "cited", "matched_end"
        )
    )
    if not once:
        return matched
    inbound = lookup_join(
        matched,
        graph.prefix_node_columns(sampled_nodes, "citing"),
        "citing",
        "left_anti",
    )
    return matched.filter("matched_end = 'citing'").unionByName(inbound)


def compute_sampling_error(
    patents: DataFrame,
    citations: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the same-state percentage of the hash sample with that of the full graph, per cited state."""
    is_local = graph.is_same("state")
    is_sampled = col("citing_sampled") & col("cited_sampled")
    return (
        _get_domestic_citations(
            patents,
            citations,
            in_hash_sample("ipatent", fraction, seed).alias("sampled"),
        )
        .groupBy(col("cited_state").alias("state"))
        .agg(
            count("*").alias("total"),
            percentage(count_if(is_local), count("*")).alias("pct"),
            count_if(is_sampled).alias("sample_total"),
            percentage(count_if(is_sampled & is_local), count_if(is_sampled)).alias(
                "sample_pct"
            ),
        )
        .withColumn("pct_gap", col("sample_pct") - col("pct"))
    )


def estimate_percent(
    patents: DataFrame,
    citations: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Return ``state, n_sampled, est_pct, std_error`` from a random citation sample taken before the joins."""
    sampled = _get_domestic_citations(
        patents, citations.sample(fraction=float(fraction), seed=seed)
    )
    counts = count_matches(
        sampled, graph.is_same("state"), col("cited_state").alias("state")
    )
    return counts.selectExpr(
        "state",
        "total AS n_sampled",
        "pct AS est_pct",
        "sqrt(pct * (100 - pct) / total) AS std_error",
    )


def _get_domestic_citations(
    patents: DataFrame, citations: DataFrame, *attributes: Column
) -> DataFrame:
    """Return the citations between domestic patents where the cited patent has a state."""
    domestic_nodes = graph.nodes(
        patents.filter(graph.is_domestic()), graph.state(), *attributes
    )
    return graph.join_endpoints(citations, domestic_nodes).filter(
        col("cited_state").isNotNull()
    )
