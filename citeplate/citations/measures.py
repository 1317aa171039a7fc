"""Per-patent citation metrics, computed from deduplicated citations and excluding self-citations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number

from citeplate.citations import graph
from citeplate.functions.ratios import share
from citeplate.workspace import materialize


def compute_patent_measures(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Compute per-patent citation counts, class diversity and mean lags, following Hall, Jaffe and Trajtenberg (2001).

    ``generality`` is one minus the Herfindahl index of the citing patents' classes, and ``originality``
    is the same for the cited patents' classes. ``forward_lag`` and ``backward_lag`` are the mean years
    between grants, over citations received and made respectively. Each is null if no citation has the data.
    """
    patent_nodes = graph.nodes(patents, "nclass", "gyear")
    joined = graph.join_endpoints(
        graph.get_distinct_edges(citations),
        patent_nodes,
        citing="left",
        cited="left",
        profile=citations,
    )
    lag = col("citing_gyear").cast("bigint") - col("cited_gyear")
    enriched_edges = materialize(
        joined.select(
            "citing", "cited", "citing_nclass", "cited_nclass", lag.alias("lag")
        )
    )
    outgoing_stats = _aggregate_by_endpoint(enriched_edges, "citing", "cited").toDF(
        "ipatent", "n_made", "originality", "backward_lag"
    )
    incoming_stats = _aggregate_by_endpoint(enriched_edges, "cited", "citing").toDF(
        "ipatent", "n_received", "generality", "forward_lag"
    )
    return (
        graph.nodes(patents)
        .join(outgoing_stats, "ipatent", "left")
        .join(incoming_stats, "ipatent", "left")
        .fillna(0, ["n_made", "n_received"])
        .select(
            "ipatent",
            "n_made",
            "n_received",
            "generality",
            "originality",
            "forward_lag",
            "backward_lag",
        )
    )


def get_top_cited(
    patents: DataFrame, citations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's most cited patents with total and same-state citation counts, breaking ties by lower ID."""
    citation_counts = (
        graph.join_endpoints(
            graph.get_distinct_edges(citations),
            graph.get_nodes_with_state(patents),
            citing="left",
            profile=citations,
        )
        .groupBy(col("cited_state").alias("state"), col("cited").alias("ipatent"))
        .agg(
            count("*").alias("n_citers"),
            count_if(graph.is_same("state")).alias("n_local"),
        )
    )
    # Spark applies the limit within each task first, so a large state's patents aren't all sorted in one partition.
    rank = row_number().over(
        Window.partitionBy("state").orderBy(desc("n_citers"), "ipatent")
    )
    ranked = citation_counts.select(
        "state", rank.alias("place"), "ipatent", "n_citers", "n_local"
    )
    return ranked.filter(col("place") <= top_n)


def _aggregate_by_endpoint(
    enriched_edges: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    """Compute the citation count, class diversity and mean lag for each patent at ``endpoint``."""
    other_class_col = f"{other_endpoint}_nclass"
    per_class = enriched_edges.groupBy(endpoint, other_class_col).agg(
        count("*").alias("n_citations"),
        count(other_class_col).cast("double").alias("n_classed"),
        count("lag").alias("n_dated"),
        F.sum("lag").alias("lag_sum"),
    )
    concentration = share(F.sum(col("n_classed") ** 2), F.sum("n_classed") ** 2)
    mean_lag = share(F.sum("lag_sum"), F.sum("n_dated"))
    return per_class.groupBy(endpoint).agg(
        F.sum("n_citations"), 1 - concentration, mean_lag
    )
