"""Citation locality broken down by origin, time, owner and technology.

Unless documented otherwise, each function counts every citation row whose two patents have a state,
regardless of country and including duplicates and self-citations. Window functions only run over
aggregates, whose size is bounded by the number of states and years.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    grouping_id,
    ifnull,
    inline,
    lit,
    percentile_approx,
    pmod,
    when,
    zeroifnull,
)

from citeplate.citations import graph
from citeplate.citations.locality import count_matches, with_percentage
from citeplate.functions import ColumnOrName
from citeplate.functions.ratios import percentage, share
from citeplate.functions.text import null_if_empty
from citeplate.operators.joins import lookup_join
from citeplate.operators.sizing import materialize_if_large
from citeplate.workspace import checkpoint_with_metrics, materialize

ATTRIBUTES = ("country", "postate", "assignee", "nclass", "subcat", "cat")
LAG_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_origin_breakdown(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Break down all citations a state receives by origin, as ``state, origin, n_citations, share``.

    Shows which citations the denominator of ``same_state_fraction`` includes but ``same_state_percent`` excludes.
    """
    patent_nodes = graph.nodes(
        patents,
        graph.state(),
        ifnull(graph.is_domestic(), lit(False)).alias("domestic"),
    )
    origin = (
        when(col("citing_domestic").isNull(), "unknown")
        .when(~col("citing_domestic"), "foreign")
        .when(col("citing_state").isNull(), "no_state")
        .when(graph.is_same("state"), "same_state")
        .otherwise("other_state")
    )
    counts = (
        graph.join_endpoints(citations, patent_nodes, citing="left")
        .filter(col("cited_state").isNotNull())
        .groupBy(_cited_state(), origin.alias("origin"))
        .agg(count("*").alias("n_citations"))
    )
    return counts.withColumn(
        "share", share("n_citations", _total_citations_by("state"))
    )


def compute_state_flows(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Compute the state-to-state citation matrix, with each flow's share of the cited state's total.

    ``lift`` is the ratio of a flow to that expected from the two states' volumes alone; 1 means no affinity.
    """
    state_pairs = _join_patents_with_state(patents, citations).groupBy(
        "citing_state", "cited_state"
    )
    flows, metrics = checkpoint_with_metrics(
        state_pairs.agg(count("*").alias("n_citations")), total=F.sum("n_citations")
    )
    share_received = share("n_citations", _total_citations_by("cited_state"))
    share_made = share(_total_citations_by("citing_state"), lit(metrics["total"]))
    return flows.withColumns(
        {"share_received": share_received, "lift": share_received / share_made}
    )


def compute_match_rate_by_attribute(
    patents: DataFrame, citations: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute how often the citing patent's value matches the cited patent's, per attribute and cited value.

    A citation counts for each attribute that both its patents have. All attributes share one join.
    """
    attribute_cols = [
        (graph.owner() if name == "assignee" else null_if_empty(name)).alias(name)
        for name in attributes
    ]
    comparisons = array(
        *(
            expr(f"struct('{name}', citing_{name} AS a, cited_{name} AS b)")
            for name in attributes
        )
    )
    value_pairs = (
        graph.join_endpoints(citations, graph.nodes(patents, *attribute_cols))
        .select(
            inline(comparisons).alias("attribute_name", "citing_value", "cited_value")
        )
        .dropna()
    )
    counts = count_matches(
        value_pairs, graph.is_same("value"), "attribute_name", "cited_value"
    )
    return counts.withColumnRenamed("cited_value", "attribute_value")


def compute_locality_trend(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Compute locality per cited state and citing year, with ``pct_5y`` over a rolling five calendar years."""
    dated_citations = _join_patents_with_state(patents, citations, "gyear").filter(
        col("citing_gyear").isNotNull()
    )
    yearly = count_matches(
        dated_citations,
        graph.is_same("state"),
        _cited_state(),
        col("citing_gyear").alias("citing_year"),
    )
    window_5y = (
        Window.partitionBy("state")
        .orderBy(col("citing_year").cast("bigint"))
        .rangeBetween(-4, 0)
    )
    return yearly.withColumn(
        "pct_5y",
        percentage(F.sum("same").over(window_5y), F.sum("total").over(window_5y)),
    )


def compute_locality_by_lag(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Compute locality by the lag in years between the two grants, counting same-owner citations separately."""
    return count_matches(
        _join_patents_with_state(patents, citations, "gyear", graph.owner()),
        graph.is_same("state"),
        (col("citing_gyear") - col("cited_gyear")).alias("lag_years"),
        graph.is_same("owner").alias("same_owner"),
    )


def compute_lag_quantiles(
    patents: DataFrame, citations: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles of the days between the two grants, per cited state and ``is_local``.

    Each quantile is an observed lag whose rank is off by at most ``relative_error`` times the group size.
    """
    lag_days = col("citing_gdate") - col("cited_gdate")
    quantiles = percentile_approx(
        lag_days, list(LAG_QUANTILES.values()), round(1 / relative_error)
    )
    return (
        _join_patents_with_state(
            patents.filter(col("gdate").isNotNull()), citations, "gdate"
        )
        .groupBy(_cited_state(), graph.is_same("state").alias("is_local"))
        .agg(
            count("*").alias("n_citations"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        )
    )


def cube(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Compute locality by the cited patent's state, category and decade, with all subtotals.

    A rolled-up dimension is null and sets its bit in ``summed_mask``: 4 for state, 2 for cat and 1
    for decade. Pre-aggregating per cited patent avoids a distinct count for ``n_cited``.
    """
    decade = (col("cited_gyear") - pmod("cited_gyear", lit(10))).alias("decade")
    per_patent = count_matches(
        _join_patents_with_state(patents, citations, "cat", "gyear"),
        graph.is_same("state"),
        "cited",
        _cited_state(),
        col("cited_cat").alias("cat"),
        decade,
    )
    totals = per_patent.cube("state", "cat", "decade").agg(
        grouping_id().cast("int").alias("summed_mask"),
        F.sum("total").alias("total"),
        F.sum("same").alias("same"),
        count("*").alias("n_cited"),
    )
    return with_percentage(
        totals.select(
            "summed_mask", "state", "cat", "decade", "total", "same", "n_cited"
        )
    )


def compare_with_matched_controls(
    patents: DataFrame, citations: DataFrame
) -> DataFrame:
    """Compare each cited state's observed locality with that expected from the geography of technology alone.

    Follows Jaffe, Trajtenberg and Henderson (1993). The controls for a distinct citation are the patents
    in the citing patent's class and year, excluding the cited patent and all patents that cite it. Controls
    are never enumerated: their counts are the cohort sizes minus those exclusions. Citations with no
    controls are dropped.
    """
    state_nodes = materialize(graph.get_nodes_with_state(patents, "nclass", "gyear"))
    cohort_keys = ["citing_nclass", "citing_gyear"]
    cited_in_cohort = (
        (graph.is_same("nclass") & graph.is_same("gyear"))
        .cast("int")
        .alias("cited_in_cohort")
    )
    cohort_edges = graph.join_endpoints(
        graph.get_distinct_edges(citations), state_nodes, profile=citations
    ).dropna(subset=cohort_keys)
    citation_counts = materialize(
        count_matches(
            cohort_edges,
            graph.is_same("state"),
            "cited",
            _cited_state(),
            cited_in_cohort,
            *cohort_keys,
        )
    )

    members = graph.prefix_node_columns(state_nodes, "citing").withColumnRenamed(
        "citing_state", "state"
    )
    cohort_sizes = members.groupBy(*cohort_keys).agg(count("*").alias("n_members"))
    state_sizes = members.groupBy(*cohort_keys, "state").agg(
        count("*").alias("n_local_members")
    )
    with_sizes = lookup_join(
        citation_counts, materialize_if_large(cohort_sizes), cohort_keys
    )
    with_sizes = lookup_join(
        with_sizes,
        materialize_if_large(state_sizes),
        [*cohort_keys, "state"],
        "left",
        profile=citation_counts,
    )

    n_controls = col("n_members") - col("total") - col("cited_in_cohort")
    n_local_controls = (
        zeroifnull("n_local_members") - col("same") - col("cited_in_cohort")
    )
    n_edges = F.sum("total")
    return (
        with_sizes.filter(n_controls > 0)
        .groupBy("state")
        .agg(
            n_edges.alias("n_edges"),
            percentage(F.sum("same"), n_edges).alias("observed_pct"),
            percentage(
                F.sum(col("total") * share(n_local_controls, n_controls)), n_edges
            ).alias("control_pct"),
        )
    )


def _join_patents_with_state(
    patents: DataFrame, citations: DataFrame, *attributes: ColumnOrName
) -> DataFrame:
    return graph.join_endpoints(
        citations, graph.get_nodes_with_state(patents, *attributes)
    )


def _cited_state() -> Column:
    return col("cited_state").alias("state")


def _total_citations_by(state_col: str) -> Column:
    return F.sum("n_citations").over(Window.partitionBy(state_col))
