"""Models trained on the citation graph. Each scores only rows outside its training set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    log,
    log1p,
    log2,
    mode,
    struct,
    when,
)

from citeplate.citations import graph
from citeplate.functions.text import null_if_empty
from citeplate.operators.joins import lookup_join
from citeplate.operators.logistic import fit_probability
from citeplate.operators.sizing import limit_partition_size
from citeplate.workspace import materialize

# Patents whose number is divisible by this value are held out of training.
HOLDOUT_MODULUS = 5

# Smooth each state's same-state citation rate with a prior of 20 pseudo-citations, 10% of them local.
STATE_PRIOR_CITATIONS = 20
STATE_PRIOR_SHARE = 0.1


def is_held_out(id_col: str) -> Column:
    return col(id_col) % HOLDOUT_MODULUS == 0


def predict_same_state_probability(
    patents: DataFrame, citations: DataFrame
) -> DataFrame:
    """Return ``citing, cited, is_local, probability`` for the distinct citations made by held-out patents.

    Fits a logistic regression on all other citations between patents with a state. Features cover the
    citation lag, owners, technology classes and cited state, but exclude the citing patent's location.
    """
    nodes_with_state = graph.get_nodes_with_state(
        patents, graph.owner(), "gyear", "nclass", "subcat"
    )
    examples = materialize(
        graph.join_endpoints(
            graph.get_distinct_edges(citations), nodes_with_state, profile=citations
        ).select(
            "citing",
            "cited",
            "cited_state",
            graph.is_same("state").alias("is_local"),
            *(
                graph.is_same(name).alias(f"same_{name}")
                for name in ("owner", "nclass", "subcat")
            ),
            expr("abs(bigint(citing_gyear) - cited_gyear) AS lag_years"),
        )
    )
    is_training = ~is_held_out("citing")
    n_local = (
        count_if(is_training & col("is_local"))
        + STATE_PRIOR_CITATIONS * STATE_PRIOR_SHARE
    )
    n_other = count_if(is_training & ~col("is_local")) + STATE_PRIOR_CITATIONS * (
        1 - STATE_PRIOR_SHARE
    )
    state_odds = materialize(
        examples.groupBy("cited_state").agg(
            log(n_local / n_other).alias("state_log_odds")
        )
    )
    enriched = lookup_join(examples, state_odds, "cited_state")

    # Self-citations tend to come from the same location, so the other features apply only when the owners differ.
    log_lag = log1p("lag_years")
    cross_owner_features = [
        col("state_log_odds"),
        col("same_nclass"),
        col("same_subcat"),
        log_lag,
    ]
    cross_owner_features.append(when(col("same_nclass"), log_lag))
    features = [
        col("same_owner"),
        *(when(~col("same_owner"), feature) for feature in cross_owner_features),
    ]
    probability = fit_probability(enriched.filter(is_training), features, "is_local")
    return enriched.filter(~is_training).select(
        "citing", "cited", "is_local", probability.alias("probability")
    )


def predict_categories(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Return ``ipatent, true_cat, predicted_cat`` for patents that are unlabelled or held out.

    Uses a weighted vote: each labelled patent votes for its own category on every target that it cites
    or is cited by. Voters linked to many targets are down-weighted because they are less informative.
    The target's owner adds one vote, split across the categories of its labelled patents. Targets with
    no votes fall back to the most common category.
    """
    with limit_partition_size(patents, citations):
        return materialize(_predict_categories_by_vote(patents, citations))


def _predict_categories_by_vote(patents: DataFrame, citations: DataFrame) -> DataFrame:
    nodes = materialize(
        graph.nodes(patents, null_if_empty("cat").alias("cat"), graph.owner())
    )
    is_target = col("cat").isNull() | is_held_out("ipatent")
    targets = nodes.filter(is_target).withColumnRenamed("cat", "true_cat")
    labelled = nodes.filter(~is_target)

    votes = _get_neighbour_votes(targets, labelled, citations).unionByName(
        _get_owner_votes(targets, labelled)
    )
    # The owner join fans out to one row per target and category, so repartition the votes before aggregating.
    scores = (
        votes.repartition("ipatent")
        .groupBy("ipatent", "cat")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
    )
    winners = scores.groupBy("ipatent").agg(
        F.max(struct("weight", "cat"))["cat"].alias("winner")
    )
    most_common = labelled.agg(mode("cat", deterministic=True)).scalar()
    return targets.join(winners, "ipatent", "left").select(
        "ipatent", "true_cat", coalesce("winner", most_common).alias("predicted_cat")
    )


def _get_neighbour_votes(
    targets: DataFrame, labelled: DataFrame, citations: DataFrame
) -> DataFrame:
    edges = (
        citations.select("citing", "cited")
        .union(citations.select("cited", "citing"))
        .toDF("ipatent", "voter")
    )
    target_edges = lookup_join(edges, targets.select("ipatent"), "ipatent", "left_semi")
    voters = labelled.select(col("ipatent").alias("voter"), "cat")
    votes = materialize(
        lookup_join(target_edges, voters, "voter", profile=edges).distinct()
    )
    weights = votes.groupBy("voter").agg((1 / log2(count("*") + 1)).alias("weight"))
    return lookup_join(votes, weights, "voter").drop("voter")


def _get_owner_votes(targets: DataFrame, labelled: DataFrame) -> DataFrame:
    with_owner = labelled.filter(col("owner").isNotNull())
    owner_totals = with_owner.groupBy("owner").agg(count("*").alias("size"))
    category_counts = (
        with_owner.groupBy("owner", "cat").count().join(owner_totals, "owner")
    )
    weights = category_counts.select(
        "owner", "cat", (col("count") / col("size")).alias("weight")
    )
    return lookup_join(targets.select("ipatent", "owner"), weights, "owner").drop(
        "owner"
    )
