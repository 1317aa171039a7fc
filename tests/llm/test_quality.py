"""Tests for text statistics, boosted trees, the factorization machine, and the two quality operators built on them."""

import itertools
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeplate.llm import boosted_trees, plans, quality_classifier, quality_rules
from citeplate.llm.corpus import load
from citeplate.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from citeplate.llm.statistics import (
    COUNT_COLUMNS,
    build_ratio_matrix,
    compute_text_statistics,
)
from citeplate.llm.words import Words
from tests.llm import texts as build
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_words,
    text,
    words_of,
)
from tests.support import get_physical_plan, rows


def counted_by_hand(whole):
    words = words_of(whole)
    lines = [line for line in (whole or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in "".join(words))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.lists(st.sampled_from(["a ", "é# ", "\n"])).map("".join),
        min_size=1,
    )
)
def test_statistics_match_reference_counts(texts):
    array = pa.array(texts, pa.string())
    statistics = compute_text_statistics(array, Words.of(array))
    assert list(zip(*(statistics[name] for name in COUNT_COLUMNS))) == list(
        map(counted_by_hand, texts)
    )
    assert np.isfinite(build_ratio_matrix(statistics)).all()


@pytest.fixture(scope="module")
def wavy():
    """Return features and non-monotonic labels that trend up with the first feature and down with the second."""
    features = np.random.default_rng(0).random((3_000, 3))
    x0, x1, x2 = features.T
    return (
        features,
        (x0 + 0.3 * np.sin(15 * x0) - x1 + 0.3 * np.sin(15 * x1) > abs(x2 - 0.5)) * 1,
    )


def test_flat_trees_match_recursive_traversal_and_generalize_to_unseen_rows(wavy):
    features, targets = wavy
    trees = boosted_trees.fit(
        features[:2_500], targets[:2_500], [0, 0, 0], boosted_trees.BoostingConfig()
    )

    def traverse(node, row):
        left, right = trees.children[node]
        if left == node:
            return trees.value[node]
        return traverse(
            right if row[trees.feature[node]] > trees.threshold[node] else left, row
        )

    expected = [
        trees.bias + sum(traverse(root, row) for root in trees.roots)
        for row in features[:20]
    ]
    assert trees.log_odds(features[:20]) == pytest.approx(expected)
    assert np.mean((trees.log_odds(features[2_500:]) > 0) == targets[2_500:]) > 0.9


@pytest.mark.parametrize(
    ("directions", "is_monotonic"), [([1, -1, 0], True), ([0, 0, 0], False)]
)
def test_monotonic_constraints_hold_with_non_monotonic_labels(
    wavy, directions, is_monotonic
):
    features, targets = wavy
    trees = boosted_trees.fit(
        features, targets, directions, boosted_trees.BoostingConfig()
    )
    for step in ([0.05, 0, 0], [0, -0.05, 0]):
        assert (
            trees.log_odds(features + step) >= trees.log_odds(features) - 1e-12
        ).all() == is_monotonic


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.5, rng.normal(size=9), rng.normal(size=(3, 9)))
    examples = SparseRows(
        np.array([0, 1, 5]), np.array([4, 0, 2, 4, 8]), rng.normal(size=5)
    )

    def score_pairwise(entries):
        pairs = itertools.combinations(entries, 2)
        interactions = sum(
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in pairs
        )
        return 0.5 + sum(model.weights[i] * x for i, x in entries) + interactions

    entries = list(zip(examples.features, examples.values))
    assert model.log_odds(examples) == pytest.approx(
        [score_pairwise(entries[:1]), score_pairwise(entries[1:])]
    )


def test_factorization_machine_learns_nonlinear_interaction():
    examples = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    model = FactorizationMachine.fit(
        examples, np.array([1, 0, 0, 1]), 4, TrainingConfig(factor_learning_rate=0.2)
    )
    assert (model.log_odds(examples) * [1, -1, -1, 1] > 2).all()


def make_mixed_quality_texts(seeds):
    return [
        " ".join(word + "###" * (n % 4 == 0) for word in generate_words(n, 60 + n))
        for n in seeds
    ]


@pytest.fixture(scope="module")
def examples(spark):
    docs = build.with_conflicting_columns(
        documents(spark, make_mixed_quality_texts(range(100)) + EDGE_CASE_TEXTS)
    )
    return docs, labels(
        spark, "quality", [int(n % 4 > 0) for n in range(100)] + [1, None] * 3
    )


def test_rules_reject_documents_by_thresholds_and_tree_score(spark, examples):
    rules = quality_rules.fit(*examples)
    repeated = f"{text('half', 25)} {text('half', 25)}"
    texts = [
        text(0, 50),
        text(0, 49),
        f"{repeated} {text(1, 50)}",
        f"{repeated} {text(1, 49)}",
        *make_mixed_quality_texts([104]),
        None,
    ]
    docs = build.with_conflicting_columns(
        documents(spark, [*texts, (None, text(2, 400_000)), (0, texts[0])])
    )

    assert rows(
        rules.judge(docs)
        .filter("doc_id != 2")
        .select("doc_id", "n_words", "base_failed", "kept")
    ) == [
        *[(0, 50, False, True)] * 2,
        (1, 49, True, False),
        (3, 99, True, False),
        (4, 164, False, False),
        (5, 0, True, False),
    ]
    filtered = replace(rules, min_score=0).filter(docs)
    assert filtered.columns == docs.columns
    assert rows(filtered.select("doc_id")) == [(None,), (0,), (0,), (2,), (4,)]
    assert (
        get_physical_plan(rules.judge(docs).filter("kept"))
        .split("\n\n")[0]
        .count("ArrowEvalPython")
        == 1
    )


def test_classifier_scores_unseen_and_edge_case_rows(spark, examples):
    classifier = quality_classifier.fit(*examples, metadata=["a.b"])
    edge_cases = [(None, doc_text) for doc_text in [*EDGE_CASE_TEXTS, text(0, 400_000)]]
    result = classifier.score(
        build.with_conflicting_columns(
            documents(spark, make_mixed_quality_texts(range(100, 140)) + edge_cases)
        ),
        0.7,
    )

    assert rows(result.filter("doc_id >= 0").select("doc_id", "predicted")) == [
        (n, int(n % 4 > 0)) for n in range(40)
    ]
    scores = dict(rows(result.select("text", "score")))
    assert scores[None] == scores[""]
    assert all(0 <= score <= 1 for score in scores.values())


def test_classifier_uses_metadata_to_distinguish_identical_texts(spark):
    docs = documents(spark, [text(0, 20)] * 60).selectExpr(
        "*", "if(doc_id % 2 = 0, 'forum', NULL) AS site"
    )
    classifier = quality_classifier.fit(
        docs, labels(spark, "quality", [0, 1] * 20), metadata=["site"]
    )
    assert rows(classifier.score(docs).select("site", "predicted").distinct()) == [
        (None, 1),
        ("forum", 0),
    ]


def test_empty_input_returns_neutral_models_and_no_rows(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [text(0, 60)])
    empty_labels = labels(spark, "quality", [])
    rules = quality_rules.fit(empty_docs, empty_labels)
    classifier = quality_classifier.fit(empty_docs, empty_labels)

    assert rows(rules.judge(empty_docs)) == rows(classifier.score(empty_docs)) == []
    assert rows(rules.judge(single_doc).select("score", "kept")) == [(0.5, True)]
    assert rows(classifier.score(single_doc).select("score")) == [(0.5,)]


def test_sample_statistics_match_sql_and_predictions_match_labels(spark, sample_data):
    predictions = plans.quality_verdicts(spark, sample_data)
    build.assert_columns_match_sql(
        predictions, sample_data, plans.BASE_QUALITY_STATISTICS_SQL
    )
    labelled = predictions.filter("NOT base_failed").join(
        load(spark, sample_data, "labels"), "doc_id"
    )
    outcomes = rows(labelled.select("kept", "quality"))
    assert sum(kept == quality for kept, quality in outcomes) >= 0.98 * len(outcomes)


def test_classifier_is_accurate_on_held_out_sample_documents(spark, sample_data):
    scores = plans.quality_scores(spark, sample_data)
    held_out = scores.filter("held_out").join(
        load(spark, sample_data, "labels"), "doc_id"
    )
    outcomes = rows(held_out.select("quality", "predicted"))
    assert (
        sum(quality == predicted for quality, predicted in outcomes)
        >= 0.97 * len(outcomes)
        > 50
    )
