"""Tests for fuzzy lexicon matching and toxicity scoring. All insults and sentences are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeplate.llm import plans, toxicity
from citeplate.llm.corpus import load
from citeplate.llm.levenshtein import MAX_TERM_CHARS, Trie, allowed_edits
from citeplate.llm.toxicity import Lexicon, ToxicityModel
from tests.llm import texts as build
from tests.llm.texts import EDGE_CASE_TEXTS, documents, labels, generate_words, text
from tests.support import rows

INSULTS = ["clodwhump", "quixhead", "jöchwurx"]


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for target_char, diagonal, above in zip(target, prev_row, prev_row[1:]):
            row.append(
                min(diagonal + (source_char != target_char), above + 1, row[-1] + 1)
            )
    return row[-1]


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), unique=True),
    st.lists(st.text("aaé😀", max_size=13)),
)
def test_trie_search_matches_brute_force_edit_distance(terms, words):
    expected = [
        (word_idx, term_idx, edit_distance(word, term))
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(terms)
        if edit_distance(word, term) <= allowed_edits(term)
    ]
    assert sorted(zip(*Trie(terms).search(pa.array(words, pa.string())))) == expected


def test_max_length_term_matches_with_insertions():
    term = "a" * MAX_TERM_CHARS
    assert list(zip(*Trie([term]).search(pa.array([f"b{term}b", f"bb{term}b"])))) == [
        (0, 0, 2)
    ]
    with pytest.raises(ValueError, match="characters"):
        Trie([term + "a"])


def test_detects_misspellings_and_distinguishes_quotation_from_abuse(spark):
    cases = [
        ("You utter QUIXHEAD!", 1),
        ("what a qu1xhead", 1),
        ("such a cl*dwh*mp", 1),
        ("nonsense,quixhead", 1),
        ('"Fine." Then leave, quixhead. "No."', 1),
        ('a 5" nail for you, quixhead', 1),
        ('The sign read "go home, quixhead" in red.', 0),
        ("The witness said that the word quixhead was used.", 0),
        ("«quixhead»", 0),
        ("a quickhead", 0),
        ("the quixheat of noon", 0),
    ]
    model = ToxicityModel(Lexicon(dict.fromkeys(INSULTS, 1.0)))
    scored_df = model.score(documents(spark, [case[0] for case in cases]))
    assert [row[1] for row in rows(scored_df.select("doc_id", "predicted"))] == [
        case[1] for case in cases[:-1]
    ] + [1]
    assert rows(scored_df.filter("doc_id = 2").select("hits")) == [
        ([(2, "clodwhump", 2, 0.0)],)
    ]

    model_with_lookalikes = ToxicityModel(
        Lexicon(dict.fromkeys(INSULTS, 1.0), lookalikes=["quixheat"])
    )
    assert rows(
        model_with_lookalikes.score(documents(spark, [cases[-1][0]])).select(
            "predicted"
        )
    ) == [(0,)]


def test_short_term_matches_masked_letter_but_not_other_edits(spark):
    masked = ["z*rg", "Z0RG!", "zo#g", "$org", "zor*", "**z*rg**"]
    benign = ["zarg", "zor", "zor!", "#org", "*org*", "zorgs", "z*ng"]
    scored_df = ToxicityModel(Lexicon({"zorg": 1.0})).score(
        documents(spark, [f"you {word}" for word in masked + benign])
    )
    expected = [(1, [(1, "zorg", 1, 0.0)])] * len(masked) + [(0, [])] * len(benign)
    assert [
        row[1:] for row in rows(scored_df.select("doc_id", "predicted", "hits"))
    ] == expected


def test_fit_learns_lexicon_without_bias_from_duplicate_documents(spark):
    def make_text(n):
        words = generate_words(n, 60)
        rng = random.Random(n)
        for _ in range(2 * (n % 5 == 0)):
            words.insert(rng.randrange(60), rng.choice(INSULTS))
        return " ".join(words)

    texts = (
        [make_text(n) for n in range(300)]
        + [make_text(0)] * 50
        + ["the quixheat of noon"]
    )
    label_values = [int(n % 5 == 0) for n in range(300)] + [1] * 50 + [0]
    model = toxicity.fit(documents(spark, texts), labels(spark, "toxic", label_values))
    assert sorted(model.lexicon.weights) == sorted(INSULTS)
    assert model.lexicon.lookalikes.to_pylist() == ["quixheat"]

    held_out_texts = [
        make_text(n).replace("clodwhump", "clodwump") for n in range(300, 400)
    ]
    predictions_df = model.score(documents(spark, held_out_texts)).select(
        "doc_id", "predicted"
    )
    assert rows(predictions_df) == [(n, int(n % 5 == 0)) for n in range(100)]


def test_model_without_training_examples_scores_edge_case_rows(spark):
    texts = [(1, f"{text('long', 400_000)} quixhead")] * 2 + [
        (None, doc_text) for doc_text in EDGE_CASE_TEXTS
    ]
    docs_df = build.with_conflicting_columns(documents(spark, texts))
    model = toxicity.fit(
        docs_df, labels(spark, "toxic", [None]), known_terms=["Quixhead"]
    )
    scored_df = model.score(docs_df)

    assert (
        rows(scored_df.select("predicted", "label"))
        == [(0, "label")] * len(EDGE_CASE_TEXTS) + [(1, "label")] * 2
    )
    assert all(0 <= score <= 1 for (score,) in rows(scored_df.select("score")))
    assert rows(model.score(documents(spark, []))) == []


def test_fit_on_edge_case_texts_produces_empty_lexicon(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = toxicity.fit(
        docs_df, labels(spark, "toxic", [n % 2 for n in range(len(EDGE_CASE_TEXTS))])
    )
    assert model.lexicon.weights == {}
    assert rows(model.score(docs_df).select("hits")) == [([],)] * len(EDGE_CASE_TEXTS)


def test_held_out_predictions_meet_false_positive_and_recall_thresholds(
    spark, sample_data
):
    scored_df = plans.toxicity_scores(spark, sample_data)
    held_out_df = scored_df.filter("held_out").join(
        load(spark, sample_data, "labels"), "doc_id"
    )
    outcomes = rows(held_out_df.select("toxic", "predicted"))
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
