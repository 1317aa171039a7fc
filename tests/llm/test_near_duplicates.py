"""Tests for near-duplicate grouping, validated against a brute-force comparison of all pairs."""

import itertools
import random
import string
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeplate.llm import near_duplicates, plans
from citeplate.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from citeplate.llm.shingles import SimilarityConfig
from tests.llm import texts as build
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    generate_words,
    text,
    words_of,
)
from tests.support import rows

LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(texts, n_words, min_percent):
    word_lists = [
        words_of((doc_text or "").translate(LOWERCASE_TABLE)) for doc_text in texts
    ]
    shingles = [
        {
            tuple(doc[i : i + n_words])
            for i in range(max(len(doc) - n_words + 1, 1))
            if doc
        }
        for doc in word_lists
    ]
    groups = list(range(len(texts)))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingles), 2):
        if left and 100 * len(left & right) >= min_percent * len(left | right):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def make_near_duplicate_corpus():
    """Build edited copies above and below the threshold, a chain of overlapping texts, and texts sharing a passage."""
    rng = random.Random(0)
    passage = generate_words("passage", 60)
    long_doc = generate_words("long", 30_000)
    word_lists = [
        mutate_words(
            generate_words(n % 4, 150), *rng.sample(range(150), rng.randrange(7))
        )
        for n in range(60)
    ]
    word_lists += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 200, 8)
    ]
    word_lists += [
        passage + generate_words(n // 2, rng.randrange(25)) for n in range(60)
    ]
    word_lists += [
        long_doc,
        mutate_words(long_doc, *range(0, 30_000, 200)),
        long_doc[:15_000],
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + [text(0, 150).upper(), "A b", "a  B"]
    )
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert rows(
        find_near_duplicate_groups(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 5, 80)


def test_single_tile_yields_spanning_forest_of_similarity_graph():
    texts = [
        doc_text for doc_text in make_near_duplicate_corpus() if words_of(doc_text)
    ]
    ids = range(len(texts))
    all_true = [True] * len(texts)
    columns = {
        "doc_id": ids,
        "component": ids,
        "is_probe": all_true,
        "is_target": all_true,
        "text": texts,
    }
    [edges] = SimilarityConfig().links(
        [pa.record_batch({"tile": [0] * len(texts), **columns})]
    )

    groups = [group for _, _, group, _ in brute_force_near_duplicates(texts, 5, 80)]
    assert all(
        groups[edge["doc_id"]] == groups[edge["other_id"]] for edge in edges.to_pylist()
    )
    assert edges.num_rows == len(texts) - len(set(groups))


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 15), min_size=1), st.sets(st.integers(0, 15), min_size=1))
def test_jaccard_estimate_is_shared_fraction_of_union_sketch(left, right):
    config = SimilarityConfig(sketch_size=8, miss_probability=0.05)
    union_sketch = set(sorted(left | right)[:8])
    arrays = map(
        np.array,
        (
            sorted(left),
            [n in left for n in range(16)],
            sorted(right),
            [0],
            [len(right)],
        ),
    )
    estimate = len(union_sketch & left & right) / len(union_sketch)
    assert config._passes_estimate(*arrays).tolist() == [
        estimate >= config.min_shared_values / 8
    ]


def test_groups_pair_at_threshold_but_not_just_below(spark):
    texts = [
        text("a", 104),
        text("a", 84),
        text("b", 104),
        text("b", 83),
        (None, text("a", 104)),
        (0, text("a", 104)),
    ]
    assert rows(find_near_duplicate_groups(documents(spark, texts))) == [
        (None, 100, None, True),
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


def test_large_group_averages_fewer_than_two_tiles_per_member(spark):
    texts = [f"{text('hot', 100)} ending{n}" for n in range(1_500)] + [
        text("hot", 100)
    ] * 500
    docs = build.with_conflicting_columns(
        documents(spark, [*texts, (0, texts[0]), (None, texts[0])])
    )
    with patch.object(
        near_duplicates, "_links", wraps=near_duplicates._links
    ) as links_spy:
        deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id")) == [(None,), (0,)]
    assert sum(call.args[0].count() for call in links_spy.call_args_list) < 2 * 1_500


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(min_percent=20, sketch_size=16)


def test_sample_matches_sql(spark, sample_data):
    groups = plans.near_duplicate_groups(spark, sample_data)
    build.assert_columns_match_sql(groups, sample_data, plans.NEAR_DUPLICATE_GROUPS_SQL)
