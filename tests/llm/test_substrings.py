"""Tests for duplicate span removal, validated against brute-force counts of every sliding window."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeplate.llm import lempel_ziv, plans, substrings
from citeplate.llm.words import Words, concat_ranges, span_hashes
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

SHORT_TEXTS = st.lists(
    st.lists(st.sampled_from("ab"), max_size=14).map(" ".join), min_size=1, max_size=4
)


def sliding_windows(words, window):
    return [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]


def find_duplicated_positions(texts, window):
    doc_ngrams = [sliding_windows(words_of(doc_text), window) for doc_text in texts]
    counts = Counter(ngram for doc in doc_ngrams for ngram in doc)
    return [
        {
            i + n
            for i, ngram in enumerate(doc)
            if counts[ngram] > 1
            for n in range(window)
        }
        for doc in doc_ngrams
    ]


@settings(database=None, deadline=None)
@given(SHORT_TEXTS, st.integers(1, 5), st.sampled_from([2, 2**62]))
def test_lz_factors_cover_exactly_the_duplicates_despite_hash_collisions(
    texts, window, n_hashes
):
    words = Words.of(pa.array(texts))
    with patch.object(
        lempel_ziv, "span_hashes", lambda *args: span_hashes(*args) % n_hashes
    ):
        block = lempel_ziv.ReferenceBlock(words, window)
    starts, lengths, sources = block.parse()

    assert np.array_equal(
        words.codes[concat_ranges(starts, lengths)],
        words.codes[concat_ranges(sources, lengths)],
    )
    assert (starts != sources).all()
    expected = {
        offset + pos
        for offset, positions in zip(
            words.offsets, find_duplicated_positions(texts, window)
        )
        for pos in positions
    }
    assert set(concat_ranges(starts, lengths)) == expected
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    distinct_ngrams = {
        tuple(decoded_words[start : start + window])
        for start in block.distinct_windows()[0]
    }
    assert distinct_ngrams == {
        ngram
        for doc_text in texts
        for ngram in sliding_windows(doc_text.split(), window)
    }


def test_finds_duplicate_that_crosses_factor_boundary():
    starts, lengths, _ = lempel_ziv.ReferenceBlock(
        Words.of(pa.array(["a b c d e", "a b c d", "c d e"])), 3
    ).parse()
    assert [(start, length) for start, length in zip(starts, lengths) if start < 5] == [
        (0, 4),
        (2, 3),
    ]


@pytest.mark.parametrize("words_per_block", [100_000, 25])
def test_span_removal_matches_brute_force(spark, monkeypatch, words_per_block):
    monkeypatch.setattr(substrings, "WORDS_PER_BLOCK", words_per_block)
    passage = generate_words("passage", 30)
    long_doc = generate_words("long", 400_000)
    word_lists = [
        generate_words(n // 2, n) + passage[n % 5 : 30 - n % 7] + generate_words(-n, 9)
        for n in range(40)
    ]
    word_lists += [
        mutate_words(passage, 9, 19),
        ["same"] * 11,
        ["alone"] * 10,
        generate_words("twice", 10) * 2,
        long_doc,
        long_doc[-12:],
    ]
    word_lists += [
        ["again"] * 5_000,
        generate_words("cycle", 3) * 400 + generate_words("after", 20),
        generate_words("short cycle", 2) * 6,
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    actual = rows(substrings.remove_duplicate_spans(documents(spark, texts), window=10))

    for (_, deduped, n_words, n_removed), original, duplicated in zip(
        actual, texts, find_duplicated_positions(texts, 10), strict=True
    ):
        assert words_of(deduped) == [
            word for pos, word in enumerate(words_of(original)) if pos not in duplicated
        ]
        assert (n_words, n_removed) == (len(words_of(original)), len(duplicated))
        assert duplicated or deduped == original


def test_text_of_one_repeated_word_is_not_copied_per_window():
    [segments] = substrings._split_into_segments(
        [pa.record_batch({"doc_id": [1], "text": ["again " * 100_000]})], window=35
    )
    assert sum(segments["n_words"].to_pylist()) < 130_000


def test_preserves_whitespace_and_columns_and_ignores_matches_from_duplicate_or_null_ids(
    spark,
):
    doc_text = text("own", 5)
    docs = documents(
        spark,
        [
            (1, " Top\n\na b\tc end\n"),
            (2, "a b c"),
            (3, doc_text),
            (3, doc_text),
            (None, doc_text),
        ],
    )
    docs = build.with_conflicting_columns(docs.selectExpr("*", "0L AS n_chars"))
    result = substrings.remove_duplicate_spans(docs, window=3)

    assert rows(
        result.select("doc_id", "text", "n_chars", "n_words", "n_removed", "edit")
    ) == [
        (None, doc_text, len(doc_text), 5, 0, "edit"),
        (1, " Top\n\nend\n", 10, 5, 3, "edit"),
        (2, "", 0, 3, 3, "edit"),
        (3, doc_text, len(doc_text), 5, 0, "edit"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(substrings.remove_duplicate_spans(documents(spark, []))) == []


def test_sample_matches_sql(spark, sample_data):
    result = plans.repeated_passages(spark, sample_data)
    build.assert_columns_match_sql(result, sample_data, plans.REPEATED_PASSAGES_SQL)
