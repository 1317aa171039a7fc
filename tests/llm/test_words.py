"""Tests for word tokenization and the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from citeplate.llm import corpus, words
from citeplate.llm.words import Words, span_hashes
from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab \n\xa0é")))
def test_tokenization_matches_regex_reference(texts):
    tokenized = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    assert [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == list(map(words_of, texts))


def test_span_hash_is_batch_independent_and_order_sensitive():
    def hash_spans(text, starts):
        return span_hashes(
            Words.of(pa.array([text])).hashes(), np.array(starts), 3
        ).tolist()

    original_hash, reordered_hash = hash_spans("a b c b a c", [0, 3])
    assert [original_hash] == hash_spans("z y a b c", [2]) != [reordered_hash]


def test_chunks_are_bounded_but_never_split_a_text(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 4)
    texts = pa.array(["ab", None, "cd", "far too long", "e"])
    assert [texts[chunk].to_pylist() for chunk in words.chunks(texts)] == [
        ["ab", None, "cd"],
        ["far too long"],
        ["e"],
    ]


def test_deduplicate_by_id_removes_duplicates_and_keeps_null_ids(spark, either_size):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (1, "b"), (1, None), (2, "c"), (None, "d"), (None, "d")]
        )
    )
    deduplicated_df = corpus.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "d"),
        (None, "d"),
        (1, "b"),
        (2, "c"),
    ]


def test_labelled_sample_is_bounded_deterministic_and_skips_null_labels(spark):
    docs_df = documents(spark, ["text"] * 300)
    labels_df = make_df(
        spark,
        [(n, n % 3 or None) for n in range(300)] + [(None, 1)],
        "doc_id bigint, mark int",
    )
    sample = rows(corpus.sample_labelled_documents(docs_df, labels_df, "mark", 40))

    assert len(sample) == 40
    assert all(doc_id % 3 and label == 1 for doc_id, _, label in sample)
    assert (
        rows(
            corpus.sample_labelled_documents(
                docs_df, labels_df.repartition(3), "mark", 40
            )
        )
        == sample
    )
