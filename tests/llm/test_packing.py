"""Round-trip tests for sequence packing, validated against tokenizing each document separately."""

import itertools
import string
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citeplate.llm import packing, plans, tokens
from citeplate.llm.packing import OpenWindows, PackingConfig, Piece
from tests.builders import make_df
from tests.llm import texts as build
from tests.llm.texts import EDGE_CASE_TEXTS, documents, text
from tests.support import rows

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "it's ~ a~b <|endoftext|>x 12",
    "e ́ é ΟΔΟΣ Σ",
    "x" * 5_000,
]


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer_json(plans.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda doc_text: [
        *tokenizer.encode(doc_text or "", add_special_tokens=False).ids,
        plans.EOS_TOKEN_ID,
    ]


def make_pieces(lengths):
    return [
        Piece(doc_id, 0, length, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def sequence_lengths(pieces):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        pieces.select("sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id] and length > 0
        lengths[sequence_id] += length
    return sorted(lengths.values())


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    definition = tokens.read_tokenizer_json(name)
    tokenizer = Tokenizer.from_str(definition)
    encoder = tokens.Encoder(definition)
    for texts in ([text(0, 900)], [*TOKENIZER_EDGE_CASES, text(0, 1_000)], [None]):
        expected = [
            tokenizer.encode(doc_text or "", add_special_tokens=False).ids
            for doc_text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_encoding_stems_and_punctuation_matches_full_text_encoding(definition, encode):
    encoder = tokens.Encoder(definition)
    edge_cases = [
        " ",
        "\n",
        "'s",
        "'ll",
        "<|endoftext|>",
        "İ",
        "Σ",
        "\u0301",
        "\u0338",
        "\xa0",
        "×",
        "7",
        "the",
    ]
    fragments = st.one_of(
        *map(st.sampled_from, [tokens.LETTERS, string.punctuation, edge_cases, " a"])
    )

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(fragments, min_size=10, max_size=60).map("".join))
    def assert_encodings_match(doc_text):
        assert encoder.encode(pa.array([doc_text]))[0].tolist() == encode(doc_text)[:-1]

    assert_encodings_match()


@pytest.mark.parametrize("change", ["keeps case", "added token"])
def test_encoder_falls_back_to_whole_words_when_stems_tokenize_differently(
    definition, monkeypatch, change
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 3)
    tokenizer = Tokenizer.from_str(definition)
    if change == "keeps case":
        tokenizer.normalizer = None
    else:
        tokenizer.add_tokens(["kamo."])
    encoder = tokens.Encoder(tokenizer.to_str())
    sample = "Kamo kamo. KAMO, kamo Étang!"
    for _ in range(2):
        assert (
            encoder.encode(pa.array([sample]))[0].tolist()
            == tokenizer.encode(sample, add_special_tokens=False).ids
        )


def test_packing_uses_best_fit_and_evicts_fullest_window():
    windows = OpenWindows(PackingConfig(capacity=10, n_open=2, max_gap=0))
    emitted = [
        sequence
        for piece in make_pieces([6, 7, 2, 8])
        for sequence in windows.add(piece)
    ]

    assert [[piece[:3] for piece in sequence] for sequence in emitted] == [
        [(1, 0, 7), (2, 0, 2), (3, 0, 1)]
    ]
    assert [piece[:3] for piece in windows.leftovers()] == [(3, 1, 7), (0, 0, 6)]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40)), st.integers(1, 4), st.integers(0, 3))
def test_buffer_is_bounded_and_every_token_is_packed_once(lengths, n_open, max_gap):
    windows, sequences = OpenWindows(PackingConfig(16, n_open, max_gap)), []
    for piece in make_pieces(lengths):
        sequences += windows.add(piece)
        assert sum(buffered.length for buffered in windows.leftovers()) < n_open * 16
    sequences += windows.finish()

    packed = sorted(
        (p.doc_id, p.start + n)
        for p in itertools.chain(*sequences)
        for n in range(p.length)
    )
    assert packed == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]
    assert all(
        16 - max_gap <= sum(piece.length for piece in sequence) <= 16
        for sequence in sequences[:-1]
    )


def test_documents_round_trip_through_multilevel_merge(
    spark, definition, encode, monkeypatch
):
    monkeypatch.setattr(packing, "MERGE_FAN_IN", 2)
    texts = [
        *TOKENIZER_EDGE_CASES,
        text("long", 30_000),
        *(text(n % 50, n % 50) for n in range(200)),
    ]
    docs = build.with_conflicting_columns(
        documents(spark, [*texts, (20, texts[20]), (None, "no id")])
    ).repartition(4)
    pieces = packing.pack(
        docs,
        definition,
        plans.EOS_TOKEN_ID,
        PackingConfig(capacity=128, n_open=4, max_gap=2),
    )

    actual = defaultdict(list)
    for doc_id, start, doc_tokens, ids in rows(
        pieces.select("doc_id", "start", "doc_tokens", "ids")
    ):
        assert start == len(actual[doc_id, doc_tokens])
        actual[doc_id, doc_tokens] += np.frombuffer(ids, "<u4").tolist()
    expected = [*enumerate(map(encode, texts)), (None, encode("no id"))]
    assert actual == {(doc_id, len(ids)): ids for doc_id, ids in expected}
    assert all(126 <= length <= 128 for length in sequence_lengths(pieces)[1:])


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    piece_rows = [
        (1, 2, 1, to_bytes(5)),
        (1, 0, 2, to_bytes(3, 4)),
        (2, 0, 2, to_bytes(6, 7)),
    ]
    pieces = make_df(
        spark, piece_rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert rows(packing.assemble_sequences(pieces, 5, pad_id=9)) == [
        (1, 3, [0, 2], to_bytes(3, 4, 5, 9, 9)),
        (2, 2, [0], to_bytes(6, 7)),
    ]


def test_empty_input_returns_no_pieces(spark, definition):
    assert (
        rows(packing.pack(documents(spark, []), definition, plans.EOS_TOKEN_ID)) == []
    )


def test_sample_is_packed_losslessly_with_little_padding(spark, sample_data, encode):
    doc_rows = (
        build.connect(sample_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = {
        doc_id: np.array(encode(doc_text), "<u4") for doc_id, doc_text in doc_rows
    }
    pieces = plans.packed_pieces(spark, sample_data)

    for doc_id, start, length, checksum, doc_tokens, _, _ in rows(pieces):
        assert (checksum, doc_tokens) == (
            zlib.crc32(expected[doc_id][start : start + length]),
            len(expected[doc_id]),
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, expected.values())) > 0.99 * 2048 * len(lengths)
    assert max(lengths) <= 2048
