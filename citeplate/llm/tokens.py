"""Batch encoding of texts into token IDs with a ``tokenizers`` vocabulary."""

import itertools
import os
import string
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from citeplate.llm.words import Words, lengths_to_offsets

FOLDER_VARIABLE = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

# Limits for the per-task token ID cache. Each cached word takes about 150 bytes.
MAX_REMEMBERED_WORDS = 340_000
MAX_REMEMBERED_CHARS = 40
# Words concatenated per tokenizer call. A rare delimiter after each word marks its boundary in the token IDs.
WORDS_PER_CALL = 256
WORD_END = "~"
# A plain word is a stem of Latin-1 letters followed by optional ASCII punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

# Probe inputs used to detect which fast paths a tokenizer supports.
_PROBES = ["An", "odd", "line,", "isn't", "it", "42", "?!", "été"]
_PLAIN_PROBES = [
    "The",
    "camelCase",
    "OK?!",
    "so...",
    LETTERS,
    *(f"end{mark}" for mark in string.punctuation),
]


def read_tokenizer_json(name: str, folder: str | None = None) -> str:
    """Read the tokenizer JSON file ``name`` from ``folder``, falling back to the ``TOKENIZER_DIR`` directory."""
    return Path(folder or os.environ.get(FOLDER_VARIABLE, "."), name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Text encoder that applies no special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's token IDs are the concatenated IDs of its words. Each distinct word
    is then encoded only once, which is several times faster than encoding full texts. If the tokenizer also ignores
    case and splits on punctuation, variants of a plain word share one stem, which is passed directly to its model.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_end = self._encode([WORD_END])[0]
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_signs = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in LETTERS
        }
        self._is_by_word = self._drops_white_space()
        self._is_by_stem = self._is_by_word and self._separates_stems()
        self._remembered: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text. Null texts have no tokens."""
        if not self._is_by_word:
            return self._encode(texts.fill_null("").to_pylist())
        words = Words.of(texts)
        if self._is_by_stem:
            stems, suffixes = _split_stems_and_punctuation(words.vocabulary)
            encoded_parts = self._look_up(stems, self._encode_stems), self._look_up(
                suffixes, self._encode_words
            )
            encoded_vocab = pc.binary_join_element_wise(
                *encoded_parts, pa.scalar(b"", pa.large_binary())
            )
        else:
            encoded_vocab = self._look_up(words.vocabulary, self._encode_words)
        encoded = encoded_vocab.take(words.codes)
        lengths = words.totals(pc.binary_length(encoded).to_numpy()) // ID_TYPE.itemsize
        return (
            np.frombuffer(encoded.buffers()[2] or b"", ID_TYPE, lengths.sum()),
            lengths,
        )

    def _drops_white_space(self) -> bool:
        probe_text = "".join(
            word + sep
            for word, sep in zip(
                _PROBES, [" ", "\n", "\t", "  ", "\r\n", "\v", "\f", " "]
            )
        )
        return np.array_equal(self._encode([probe_text])[0], self._encode(_PROBES)[0])

    def _separates_stems(self) -> bool:
        if any(
            token.content[:1] in LETTERS
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        stems, suffixes = (
            part.to_pylist()
            for part in _split_stems_and_punctuation(pa.array(_PLAIN_PROBES))
        )
        joined = map(
            b"".join, zip(self._encode_stems(stems), self._encode_words(suffixes))
        )
        return list(joined) == self._encode_words(_PLAIN_PROBES)

    def _look_up(
        self, words: pa.Array, encode: Callable[[Sequence[str]], list[bytes]]
    ) -> pa.Array:
        """Return each word's token IDs as bytes. Frequent words appear early, so a full cache just stops adding entries."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._remembered.get, distinct_words)), pa.large_binary()
        )
        uncached_words = distinct_words[np.asarray(cached_ids.is_null())].tolist()
        new_ids = list(
            itertools.chain.from_iterable(
                map(encode, itertools.batched(uncached_words, WORDS_PER_CALL))
            )
        )
        cacheable = (
            (word, ids)
            for word, ids in zip(uncached_words, new_ids)
            if len(word) <= MAX_REMEMBERED_CHARS
        )
        self._remembered.update(
            itertools.islice(cacheable, MAX_REMEMBERED_WORDS - len(self._remembered))
        )
        return pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.array(new_ids, cached_ids.type)
        ).take(dict_encoded.indices)

    def _encode_stems(self, stems: Sequence[str]) -> list[bytes]:
        byte_level_stems = (
            stem if stem.isascii() else stem.translate(self._byte_signs)
            for stem in stems
        )
        tokenized = map(self._tokenizer.model.tokenize, byte_level_stems)
        return [
            struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            for tokens in tokenized
        ]

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        ids, _ = self._encode([f" {WORD_END} ".join([*words, ""])])
        ends = (
            np.flatnonzero(ids == self._word_end[0]) if len(self._word_end) == 1 else []
        )
        if len(ends) == len(words):
            starts = np.append(0, ends[:-1] + 1)
        else:
            ids, lengths = self._encode(list(words))
            starts, ends = lengths_to_offsets(lengths)[:-1], np.cumsum(lengths)
        id_bytes = ids.tobytes()
        return [
            id_bytes[start:end]
            for start, end in (
                np.column_stack([starts, ends]) * ID_TYPE.itemsize
            ).tolist()
        ]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            itertools.chain.from_iterable(id_lists), ID_TYPE
        ), np.fromiter(map(len, id_lists), np.int64)


def _split_stems_and_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split plain words into a lowercase stem and a punctuation suffix. Other words go entirely into the suffix."""
    suffixes = pc.utf8_ltrim(words, LETTERS)
    is_plain = pc.equal(pc.ascii_trim(suffixes, string.punctuation), "")
    stems = pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation))
    return pc.if_else(is_plain, stems, ""), pc.if_else(is_plain, suffixes, words)
