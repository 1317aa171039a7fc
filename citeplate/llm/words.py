"""Tokenize batches of texts into flat, dictionary-encoded word arrays for the Python operators.

Values that depend only on the word are computed once per distinct word in the batch.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text a task processes at once, unless a single text is longer. The arrays use about 25 times as much memory.
CHUNK_BYTES = 2 * 1024 * 1024

_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, split on ASCII whitespace."""

    vocabulary: pa.Array
    codes: np.ndarray
    """Index of each word in ``vocabulary``."""
    rows: np.ndarray
    """Index of the text that each word belongs to."""
    offsets: np.ndarray
    """Start offset of each text's words, followed by the end offset of the last text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        row_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            codes[is_word],
            row_indices,
            np.searchsorted(row_indices, np.arange(len(texts) + 1)),
        )

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """Word count of each text."""
        return np.diff(self.offsets)

    def each(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return np.asarray(vocab_values)[self.codes]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.offsets[self.rows + 1] - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return self.each(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
            )
        )


def span_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a signed 64-bit rolling hash of each word span, in time independent of span length."""
    powers = np.cumprod(np.full(len(word_hashes), _MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(_MULTIPLIER, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    hashes = (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
        starts
    ]
    # Overlapping spans have correlated sums; bit mixing makes their sort order effectively random.
    for _ in range(2):
        hashes ^= hashes >> 32
        hashes *= np.uint64(_MULTIPLIER)
    return hashes.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a batch of about ``CHUNK_BYTES`` each, without splitting a text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into ``chunks`` by the size of their ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunks(batch["text"]))


def chunk_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Like ``chunk_batches``, but never split a group.

    Rows must be sorted by the integer column ``key``, and groups must be small.
    """
    pending = []
    for chunk in chunk_batches(batches):
        batch = pa.concat_batches([*pending, chunk])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def make_text_udf(
    func: Callable[..., Mapping[str, pa.Array | np.ndarray]], schema: str
) -> Callable[..., Column]:
    """Build a struct-valued Arrow UDF that applies ``func`` to ``chunks`` of a text column and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns)) for chunk in chunks(columns[0])
        )
        return pa.concat_arrays(
            [pa.record_batch(dict(result)).to_struct_array() for result in results]
        )

    return arrow_udf(apply, f"struct<{schema}>")


def build_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
