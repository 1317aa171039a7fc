"""Word shingling, bottom-k sketches, and Jaccard similarity estimation with exact verification.

A text's shingle set contains its distinct n-grams of ``n_words`` words, with ASCII letters lowercased.
A shorter text forms a single shingle, and a text without words has no shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from citeplate.llm.words import (
    Words,
    chunk_batches_by_key,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
    make_text_udf,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection."""

    n_words: int = 5
    min_percent: int = 80
    """Minimum Jaccard similarity between two shingle sets, as a percentage."""
    sketch_size: int = 64
    miss_probability: float = 1e-7
    """Maximum sketch false-negative rate for a pair at the threshold. The rate is lower for more similar pairs."""

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )
        if not self.min_shared_values:
            raise ValueError("the sketch is too small to find such pairs that surely")

    @cached_property
    def min_shared_values(self) -> int:
        """Minimum number of the union's bottom-k hashes that near duplicates share, subject to ``miss_probability``."""
        k = self.sketch_size
        threshold = self.min_percent / 100
        tail_probability = 0.0
        for n_shared in range(k):
            tail_probability += (
                math.comb(k, n_shared)
                * threshold**n_shared
                * (1 - threshold) ** (k - n_shared)
            )
            if tail_probability > self.miss_probability:
                return n_shared
        return k

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and its bottom-k ``sketch``."""

        def compute_sketches(texts: pa.Array) -> dict[str, pa.Array]:
            shingle_sets = list(self._hashed_sets(texts))
            return {
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "sketch": _to_list_array(
                    [hashes[: self.sketch_size] for hashes in shingle_sets]
                ),
            }

        return make_text_udf(
            compute_sketches,
            "n_shingles: bigint, fingerprint: binary, sketch: array<bigint>",
        )(text)

    def hashes(self, text: Column) -> Column:
        """Return an array column of all distinct shingle hashes."""
        hashes_udf = make_text_udf(
            lambda texts: {"hashes": _to_list_array(list(self._hashed_sets(texts)))},
            "hashes: array<bigint>",
        )
        return hashes_udf(text)["hashes"]

    def is_reached(self, intersection_size, left_size, right_size):
        """Check whether the given set and intersection sizes meet the Jaccard threshold. Accepts numbers or columns."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield enough ``doc_id, other_id`` edges to connect all near duplicates within each tile.

        Input rows are ``tile, doc_id, component, is_probe, is_target, text``, sorted by tile. Each probe is
        compared only with targets in other connected components, so a tile yields fewer edges than it has rows.
        """
        for batch in chunk_batches_by_key(batches, "tile"):
            shingle_sets = list(self._hashed_sets(batch["text"]))
            starts = np.unique(batch["tile"].to_numpy(), return_index=True)[1].tolist()
            tiles = map(slice, starts, [*starts[1:], len(shingle_sets)])
            pairs = [
                np.add(pair, tile.start)
                for tile in tiles
                for pair in self._connect(batch[tile], shingle_sets[tile])
            ]
            if pairs:
                yield pa.record_batch(
                    [batch["doc_id"].take(indices) for indices in np.transpose(pairs)],
                    ["doc_id", "other_id"],
                )

    def _connect(
        self, tile: pa.RecordBatch, shingle_sets: list[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Filter each probe's candidates by sketch estimate and hash overlap, then yield pairs verified on exact shingles."""
        components = np.array(tile["component"])
        is_pending_target = np.array(tile["is_target"])
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        offsets = lengths_to_offsets(sizes)
        distinct_hashes, ranks = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        for probe in np.flatnonzero(tile["is_probe"]):
            is_pending_target[probe] = False
            candidates = np.flatnonzero(
                is_pending_target & (components != components[probe])
            )
            if not len(candidates):
                continue
            probe_ranks = ranks[offsets[probe] : offsets[probe + 1]]
            in_probe = np.zeros(len(distinct_hashes), bool)
            in_probe[probe_ranks] = True
            candidates = candidates[
                self._passes_estimate(
                    probe_ranks, in_probe, ranks, offsets[candidates], sizes[candidates]
                )
            ]
            cumulative_matches = lengths_to_offsets(
                in_probe[ranks[concat_ranges(offsets[candidates], sizes[candidates])]]
            )
            intersection_sizes = np.diff(
                cumulative_matches[lengths_to_offsets(sizes[candidates])]
            )
            for candidate in candidates[
                self.is_reached(intersection_sizes, sizes[probe], sizes[candidates])
            ]:
                if components[candidate] != components[probe] and self._holds(
                    tile["text"][probe], tile["text"][candidate]
                ):
                    components[components == components[candidate]] = components[probe]
                    yield probe, candidate

    def _passes_estimate(
        self,
        probe_ranks: np.ndarray,
        in_probe: np.ndarray,
        ranks: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidates that share enough hashes with the probe in the bottom-k sketch of their union."""
        positions = np.arange(self.sketch_size)
        sketches = ranks.take(offsets[:, None] + positions, mode="clip")
        is_shared = in_probe[sketches] & (positions < sizes[:, None])
        union_positions = (
            positions
            + np.searchsorted(probe_ranks[: self.sketch_size], sketches)
            - is_shared.cumsum(axis=1)
            + 1
        )
        n_shared = (is_shared & (union_positions < self.sketch_size)).sum(axis=1)
        n_union = np.minimum(len(probe_ranks) + sizes - n_shared, self.sketch_size)
        return n_shared * self.sketch_size >= n_union * self.min_shared_values

    def _holds(self, left_text: pa.StringScalar, right_text: pa.StringScalar) -> bool:
        left_shingles = self._exact_set(left_text.as_py())
        right_shingles = self._exact_set(right_text.as_py())
        return self.is_reached(
            len(left_shingles & right_shingles), len(left_shingles), len(right_shingles)
        )

    def _exact_set(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.n_words, len(words)))))
        )

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        words = Words.of(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, self.n_words)
        n_shingles = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        hashes = span_hashes(
            words.hashes(),
            concat_ranges(words.offsets[:-1], n_shingles),
            np.repeat(lengths, n_shingles),
        )
        for text_hashes in np.split(hashes, np.cumsum(n_shingles)[:-1]):
            text_hashes.sort()
            yield np.delete(
                text_hashes, np.flatnonzero(text_hashes[1:] == text_hashes[:-1])
            )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return build_list_array(
        lengths_to_offsets(np.fromiter(map(len, arrays), np.int64)),
        np.concatenate(arrays),
    )
