"""Word-level relative Lempel-Ziv (RLZ) parsing of the texts in one reference block.

Based on Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes for large-scale storage and
retrieval" (SPIRE 2010). Each text is parsed from left to right into literals and factors, where a factor is a
span of words that also occurs elsewhere in the block. Parsing is vectorized across all texts.
"""

from typing import NamedTuple

import numpy as np

from citeplate.llm.words import Words, span_hashes


class Factors(NamedTuple):
    """Word spans that equal the corresponding spans at ``sources``. Positions index into ``Words.codes``."""

    starts: np.ndarray
    lengths: np.ndarray
    sources: np.ndarray


class ReferenceBlock:
    """A block of texts with a hash index over their sliding windows of ``window`` words.

    The index chains windows with the same hash in a circular linked list. It only supplies candidate sources:
    matches are always verified word by word, so a hash collision costs time but never changes the result.
    """

    def __init__(self, words: Words, window: int):
        self._words = words
        self._window = window
        self._remaining = words.remaining()
        starts = np.flatnonzero(self._remaining >= window)
        hashes = span_hashes(words.hashes(), starts, window)
        order = np.argsort(hashes)
        self._sorted_starts = starts[order]
        self._sorted_hashes = hashes[order]

        self._is_first = np.ones(len(starts), bool)
        self._is_first[1:] = self._sorted_hashes[1:] != self._sorted_hashes[:-1]
        next_starts = np.roll(self._sorted_starts, -1)
        next_starts[np.roll(self._is_first, -1)] = self._sorted_starts[self._is_first]
        self._ring = np.arange(len(words.codes))
        self._ring[self._sorted_starts] = next_starts

    def parse(self) -> Factors:
        """Return factors of at least ``window`` words that together cover every duplicated window in the block.

        A factor is extended while it matches its source. Plain greedy parsing would resume at the factor's end and
        miss a duplicate that spans that boundary, so parsing resumes at the first window that crosses it.
        """
        candidates = np.flatnonzero(self._ring != np.arange(len(self._ring)))
        candidates = np.append(candidates, len(self._ring))
        cursors = self._words.offsets[:-1]
        ends = self._words.offsets[1:]
        factor_batches = [np.empty((3, 0), np.int64)]
        while len(cursors):
            cursors = candidates[np.searchsorted(candidates, cursors)]
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
            sources, lengths = self._match(cursors)
            factor_batches.append(
                np.stack([cursors, lengths, sources])[:, lengths >= self._window]
            )
            cursors = cursors + np.maximum(lengths - self._window + 1, 1)
        return Factors(*np.concatenate(factor_batches, axis=1))

    def distinct_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return at least one start position per distinct window, and whether a duplicate of each was dropped."""
        is_duplicate = ~self._is_first
        candidates = np.flatnonzero(is_duplicate)
        starts = self._sorted_starts[candidates]
        previous_starts = self._sorted_starts[candidates - 1]
        is_duplicate[candidates] = (
            self._agreement(starts, previous_starts, self._window) == self._window
        )
        return (
            self._sorted_starts[~is_duplicate],
            np.roll(is_duplicate, -1)[~is_duplicate],
        )

    def _match(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each start, return the first source in its hash chain to match a full window, and the match length."""
        sources = self._ring[starts]
        lengths = np.zeros(len(starts), np.int64)
        pending = np.arange(len(starts))
        while len(pending):
            lengths[pending] = self._agreement(
                starts[pending], sources[pending], len(self._ring)
            )
            pending = pending[lengths[pending] < self._window]
            sources[pending] = self._ring[sources[pending]]
            pending = pending[sources[pending] != starts[pending]]
        return sources, lengths

    def _agreement(
        self, starts: np.ndarray, sources: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return each pair's common prefix length in words, capped at ``max_length`` and the end of either text."""
        lengths = np.minimum(
            np.minimum(self._remaining[starts], self._remaining[sources]), max_length
        )
        active, offset = np.arange(len(starts)), 0
        while len(active):
            is_mismatch = (
                self._words.codes[starts[active] + offset]
                != self._words.codes[sources[active] + offset]
            )
            lengths[active[is_mismatch]] = offset
            offset += 1
            active = active[lengths[active] > offset]
        return lengths
