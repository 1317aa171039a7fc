"""Fuzzy-match words against lexicon terms by running Levenshtein automata over a trie.

Each word has a nondeterministic automaton that accepts the strings within edit distance k. Its states fit
in one bitmask per edit count (Wu and Manber, "Fast text searching allowing errors", CACM 1992).
The trie is traversed once for a whole batch of words: each edge feeds its character to the automata that
are still active, and a branch is pruned as soon as none remain.

A short term is one edit away from many ordinary words, so its only accepted misspellings are those that
mask one letter with a symbol or a digit. These variants are few enough to store in a lookup table.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Symbols used to mask letters.
MASKING_SIGNS = "*@$!#%"
# Minimum term lengths for allowing one and two edits, respectively.
EDIT_LENGTHS = (5, 9)
# The automaton states of the longest matchable word must fit in 32 bits.
MAX_TERM_CHARS = 31 - len(EDIT_LENGTHS)
# Words are matched in batches so that their character bitmasks use at most this many integers.
MAX_MASKS = 4_000_000


def allowed_edits(term: str) -> int:
    return sum(len(term) >= min_length for min_length in EDIT_LENGTHS)


def _generate_masked_variants(term: str) -> list[str]:
    """Return the variants with one letter masked, if the term has no ``allowed_edits`` and at least two letters."""
    letter_positions = [pos for pos, char in enumerate(term) if char.isalpha()]
    if allowed_edits(term) or len(letter_positions) < 2:
        return []
    return [
        term[:pos] + symbol + term[pos + 1 :]
        for pos in letter_positions
        for symbol in MASKING_SIGNS + string.digits
    ]


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    term: int | None = None
    edits: int = 0
    """Maximum edit distance allowed by any term at or below this node."""


class Trie:
    """A trie of distinct terms, each 1 to ``MAX_TERM_CHARS`` characters long."""

    def __init__(self, terms: Sequence[str]):
        if invalid_terms := [
            term for term in terms if not 0 < len(term) <= MAX_TERM_CHARS
        ]:
            raise ValueError(
                f"a term must have 1 to {MAX_TERM_CHARS} characters, unlike {invalid_terms[0]!r}"
            )
        self.terms = list(terms)
        self._letters = np.array(
            sorted({ord(char) for term in terms for char in term}), np.uint32
        )
        self._shortest = min(
            (len(term) - allowed_edits(term) for term in terms), default=1
        )
        self._longest = max(
            (len(term) + allowed_edits(term) for term in terms), default=0
        )
        self._root = _Node()
        self._masked: dict[str, list[int]] = {}
        for term_index, term in enumerate(terms):
            node = self._root
            for char_index in np.searchsorted(
                self._letters, list(map(ord, term))
            ).tolist():
                node = node.children.setdefault(char_index, _Node())
                node.edits = max(node.edits, allowed_edits(term))
            node.term = term_index
            for variant in _generate_masked_variants(term):
                self._masked.setdefault(variant, []).append(term_index)

    def search(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word indices, term indices and edit distances for masked matches and those within ``allowed_edits``."""
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(
            (lengths >= self._shortest) & (lengths <= self._longest)
        )
        matches = [self.search_masked(words)]
        batch_size = MAX_MASKS // (len(self._letters) + 1)
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            for matched, term_index, edits in self._walk(
                words.take(batch), lengths[batch].astype(np.uint32)
            ):
                matches.append(
                    np.stack([batch[matched], np.full(len(matched), term_index), edits])
                )
        return tuple(np.concatenate(matches, axis=1))

    def search_masked(self, words: pa.Array) -> np.ndarray:
        """Return word indices, term indices and edit distances for words that mask one letter of a short term."""
        word_indices = np.flatnonzero(
            np.asarray(pc.is_in(words, pa.array(list(self._masked), words.type)))
        )
        variants = zip(word_indices, words.take(word_indices).to_pylist())
        matches = [
            (word_index, term_index, 1)
            for word_index, variant in variants
            for term_index in self._masked[variant]
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _walk(self, words: pa.Array, lengths: np.ndarray):
        """Traverse the trie, yielding the matching word indices, term index and edit distances at each term reached.

        Bit i of ``states[e]`` is set if the current trie prefix is within e edits of the word's first i characters.
        """
        masks = self._letter_masks(words, lengths)
        initial_states = np.array(
            [[(2 << edits) - 1] for edits in range(len(EDIT_LENGTHS) + 1)], np.uint32
        )
        stack = [
            (
                self._root,
                np.arange(len(words)),
                np.broadcast_to(initial_states, (len(initial_states), len(words))),
            )
        ]
        while stack:
            parent, parent_active, parent_states = stack.pop()
            for char_index, node in parent.children.items():
                states = _advance_states(
                    parent_states[: node.edits + 1],
                    masks[char_index].take(parent_active),
                )
                still_active = np.flatnonzero(states[-1])
                if not len(still_active):
                    continue
                active = parent_active
                if len(still_active) < len(active):
                    active = active.take(still_active)
                    states = states.take(still_active, axis=1)
                stack.append((node, active, states))
                if node.term is not None:
                    accept_bits = (
                        states[: allowed_edits(self.terms[node.term]) + 1]
                        >> lengths[active]
                        & 1
                    )
                    matched = np.flatnonzero(accept_bits[-1])
                    yield active[matched], node.term, accept_bits[:, matched].argmax(
                        axis=0
                    )

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """For each trie character and word, return a bitmask of the positions where the character occurs."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
        )[0].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_indices = np.full(
            max(code_points.max(), self._letters.max()) + 1, len(self._letters)
        )
        char_indices[self._letters] = np.arange(len(self._letters))
        masks = np.zeros((len(self._letters) + 1, len(words)), np.uint32)
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        for pos in range(lengths.max()):
            word_indices = np.flatnonzero(lengths > pos)
            masks[
                char_indices[code_points[starts[word_indices] + pos]], word_indices
            ] |= (2 << pos)
        return masks


def _advance_states(states: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Advance the automata by one character, applying match, insertion, substitution and deletion transitions."""
    next_states = states << 1 & mask
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states
