"""Patience diff: align two sequences on the items that occur exactly once in each."""

import bisect
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence


class SequenceIndex:
    """A positional index for aligning a long sequence with many short ones without rescanning it each time."""

    def __init__(self, items: Sequence[Hashable]):
        self._items = items
        self._places = defaultdict(list)
        for pos, item in enumerate(items):
            self._places[item].append(pos)

    def excerpt_for(
        self, query: Sequence[Hashable]
    ) -> tuple[list[int], list[Hashable]]:
        """Return the positions and items of a subsequence that aligns with ``query`` exactly as the full sequence does.

        Items missing from ``query`` only act as separators, so each run of them is collapsed to its first item.
        """
        matched_positions = [
            pos for item in set(query) for pos in self._places.get(item, ())
        ]
        positions = sorted(
            {0, *matched_positions, *(pos + 1 for pos in matched_positions)}
            - {len(self._items)}
        )
        return positions, [self._items[pos] for pos in positions]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return the position pairs of matching items, in increasing order on both sides.

    The common prefix and suffix are matched first. The longest increasing subsequence of the items that
    are unique on both sides then anchors the rest, and the gaps between anchors are aligned the same way.
    If no item is unique on both sides, items are matched by occurrence number instead.
    """
    pairs, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            pairs.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            pairs.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue
        left_index, right_index = _index_occurrences(
            left, left_start, left_end
        ), _index_occurrences(right, right_start, right_end)
        common = [key for key in left_index if key in right_index]
        unique = [
            (item, n)
            for item, n in common
            if (item, 2) not in left_index and (item, 2) not in right_index
        ]
        anchors = _longest_increasing_subsequence(
            [(left_index[key], right_index[key]) for key in unique or common]
        )
        if anchors:
            pairs += anchors
            gap_bounds = zip(
                [(left_start - 1, right_start - 1), *anchors],
                [*anchors, (left_end, right_end)],
            )
            gaps += [
                (before[0] + 1, after[0], before[1] + 1, after[1])
                for before, after in gap_bounds
            ]
    return sorted(pairs)


def _index_occurrences(
    items: Sequence[Hashable], start: int, end: int
) -> dict[tuple[Hashable, int], int]:
    """Map each ``(item, n)`` to the position of the item's nth occurrence in ``[start, end)``, in position order."""
    counts, positions = Counter(), {}
    for pos in range(start, end):
        counts[items[pos]] += 1
        positions[items[pos], counts[items[pos]]] = pos
    return positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]
