"""Patience diff: align two sequences using their common unique elements as anchors."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return the index pairs of matching elements, increasing in both sequences.

    The common prefix and suffix are matched first. The longest common subsequence of elements
    unique on both sides then provides anchors, and the gaps between them are aligned the same way.
    Gaps with no unique element fall back to the rarest elements, matched in order of occurrence.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue
        left_positions = _places(left, left_start, left_end)
        right_positions = _places(right, right_start, right_end)
        anchors = _longest_increasing_subsequence(
            _find_rarest_matches(left_positions, right_positions)
        )
        for left_index, right_index in anchors:
            gaps.append((left_start, left_index, right_start, right_index))
            left_start = left_index + 1
            right_start = right_index + 1
        if anchors:
            gaps.append((left_start, left_end, right_start, right_end))
        matches += anchors
    return sorted(matches)


def _places(
    elements: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for index in range(start, end):
        positions[elements[index]].append(index)
    return positions


def _find_rarest_matches(left: dict, right: dict) -> list[tuple[int, int]]:
    counts = {
        key: len(left[key]) + len(right[key]) for key in left.keys() & right.keys()
    }
    min_count = min(counts.values(), default=0)
    rarest = (key for key, count in counts.items() if count == min_count)
    return sorted(pair for key in rarest for pair in zip(left[key], right[key]))


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest increasing subsequence of sorted pairs by right index (patience sorting)."""
    tails: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        index = bisect_left(tails, pair[1])
        node = (pair, piles[index - 1] if index else None)
        tails[index : index + 1], piles[index : index + 1] = [pair[1]], [node]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
