"""Patience diff: align two sequences on the lines that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching lines, increasing in both sequences.

    The common prefix and suffix are matched first. The longest increasing subsequence of lines unique in both
    sequences provides the anchors, and the gaps between anchors are aligned in the same way.
    """
    matches = []
    stack = [(0, len(left), 0, len(right))]
    while stack:
        left_start, left_end, right_start, right_end = stack.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start, right_start = left_start + 1, right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue
        anchors = _longest_increasing_subsequence(
            _anchor_candidates(left[left_start:left_end], right[right_start:right_end])
        )
        anchors = [
            (left_start + left_idx, right_start + right_idx)
            for left_idx, right_idx in anchors
        ]
        matches += anchors
        boundaries = (
            [(left_start - 1, right_start - 1), *anchors, (left_end, right_end)]
            if anchors
            else []
        )
        stack += [
            (low[0] + 1, high[0], low[1] + 1, high[1])
            for low, high in zip(boundaries, boundaries[1:])
        ]
    return sorted(matches)


def align_with_moves(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Match]:
    """Extend `align` with matches for the lines of `left` that it skipped because they were moved or duplicated.

    Each such line extends the previous line's match if possible, and otherwise matches its first occurrence in `right`.
    """
    matches = dict(align(left, right))
    first_indices = {
        line: right_idx for right_idx, line in reversed(list(enumerate(right)))
    }
    for left_idx, line in enumerate(left):
        if left_idx not in matches and line in first_indices:
            next_idx = matches.get(left_idx - 1, len(right)) + 1
            matches[left_idx] = (
                next_idx
                if next_idx < len(right) and right[next_idx] == line
                else first_indices[line]
            )
    return sorted(matches.items())


def _anchor_candidates(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Match]:
    """Match lines that are unique in both sequences. If there are none, pair the k-th occurrences of each line."""
    left_counts, left_indices = _index_occurrences(left)
    right_counts, right_indices = _index_occurrences(right)
    pairs = [
        (left_idx, right_indices[key])
        for key, left_idx in left_indices.items()
        if key in right_indices
    ]
    return [
        pair
        for pair in pairs
        if left_counts[left[pair[0]]] == right_counts[left[pair[0]]] == 1
    ] or pairs


def _index_occurrences(
    lines: Sequence[Hashable],
) -> tuple[Counter, dict[tuple[Hashable, int], int]]:
    counts, indices = Counter(), {}
    for idx, line in enumerate(lines):
        counts[line] += 1
        indices[line, counts[line]] = idx
    return counts, indices


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right indices, using patience sorting with back-pointers."""
    tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
