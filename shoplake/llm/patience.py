"""Patience diff: anchor two sequences on items that occur exactly once in each, then align the gaps between anchors."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def find_common_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks of ``a`` and ``b`` in order, as ``(a_start, b_start, length)`` tuples."""
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(_align_sequences(a, b)):
        if blocks and i - blocks[-1][0] == j - blocks[-1][1] == blocks[-1][2]:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def _align_sequences(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Pair]:
    matches, regions = [], [(0, len(a), 0, len(b))]
    while regions:
        a_start, a_end, b_start, b_end = regions.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        relative_anchors = _longest_increasing_subsequence(
            _find_rarest_pairs(a[a_start:a_end], b[b_start:b_end])
        )
        if anchors := [(a_start + i, b_start + j) for i, j in relative_anchors]:
            matches += anchors
            gaps = zip(
                [(a_start - 1, b_start - 1), *anchors], [*anchors, (a_end, b_end)]
            )
            regions += [
                (i + 1, next_i, j + 1, next_j) for (i, j), (next_i, next_j) in gaps
            ]
    return matches


def _find_rarest_pairs(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of items unique in both sequences, falling back to first occurrences of the rarest shared items."""
    if not (shared_items := set(a).intersection(b)):
        return []
    counts = Counter(
        item for sequence in (a, b) for item in sequence if item in shared_items
    )
    min_count = min(counts.values())
    first_index_a, first_index_b = (
        {item: i for i, item in reversed(list(enumerate(sequence)))}
        for sequence in (a, b)
    )
    return sorted(
        (first_index_a[item], first_index_b[item])
        for item, count in counts.items()
        if count == min_count
    )


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile_index - 1] if pile_index else None
        pile_tops[pile_index : pile_index + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and (pair := predecessors[subsequence[-1]]):
        subsequence.append(pair)
    return subsequence[::-1]
