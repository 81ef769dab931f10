"""Find maximal repeats among aligned segments using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple


class RepeatLevel(NamedTuple):
    """The maximal repeats that start `depth` bytes before the segments' common anchor.

    `suffixes` is the matching slice of the suffix array, as segment indices. Each repeat is a
    (length, start, end) tuple, where `suffixes[start:end]` holds all its occurrences. Nested ranges
    come before the ranges that enclose them.
    """

    depth: int
    suffixes: list[int]
    repeats: list[tuple[int, int, int]]


def maximal_repeats(
    segments: Sequence[bytes],
    anchor_offsets: Sequence[int],
    counts: Sequence[int],
    min_length: int,
) -> Iterator[RepeatLevel]:
    """Yield the maximal repeats of at least `min_length` bytes.

    A repeat is maximal if it cannot be extended by the same byte in all its occurrences. Segment
    `i` occurs `counts[i]` times and has its anchor at `anchor_offsets[i]`. Segments are only
    compared with their anchors aligned, and segment boundaries never match.
    """
    for i, count in enumerate(counts):
        if count > 1:
            yield RepeatLevel(anchor_offsets[i], [i], [(len(segments[i]), 0, 1)])
    if len(segments) < 2:
        return

    tails = [segment[offset:] for segment, offset in zip(segments, anchor_offsets)]
    reversed_heads = [
        segment[:offset][::-1] for segment, offset in zip(segments, anchor_offsets)
    ]
    tail_order, tail_lcp = _sort_with_lcp(tails)
    head_order, head_lcp = _sort_with_lcp([reversed_heads[i] for i in tail_order])

    # Suffixes that are identical up to the anchor sort by their tails. A maximal repeat can only
    # start where the heads diverge, because elsewhere the same byte precedes all its occurrences.
    for depth, low, high in lcp_intervals(head_lcp, 0):
        ranks = sorted(head_order[low:high])
        suffixes = [tail_order[rank] for rank in ranks]
        lcp = [depth + min(tail_lcp[left:right]) for left, right in pairwise(ranks)]
        preceding_bytes = [reversed_heads[i][depth : depth + 1] for i in suffixes]
        mismatch_counts = [
            0,
            *accumulate(
                not left or left != right for left, right in pairwise(preceding_bytes)
            ),
        ]
        repeats = [
            (length, start, end)
            for length, start, end in lcp_intervals(lcp, min_length)
            if mismatch_counts[end - 1] > mismatch_counts[start]
        ]
        if repeats:
            yield RepeatLevel(depth, suffixes, repeats)


def lcp_intervals(
    lcp: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Traverse the longest common prefix (LCP) interval tree bottom-up, using a stack.

    `lcp[i]` is the LCP length of entries `i` and `i + 1`. Yields (prefix length, start, exclusive
    end) for each interval whose entries share at least `min_length` bytes.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*lcp, -1]):
        start = i
        while stack and stack[-1][0] > length:
            prefix_length, start = stack.pop()
            yield prefix_length, start, i + 1
        if length >= min_length and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def _sort_with_lcp(strings: Sequence[bytes]) -> tuple[list[int], list[int]]:
    order = sorted(range(len(strings)), key=strings.__getitem__)
    return order, [
        _common_prefix_length(strings[i], strings[j]) for i, j in pairwise(order)
    ]


def _common_prefix_length(value: bytes, other: bytes) -> int:
    length = min(len(value), len(other))
    diff_bits = int.from_bytes(value[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8
