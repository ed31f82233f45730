"""Find maximal repeats in segments that share an anchor, using an enhanced suffix array (Abouelhoda et al., 2004)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for the preceding byte, used when occurrences are preceded by different bytes or a suffix starts its segment.
LEFT_DIVERSE = -1


class Suffix(NamedTuple):
    content: bytes
    segment: int
    offset: int
    preceding: int
    copies: int


class Repeat(NamedTuple):
    """A ``length``-byte prefix shared by suffixes ranked ``first`` to ``last`` that can't be extended left or right."""

    first: int
    last: int
    length: int
    occurrences: int


def common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def build_suffix_array(
    segments: Sequence[tuple[int, int, bytes, int]], min_length: int
) -> list[Suffix]:
    """Return the sorted suffixes that can start a maximal repeat, given distinct (id, anchor, content, copies) tuples.

    Equal windows have their anchor at the same offset. A repeat therefore starts either at a distance before the
    anchor where two segments diverge, or at the start of a duplicated segment. All other suffixes are skipped.
    """
    reversed_prefixes = sorted(
        content[:anchor][::-1] for _, anchor, content, _ in segments
    )
    distances = {common_prefix_length(*pair) for pair in pairwise(reversed_prefixes)}
    distances.update(anchor for _, anchor, _, copies in segments if copies > 1)
    return sorted(
        Suffix(
            content[offset:],
            segment_id,
            offset,
            content[offset - 1] if offset else LEFT_DIVERSE,
            copies,
        )
        for segment_id, anchor, content, copies in segments
        for distance in distances
        if 0 <= (offset := anchor - distance) <= len(content) - min_length
    )


def _iter_lcp_entries(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (rank, preceding byte, count, LCP with the next entry). A suffix's duplicates share one extra entry."""
    for rank, (content, _, _, preceding, copies) in enumerate(suffixes):
        if copies > 1:
            yield rank, preceding, copies - 1, len(content)
        next_content = suffixes[rank + 1].content if rank + 1 < len(suffixes) else b""
        yield rank, preceding, 1, (
            common_prefix_length(content, next_content)
            if next_content.startswith(content[:min_length])
            else 0
        )


def find_maximal_repeats(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[Repeat]:
    """Traverse the longest common prefix (LCP) interval tree bottom-up and yield the left-diverse intervals."""
    # One entry per open interval: (prefix length, first rank, preceding byte so far, occurrences so far).
    stack = [(0, 0, LEFT_DIVERSE, 0)]
    for rank, preceding, count, lcp in _iter_lcp_entries(suffixes, min_length):
        first = rank
        while stack and stack[-1][0] >= lcp:
            length, first, interval_preceding, interval_count = stack.pop()
            preceding = preceding if preceding == interval_preceding else LEFT_DIVERSE
            count = count + interval_count
            if length > lcp and preceding == LEFT_DIVERSE:
                yield Repeat(first, rank, length, count)
        stack.append((lcp, first, preceding, count))


def get_covered_ranges(
    suffixes: Sequence[Suffix], repeats: Sequence[Repeat]
) -> list[tuple[int, int, int]]:
    """Return the (segment, start, end) ranges covered by repeats.

    All repeats in a segment contain its anchor, so they merge into a single range.
    """
    max_lengths = [0] * len(suffixes)
    # Intervals are yielded in post-order, so iterating in reverse lets nested (longer) repeats overwrite their parents.
    for first, last, length, _ in reversed(repeats):
        max_lengths[first : last + 1] = [length] * (last + 1 - first)
    ranges: dict[int, tuple[int, int]] = {}
    for suffix, length in zip(suffixes, max_lengths):
        if length:
            start, end = ranges.get(suffix.segment, (suffix.offset, 0))
            ranges[suffix.segment] = min(start, suffix.offset), max(
                end, suffix.offset + length
            )
    return [(segment_id, start, end) for segment_id, (start, end) in ranges.items()]
