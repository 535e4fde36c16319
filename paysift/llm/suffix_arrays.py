"""The two task-local steps of the maximal repeat search: segmenting texts and scanning a bucket.

A *window* is any substring of the minimum repeat length. Its *anchor* (minimizer) is the fixed-length substring with
the smallest hash, so equal windows have equal anchors at equal offsets. A *segment* is the union of the
consecutive windows that share one anchor. A *bucket* is the set of distinct segments with equal anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Sentinel for a suffix with no preceding byte. Treated as unequal to every value, including itself.
NO_BYTE = -1

# Any odd number with well-mixed bits works. Hash quality affects performance, not correctness.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class Segment(NamedTuple):
    """A distinct segment with its anchor offset and its occurrence count in the corpus."""

    text: bytes
    anchor: int
    copies: int


class SuffixArraySlice(NamedTuple):
    """A slice of a suffix array and its maximal repeats, listed in post-order (nested intervals first)."""

    suffixes: list[tuple[int, int]]
    """The segment index and start offset of each suffix."""
    repeats: list[tuple[int, int, int]]
    """The length of each repeat and the range of ``suffixes`` containing all its occurrences."""


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Segment the texts delimited by ``offsets`` and return each segment's row, start, end, anchor and anchor hash."""
    size = min(len(data), _WINDOW_BATCH_SIZE + min_bytes)
    powers, inverses = (
        np.cumprod(np.full(size, pow(_HASH_MULTIPLIER, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    powers *= np.uint64(_HASH_MULTIPLIER)
    positions = np.arange(size, dtype=np.uint64)
    prefix_sums = np.zeros(size + 1, np.uint64)

    runs = [np.zeros((3, 0), np.int64)]
    for base in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        chunk = data[base : base + _WINDOW_BATCH_SIZE + min_bytes - 1]
        count = len(chunk) - anchor_bytes + 1
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        hashes = (
            prefix_sums[anchor_bytes : len(chunk) + 1] - prefix_sums[:count]
        ) * inverses[:count]
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | positions[:count], min_bytes - anchor_bytes + 1
        )
        run_start = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        anchor = (minimizers[run_start] & _POSITION_MASK).astype(np.int64)
        runs.append([base + run_start, base + anchor, hashes[anchor].view(np.int64)])
    runs = np.hstack(runs)
    run_start, anchor, anchor_hash = runs[:, np.diff(runs[1], prepend=-1) != 0]

    # Discard windows that cross a text boundary.
    row = np.searchsorted(offsets, anchor, "right") - 1
    start = np.maximum(run_start, offsets[row])
    end = np.minimum(
        np.append(run_start, len(data))[1:] + min_bytes - 1, offsets[row + 1]
    )
    return [
        values[end - start >= min_bytes]
        for values in (row, start, end, anchor, anchor_hash)
    ]


def scan_bucket(
    segments: Sequence[Segment], min_bytes: int
) -> Iterator[SuffixArraySlice]:
    """Find the maximal repeats of at least ``min_bytes`` in the segments using an enhanced suffix array.

    Suffixes that share a window start at the same distance before the anchor, so the array splits into slices that can
    be sorted and scanned independently. A slice can contain a maximal repeat only where the segments' left contexts
    diverge, reading backwards from the anchor, so no other slices are built.
    """
    # Cap each segment at two copies, since further copies produce no new repeats.
    indices = [
        idx
        for idx, segment in enumerate(segments)
        for _ in range(min(segment.copies, 2))
    ]
    left_contexts = sorted(
        (segments[idx].text[: segments[idx].anchor][::-1], idx) for idx in indices
    )
    for context_length, first, end in prefix_intervals(
        [context for context, _ in left_contexts]
    ):
        starts = [
            (idx, segments[idx].anchor - context_length)
            for _, idx in left_contexts[first:end]
        ]
        sorted_suffixes = sorted(
            (segments[idx].text[start:], idx, start) for idx, start in starts
        )
        suffixes = [(idx, start) for _, idx, start in sorted_suffixes]
        prev_bytes = [
            segments[idx].text[start - 1] if start else NO_BYTE
            for idx, start in suffixes
        ]
        intervals = maximal_intervals(
            [text for text, _, _ in sorted_suffixes], prev_bytes
        )
        if repeats := [interval for interval in intervals if interval[0] >= min_bytes]:
            yield SuffixArraySlice(suffixes, repeats)


def longest_repeats(
    stretches: Iterable[SuffixArraySlice],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(segment index, start, longest repeat length)`` for each suffix that starts with a repeat."""
    for suffixes, repeats in stretches:
        max_lengths = [0] * len(suffixes)
        for length, first, end in reversed(repeats):
            max_lengths[first:end] = [length] * (end - first)
        yield from (
            (*suffix, length)
            for suffix, length in zip(suffixes, max_lengths, strict=True)
            if length
        )


def maximal_intervals(
    sorted_suffixes: Sequence[bytes], prev_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Return the left-maximal ``prefix_intervals``: those whose suffixes do not all share the same preceding byte."""
    changes = list(
        accumulate(
            (left == NO_BYTE or left != right for left, right in pairwise(prev_bytes)),
            initial=0,
        )
    )
    return (
        (lcp, first, end)
        for lcp, first, end in prefix_intervals(sorted_suffixes)
        if changes[end - 1] > changes[first]
    )


def prefix_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Traverse the longest-common-prefix (LCP) interval tree bottom-up, yielding ``(prefix length, first rank, end)``.

    Uses the stack-based algorithm of Abouelhoda et al., "Replacing suffix trees with enhanced suffix arrays" (2004).
    """
    stack = [(-1, 0)]
    for rank, lcp in enumerate(
        [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1], start=1
    ):
        first = rank - 1
        while lcp < stack[-1][0]:
            length, first = stack.pop()
            yield length, first, rank
        if lcp > stack[-1][0]:
            stack.append((lcp, first))


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix in bytes."""
    if right.startswith(left):
        return len(left)
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
