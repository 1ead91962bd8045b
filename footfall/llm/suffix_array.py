"""Suffix array construction for one bucket of text, using two-stage sorting.

Only S-type suffixes (those smaller than the next suffix) are sorted by comparing bytes. L-type
suffixes with the same first byte sort in the order of their successors, so a single scan of the
buckets induces their positions (Itoh and Tanaka, "An Efficient Method for in Memory Construction of
Suffix Arrays", 1999). Suffixes are ordered by their first `depth` bytes, zero-padded at the end.
"""

from __future__ import annotations

import numpy as np

from footfall.llm.arrays import sizes_to_bounds, group_start_mask, sliding_int64_view


def _s_type_mask(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: a run of equal bytes is S-type if the byte after it is larger."""
    run_starts = np.flatnonzero(group_start_mask(symbols))
    runs = symbols[run_starts]
    return np.repeat(
        runs <= np.append(runs[1:], 0), np.diff(run_starts, append=len(symbols))
    )


def _radix_sort_suffixes(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes in place with an MSD radix sort, refining only the tied groups on each pass."""
    windows = sliding_int64_view(data, ">u8", depth)
    step = (64 - len(suffixes).bit_length()) // 8
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    for offset in range(0, depth, step):
        tied_suffixes = suffixes[tied]
        keys = (group_ids << 8 * step) | (
            windows[tied_suffixes + offset] >> 64 - 8 * step
        )
        order = np.argsort(keys, stable=offset > 0)
        suffixes[tied] = tied_suffixes[order]
        is_group_start = group_start_mask(keys[order])
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        if not len(tied):
            break
    return suffixes


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, sorted by their first `depth` bytes."""
    symbols = np.frombuffer(data, np.uint8)
    is_s_type = _s_type_mask(symbols)
    bucket_bounds = sizes_to_bounds(np.bincount(symbols, minlength=256))
    order = np.empty(len(symbols), np.int64)

    # Place the sorted S-type suffixes at the end of each symbol's bucket.
    s_suffixes = _radix_sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(symbols[s_suffixes], minlength=256)
    s_starts = bucket_bounds[1:] - s_counts
    shifts = s_starts - sizes_to_bounds(s_counts)[:-1]
    order[np.arange(len(s_suffixes)) + np.repeat(shifts, s_counts)] = s_suffixes

    heads = bucket_bounds[:-1].copy()

    def induce(sorted_suffixes: np.ndarray) -> None:
        """Insert the L-type predecessors of `sorted_suffixes` at the heads of their buckets."""
        previous = sorted_suffixes[sorted_suffixes > 0] - 1
        previous = previous[~is_s_type[previous]]
        first_symbols = symbols[previous]
        counts = np.bincount(first_symbols, minlength=256)
        indices = np.arange(len(previous)) + np.repeat(
            heads - sizes_to_bounds(counts)[:-1], counts
        )
        order[indices] = previous[np.argsort(first_symbols, stable=True)]
        heads[:] += counts

    induce(np.array([len(symbols)]))
    for symbol in np.flatnonzero(np.diff(bucket_bounds)):
        cursor = bucket_bounds[symbol]
        while cursor < heads[symbol]:
            start, cursor = cursor, heads[symbol]
            induce(order[start:cursor])
        induce(order[s_starts[symbol] : bucket_bounds[symbol + 1]])
    return order


def lcp_array(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to `depth`."""
    windows = sliding_int64_view(data, "<u8", depth)
    lengths = np.zeros(len(suffixes), np.int64)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            windows[suffixes[matching] + offset]
            ^ windows[suffixes[matching - 1] + offset]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - 1))
        lengths[matching] += trailing_zeros // 8
        matching = matching[diff_bits == 0]
    remaining_bytes = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lengths, np.minimum(remaining_bytes, depth))
