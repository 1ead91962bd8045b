"""Small numpy and Arrow steps for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def extend(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences, each made longer by one element."""
    return mix64(hashes * GOLDEN_RATIO_64 + following)


def sliding_int64_view(data: bytes, dtype: str = "<u8", beyond: int = 0) -> np.ndarray:
    """The eight bytes from each position on, as a number. Zeros follow the end."""
    return np.ndarray(len(data) + beyond, dtype, data + bytes(beyond + 8), strides=(1,))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive parts of these sizes: its part, and its offset in it."""
    parts = np.repeat(np.arange(len(sizes)), sizes)
    return parts, np.arange(len(parts)) - sizes_to_bounds(sizes)[parts]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to at most `limit`, or that hold one item."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[group_start_mask(ordered)]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signed 64-bit hashes in ascending order, and the place that each came from.

    A plain sort is several times as fast as an argsort, so the places ride in the lowest bits.
    The few hashes that differ in those bits alone are put right afterwards.
    """
    low = (1 << len(hashes).bit_length()) - 1
    places = hashes & ~low
    places |= np.arange(len(hashes))
    places.sort()
    places &= low
    ordered = hashes[places]
    if np.any(ordered[1:] < ordered[:-1]):
        exact = np.argsort(ordered, stable=True)
        return ordered[exact], places[exact]
    return ordered, places


def number_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of signed 64-bit hashes, ascending, and which of them each hash is."""
    ordered, places = sort_hashes(hashes)
    first = group_start_mask(ordered)
    which = np.empty_like(places)
    which[places] = np.cumsum(first) - 1
    return ordered.compress(first), which


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """The bytes of each part of `values`."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by `key` so that no group is split; yield each with their bounds."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        starts = np.flatnonzero(group_start_mask(*columns_to_numpy(rows, *key)))
        unfinished = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
    for rows in unfinished:
        yield rows, np.array([0, len(rows)])


class HashIndex:
    """Finds hashes in a sorted array. A table of their leading bits turns most misses away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = distinct(hashes)
        bits = min(len(self.hashes).bit_length() + 6, 26)
        self._shift = 64 - bits
        self._taken = np.zeros(1 << bits, bool)
        self._taken[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in `wanted` of those that are present, and their places in `hashes`."""
        places = np.flatnonzero(self._taken[(wanted >> self._shift).view(np.int64)])
        likely = wanted[places]
        entries = np.minimum(np.searchsorted(self.hashes, likely), len(self) - 1)
        present = self.hashes[entries] == likely
        return places[present], entries[present]
