"""Flat-array batches of texts and words, and Arrow helpers for processing them in Spark tasks."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_bounds,
    sliding_int64_view,
    expand_sizes,
    mix64,
    columns_to_numpy,
    chunk_by_size,
)
from footfall.llm.corpus import text_bytes

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Bytes of text a task processes at a time, so that its arrays stay small and fit in the CPU cache.
SLICE_BYTES = 1 << 19

_LEADING_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


class TextBatch(NamedTuple):
    """Texts stored in one contiguous buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a binary column, which must not contain nulls."""
        offsets = _offsets(column)
        data = memoryview(column.buffers()[2] or b"")[offsets[0] : offsets[-1]]
        return cls(bytes(data), offsets - offsets[0])

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.bounds)

    def words(self, separators: bytes, splits: np.ndarray | None = None) -> WordBatch:
        """Split the texts into words on `separators`, and also at the byte offsets in `splits`."""
        lookup = bytearray(b"\1" * 256)
        for code in separators:
            lookup[code] = 0
        in_word = np.frombuffer(self.data.translate(lookup), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[
            self.bounds if splits is None else np.append(self.bounds, splits)
        ] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
        return WordBatch(
            self.data, separators, starts, lengths, np.searchsorted(starts, self.bounds)
        )


class WordBatch(NamedTuple):
    """The words of a text batch: text `i` has the words at indices `bounds[i]:bounds[i + 1]`."""

    data: bytes
    separators: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def spelled(self) -> pa.BinaryArray:
        word_bytes = np.frombuffer(self.data.translate(None, self.separators), np.uint8)
        return to_binary_array(sizes_to_bounds(self.lengths), word_bytes)

    def leading(self, num_bytes: int) -> np.ndarray:
        """Pack the first `num_bytes` bytes (at most eight) of each word into an integer."""
        masks = _LEADING_BYTES[np.minimum(self.lengths, num_bytes)]
        return sliding_int64_view(self.data)[self.starts] & masks

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.leading(8) + self.lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(self.lengths > 8)
        parent_indices, chunk_indices = expand_sizes(
            (self.lengths[long_words] - 1) // 8
        )
        word_indices = long_words[parent_indices]
        byte_offsets = 8 * chunk_indices + 8
        masks = _LEADING_BYTES[np.minimum(self.lengths[word_indices] - byte_offsets, 8)]
        chunks = (
            sliding_int64_view(self.data)[self.starts[word_indices] + byte_offsets]
            & masks
        )
        np.add.at(
            hashes, word_indices, mix64(chunks + mix64(byte_offsets.view(np.uint64)))
        )
        return hashes


def _offsets(column: pa.Array) -> np.ndarray:
    dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype, column.offset + len(column) + 1)
    return offsets[column.offset :].astype(np.int64)


def shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each `width`-word shingle that lies within one text."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + num_windows]
    text_ends = np.repeat(bounds[1:], np.diff(bounds))[:num_windows]
    starts = np.flatnonzero(np.arange(width, num_windows + width) <= text_ends)
    return starts, mix64(hashes[starts])


def iter_text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Chunk a binary column by size without splitting a text, yielding (row slice, texts) pairs."""
    for row_slice in chunk_by_size(np.diff(_offsets(column)), slice_bytes):
        yield row_slice, TextBatch.of(column[row_slice])


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield slices of a task's record batches, each paired with the texts in its `bytes` column."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["bytes"], slice_bytes):
            yield batch[row_slice], texts
    _release_memory()


def _release_memory() -> None:
    """Release freed memory to the OS, so that an idle worker doesn't hold it in later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_texts(
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of the `text` column as an Arrow UDF that returns `return_type`."""

    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for _, texts in iter_text_slices(column, slice_bytes)]
        )

    # Mark the UDF nondeterministic, or Catalyst would re-evaluate it for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(text_bytes())


def count_entries(
    documents: DataFrame,
    num_entries: int,
    extract_entries: Callable[[TextBatch], np.ndarray],
) -> np.ndarray:
    """Count each entry index below `num_entries` across all documents, pre-aggregating per task."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_entries, np.int64)
        for _, texts in iter_batch_slices(batches):
            np.add.at(counts, extract_entries(texts), 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"entry": seen, "times": counts[seen]})

    partial_counts = documents.select(text_bytes()).mapInArrow(
        count_partition, "entry long, times long"
    )
    merged_counts = partial_counts.groupBy("entry").agg(F.sum("times").alias("times"))
    entries, entry_counts = columns_to_numpy(merged_counts.toArrow(), "entry", "times")
    totals = np.zeros(num_entries, np.int64)
    totals[entries] = entry_counts
    return totals
