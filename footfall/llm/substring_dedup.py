"""Exact substring deduplication using suffix arrays over size-bounded buckets.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the smallest
hash of its byte n-grams, so identical windows have the same anchor. A *segment* is a run of
consecutive windows that share an anchor.

1. Count anchors. A segment whose anchor occurs only once contains no duplicates and skips the
   suffix sort.
2. Bucket the remaining segments by anchor to co-locate identical windows, keeping only the first
   of any identical segments. Segments with a skewed anchor are split again using longer n-grams.
3. Build a suffix array per bucket to group identical windows and find each first occurrence.
4. Remove every window that is not a first occurrence from its text.

Hashes are used only for partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    first,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from footfall.functions.logic import let
from footfall.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    group_start_mask,
    sliding_int64_view,
    expand_sizes,
    extend,
    mix64,
    columns_to_numpy,
)
from footfall.llm.corpus import (
    ROW_KEY,
    read_corpus_table,
    row_key,
    checkpoint,
    checkpoint_with_totals,
    text_bytes,
)
from footfall.llm.suffix_array import lcp_array, suffix_array
from footfall.llm.texts import TextBatch, iter_batch_slices
from footfall.operators.columns import with_computed_once
from footfall.operators.joins import union_by_name

MIN_REPEAT_BYTES = 100

# Longer n-grams are more likely to be unique, while shorter ones produce fewer segments.
_INITIAL_GRAM_RATIO = 0.32
_WINDOWS_PER_BATCH = 1 << 15
_MAX_SEGMENT_WINDOWS = 128
_BUCKET_BYTES = 1 << 19
_RUNS_SCHEMA = "place long, variant long, start int, end int"


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _gram_hashes(data: bytes, gram_size: int) -> np.ndarray:
    if gram_size < 8:
        return _widen_windows(
            mix64(np.frombuffer(data, np.uint8).astype(np.uint64)), 1, gram_size, extend
        )
    return _widen_windows(
        mix64(sliding_int64_view(data)[:-7].copy()), 8, gram_size, extend
    )


def _iter_segments(
    texts: TextBatch, length: int, gram_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield segment arrays: text index, start offset, window count, anchor and anchor count."""
    boundaries = np.concatenate([texts.bounds, texts.bounds - length + 1])
    for offset in range(0, len(texts.data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = _gram_hashes(
            texts.data[offset : offset + _WINDOWS_PER_BATCH + length - 1], gram_size
        )
        anchors = _widen_windows(hashes, 1, length - gram_size + 1, np.minimum)
        is_run_start = group_start_mask(anchors)
        is_run_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + len(anchors))]
            - offset
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        run_idx, segment_idx = expand_sizes(
            -(-np.diff(run_starts, append=len(anchors)) // _MAX_SEGMENT_WINDOWS)
        )
        starts = run_starts[run_idx] + segment_idx * _MAX_SEGMENT_WINDOWS

        # In periodic text the anchor recurs within a segment, so its windows may be duplicates.
        is_new_occurrence = hashes[length - gram_size :] == anchors
        is_new_occurrence[starts] = True
        occurrences = np.add.reduceat(is_new_occurrence, starts, dtype=np.int32)
        text_idx = np.searchsorted(texts.bounds, offset + starts, "right") - 1
        in_bounds = offset + starts + length <= texts.bounds[text_idx + 1]
        window_counts = np.diff(starts, append=len(anchors))
        columns = (
            text_idx,
            offset + starts,
            window_counts,
            anchors[starts].view(np.int64),
            occurrences,
        )
        yield tuple(column[in_bounds] for column in columns)


def _split_into_segments(
    fragments: DataFrame, length: int, gram_size: int, with_bytes: bool
) -> DataFrame:
    """Split text fragments, each with a row key, `start` and `bytes`, into segments."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_batch_slices(batches):
            place, variant, offset = columns_to_numpy(rows, *ROW_KEY, "start")
            for (
                text_idx,
                position,
                window_counts,
                anchor,
                occurrences,
            ) in _iter_segments(texts, length, gram_size):
                start = (position - texts.bounds[text_idx] + offset[text_idx]).astype(
                    np.int32
                )
                columns = {
                    "place": place[text_idx],
                    "variant": variant[text_idx],
                    "start": start,
                }
                columns |= {
                    "end": start + window_counts.astype(np.int32),
                    "anchor": anchor,
                }
                if with_bytes:
                    sizes = window_counts + length - 1
                    segment_idx, byte_idx = expand_sizes(sizes)
                    segment_bytes = np.frombuffer(texts.data, np.uint8)[
                        position[segment_idx] + byte_idx
                    ]
                    columns["bytes"] = to_binary_array(
                        sizes_to_bounds(sizes), segment_bytes
                    )
                else:
                    columns["occurrences"] = occurrences
                yield pa.record_batch(columns)

    last_field = "bytes binary" if with_bytes else "occurrences int"
    return fragments.mapInArrow(
        split_batches, f"{_RUNS_SCHEMA}, anchor long, {last_field}"
    )


def _find_first_occurrences(bucket: pa.Table, length: int) -> pa.Table:
    """Return the runs of first-occurrence windows in a bucket's segments."""
    bucket = bucket.sort_by([(name, "ascending") for name in (*ROW_KEY, "start")])
    texts = TextBatch.of(bucket["bytes"].combine_chunks())
    place, variant, start, end = columns_to_numpy(bucket, *ROW_KEY, "start", "end")
    segment_idx, offset = expand_sizes(np.diff(texts.bounds))

    suffixes = suffix_array(texts.data, length)
    windows = suffixes[(offset < (end - start)[segment_idx])[suffixes]]
    group_starts = np.flatnonzero(lcp_array(texts.data, windows, length) < length)
    # Segments are sorted in corpus order, so the minimum position is the first occurrence.
    first_pos = np.sort(np.minimum.reduceat(windows, group_starts))

    run_starts = np.flatnonzero(
        group_start_mask(first_pos - np.arange(len(first_pos)), segment_idx[first_pos])
    )
    run_segment = segment_idx[first_pos[run_starts]]
    starts = (start[run_segment] + offset[first_pos[run_starts]]).astype(np.int32)
    ends = starts + np.diff(run_starts, append=len(first_pos)).astype(np.int32)
    return pa.table(
        [place[run_segment], variant[run_segment], starts, ends],
        [*ROW_KEY, "start", "end"],
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Collect each text's disjoint runs into `starts` and `ends` arrays, merging adjacent runs."""
    starts = collect_list("start")
    ends = collect_list("end")
    return (
        runs.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(array_except(starts, ends)).alias("starts"),
            sort_array(array_except(ends, starts)).alias("ends"),
        )
    )


def _with_duplicate_spans(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add `spans` to each text: the byte ranges of window runs not covered by the merged `runs`."""
    empty_array = array().cast("array<int>")
    window_count = greatest(octet_length("bytes") - length + 1, lit(0))
    gap_starts = concat(array(lit(0)), coalesce("ends", empty_array))
    gap_ends = concat(coalesce("starts", empty_array), array(window_count))
    spans = zip_with(
        array_except(gap_starts, gap_ends),
        array_except(gap_ends, gap_starts),
        lambda start, end: struct(
            start.alias("start"), (end + length - 1).alias("end")
        ),
    )
    return with_computed_once(texts.join(runs, ROW_KEY, "left"), "spans", spans)


def _bytes_between(starts: Column, ends: Column) -> Column:
    """Return slices of the `bytes` column, reading it once because Spark copies it on each access."""
    return let(
        col("bytes"),
        lambda data: zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        ),
    )


def _build_balanced_segments(
    fragments: DataFrame, length: int, gram_size: int, max_per_anchor: int
) -> tuple[DataFrame, int]:
    """Return deduplicated segments, with skewed anchors split, and an upper bound on total bytes."""
    parts, total_bytes = [], 0
    while True:
        earliest = F.min(struct(*ROW_KEY, "start", "end")).alias("earliest")
        distinct = (
            _split_into_segments(fragments, length, gram_size, True)
            .groupBy("anchor", "bytes")
            .agg(earliest)
        )
        segments, totals = checkpoint_with_totals(
            distinct.select("anchor", "bytes", "earliest.*"),
            size=F.sum(octet_length("bytes")),
        )
        total_bytes += totals["size"]
        skewed_anchors, skew_totals = checkpoint_with_totals(
            segments.groupBy("anchor").count().where(col("count") > max_per_anchor),
            anchors=count("*"),
        )
        if gram_size == length or not skew_totals["anchors"]:
            return union_by_name([*parts, segments]), total_bytes
        parts.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        fragments = segments.join(skewed_anchors, "anchor", "left_semi")
        gram_size = length - (length - gram_size) // 4


def _remove_spans(spans: Column) -> tuple[Column, Column]:
    """Merge sorted, possibly overlapping spans, and return them with the bytes outside them."""

    def has_gap_before(i: Column) -> Column:
        return coalesce(get(spans, i - 1).end < get(spans, i).start, lit(True))

    starts = F.filter(spans.start, lambda _, i: has_gap_before(i))
    ends = F.filter(spans.end, lambda _, i: has_gap_before(i + 1))
    kept_slices = _bytes_between(
        array_prepend(ends, 0), array_append(starts, octet_length("bytes"))
    )
    removed_spans = arrays_zip(starts.alias("start"), ends.alias("end"))
    return removed_spans, concat_ws("", kept_slices.cast("array<string>")).cast(
        "binary"
    )


def remove_repeated_substrings(
    documents: DataFrame, length: int = MIN_REPEAT_BYTES, max_per_anchor: int = 1000
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans and the `kept` bytes for each input row.

    A byte of UTF-8 text is removed if it is part of a `length`-byte substring that also starts
    earlier, either in a document with a smaller id or in the same text. Substrings never cross texts
    and are matched against the original input. Spans are non-adjacent `[start, end)` ranges. They may
    split a multi-byte character, so `kept` is binary. `max_per_anchor` bounds the work per task and
    does not affect the result.

    Null texts are treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document, and each gets its result.
    Extra columns are ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    gram_size = max(1, round(length * _INITIAL_GRAM_RATIO))
    texts = documents.select("doc_id", *row_key(), text_bytes())

    full_texts = texts.select(*ROW_KEY, lit(0).alias("start"), "bytes")
    first_aggs = [first(name).alias(name) for name in (*ROW_KEY, "start", "end")]
    by_anchor = _split_into_segments(full_texts, length, gram_size, False).groupBy(
        "anchor"
    )
    unique_runs = checkpoint(
        _merge_runs(
            by_anchor.agg(F.sum("occurrences").alias("n"), *first_aggs).where("n = 1")
        )
    )

    starts = col("spans.start")
    fragments = arrays_zip(
        starts.alias("start"), _bytes_between(starts, col("spans.end")).alias("bytes")
    )
    candidates = _with_duplicate_spans(unique_runs, texts, length).select(
        *ROW_KEY, inline(fragments)
    )
    segments, total_bytes = _build_balanced_segments(
        checkpoint(candidates), length, gram_size, max_per_anchor
    )
    first_occurrences = (
        segments.withColumn(
            "bucket", pmod(xxhash64("anchor"), total_bytes // _BUCKET_BYTES + 1)
        )
        .drop("anchor")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_first_occurrences(bucket, length), _RUNS_SCHEMA
        )
    )

    exploded_unique_runs = unique_runs.select(
        *ROW_KEY, inline(arrays_zip("starts", "ends"))
    )
    merged_runs = checkpoint(_merge_runs(first_occurrences.union(exploded_unique_runs)))
    removed_spans, kept_bytes = _remove_spans(col("spans"))
    return _with_duplicate_spans(merged_runs, texts, length).select(
        "doc_id",
        octet_length("bytes").cast("long").alias("n_bytes"),
        removed_spans.alias("removed"),
        kept_bytes.alias("kept"),
    )


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document removal counts for repeats of 100+ bytes and a SHA-256 of the kept bytes."""
    return remove_repeated_substrings(read_corpus_table(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
