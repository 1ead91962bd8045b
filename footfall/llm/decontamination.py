"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each benchmark item is split into sliding word windows, represented as sets of (shingle, offset)
pairs. A document span that contains enough of a window's shingles must contain one of its few
rarest shingles, the window's *prefix* (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006), so only prefixes are joined with the corpus.

The benchmark is broadcast in blocks of bounded size. Each block costs one pass over the corpus to
count its shingles and one to join them. With a single block the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    to_list_array,
    sizes_to_bounds,
    expand_sizes,
    mix64,
    chunk_by_size,
)
from footfall.llm.corpus import (
    ROW_KEY,
    CachedBroadcast,
    read_corpus_table,
    row_key,
    checkpoint,
    text_bytes,
    row_struct,
)
from footfall.llm.texts import (
    NOT_ALPHANUMERIC,
    TextBatch,
    map_texts,
    shingles,
    count_entries,
)
from footfall.operators.joins import union_by_name

# A block's index is about ten times the size of its text.
MAX_BLOCK_BYTES = 16 << 20

_PAIRS_PER_BATCH = 1 << 19
_MATCHES_SCHEMA = "array<struct<start: long, end: long, item_id: string>>"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark passage.

    Each item is split into sliding windows of `window` words. If the item is shorter, or `window`
    is None, the whole item is one window. A window matches a document span of the same length if
    at least a `containment` fraction of its `shingle`-word shingles appear at the same offsets.
    """

    window: int | None = 10
    shingle: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if self.shingle < 1 or (self.window is not None and self.window < 1):
            raise ValueError("windows and shingles need at least one word")
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")


class _BenchmarkBlock:
    """Window index for a block of items. Exact word ids rule out matches from hash collisions."""

    def __init__(self, items: list[Row], config: MatchConfig):
        item_texts = pa.array([item.bytes for item in items], pa.binary())
        words = TextBatch.of(item_texts).lowered().words(NOT_ALPHANUMERIC)
        encoded = words.spelled().dictionary_encode()
        self.item_ids = pa.array([item.item_id for item in items], pa.string())
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.bounds = words.bounds

        # For each item: words per window, words per shingle, and shingles per window.
        word_counts = words.counts()
        self.size = np.minimum(word_counts, config.window or word_counts)
        self.width = np.minimum(self.size, config.shingle)
        self.shingle_count = self.size - self.width + 1
        self.required = np.ceil(self.shingle_count * config.containment - 1e-9).astype(
            np.int64
        )
        self.widths = [int(width) for width in np.unique(self.width) if width]
        self.shingles = HashIndex(self._own_shingles()[1])

    def _shingles(self, word_ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        hashes = mix64(word_ids.astype(np.uint64) + GOLDEN_RATIO_64)
        return (
            (width, *shingles(hashes, bounds, width)) for width in self.widths or [1]
        )

    def _own_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        widths = np.repeat(self.width, np.diff(self.bounds))
        shingles_by_width = [
            (starts[width_mask := widths[starts] == width], hashes[width_mask])
            for width, starts, hashes in self._shingles(self.words, self.bounds)
        ]
        return tuple(map(np.concatenate, zip(*shingles_by_width)))

    def numbered(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts and return their word ids (-1 if out of vocabulary) and text bounds."""
        words = texts.lowered().words(NOT_ALPHANUMERIC)
        return (
            pc.index_in(words.spelled(), self.vocabulary).fill_null(-1).to_numpy(),
            words.bounds,
        )

    def shared(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of this block's shingles found in the texts."""
        hits = []
        for _, starts, hashes in self._shingles(word_ids, bounds):
            hit_idx, shingle_ids = self.shingles.find(hashes)
            hits.append((starts[hit_idx], shingle_ids))
        return tuple(map(np.concatenate, zip(*hits)))

    def prefixes(self, frequencies: np.ndarray) -> np.ndarray:
        """Return postings for each window's rarest shingles: shingle, item, window start, offset."""
        starts, hashes = self._own_shingles()
        shingle_id_by_position = np.zeros(len(self.words), np.int64)
        shingle_id_by_position[starts] = self.shingles.find(hashes)[1]
        window_items, window_offsets = expand_sizes(
            np.where(self.size, np.diff(self.bounds) - self.size + 1, 0)
        )
        posting_chunks = [np.empty((4, 0), np.int32)]
        for chunk in chunk_by_size(self.shingle_count[window_items], _PAIRS_PER_BATCH):
            window_idx, offsets = expand_sizes(self.shingle_count[window_items[chunk]])
            item_idx = window_items[chunk][window_idx]
            window_start = self.bounds[item_idx] + window_offsets[chunk][window_idx]
            shingle_ids = shingle_id_by_position[window_start + offsets]
            frequency_order = np.lexsort(
                (shingle_ids, frequencies[shingle_ids], window_idx)
            )
            prefix_idx = frequency_order[
                offsets <= self.shingle_count[item_idx] - self.required[item_idx]
            ]
            posting_chunks.append(
                np.array([shingle_ids, item_idx, window_start, offsets], np.int32)[
                    :, prefix_idx
                ]
            )
        postings = np.concatenate(posting_chunks, axis=1)
        return postings[:, np.argsort(postings[0])]


class _PrefixJoin:
    """Joins texts with the prefixes of a block's windows and verifies the candidates."""

    def __init__(self, block: _BenchmarkBlock, frequencies: np.ndarray):
        self.block = block
        shingle_ids, self.items, self.starts, self.offsets = block.prefixes(frequencies)
        self.posting_bounds = np.searchsorted(
            shingle_ids, np.arange(len(block.shingles) + 1)
        )

    def _candidates(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of candidates: text, start in `word_ids`, item, start in the block."""
        positions, shingle_ids = self.block.shared(word_ids, bounds)
        posting_starts = self.posting_bounds[shingle_ids]
        posting_counts = self.posting_bounds[shingle_ids + 1] - posting_starts
        for chunk in chunk_by_size(posting_counts, _PAIRS_PER_BATCH):
            hit_idx, posting_offsets = expand_sizes(posting_counts[chunk])
            position = positions[chunk][hit_idx]
            posting_idx = posting_starts[chunk][hit_idx] + posting_offsets
            text_idx = np.searchsorted(bounds, position, "right") - 1
            start = position - self.offsets[posting_idx]
            item_idx = self.items[posting_idx]
            max_offset = (
                bounds[text_idx + 1] - bounds[text_idx] - self.block.size[item_idx]
            )
            long_enough = max_offset >= 0
            in_bounds = (start >= bounds[text_idx]) & (
                start <= bounds[text_idx] + max_offset
            )
            candidates = np.array(
                [text_idx, start, item_idx, self.starts[posting_idx]]
            )[:, long_enough & in_bounds]
            for subchunk in chunk_by_size(
                self.block.size[candidates[2]], _PAIRS_PER_BATCH
            ):
                yield candidates[:, subchunk]

    def _contained(self, word_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        block, (_, start, item_idx, window_start) = self.block, candidates
        pair_idx, offsets = expand_sizes(block.size[item_idx])
        cum_mismatches = sizes_to_bounds(
            word_ids[start[pair_idx] + offsets]
            != block.words[window_start[pair_idx] + offsets]
        )
        shingle_starts = np.flatnonzero(
            offsets < block.shingle_count[item_idx][pair_idx]
        )
        matched_starts = shingle_starts[
            cum_mismatches[
                shingle_starts + block.width[item_idx][pair_idx[shingle_starts]]
            ]
            == cum_mismatches[shingle_starts]
        ]
        return (
            np.bincount(pair_idx[matched_starts], minlength=len(item_idx))
            >= block.required[item_idx]
        )

    def search(self, texts: TextBatch) -> pa.StructArray:
        word_ids, bounds = self.block.numbered(texts)
        # Give each item a disjoint position range, with padding after each text, so a single merge
        # pass only combines spans that belong to the same item and text.
        padded_bounds = bounds + np.arange(len(bounds))
        stride = padded_bounds[-1]
        spans = [np.empty((2, 0), np.int64)]
        for candidates in self._candidates(word_ids, bounds):
            text_idx, start, item_idx, _ = candidates[
                :, self._contained(word_ids, candidates)
            ]
            span_start = item_idx * stride + start + text_idx
            spans.append(
                _merge_spans(
                    np.array([span_start, span_start + self.block.size[item_idx]])
                )
            )
        span_start, span_end = _merge_spans(np.concatenate(spans, axis=1))
        order = np.argsort(span_start % stride)
        (item_idx, position), length = (
            np.divmod(span_start[order], stride),
            (span_end - span_start)[order],
        )
        start = (
            position
            - padded_bounds[np.searchsorted(padded_bounds, position, "right") - 1]
        )
        matches = pa.StructArray.from_arrays(
            [start, start + length, self.block.item_ids.take(item_idx)],
            ["start", "end", "item_id"],
        )
        return pa.StructArray.from_arrays(
            [
                np.diff(bounds),
                to_list_array(np.searchsorted(position, padded_bounds), matches),
            ],
            ["n_words", "matches"],
        )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans. Input and output are `[starts, ends]` arrays."""
    starts, ends = np.sort(spans, axis=1)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.array([starts[is_boundary[:-1]], ends[is_boundary[1:]]])


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, max_bytes: int
) -> Iterator[list[Row]]:
    """Yield blocks of items totaling at most `max_bytes`. An oversized item gets its own block.

    Always yields at least one block, even if the benchmark is empty.
    """
    items, block_bytes = [], 0
    for item in benchmark_df.select(
        col("item_id").cast("string"), text_bytes()
    ).toLocalIterator():
        item_bytes = len(item.bytes) + len(item.item_id or "") + 1
        if items and block_bytes + item_bytes > max_bytes:
            yield items
            items, block_bytes = [], 0
        items.append(item)
        block_bytes += item_bytes
    yield items


def _build_match_column(documents_df: DataFrame, block: _BenchmarkBlock) -> Column:
    """Count the block's shingles across the corpus and return a column that runs the prefix join."""
    block_broadcast = CachedBroadcast(documents_df.sparkSession, block)

    def find_shingle_ids(texts: TextBatch) -> np.ndarray:
        return block_broadcast.value.shared(*block_broadcast.value.numbered(texts))[1]

    frequencies = count_entries(documents_df, len(block.shingles), find_shingle_ids)
    block_broadcast.destroy()
    join_broadcast = CachedBroadcast(
        documents_df.sparkSession, _PrefixJoin(block, frequencies)
    )
    return map_texts(
        lambda texts: join_broadcast.value.search(texts),
        f"n_words long, matches {_MATCHES_SCHEMA}",
    )


def _count_covered_words(matches: Column) -> Column:
    def add_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc.reach, match.end)
        word_count = acc.words + max_end - greatest(acc.reach, match.start)
        return struct(max_end.alias("reach"), word_count.alias("words"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("reach"), zero.alias("words")), add_match
    ).words


def _with_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig,
    max_block_bytes: int,
) -> DataFrame:
    """Return each document as a `row` struct, along with its `n_words` and `matches`."""
    blocks = (
        _BenchmarkBlock(items, config)
        for items in _iter_benchmark_blocks(benchmark_df, max_block_bytes)
    )
    match_col = _build_match_column(documents_df, next(blocks)).alias("found")
    matches_df = documents_df.select(row_struct(), *row_key(), match_col).select(
        "row", *ROW_KEY, "found.*"
    )
    remaining_block_dfs = [
        checkpoint(
            documents_df.select(
                *row_key(), explode(_build_match_column(documents_df, block).matches)
            )
        )
        for block in blocks
    ]
    if remaining_block_dfs:
        extra_matches_df = (
            union_by_name(remaining_block_dfs)
            .groupBy(*ROW_KEY)
            .agg(collect_set("col").alias("more"))
        )
        all_matches = coalesce(concat("matches", "more"), "matches")
        matches_df = matches_df.join(extra_matches_df, ROW_KEY, "left").withColumn(
            "matches", all_matches
        )
    return matches_df.select("row", "n_words", sort_array("matches").alias("matches"))


def find_benchmark_passages(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and benchmark `matches` for each document.

    `benchmark_df` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, with only A to Z lowercased. A match is a maximal word span
    [`start`, `end`) covered by one item's matching windows, and includes that `item_id` as a
    string. `n_hit` is the number of words covered by at least one match.

    Null and empty texts have no words and never match. Each document row is evaluated
    independently, even if its id is null or duplicated. Items with null or duplicate ids are each
    matched separately. Extra columns are ignored, and either DataFrame may be empty.
    """
    matches_df = _with_matches(
        documents_df.select("doc_id", "text"), benchmark_df, config, max_block_bytes
    )
    n_hit = _count_covered_words(col("matches")).alias("n_hit")
    return matches_df.select("row.doc_id", "n_words", n_hit, "matches")


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Drop documents matched by `find_benchmark_passages`, preserving all input columns."""
    matches_df = _with_matches(documents_df, benchmark_df, config, max_block_bytes)
    return matches_df.where(size("matches") == 0).select("row.*")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matched items, using ten-word windows."""
    matches_df = find_benchmark_passages(
        read_corpus_table(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )
    item_ids = array_sort(array_distinct(array_compact("matches.item_id")))
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
