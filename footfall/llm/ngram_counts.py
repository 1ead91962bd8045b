"""Exact token and n-gram counts for a corpus, keyed by 64-bit hash.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
An n-gram's *context* is every token but the last. The end-of-text token also serves as the context
of each text's first word, and no n-gram extends back beyond it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, when

from footfall.llm.arrays import GOLDEN_RATIO_64, group_start_mask, extend, sort_hashes
from footfall.llm.bloom import FIELDS, Layout, LogFrequencyFilter
from footfall.llm.corpus import checkpoint, checkpoint_at, text_bytes
from footfall.llm.texts import WHITE_SPACE, TextBatch, iter_batch_slices
from footfall.operators.joins import union_by_name
from footfall.scratch import interim_folder

# Bloom filter fields for an n-gram: its count, and the number of distinct tokens that follow it.
# Every context has at least one follower, so the first level of FOLLOWERS is implicit, not stored.
TIMES, FOLLOWERS = range(FIELDS)

_END_TOKEN_HASH = GOLDEN_RATIO_64
_TOKENS_PER_FLUSH = 1 << 20
_TOKENS_PER_BUCKET = 1 << 18
# Approximate number of n-grams sampled per order to estimate the filter size.
_SIZING_SAMPLE_KEYS = 1 << 18
# The n-gram shuffle is several times larger than the input text, so count in multiple passes.
_NUM_PASSES = 3


class NgramHashes(NamedTuple):
    """Hashes of the n-gram ending at each token, its context and its last token.

    `whole` is false where the n-gram is invalid because it would cross a text boundary.
    """

    whole: np.ndarray
    keys: np.ndarray
    contexts: np.ndarray
    lasts: np.ndarray

    def where(self, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return `keys`, `contexts` and `lasts` for the valid n-grams selected by `mask`."""
        indices = np.flatnonzero(mask & self.whole)
        return tuple(column[indices] for column in self[1:])


def hash_tokens(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and each text's offset into them."""
    words = texts.lowered().words(WHITE_SPACE)
    tokens = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _ngram_keys(contexts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    return extend(contexts.view(np.uint64), lasts).view(np.int64)


def iter_higher_order_ngrams(
    tokens: np.ndarray, bounds: np.ndarray
) -> Iterator[NgramHashes]:
    """Yield bigram hashes, then trigram hashes, and so on, with signed keys and contexts."""
    is_valid = np.ones(len(tokens), bool)
    keys = tokens.view(np.int64)
    lasts = tokens.astype(np.uint32)
    while True:
        contexts = np.roll(keys, 1)
        keys = _ngram_keys(contexts, lasts)
        yield NgramHashes(is_valid, keys, contexts, lasts)
        is_valid = np.roll(is_valid, 1)
        is_valid[bounds[:-1]] = False


def _coalesce_batches(
    parts: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small column batches into larger ones to aggregate more before the shuffle."""
    buffer, buffered_rows = [], 0
    for part in parts:
        buffer.append(part)
        buffered_rows += len(part[0])
        if buffered_rows >= _TOKENS_PER_FLUSH:
            merged = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            buffered_rows = 0
            yield merged
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the hash (`key`) and count (`times`) of each distinct token."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tokens,) in _coalesce_batches(
            hash_tokens(texts)[:1] for _, texts in iter_batch_slices(batches)
        ):
            keys, counts = np.unique(tokens, return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "times": counts})

    partial_counts = documents.select(text_bytes()).mapInArrow(
        count_partition, "key long, times long"
    )
    return partial_counts.groupBy("key").agg(F.sum("times").alias("times"))


def _iter_ngrams_up_to(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, NgramHashes]]:
    """Yield `(n, hashes)` for each batch slice and each n from 2 to `order`."""
    for _, texts in iter_batch_slices(batches):
        yield from enumerate(
            islice(iter_higher_order_ngrams(*hash_tokens(texts)), order - 1), 2
        )


def estimate_insertions(
    documents: DataFrame, vocabulary: DataFrame, order: int, token_total: int
) -> int:
    """Estimate the number of levels inserted into a filter of all n-grams, using a sample of keys.

    The estimate only sets the filter's size and does not affect what is inserted.
    """
    sample_modulus = token_total // _SIZING_SAMPLE_KEYS + 1

    def count_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, ngrams in _iter_ngrams_up_to(order, batches):
            sampled_keys = ngrams.where(
                ngrams.keys // sample_modulus * sample_modulus == ngrams.keys
            )[0]
            keys, key_counts = np.unique(sampled_keys, return_counts=True)
            yield pa.record_batch(
                {"key": keys, "n": np.full(len(keys), n), "times": key_counts}
            )

    unigrams = vocabulary.where(col("key") % sample_modulus == 0).withColumn(
        "n", lit(1)
    )
    higher_order = documents.select(text_bytes()).mapInArrow(
        count_sample, "key long, n long, times long"
    )
    counts = (
        higher_order.unionByName(unigrams)
        .groupBy("key", "n")
        .agg(F.sum("times").alias("times"))
    )
    level = length(F.bin("times"))
    insertions = when(col("n") < order, 2 * level - 1).otherwise(level)
    return (counts.select(F.sum(insertions)).first()[0] or 0) * sample_modulus


def _sum_by_key(
    keys: np.ndarray, times: np.ndarray, *extra_columns: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct signed keys, their summed counts and their `extra_columns` values."""
    keys, indices = sort_hashes(keys)
    ends = np.flatnonzero(np.roll(group_start_mask(keys), -1))
    totals = np.diff(np.cumsum(times[indices], dtype=np.int64)[ends], prepend=0)
    indices = indices[ends]
    return [keys[ends], totals, *(column[indices] for column in extra_columns)]


def _sum_incrementally(parts: Iterable[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Sum column batches by key incrementally, so a key sent by every task is stored only once."""
    acc = []
    for columns in _coalesce_batches(parts):
        acc = _sum_by_key(*(map(np.concatenate, zip(acc, columns)) if acc else columns))
    return acc


def _unpack_array(packed: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(TextBatch.of(packed).data, dtype)


def _fill_shards(
    layout: Layout,
    shards: Iterable[int],
    keys: np.ndarray,
    field: int,
    counts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each shard's bit array, populated with the counts of the keys assigned to it."""
    key_shards = layout.shard_of(keys)
    for shard in shards:
        indices = np.flatnonzero(key_shards == shard)
        yield layout.fill(keys[indices], field, counts[indices])


def _build_bucket_layout(layout: Layout, token_total: int) -> Layout:
    """Build a layout whose partitions are the buckets used to count n-grams.

    A bucket normally spans a few filter shards. For a highly repetitive corpus, each shard is instead
    split across several buckets, whose ids are congruent modulo the filter's shard count.
    """
    tokens_per_shard = token_total // layout.shards + 1
    return layout._replace(
        shards=layout.shards * (tokens_per_shard // _TOKENS_PER_BUCKET + 1),
        shards_per_part=min(
            max(_TOKENS_PER_BUCKET // tokens_per_shard, 1), layout.shards_per_part
        ),
    )


def with_ngrams(
    unigram_filter: LogFrequencyFilter,
    documents: DataFrame,
    order: int,
    token_total: int,
) -> LogFrequencyFilter:
    """Extend a unigram filter with all n-grams from bigrams up to `order`.

    Inserts exactly computed TIMES for each n-gram and FOLLOWERS for each context. Most n-grams occur
    once, so one row per n-gram would make the shuffle several times larger than the corpus. Instead,
    tasks pre-aggregate their counts and emit packed arrays, one per key bucket. Each bucket encodes
    its counts as filter bits locally and forwards only contexts, to be counted per filter partition.

    Each pass handles a subset of the buckets or partitions and writes only that part of the filter.
    """
    layout = unigram_filter.layout
    buckets = _build_bucket_layout(unigram_filter.layout, token_total)

    def bucket_ngrams(
        pass_idx: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        in_pass = np.arange(buckets.parts()) % _NUM_PASSES == pass_idx
        parts = (
            ngrams.where(in_pass[buckets.part_of(ngrams.keys)])
            for _, ngrams in _iter_ngrams_up_to(order, batches)
        )
        for keys, contexts, lasts in _coalesce_batches(
            part for part in parts if len(part[0])
        ):
            ones = np.ones(len(keys), np.int8)
            keys, counts, contexts, lasts = _sum_by_key(keys, ones, contexts, lasts)
            yield buckets.pack(
                keys, contexts=contexts, lasts=lasts, times=counts.astype("<u4")
            )

    def count_ngrams(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def unpack_batches() -> Iterator[tuple]:
            for batch in batches:
                contexts = _unpack_array(batch["contexts"], "<i8")
                lasts = _unpack_array(batch["lasts"], "<u4")
                counts = _unpack_array(batch["times"], "<u4")
                yield _ngram_keys(contexts, lasts), counts, contexts

        keys, counts, contexts = _sum_incrementally(unpack_batches())
        shards = np.array(buckets.shards_in(key[0].as_py())) % layout.shards
        bits = [
            bitset.tobytes()
            for bitset in _fill_shards(layout, shards, keys, TIMES, counts)
        ]
        parts = shards // layout.shards_per_part
        empty = [b""] * len(shards)
        yield pa.record_batch(
            {
                "part": parts,
                "contexts": empty,
                "followers": empty,
                "shard": shards,
                "bits": bits,
            }
        )
        contexts, followers = np.unique(contexts, return_counts=True)
        context_batch = layout.pack(
            contexts, contexts=contexts, followers=followers.astype("<u4")
        )
        context_batch = context_batch.append_column(
            "shard", pa.nulls(len(context_batch), pa.int64())
        )
        yield context_batch.append_column(
            "bits", pa.nulls(len(context_batch), pa.binary())
        )

    def count_followers(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bitsets = {
            shard: np.zeros(layout.width, "<u8")
            for shard in layout.shards_in(key[0].as_py())
        }

        def merge_bits_and_unpack() -> Iterator[tuple]:
            for batch in batches:
                for shard, bits in zip(
                    batch["shard"].drop_null(), batch["bits"].drop_null()
                ):
                    bitsets[shard.as_py()] |= np.frombuffer(bits.as_buffer(), "<u8")
                yield _unpack_array(batch["contexts"], "<i8"), _unpack_array(
                    batch["followers"], "<u4"
                )

        contexts, followers = _sum_incrementally(merge_bits_and_unpack())
        to_insert = np.flatnonzero(followers > 1)
        updates = _fill_shards(
            layout, bitsets, contexts[to_insert], FOLLOWERS, followers[to_insert] >> 1
        )
        for shard, update in zip(bitsets, updates):
            yield pa.record_batch(
                {"shard": [shard], "bits": [(bitsets[shard] | update).tobytes()]}
            )

    bucketed_schema = "part long, contexts binary, lasts binary, times binary"
    counts_schema = (
        "part long, contexts binary, followers binary, shard long, bits binary"
    )
    part_id = expr(f"shard div {layout.shards_per_part}")
    empty_bytes = lit(b"")
    tables = [
        unigram_filter.table.withColumns(
            {"part": part_id, "contexts": empty_bytes, "followers": empty_bytes}
        )
    ]
    with interim_folder(documents.sparkSession) as temp_dir:
        for pass_idx in range(min(_NUM_PASSES, buckets.parts())):
            ngrams = documents.select(text_bytes()).mapInArrow(
                partial(bucket_ngrams, pass_idx), bucketed_schema
            )
            ngram_counts = ngrams.groupBy("part").applyInArrow(
                count_ngrams, counts_schema
            )
            tables.append(checkpoint_at(ngram_counts, f"{temp_dir}/{pass_idx}"))
        filter_table = union_by_name(
            checkpoint(
                union_by_name(tables)
                .where(col("part") % _NUM_PASSES == pass_idx)
                .groupBy("part")
                .applyInArrow(count_followers, "shard long, bits binary")
            )
            for pass_idx in range(min(_NUM_PASSES, layout.parts()))
        )
    return unigram_filter._replace(table=filter_table)
