"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

The model uses interpolated absolute discounting. A per-order discount is subtracted from the count
of each distinct token following a context, and the lower-order model redistributes that mass:

    P(w | context) = (max(count(context w) - discount, 0)
                      + discount * followers(context) * P(w | shorter context)) / count(context)

The filter stores the count of every n-gram without pruning, and discounts are applied at lookup
time. Unigrams back off to a uniform distribution over the vocabulary plus one unknown token.

Each text also gets an exact add-one unigram score as a baseline. Counts for the most frequent
tokens are broadcast and the rest are joined, which avoids join skew from hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from footfall.functions.logic import total
from footfall.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    distinct,
    number_hashes,
    columns_to_numpy,
)
from footfall.llm.bloom import FIELDS, Layout, LogFrequencyFilter, dequantize_levels
from footfall.llm.corpus import (
    in_fold,
    read_corpus_table,
    checkpoint,
    checkpoint_with_totals,
    text_bytes,
)
from footfall.llm.ngram_counts import (
    FOLLOWERS,
    TIMES,
    estimate_insertions,
    iter_higher_order_ngrams,
    count_tokens,
    hash_tokens,
    with_ngrams,
)
from footfall.llm.texts import TextBatch, iter_batch_slices
from footfall.operators.joins import union_by_name
from footfall.scratch import IterationState

# Discounts for unigrams, bigrams and trigrams.
DISCOUNTS = (0.75, 0.75, 0.75)
# The driver holds several copies of a broadcast filter, and each Python worker holds another.
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_TOKENS = 1 << 20

# Lookup keys for a non-broadcast filter are several times the text size, so use multiple passes.
_NUM_PASSES = 6
# Used only to estimate the number of tasks for those lookups.
_BYTES_PER_TOKEN = 6

# Maps the keys for a batch slice to quantized counts (levels): a row per key, a column per field.
LevelLookup = Callable[[np.ndarray], np.ndarray]


class SmoothingParams(NamedTuple):
    """Per-order discounts, and the total and distinct token counts of the training data."""

    discounts: tuple[float, ...]
    tokens: int
    different: int

    @property
    def order(self) -> int:
        return len(self.discounts)

    def keys_by_order(self, tokens: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Return one array per order with the signed key of the n-gram ending at each token."""
        higher_orders = islice(iter_higher_order_ngrams(tokens, bounds), self.order - 1)
        return [tokens.view(np.int64), *(ngrams.keys for ngrams in higher_orders)]

    def keys_needed(self, texts: TextBatch) -> np.ndarray:
        """Return the distinct keys needed to score the texts, sorted within each order."""
        return np.concatenate(
            [distinct(keys) for keys in self.keys_by_order(*hash_tokens(texts))]
        )

    def log10_probabilities(
        self, levels: Sequence[np.ndarray], bounds: np.ndarray
    ) -> np.ndarray:
        """Return each token's conditional log10 probability from the levels of `keys_by_order`."""
        if not self.tokens:
            return np.zeros(bounds[-1])
        ngram_level = levels[0][:, TIMES]
        discount = self.discounts[0]
        uniform_mass = discount * self.different / (self.different + 1)
        probs = (
            np.maximum(dequantize_levels(ngram_level) - discount, 0) + uniform_mass
        ) / self.tokens
        for context_len, discount in enumerate(self.discounts[1:], 1):
            context_level = np.roll(ngram_level, 1)
            if context_len > 1:
                context_level[bounds[:-1]] = 0
            # An n-gram cannot be more frequent than its prefix or suffix. Capping it removes many
            # of the Bloom filter's false positives.
            ngram_level = np.minimum(
                levels[context_len][:, TIMES], np.minimum(ngram_level, context_level)
            )
            follower_level = np.minimum(
                np.roll(levels[context_len - 1][:, FOLLOWERS], 1) + 1, context_level
            )
            discounted = np.maximum(dequantize_levels(ngram_level) - discount, 0)
            # An unseen context backs off entirely to the lower order.
            backoff = discount * dequantize_levels(follower_level) + (
                context_level == 0
            )
            probs = (discounted + backoff * probs) / dequantize_levels(
                np.maximum(context_level, 1)
            )
        return np.log10(np.minimum(probs, 1))


class LanguageModel(NamedTuple):
    """A trained n-gram model. `vocabulary` holds each token's `key` and exact count (`times`)."""

    smoothing: SmoothingParams
    vocabulary: DataFrame
    counts: LogFrequencyFilter


def train_language_model(
    documents: DataFrame, discounts: Sequence[float] = DISCOUNTS
) -> LanguageModel:
    """Train a model by counting n-grams up to order `len(discounts)` into a Bloom filter.

    Rows are not deduplicated. Null text is treated as empty and adds only the end-of-text token.
    """
    if not discounts or not all(0 < discount < 1 for discount in discounts):
        raise ValueError(
            "discounts must be above 0 and below 1, so that every n-gram counts"
        )
    vocabulary, totals = checkpoint_with_totals(
        count_tokens(documents), tokens=F.sum("times"), different=count("*")
    )
    order = len(discounts)
    num_tokens = totals["tokens"]
    layout = Layout.holding(
        estimate_insertions(documents, vocabulary, order, num_tokens)
    )
    unigram_filter = LogFrequencyFilter.build(
        vocabulary.withColumn("field", lit(TIMES)), layout
    )
    counts = with_ngrams(unigram_filter, documents, order, num_tokens)
    return LanguageModel(
        SmoothingParams(tuple(discounts), **totals), vocabulary, counts
    )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or 0 if it is missing. `keys` must be sorted."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def _most_frequent_tokens(vocabulary: DataFrame, limit: int) -> list[np.ndarray]:
    """Return the keys and counts of up to `limit` of the most frequent tokens, sorted by key.

    Tokens are bucketed by the bit length of their count, and only whole buckets are included.
    """
    bit_length = length(F.bin("times"))
    running_total = 0
    min_bits = 64
    for bucket, num_tokens in sorted(
        vocabulary.groupBy(bit_length).count().collect(), reverse=True
    ):
        running_total += num_tokens
        if running_total <= limit:
            min_bits = bucket
    return columns_to_numpy(
        vocabulary.where(bit_length >= min_bits).toArrow().sort_by("key"),
        "key",
        "times",
    )


def _with_filter_lookups(
    texts: DataFrame, model: LanguageModel, state: IterationState
) -> DataFrame:
    """Pack texts into one row per batch slice and join the filter lookup results as `answers`.

    Keys are deduplicated within each slice, so frequent n-grams do not skew the load on the
    filter's partitions.
    """
    smoothing = model.smoothing
    layout = model.counts.layout

    def pack_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text_batch in iter_batch_slices(batches):
            packed_rows = to_list_array(
                np.array([0, len(rows)]), rows.to_struct_array()
            )
            yield pa.record_batch(
                {"rows": packed_rows, "size": [len(text_batch.data) + len(rows)]}
            )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, text_batch in _unpack_slices(batches):
            keys = smoothing.keys_needed(text_batch)
            packed = layout.pack(keys, keys=keys)
            yield packed.add_column(0, "asker", pa.repeat(row["asker"], len(packed)))

    packed_slices = texts.mapInArrow(
        pack_slices, f"rows array<{texts.schema.simpleString()}>, size long"
    )
    slices_with_id = packed_slices.withColumn("asker", monotonically_increasing_id())
    slices, totals = state.advance(slices_with_id, size=total("size"))
    requests = slices.mapInArrow(build_requests, "asker long, part long, keys binary")
    responses = model.counts.answer(
        requests, totals["size"] * smoothing.order // _BYTES_PER_TOKEN
    )
    part_levels = sort_array(collect_list(struct("part", "levels"))).levels.alias(
        "answers"
    )
    return slices.join(
        responses.repartition("asker").groupBy("asker").agg(part_levels), "asker"
    )


def _unpack_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the packed row, its unpacked rows and their `TextBatch` for each slice."""
    for batch in batches:
        for row in batch.to_struct_array():
            rows = pa.RecordBatch.from_struct_array(row["rows"].values)
            yield row, rows, TextBatch.of(rows["bytes"])


def _iter_scoring_passes(
    texts: DataFrame, model: LanguageModel, max_broadcast_bytes: int
) -> Iterator[tuple[DataFrame, Callable]]:
    """Yield a DataFrame and a batch reader for each scoring pass.

    The reader converts the DataFrame's Arrow batches into `(rows, TextBatch, LevelLookup)` tuples.
    """
    smoothing = model.smoothing
    layout = model.counts.layout

    def read_with_broadcast(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (*batch_slice, partial(layout.read, filter_bc.value))
            for batch_slice in iter_batch_slices(batches)
        )

    def decode_levels(responses: pa.Array, keys: np.ndarray) -> np.ndarray:
        levels = np.empty(len(keys), f"V{FIELDS}")
        levels[layout.by_part(keys)[1]] = np.frombuffer(
            TextBatch.of(responses).data, levels.dtype
        )
        return levels.view(np.int8).reshape(-1, FIELDS)

    def read_with_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for row, rows, text_batch in _unpack_slices(batches):
            yield rows, text_batch, partial(decode_levels, row["answers"].values)

    if layout.size() <= max_broadcast_bytes:
        filter_bc = texts.sparkSession.sparkContext.broadcast(model.counts.load())
        yield texts, read_with_broadcast
    else:
        state = IterationState(texts.sparkSession)
        bucket = pmod(xxhash64("*"), _NUM_PASSES)
        for pass_id in range(_NUM_PASSES):
            yield _with_filter_lookups(
                texts.where(bucket == pass_id), model, state
            ), read_with_responses


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the model's log10 probability of the text, including the end-of-text token, and
    `base_score` is the add-one unigram equivalent. `n_known` counts tokens seen in training. A
    filter larger than `max_broadcast_bytes` is queried on the executors instead of being broadcast,
    with identical results.

    Null and empty texts have only the end-of-text token. Rows are scored independently, regardless
    of id. A model trained on empty input scores 0. Extra columns are ignored, and empty input gives
    empty output.
    """
    sc = documents.sparkSession.sparkContext
    smoothing = model.smoothing
    frequent_tokens_bc = sc.broadcast(
        _most_frequent_tokens(model.vocabulary, max_broadcast_tokens)
    )
    texts = documents.select("doc_id", text_bytes())

    def score_batches(
        reader: Callable, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, text_batch, look_up_levels in reader(batches):
            tokens, bounds = hash_tokens(text_batch)
            keys, key_indices = zip(
                *map(number_hashes, smoothing.keys_by_order(tokens, bounds))
            )
            key_levels, starts = look_up_levels(np.concatenate(keys)), sizes_to_bounds(
                list(map(len, keys))
            )
            levels = [
                key_levels[start:].take(idx, 0)
                for start, idx in zip(starts, key_indices)
            ]
            log_probs = smoothing.log10_probabilities(levels, bounds)
            counts = _look_up(*frequent_tokens_bc.value, keys[0])[key_indices[0]]
            rare_idx = np.flatnonzero(counts == 0)
            text_ids = np.arange(len(rows)).repeat(np.diff(bounds))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "score": np.bincount(text_ids, log_probs),
                    "common_logs": np.bincount(text_ids, np.log10(counts + 1)),
                    "rare": to_list_array(
                        np.searchsorted(rare_idx, bounds),
                        keys[0][key_indices[0][rare_idx]],
                    ),
                }
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, score double, common_logs double, rare array<long>"
    row_id = monotonically_increasing_id() * _NUM_PASSES
    scored = union_by_name(
        checkpoint(
            pass_df.mapInArrow(partial(score_batches, reader), schema).withColumn(
                "row", row_id + pass_id
            )
        )
        for pass_id, (pass_df, reader) in enumerate(
            _iter_scoring_passes(texts, model, max_broadcast_bytes)
        )
    )
    rare_token_stats = (
        scored.select("row", explode("rare").alias("key"))
        .join(model.vocabulary, "key")
        .groupBy("row")
        .agg(
            count("*").alias("known"), F.sum(log10(col("times") + 1)).alias("rare_logs")
        )
    )
    n_tokens = col("n_tokens")
    log_norm = log10(lit(smoothing.tokens + smoothing.different + 1))
    return (
        scored.withColumn("rare", size("rare"))
        .join(rare_token_stats, "row", "left")
        .fillna(0, ["known", "rare_logs"])
        .select(
            "doc_id",
            n_tokens,
            (n_tokens - col("rare") + col("known")).alias("n_known"),
            (col("common_logs") + col("rare_logs") - n_tokens * log_norm).alias(
                "base_score"
            ),
            "score",
        )
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a trigram model with one seventh of the documents `held_out`, then score them all."""
    documents = read_corpus_table(spark, tables_dir)
    is_held_out = in_fold(2, 7)
    model = train_language_model(documents.where(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
