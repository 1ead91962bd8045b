"""Toxicity classification with positive-unlabelled (PU) learning.

Moderators confirm toxic texts (positives), but there are no confirmed negatives. Given the class
prior, the risk on negatives can still be estimated as the loss on unlabelled texts minus the prior
times the loss on positives. Overfitting drives this estimate below zero, so it is constrained to be
non-negative (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear. Its features (`cues`) are the words and word prefixes that occur significantly
more often in positives than in the corpus. Features are counted over all documents; the weights are
fitted on a sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, log, xxhash64

from footfall.llm.arrays import (
    HashIndex,
    to_list_array,
    distinct,
    mix64,
    columns_to_numpy,
)
from footfall.llm.corpus import (
    in_fold,
    read_corpus_table,
    checkpoint,
    checkpoint_with_totals,
    text_bytes,
    row_struct,
)
from footfall.llm.texts import NOT_ALPHANUMERIC, TextBatch, map_texts, iter_batch_slices
from footfall.operators.joins import prefilter

THRESHOLD = 0.5

_PREFIX_BYTES = (4, 5, 6, 7)
# Length normalisation: features count fully in texts well under this many words, less in longer ones.
_SHORT_TEXT_WORDS = 200
# A feature must occur in this many positives and reach this log-likelihood ratio against chance.
_MIN_SUPPORT, _MIN_EVIDENCE = 2, 3.0
# Minimum estimated fraction of toxic texts among those that contain a feature.
_MIN_PRECISION = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the samples collected to the driver, and training hyperparameters."""

    max_confirmed: int = 20_000
    max_unlabelled: int = 100_000
    steps: int = 600
    learning_rate: float = 0.1
    sparsity: float = 1e-4


class _FeatureMatrix(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per feature."""

    count: int
    rows: np.ndarray
    cues: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the linear score of each row. The last weight is the intercept."""
        return (
            np.bincount(self.rows, self.values * weights[self.cues], self.count)
            + weights[-1]
        )

    def mean_gradient(self, margin_grads: np.ndarray, num_features: int) -> np.ndarray:
        feature_grads = np.bincount(
            self.cues, self.values * margin_grads[self.rows], num_features
        )
        return np.append(feature_grads, margin_grads.sum()) / self.count


class ToxicityModel(NamedTuple):
    """A linear model: the feature hashes, and one weight per feature followed by the intercept."""

    cues: HashIndex
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that the `text` column is toxic."""
        return map_texts(
            lambda texts: pa.array(
                _logistic(_build_feature_matrix(texts, self.cues).margins(self.weights))
            ),
            "double",
        )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _extract_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix, and each text's word count."""
    words = texts.lowered().words(NOT_ALPHANUMERIC)
    text_indices = [words.owners()]
    hashes = [words.hashes()]
    prefixes = words.leading(8)
    for size in _PREFIX_BYTES:
        long_enough = words.lengths >= size
        text_indices.append(text_indices[0][long_enough])
        hashes.append(mix64(prefixes[long_enough] << 64 - 8 * size))
    return np.concatenate(text_indices), np.concatenate(hashes), words.counts()


def _build_feature_matrix(texts: TextBatch, vocab: HashIndex) -> _FeatureMatrix:
    text_indices, hashes, word_counts = _extract_features(texts)
    matches, feature_ids = vocab.find(hashes)
    cells, counts = np.unique(
        text_indices[matches] * len(vocab) + feature_ids, return_counts=True
    )
    rows, columns = np.divmod(cells, max(len(vocab), 1))
    values = counts / np.sqrt(1 + word_counts[rows] / _SHORT_TEXT_WORDS)
    return _FeatureMatrix(len(word_counts), rows, columns, values)


def _count_feature_support(documents: DataFrame) -> DataFrame:
    """Return each `feature` and its document frequency, `support`, per slice of the documents."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_batch_slices(batches):
            text_indices, hashes, _ = _extract_features(texts)
            features, columns = np.unique(hashes, return_inverse=True)
            support = np.bincount(distinct(columns << 32 | text_indices) >> 32)
            yield pa.record_batch(
                {"feature": features.view(np.int64), "support": support}
            )

    return documents.select(text_bytes()).mapInArrow(
        count_partition, "feature long, support long"
    )


def _select_features(
    documents: DataFrame, positives: DataFrame, num_positives: int, prior: float
) -> HashIndex:
    """Select the features that are significantly more frequent in positives than in the corpus."""
    support = col("support")
    positive_support = (
        _count_feature_support(positives)
        .groupBy("feature")
        .agg(F.sum(support).alias("support"))
    )
    candidates = checkpoint(positive_support.where(support >= _MIN_SUPPORT))
    corpus_support = (
        prefilter(_count_feature_support(documents), candidates, ["feature"])
        .groupBy("feature")
        .agg(F.sum(support).alias("in_corpus"))
    )

    expected = col("in_corpus") * num_positives / documents.count()
    llr = support * log(support / expected) - (support - expected)
    is_precise = (prior * support >= _MIN_PRECISION * expected) & (support > expected)
    selected = candidates.join(corpus_support, "feature").where(
        is_precise & (llr >= _MIN_EVIDENCE)
    )
    (features,) = columns_to_numpy(selected.select("feature").toArrow(), "feature")
    return HashIndex(features.view(np.uint64))


def _sample(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Sample the documents of the `size` ids with the lowest hashes, which is stable on retries."""
    # Prefilter so that only about twice the sample size is sorted, however many ids there are.
    distinct_ids, totals = checkpoint_with_totals(
        ids.select("doc_id").dropna().distinct(), ids=F.count("*")
    )
    id_hash = xxhash64("doc_id")
    candidates = distinct_ids.where(
        (id_hash / 2.0**64 + 0.5) * totals["ids"] < 2 * size + 100
    )
    return documents.join(
        broadcast(checkpoint(candidates.orderBy(id_hash).limit(size))), "doc_id", "semi"
    )


def _collect_feature_matrix(sample: DataFrame, vocab: HashIndex) -> _FeatureMatrix:
    def to_sparse_rows(texts: TextBatch) -> pa.ListArray:
        matrix = _build_feature_matrix(texts, vocab)
        cells = [matrix.cues.astype(np.int32), matrix.values.astype(np.float32)]
        bounds = np.searchsorted(matrix.rows, np.arange(matrix.count + 1))
        return to_list_array(
            bounds, pa.StructArray.from_arrays(cells, ["cue", "value"])
        )

    cells = map_texts(to_sparse_rows, "array<struct<cue: int, value: float>>").alias(
        "cells"
    )
    deduplicated = (
        sample.select("doc_id", cells)
        .groupBy("doc_id")
        .agg(F.max("cells").alias("cells"))
    )
    sparse_rows = deduplicated.toArrow().sort_by("doc_id")["cells"].combine_chunks()
    columns = [sparse_rows.value_parent_indices(), *sparse_rows.flatten().flatten()]
    return _FeatureMatrix(len(sparse_rows), *(column.to_numpy() for column in columns))


def _risk_gradient(
    weights: np.ndarray,
    positives: _FeatureMatrix,
    unlabelled: _FeatureMatrix,
    prior: float,
) -> np.ndarray:
    """Return the logistic risk gradient, or minus the clean-class term's if that term is below 0."""
    positive_margins = positives.margins(weights)
    unlabelled_margins = unlabelled.margins(weights)
    num_features = len(weights) - 1
    clean_risk = (
        np.logaddexp(0, unlabelled_margins).mean()
        - prior * np.logaddexp(0, positive_margins).mean()
    )
    clean_gradient = unlabelled.mean_gradient(
        _logistic(unlabelled_margins), num_features
    )
    clean_gradient -= prior * positives.mean_gradient(
        _logistic(positive_margins), num_features
    )
    if clean_risk < 0:
        return -clean_gradient
    return clean_gradient - prior * positives.mean_gradient(
        _logistic(-positive_margins), num_features
    )


def _fit(
    positives: _FeatureMatrix,
    unlabelled: _FeatureMatrix,
    prior: float,
    init_weights: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the risk with Adam. Feature weights are non-negative and L1-regularised."""
    weights = init_weights.copy()
    moment1 = np.zeros_like(init_weights)
    moment2 = np.zeros_like(init_weights)
    for step in range(1, config.steps + 1):
        gradient = _risk_gradient(weights, positives, unlabelled, prior)
        gradient[:-1] += config.sparsity
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights -= config.learning_rate * (1 - step / config.steps) * direction
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def train_toxicity(
    documents: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train with the confirmed toxic `doc_id`s as positives and all `documents` as unlabelled data.

    `prior` is the fraction of all documents that are toxic. Null texts are treated as empty. Rows
    with a null id count towards corpus statistics but aren't sampled, and duplicate ids form one
    example. If there are no positive documents or the prior is 0, the model predicts the prior for
    every text. Extra columns are ignored.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    documents = documents.select("doc_id", "text")
    matched_ids = positive_ids.select("doc_id").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    positives, totals = checkpoint_with_totals(
        _sample(documents, matched_ids, config.max_confirmed), texts=F.count("*")
    )
    intercept = np.log((prior + 1e-9) / (1 - prior + 1e-9))
    if not totals["texts"] or not prior:
        return ToxicityModel(HashIndex(np.empty(0, np.uint64)), np.array([intercept]))

    vocab = _select_features(documents, positives, totals["texts"], prior)
    unlabelled = _collect_feature_matrix(
        _sample(documents, documents, config.max_unlabelled), vocab
    )
    init_weights = np.append(np.zeros(len(vocab)), intercept)
    return ToxicityModel(
        vocab,
        _fit(
            _collect_feature_matrix(positives, vocab),
            unlabelled,
            prior,
            init_weights,
            config,
        ),
    )


def train_from_labels(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train with the ids whose `toxic` label is 1 as positives. Other labels only affect the prior."""
    is_toxic = col("toxic").cast("int") == 1
    prior = labels.select(avg(is_toxic.cast("double"))).first()[0] or 0.0
    return train_toxicity(documents, labels.where(is_toxic), prior, config)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` label (1 if `score` >= 0.5).

    The score depends only on the full text. Null and empty texts score like any text that has no
    model features.
    """
    scored = documents.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below 0.5, preserving all columns."""
    scored = documents.select(row_struct(), model.score().alias("score"))
    return scored.where(col("score") < THRESHOLD).select("row.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity, with a fifth of the labels `held_out` from training."""
    documents = read_corpus_table(spark, tables_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, tables_dir, "labels").where(~held_out)
    scores = score_toxicity(documents, train_from_labels(documents, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
