"""Test the Bloom filter against exact counts and the scores against a dict-based reference model."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import reduce
from math import log10, sqrt
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import ngram_counts
from footfall.llm.arrays import extend, columns_to_numpy
from footfall.llm.bloom import FIELDS, Layout, LogFrequencyFilter
from footfall.llm.language_model import (
    DISCOUNTS,
    language_model_scores,
    score_documents,
    train_language_model,
)
from footfall.llm.texts import TextBatch
from footfall.scratch import materialize
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text):
    return (*(text or "").encode().lower().split(), None)


def extract_ngrams(tokens, order):
    padded = (None, *tokens)
    return {
        i: padded[i + 2 - order : i + 2] for i in range(max(order - 2, 0), len(tokens))
    }


def quantize_count(count):
    lower_bound = 2 ** (count.bit_length() - 1)
    return sqrt(lower_bound * (2 * lower_bound - 1))


def build_reference_model(tokenized_texts):
    """Return a log10 probability scorer that quantizes counts the same way as the Bloom filter."""
    counts = Counter()
    for tokens in tokenized_texts:
        for order in (1, 2, 3):
            counts.update(extract_ngrams(tokens, order).values())
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    total_tokens = sum(map(len, tokenized_texts))

    def get_discounted_count(ngram):
        return max(quantize_count(counts[ngram]) - DISCOUNTS[len(ngram) - 1], 0)

    def score(tokens):
        pseudocount = DISCOUNTS[0] * successor_counts[()] / (successor_counts[()] + 1)
        probs = [
            (get_discounted_count((token,)) + pseudocount) / total_tokens
            for token in tokens
        ]
        for order in (2, 3):
            for i, ngram in extract_ngrams(tokens, order).items():
                if successor_counts[ngram[:-1]]:
                    backoff_mass = DISCOUNTS[order - 1] * quantize_count(
                        successor_counts[ngram[:-1]]
                    )
                    probs[i] = (
                        get_discounted_count(ngram) + backoff_mass * probs[i]
                    ) / quantize_count(counts[ngram[:-1]])
        return sum(map(log10, probs))

    return score


def train_with_layout(layout, documents):
    with patch("footfall.llm.language_model.Layout") as mock_layout:
        mock_layout.holding.return_value = layout
        return train_language_model(documents)


def test_filter_never_underestimates_and_rarely_overestimates_levels(spark):
    counts = spark.range(150_000).selectExpr(
        "xxhash64(id) AS key", "1 AS field", "id % 9 AS times"
    )
    bloom = LogFrequencyFilter.build(counts)
    keys, frequencies = columns_to_numpy(counts.toArrow(), "key", "times")
    errors = bloom.layout.probe(bloom.load(), keys, 1) - np.ceil(
        np.log2(frequencies + 1)
    )
    assert bloom.layout.shards > 1 and errors.min() == 0 and np.mean(errors > 0) < 0.02
    assert np.mean(bloom.layout.probe(bloom.load(), keys, 0) > 0) < 0.02


def test_small_probe_requests_are_batched(spark):
    counts = spark.range(900).selectExpr(
        f"xxhash64(id div {FIELDS}) AS key",
        f"id % {FIELDS} AS field",
        "id + 1 AS times",
    )
    bloom = LogFrequencyFilter.build(counts)
    layout, bit_array, (keys,) = (
        bloom.layout,
        bloom.load(),
        columns_to_numpy(counts.toArrow(), "key"),
    )
    requests = [keys[start : start + start % 7] for start in range(500)]
    expected = [
        np.array(
            [layout.probe(bit_array, request, field) for field in range(FIELDS)]
        ).T.tobytes()
        for request in requests
    ]
    with patch.object(
        Layout, "probe", autospec=True, side_effect=Layout.probe
    ) as mock_probe:
        responses = layout.reply(
            bit_array, pa.array([request.tobytes() for request in requests])
        )
    assert responses.to_pylist() == expected and mock_probe.call_count == FIELDS


def test_partitioned_filter_matches_broadcast_filter(spark):
    documents = create_documents_df(
        spark, [(n, generate_text(n % 8, 9_000)) for n in range(32)]
    )
    model = train_language_model(documents)
    layout = model.counts.layout._replace(shards_per_part=2)
    partitioned_model = model._replace(counts=model.counts._replace(layout=layout))
    assert layout.shards > 2
    broadcast = score_documents(documents, model)
    partitioned = score_documents(documents, partitioned_model, 0)
    assert sorted(partitioned.collect()) == sorted(broadcast.collect())


def test_filter_too_large_to_broadcast_stays_on_executors(spark):
    documents = create_documents_df(
        spark, [(n, generate_text(n % 4, 300)) for n in range(8)]
    )
    model = train_with_layout(Layout(shards=400, width=1 << 15), documents)
    with patch.object(
        LogFrequencyFilter, "load", side_effect=AssertionError("loaded whole")
    ):
        partitioned = score_documents(documents, model).collect()
    broadcast = score_documents(documents, model, model.counts.layout.size()).collect()
    assert len(partitioned) == 8 and sorted(partitioned) == sorted(broadcast)


@pytest.mark.parametrize("tokens_per_bucket", [50, 500])
def test_trained_filter_matches_filter_built_from_exact_counts(
    spark, tokens_per_bucket
):
    texts = [generate_text(n % 5, 20 * n) for n in range(14)] + ["", "one", "a a a a"]
    frequencies = Counter()
    for text in texts:
        hashes = ngram_counts.hash_tokens(TextBatch.of(pa.array([text.encode()])))[
            0
        ].tolist()
        for order in (1, 2, 3):
            ngrams = extract_ngrams(hashes, order).values()
            frequencies.update(
                tuple(token or hashes[-1] for token in ngram) for ngram in ngrams
            )
    successor_counts = Counter(ngram[:-1] for ngram in frequencies if len(ngram) > 1)

    def hash_ngram(ngram):
        first, *rest = np.array(ngram, np.uint64)[:, None]
        return reduce(extend, (token.astype(np.uint32) for token in rest), first).view(
            "<i8"
        )

    rows = [
        (hash_ngram(ngram).item(), ngram_counts.TIMES, n)
        for ngram, n in frequencies.items()
    ]
    rows += [
        (hash_ngram(ngram).item(), ngram_counts.FOLLOWERS, n // 2)
        for ngram, n in successor_counts.items()
    ]
    layout = Layout(shards=13, width=256, shards_per_part=4)
    counts = spark.createDataFrame(rows, "key long, field long, times long")
    with patch.object(ngram_counts, "_TOKENS_PER_BUCKET", tokens_per_bucket):
        bloom = train_with_layout(
            layout, create_documents_df(spark, enumerate(texts))
        ).counts
    np.testing.assert_array_equal(
        bloom.load(), LogFrequencyFilter.build(counts, layout).load()
    )
    assert bloom.table.count() == layout.shards


def test_ngram_counting_adds_only_final_filter_to_scratch_dir(spark):
    def get_input_files(bloom):
        return {Path(urlparse(file).path) for file in bloom.table.inputFiles()}

    documents = create_documents_df(
        spark, [(n, generate_text(n, 30)) for n in range(4)]
    )
    vocabulary = ngram_counts.count_tokens(documents)
    unigram_filter = LogFrequencyFilter.build(vocabulary.selectExpr("*", "0 AS field"))
    scratch_dir = get_input_files(unigram_filter).pop().parents[1]
    files_before = set(scratch_dir.rglob("*.parquet"))
    ngram_filter = ngram_counts.with_ngrams(
        unigram_filter, documents, order=3, token_total=4 * 31
    )
    assert set(scratch_dir.rglob("*.parquet")) == files_before | get_input_files(
        ngram_filter
    )


def test_query_matches_exact_counts_and_reference_model(spark, corpus_dir, supplied):
    doc_tokens = {
        doc_id: tokenize(text)
        for doc_id, text in supplied("documents", "doc_id", "text")
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_tokens
    }
    training_docs = [
        tokens for doc_id, tokens in doc_tokens.items() if not held_out[doc_id]
    ]
    counts = Counter(token for tokens in training_docs for token in tokens)
    total_tokens = counts.total()
    reference_model = build_reference_model(training_docs)

    rows = language_model_scores(spark, corpus_dir).collect()
    assert len(rows) == len(doc_tokens)
    for row in rows:
        token_counts = [counts[token] for token in doc_tokens[row.doc_id]]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_counts),
            np.count_nonzero(token_counts),
            total_tokens,
        )
        expected_base_score = sum(
            log10((count + 1) / (total_tokens + len(counts) + 1))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(expected_base_score, rel=1e-9)

    held_out_rows = [row for row in rows if row.held_out]
    total_score = sum(row.score for row in held_out_rows)
    assert total_score == pytest.approx(
        sum(reference_model(doc_tokens[row.doc_id]) for row in held_out_rows), rel=0.005
    )
    assert total_score > 0.96 * sum(row.base_score for row in held_out_rows)


def test_word_order_affects_score(spark):
    words = generate_text("phrase", 12).split()
    model = train_language_model(
        create_documents_df(spark, [(n, " ".join(words)) for n in range(9)])
    )
    test_df = create_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(reversed(words)))]
    )
    original, reordered = score_documents(test_df, model).orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.score > reordered.score + 10


def test_singleton_ngrams_affect_score(spark):
    words = [f"word{n}" for n in range(40)]
    model = train_language_model(create_documents_df(spark, [(1, " ".join(words))]))
    texts = [words, words[::-1], [f"other{n}" for n in range(40)]]
    test_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    original, reordered, unseen = (
        score_documents(test_df, model).orderBy("doc_id").collect()
    )
    tokens = tokenize(" ".join(words))
    assert original.score > reordered.score + 40 and reordered.score > unseen.score
    assert original.score == pytest.approx(build_reference_model([tokens])(tokens))


def test_edge_case_scores_match_with_broadcast_disabled(spark):
    rows = [(n, generate_text(n % 4, 30)) for n in range(20)] + edge_case_rows()
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    model = train_language_model(documents)
    sort_cols = ["doc_id", "n_tokens", "score"]
    broadcast = score_documents(documents, model).orderBy(*sort_cols).collect()
    partitioned = score_documents(documents, model, 0, 0).orderBy(*sort_cols).collect()
    assert Counter(row[:3] for row in broadcast) == Counter(
        (doc_id, len(tokenize(text)), len(tokenize(text))) for doc_id, text in rows
    )
    assert [row[:3] for row in partitioned] == [row[:3] for row in broadcast]
    np.testing.assert_allclose(
        [row[3:] for row in partitioned], [row[3:] for row in broadcast]
    )


def test_empty_tables(spark):
    model = train_language_model(create_documents_df(spark, []))
    scored_df = score_documents(create_documents_df(spark, [(1, "a b")]), model)
    assert tuple(scored_df.first()) == (1, 3, 0, 0, 0)
    assert score_documents(create_documents_df(spark, []), model).count() == 0
