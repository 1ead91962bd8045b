"""Test the toxicity model on held-out labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from footfall.llm.corpus import in_fold, read_corpus_table
from footfall.llm.texts import NOT_ALPHANUMERIC, TextBatch
from footfall.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    toxicity_scores,
    train_from_labels,
    train_toxicity,
)
from tests.llm.made_up import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    create_df,
    with_conflicting_columns,
)


def generate_toxic_text(seed, num_words=60):
    # Synthetic insults: one stem with many suffixes.
    return f"{generate_text(seed, num_words)} zworg{generate_text((seed, 1), 1)}, Zworg{generate_text((seed, 2), 1)}!"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus that is 10% toxic, with only half of the toxic texts labelled."""
    rows = [
        (n, generate_text(n, 60) if n % 10 else generate_toxic_text(n))
        for n in range(800)
    ] + edge_case_rows()
    confirmed_df = create_df(
        spark, [(None,), *zip(range(0, 800, 20))], doc_id=pa.int64()
    )
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    return train_toxicity(
        documents_df,
        confirmed_df,
        0.1,
        TrainingConfig(max_confirmed=35, max_unlabelled=600),
    )


def test_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, supplied, tmp_path
):
    scores = toxicity_scores(spark, corpus_dir).collect()
    labels = dict(supplied("labels", "doc_id", "toxic"))
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert len(scores) == len(supplied("documents", "doc_id"))
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if labels[row.doc_id]]) >= 0.6
    )

    flipped_label = when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    flipped_labels_df = read_corpus_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert sort_rows(toxicity_scores(spark, str(tmp_path)).collect()) == sort_rows(
        scores
    )


def test_unlabelled_positives_do_not_cause_false_negatives(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 60))
        for n in range(1000, 1100)
    ]
    scores = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert all(row.predicted == row.doc_id % 2 for row in scores)


def test_rare_insults_are_selected_as_cues_in_large_vocabulary(spark):
    # Synthetic vocabulary: 210,000 words in nine texts, and 2,500 insults in two of them.
    common_text = " ".join(f"w{n}" for n in range(210_000))
    insults = [f"{n}zworg" for n in range(2_500)]
    rows = [(n, " ".join([common_text, *insults * (n < 2)])) for n in range(9)]
    rows += [(n, "fine") for n in range(9, 100)]
    confirmed_df = create_df(spark, zip(range(3)), doc_id=pa.int64())
    model = train_toxicity(create_documents_df(spark, rows), confirmed_df, 0.03)
    hashes = (
        TextBatch.of(pa.array(insults, pa.binary())).words(NOT_ALPHANUMERIC).hashes()
    )
    assert np.isin(hashes, model.cues.hashes).sum() == len(insults)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = generate_text("long", 5000) + " ".join(
        generate_toxic_text(n, 10) for n in range(20)
    )
    assert (
        score_toxicity(create_documents_df(spark, [(1, text)]), model).first().predicted
        == 1
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows())
    )
    assert all(
        0 < row.score < 0.5 for row in score_toxicity(documents_df, model).collect()
    )
    toxic_df = with_conflicting_columns(
        create_documents_df(spark, [(None, generate_toxic_text("no id"))])
    )
    filtered_df = drop_toxic(documents_df.union(toxic_df), model)
    assert sort_rows(filtered_df.collect()) == sort_rows(documents_df.collect())
    assert drop_toxic(documents_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels, prior", [([], 0), ([(5, 1), (6, 0), (7, 0), (None, 0), (1, None)], 0.25)]
)
def test_scores_fall_back_to_prior_without_positive_examples(spark, labels, prior):
    documents_df = create_documents_df(spark, [(1, "one"), (2, None)])
    labels_df = create_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    scores = score_toxicity(
        documents_df, train_from_labels(documents_df, labels_df)
    ).collect()
    assert [row.score for row in scores] == pytest.approx([prior] * 2, abs=1e-6)
