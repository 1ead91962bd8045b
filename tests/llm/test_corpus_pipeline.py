"""Test the pipeline stages end to end with known cases injected into the test corpus."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col

import corpus_pipeline
from footfall.llm.corpus import read_corpus_table, checkpoint
from footfall.llm.packing import assemble_sequences
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import encode_documents


def test_each_stage_removes_only_targeted_documents(spark, corpus_dir, supplied):
    footer = "Visit our shop before day {} of the month"
    injected_rows = [
        # The insults are synthetic test data.
        (5000, f"{generate_text(0, 50)} you stupid pathetic clown, worthless idiot"),
        *[
            (5010 + n, f"{generate_text(10 + n, 50)}\n{footer.format(n)}")
            for n in range(6)
        ],
        (5020, generate_text("copied", 200)),
        (5021, generate_text("copied", 200)),
        (5022, generate_text("copied", 195)),
        (5030, f"{generate_text(30, 50)} {supplied('benchmark', 'text')[0][0]}"),
    ]
    edge_cases = [(doc_id and doc_id + 6000, text) for doc_id, text in edge_case_rows()]
    docs = read_corpus_table(spark, corpus_dir).unionByName(
        create_documents_df(spark, injected_rows + edge_cases), True
    )
    docs = with_conflicting_columns(docs)

    def count_injected_ids(df):
        return Counter(
            row.doc_id for row in df.where("doc_id IS NULL OR doc_id >= 5000").collect()
        )

    expected_dtypes, removed_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        counts_before = count_injected_ids(docs)
        docs = checkpoint(stage(spark, docs, corpus_dir))
        removed_ids[name] = set(counts_before - count_injected_ids(docs))
        assert docs.dtypes == expected_dtypes
    assert removed_ids == {
        "toxicity": {5000},
        "line_dedup": set(),
        "near_duplicates": {5021, 5022, 6902, 6903, 6906, None},
        "decontamination": {5030},
    }
    assert count_injected_ids(docs.where(col("text").contains("our shop"))) == {5010: 1}

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert count_injected_ids(pieces.where("start = 0")) == count_injected_ids(docs)


def test_sequences_can_be_assembled_from_final_stage_output(spark, corpus_dir):
    rows = [(1, generate_text(1, 3_000)), (2, generate_text(2, 40)), (3, None)]
    pieces = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, rows), corpus_dir
    )
    unpacked = sorted(
        (start, doc_id, sequence.ids[4 * offset : 4 * (offset + length)])
        for sequence in assemble_sequences(checkpoint(pieces)).collect()
        for offset, length, doc_id, start in sequence.pieces
    )
    for doc_id, token_ids in encode_documents(rows):
        assert (
            b"".join(
                piece for _, piece_doc_id, piece in unpacked if piece_doc_id == doc_id
            )
            == token_ids
        )


def test_empty_tables_produce_no_pieces(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, corpus_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
