"""Test the prefix-filtered join against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from footfall.llm.decontamination import (
    MatchConfig,
    benchmark_contamination,
    decontaminate,
    find_benchmark_passages,
)
from tests.llm.made_up import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            str(matched_id) for matched_id in matched_ids - {None}
        )


def summary(matches_df):
    return sort_rows(
        (*row[:3], sorted({match.item_id for match in row.matches} - {None}))
        for row in matches_df.collect()
    )


def test_query_matches_brute_force(spark, corpus_dir, supplied):
    rows = supplied("documents", "doc_id", "text")
    items = supplied("benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in brute_force_contamination(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(benchmark_contamination(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("max_block_bytes", [1 << 20, 300])
def test_repetitive_and_edge_case_texts_match_regardless_of_block_size(
    spark, max_block_bytes
):
    rng = random.Random(1)

    def generate_repetitive_text(max_words):
        return " ".join(rng.choices(["a", "B,", "b"], k=rng.randint(0, max_words)))

    items = [(n, generate_repetitive_text(30)) for n in range(8, 14)]
    items += [
        (2, "É😀"),
        (2, generate_text("twice", 12)),
        (None, generate_text("no id", 10)),
        (3, None),
        (4, "?!"),
    ]
    rows = [(n, generate_repetitive_text(60)) for n in range(60)] + edge_case_rows()
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark = create_documents_df(spark, items, "item_id")
    matches_df = find_benchmark_passages(
        documents, benchmark, max_block_bytes=max_block_bytes
    )
    assert summary(matches_df) == sort_rows(brute_force_contamination(rows, items))


def test_passages_do_not_match_across_document_boundaries(spark):
    words = generate_text("item", 10).split()
    halves = [(1, " ".join(words[:5])), (2, " ".join(words[5:]))]
    documents = create_documents_df(spark, halves).coalesce(1)
    benchmark = create_documents_df(spark, [(7, " ".join(words))], "item_id")
    assert decontaminate(documents, benchmark).count() == 2


def test_lower_containment_threshold_matches_whole_items_with_edits(spark):
    words = generate_text("item", 22).split()
    one_edit = [*words[:9], "x", *words[10:]]
    two_edits = [*words[:4], "x", *words[5:14], "x", *words[15:]]
    documents = create_documents_df(
        spark, [(1, " ".join(["so", "far", *one_edit])), (2, " ".join(two_edits))]
    )
    benchmark = create_documents_df(spark, [(7, " ".join(words))], "item_id")
    matches_df = find_benchmark_passages(
        documents, benchmark, MatchConfig(None, containment=0.85)
    )
    matches = {row.doc_id: sort_rows(row.matches) for row in matches_df.collect()}
    assert matches == {1: [(2, 24, "7")], 2: []}


def test_decontaminate_preserves_columns_and_handles_empty_tables(spark):
    documents = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    benchmark = create_documents_df(spark, [(1, generate_text("twice", 15))], "item_id")
    expected = [row for row in documents.collect() if row.doc_id != 906]
    assert sort_rows(decontaminate(documents, benchmark).collect()) == sort_rows(
        expected
    )
    assert decontaminate(documents, benchmark.limit(0)).count() == len(edge_case_rows())
    assert decontaminate(documents.limit(0), benchmark).count() == 0
