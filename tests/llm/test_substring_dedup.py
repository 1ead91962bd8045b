"""Test the suffix array against plain sorting and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.substring_dedup import remove_repeated_substrings, repeated_substrings
from footfall.llm.suffix_array import lcp_array, suffix_array
from tests.llm.made_up import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(compress(data, keep_mask)),
        )
    return [results[row] for row in rows]


def removed(documents_df, *dedup_args):
    result_rows = remove_repeated_substrings(documents_df, *dedup_args).collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.removed)), row.kept) for row in result_rows
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=300).map(bytes),
    st.integers(1, 40),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(data, depth):
    suffixes = suffix_array(data, depth)
    assert sorted(suffixes) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert list(lcp_array(data, suffixes, depth)) == expected


def test_repeated_substrings_matches_brute_force(spark, corpus_dir, supplied):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_substring_dedup(
            supplied("documents", "doc_id", "text"), 100
        )
    ]
    assert sort_rows(repeated_substrings(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


def test_handles_edge_case_rows_periodic_text_and_split_multibyte_characters(spark):
    passage = "".join(random.Random(2).choices("abcdefgh", k=100))
    rows = [
        (1, "ab" * 52),
        (2, "z" * 70_000),
        (3, f"é{passage}é"),
        (4, f"©{passage}è"),
        (5, passage[:99]),
        (6, passage[:50]),
        (7, passage[50:]),
        (8, passage),
        (None, generate_text("very long", 300)),
        *edge_case_rows(),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert removed(documents_df) == sort_rows(brute_force_substring_dedup(rows, 100))


@pytest.mark.parametrize("length", [1, 13])
def test_splitting_skewed_anchors_does_not_change_result(spark, length):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 200)))) for n in range(40)]
    assert removed(create_documents_df(spark, rows), length, 2) == sort_rows(
        brute_force_substring_dedup(rows, length)
    )


def test_empty_input_returns_no_rows(spark):
    assert removed(create_documents_df(spark, [])) == []
