"""Test template mining on handwritten cases and against a pure-Python reference implementation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import length

from footfall.llm.line_dedup import (
    documents_without_boilerplate,
    drop_template_lines,
    find_template_lines,
    find_recurring_templates,
)
from tests.llm.made_up import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# The authors and footers are synthetic test data.
AUTHORS = ["ann", "bo", "cy", "dee", "eve", "fay"]


def signed(number):
    footer = f"Written by {AUTHORS[number]} on  2024-01-0{number}\tfor this site\r"
    return (
        number,
        f"{generate_text(number, 12)}\n\n{footer}\n{generate_text(-number - 1, 8)}",
    )


def generate_footers(cardinality, suffix="on this fine site today"):
    """Generate one synthetic footer per (name, city) pair, with `cardinality` values per field."""
    words = list(map("".join, product(ascii_lowercase, repeat=2)))[:cardinality]
    return [
        f"Posted by {name}son in {city}ton {suffix}"
        for name, city in product(words, words)
    ]


def brute_force_line_dedup(rows):
    def mask_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        return tuple(
            "<*>" if re.search(r"[0-9@]|://", token) else token for token in tokens
        )

    def get_token_keys(tokens):
        return [(len(tokens), tokens[:2], i, token) for i, token in enumerate(tokens)]

    def infer_template(tokens):
        frequent_mask = [key_counts[key] >= 5 for key in get_token_keys(tokens)]
        if not tokens or sum(frequent_mask) / len(tokens) < 0.7:
            return tokens
        return tuple(
            token if is_frequent else "<*>"
            for token, is_frequent in zip(tokens, frequent_mask)
        )

    patterns_by_text = {
        text: set(map(mask_line, text.split("\n"))) - {()} for _, text in rows
    }
    key_counts = Counter(
        key
        for patterns in patterns_by_text.values()
        for pattern in patterns
        for key in get_token_keys(pattern)
    )
    texts_by_template = defaultdict(set)
    for text, patterns in patterns_by_text.items():
        for pattern in patterns:
            texts_by_template[infer_template(pattern)].add(text)
    for doc_id, text in rows:
        lines = text.split("\n")
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if len(texts_by_template[infer_template(mask_line(line))]) >= 5
        ]
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        yield doc_id, len(lines), len(dropped_indices), dropped_indices, cleaned_text


def test_query_matches_brute_force(spark, corpus_dir, supplied):
    expected = sort_rows(
        brute_force_line_dedup(supplied("documents", "doc_id", "text"))
    )
    assert any(row[2] for row in expected)
    assert (
        sort_rows(documents_without_boilerplate(spark, corpus_dir).collect())
        == expected
    )


def test_names_and_dates_become_wildcards(spark):
    documents = create_documents_df(spark, map(signed, range(6)))
    assert sort_rows(find_recurring_templates(documents).collect()) == [
        ("Written by <*> on <*> for this site", 6, 6)
    ]
    actual = find_template_lines(documents).where("doc_id = 3").first()
    assert tuple(actual) == (
        3,
        4,
        [2],
        f"{generate_text(3, 12)}\n\n{generate_text(-4, 8)}",
    )


@pytest.mark.parametrize("values", [4, 5, 100])
def test_drops_two_field_footer_regardless_of_value_frequency(spark, values):
    rows = [
        (n, f"{generate_text(n, 12)}\n{footer}")
        for n, footer in enumerate(generate_footers(values))
    ]
    actual = drop_template_lines(create_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [
        (n, generate_text(n, 12)) for n in range(values**2)
    ]


def test_distinguishes_rare_and_frequent_templates_with_shared_values(spark):
    non_template_lines = [
        f"Posted by aason in aaton {generate_text(n, 5)}" for n in range(9)
    ]
    lines = (
        generate_footers(40)
        + generate_footers(5, "with love from our team")
        + non_template_lines
    )
    assert sort_rows(
        find_recurring_templates(create_documents_df(spark, enumerate(lines))).collect()
    ) == [
        ("Posted by <*> in <*> on this fine site today", 1600, 1600),
        ("Posted by <*> in <*> with love from our team", 25, 25),
    ]


def test_duplicate_texts_in_document_repeats_and_shared_prefixes_are_not_boilerplate(
    spark,
):
    rows = [(n, "the same\nin every copy") for n in range(9)] + [
        (9, "again and again\n" * 9)
    ]
    rows += [(n, f"It was {generate_text(n, 4)}") for n in range(10, 20)]
    assert sort_rows(
        drop_template_lines(create_documents_df(spark, rows)).collect()
    ) == sort_rows(rows)


def test_keep_first_preserves_line_in_first_text_and_drops_emptied_rows(spark):
    footer_only_text = "Written by gus on 1999 for this site\n "
    rows = [
        *map(signed, range(6)),
        (50, signed(0)[1]),
        (51, footer_only_text),
        (None, signed(1)[1]),
    ]

    def build_df(base_rows):
        df = create_documents_df(spark, base_rows + edge_case_rows()).withColumn(
            "n_chars", length("text")
        )
        return with_conflicting_columns(df)

    expected = [
        (doc_id, text if doc_id in (0, 50) else re.sub("Written.*\n", "", text))
        for doc_id, text in rows
        if doc_id != 51
    ]
    cleaned_df = drop_template_lines(build_df(rows), keep_first=True)
    assert cleaned_df.dtypes == build_df(rows).dtypes
    assert sort_rows(cleaned_df.collect()) == sort_rows(build_df(expected).collect())


def test_null_and_empty_texts_have_no_lines(spark):
    documents = create_documents_df(spark, [(1, None), (2, "")])
    assert sort_rows(find_template_lines(documents).collect()) == [
        (1, 0, [], None),
        (2, 0, [], ""),
    ]
    assert drop_template_lines(documents.limit(0)).count() == 0
