"""Test closed syncmers against a reference implementation and check shared-passage guarantees."""

from __future__ import annotations

from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from footfall.llm.fingerprints import (
    CHARACTER,
    SyncmerConfig,
    extract_anchors,
    fingerprint_documents,
    fingerprint_similarity,
    locate_passages,
)
from tests.llm.made_up import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def spark_hash(values):
    """Reproduce Spark's multi-column xxhash64, where each hash seeds the next."""
    unsigned = reduce(
        lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42
    )
    return unsigned - (unsigned >> 63 << 64)


def reference_fingerprints(symbols, k, s):
    hashes = [
        spark_hash([symbol.encode()]).to_bytes(8, "little", signed=True)
        for symbol in symbols
    ]
    for start in range(len(symbols) - k + 1):
        kmer = hashes[start : start + k]
        smer_hashes = [spark_hash(kmer[i : i + s]) for i in range(k - s + 1)]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield start, spark_hash(kmer)


@pytest.mark.parametrize(
    "syncmers, split",
    [(SyncmerConfig(), str.split), (SyncmerConfig(15, 5, CHARACTER), list)],
)
def test_anchors_match_reference_and_have_bounded_gaps(spark, syncmers, split):
    text = f"{generate_text('text', 900)}\n😀 " + "la " * 30
    anchors = (
        extract_anchors(create_documents_df(spark, [(1, text)]), syncmers)
        .drop("doc_id")
        .collect()
    )
    assert list(map(tuple, anchors)) == list(
        reference_fingerprints(split(text), syncmers.k, syncmers.s)
    )
    gaps = [
        current.position - previous.position
        for previous, current in zip(anchors, anchors[1:])
    ]
    assert max(gaps) <= syncmers.k - syncmers.s


def test_similarity_reflects_text_overlap(spark):
    original = generate_text("original", 4000)
    fingerprint = SyncmerConfig().fingerprint
    texts = [
        original,
        f"{generate_text('original', 3000)} {generate_text('new', 1000)}",
        generate_text("new", 4000),
        None,
    ]
    similarity = fingerprint_similarity(
        fingerprint(lit(original)), fingerprint(col("text"))
    )
    actual = (
        create_documents_df(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(similarity)
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx([1, 0.6, 0, 0], abs=0.02)


def test_detects_partial_similarity_in_short_and_unspaced_texts(spark):
    # Synthetic CJK text with no spaces between words.
    cjk_chars = "".join(map(chr, range(0x4E00, 0x4E00 + 2000)))
    prefix = cjk_chars[:750]
    suffix = cjk_chars[750:1000]
    unrelated = cjk_chars[1000:]
    texts = [
        (
            generate_text("short", 7),
            f"{generate_text('short', 5)} {generate_text('new', 2)}",
            generate_text("other", 7),
        ),
        (
            generate_text("short", 9),
            f"{generate_text('short', 7)} {generate_text('new', 2)}",
            generate_text("other", 9),
        ),
        (prefix + suffix, prefix + unrelated[:250], unrelated),
        (
            f"{generate_text(1, 40)} {prefix}{suffix}",
            f"{generate_text(2, 40)} {prefix}{unrelated[:250]}",
            unrelated,
        ),
    ]
    df = spark.createDataFrame(texts, ["text", "edited", "other"])
    fingerprints = df.select(
        [SyncmerConfig().fingerprint(col(name)) for name in df.columns]
    )
    for row in fingerprints.collect():
        original, edited, other = (set(fingerprint.split()) for fingerprint in row)
        assert (
            0.3 < len(original & edited) / len(original | edited) < 0.9
            and not original & other
        )


def test_locates_passage_regardless_of_surrounding_text(spark):
    passage = generate_text("passage", 60)
    rows = [
        (n, f"{generate_text(n, n)} {passage} {generate_text(-n, 20)}")
        for n in (3, 100)
    ] + edge_case_rows()
    passages = create_documents_df(spark, [(7, passage), (8, None)], "passage_id")
    matches = locate_passages(create_documents_df(spark, rows), passages).collect()
    assert sort_rows(
        (*row[:2], row.doc_start - row.passage_start) for row in matches
    ) == [
        (7, 100, 100),
        (7, 3, 3),
    ]
    assert all(50 <= row.length <= 60 for row in matches)


def test_edge_case_fingerprints_are_equal_iff_words_are_equal(spark):
    documents = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    actual = fingerprint_documents(documents).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in edge_case_rows()]
    words = [tuple((text or "").split()) for _, text in edge_case_rows()]
    fingerprints = [row.fingerprint for row in actual]
    assert (
        len(set(zip(words, fingerprints))) == len(set(words)) == len(set(fingerprints))
    )
    assert fingerprint_documents(documents.limit(0)).count() == 0
