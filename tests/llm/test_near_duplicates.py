"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.minhash import CandidatePruner, SimilarityConfig
from footfall.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
    assign_similarity_classes,
)
from footfall.llm.texts import TextBatch
from tests.llm.made_up import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def all_links(rows):
    doc_tokens = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in doc_tokens
    ]
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        overlap = (
            len(shingles[left] & shingles[right]) if 5 * min_size >= 4 * max_size else 0
        )
        if 5 * overlap >= 4 * (min_size + max_size - overlap):
            yield left, right, overlap / (min_size + max_size - overlap)


def brute_force_clusters(rows):
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right, _ in all_links(rows):
        degrees.update((left, right))
        merged = clusters[left] | clusters[right]
        for member in merged:
            clusters[member] = merged
    for i, (doc_id, _) in enumerate(rows):
        member_ids = {rows[member][0] for member in clusters[i]} - {None}
        yield doc_id, min(member_ids, default=None), degrees[i], len(clusters[i])


def generate_text_variants(num_variants):
    """Yield variants of one text with pairwise similarities above and below the threshold."""
    rng = random.Random(4)
    original = generate_text("family", 150).split()
    for doc_id in range(num_variants):
        words = list(original)
        for i in rng.sample(range(150), rng.randint(1, 4)):
            words[i] = f"changed{doc_id}"
        yield doc_id, " ".join(words)


def test_query_matches_brute_force(spark, corpus_dir, supplied):
    expected = sort_rows(brute_force_clusters(supplied("documents", "doc_id", "text")))
    assert sort_rows(near_duplicate_classes(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize("block_nodes", [512, 7])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_nodes):
    rows = [
        *generate_text_variants(80),
        *[(100 + n, f"A short{' ' * n} text") for n in range(30)],
        *edge_case_rows(),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    actual = assign_similarity_classes(documents, block_nodes=block_nodes).collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows))


def test_pairs_at_or_above_threshold_have_exact_similarity(spark):
    rows = [
        *generate_text_variants(30),
        (40, generate_text("edge", 104)),
        (41, generate_text("edge", 84)),
        (42, generate_text("edge", 67)),
    ]
    expected = [
        (rows[left][0], rows[right][0], similarity)
        for left, right, similarity in all_links(rows)
    ]
    assert (40, 41, 0.8) in expected and not any(42 in pair for pair in expected)
    assert sort_rows(
        find_similar_pairs(create_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)


def test_posterior_determines_minimum_hash_matches():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)
    for num_compared in (20, 160):
        min_matches = config.least_matches(num_compared)
        densities = (
            grid**m * (1 - grid) ** (num_compared - m)
            for m in (min_matches - 1, min_matches)
        )
        posterior_below_min, posterior_at_min = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert posterior_below_min < config.tolerance <= posterior_at_min


def test_candidates_far_below_the_threshold_are_pruned():
    texts = [
        f"{generate_text('shared', 100)} {generate_text(n, 60)}".encode()
        for n in range(40)
    ]
    sketches = SimilarityConfig().sketch(TextBatch.of(pa.array(texts)))
    pruner = CandidatePruner(SimilarityConfig())
    signatures = pruner.columns(TextBatch.of(sketches.field("signature")).data)
    pairs = np.array(np.triu_indices(40, 1))
    band_matches = (signatures[:, :, pairs[0]] == signatures[:, :, pairs[1]]).all(
        axis=1
    )
    is_candidate = band_matches.any(axis=0)
    retained_pairs = pruner.survivors(
        signatures, pairs[:, is_candidate], band_matches.argmax(axis=0)[is_candidate]
    )
    assert is_candidate.sum() > 100 and retained_pairs.size == 0


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    documents = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    expected = {
        row
        for row in documents.collect()
        if row.doc_id == 901 or (row.text or "").strip()
    }
    assert sort_rows(drop_near_duplicates(documents).collect()) == sort_rows(expected)
    assert drop_near_duplicates(documents.limit(0)).count() == 0
