"""Test packed sequences against tokenizer output and the subset-sum solver against brute force."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from footfall.llm.packing import (
    TOKENIZER_NAME,
    assemble_sequences,
    solve_subset_sum,
    least_slack_patterns,
    pack,
    pack_documents,
    compute_packing_layout,
)
from footfall.llm.tokenizing import split_into_pieces, tokenize
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_file(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(rows, name=TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, np.array([*token_ids, 1], "<u4").tobytes()


def validate_sequence_lengths(pieces):
    """Assert that pieces and sequence IDs are contiguous and return each sequence's token count."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 4), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(histogram, capacity):
    sums = (
        sum(length * count for length, count in zip(histogram, counts))
        for counts in product(
            *(range(max_count + 1) for max_count in histogram.values())
        )
    )
    solution = solve_subset_sum(histogram, capacity)
    assert solution <= Counter(histogram)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)


@given(st.dictionaries(st.integers(1, 64), st.integers(0, 10**12)))
def test_bounded_number_of_patterns_covers_any_histogram(histogram):
    packed_counts = Counter()
    patterns = list(least_slack_patterns(histogram, 64))
    for pattern, num_sequences in patterns:
        assert sum(pattern.elements()) <= 64
        packed_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram)
    assert len(patterns) <= 64 * 8


def test_least_slack_finds_packing_missed_by_first_fit():
    patterns = least_slack_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    assert list(patterns) == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


def test_query_packs_each_token_once_with_little_padding(spark, corpus_dir, supplied):
    encoded_docs = dict(encode_documents(supplied("documents", "doc_id", "text")))
    pieces = pack_documents(spark, corpus_dir).orderBy("start").collect()
    doc_offsets = Counter()
    for piece in pieces:
        assert (piece.start, 4 * piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(encoded_docs[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        piece_bytes = encoded_docs[piece.doc_id][
            4 * piece.start : 4 * doc_offsets[piece.doc_id]
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_bytes)
    assert doc_offsets == {
        doc_id: len(doc_bytes) // 4 for doc_id, doc_bytes in encoded_docs.items()
    }
    lengths = validate_sequence_lengths(pieces)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048


@pytest.mark.parametrize(
    "name, wordwise", [(TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_match_reference_tokenizer(spark, name, wordwise):
    edge_case_text = (
        "it 's ΟΔΟΣ e ́ a b\x1fc 12,5 a.,b%. é. <|endoftext|>x <|end oftext|>\r\n\vİ"
    )
    rows = [*edge_case_rows(), (1, edge_case_text)]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    actual = tokenize(documents, tokenizer_file(name), 1, wordwise).collect()
    assert sort_rows(actual) == sort_rows(encode_documents(rows, name))


def test_pieces_round_trip_through_assembled_sequences(spark):
    rows = [(n, generate_text(n, n)) for n in range(40)] + [
        row for row in edge_case_rows() if row[0] != 904
    ]
    pieces = split_into_pieces(
        tokenize(create_documents_df(spark, rows), tokenizer_file(), 1), 32
    )
    packed = pack(
        with_conflicting_columns(pieces).withColumn("offset", lit("replaced")), 32
    )
    assert packed.columns == [
        *pieces.columns,
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    assert max(validate_sequence_lengths(packed.collect())) == 32

    unpacked = []
    for sequence in assemble_sequences(packed, 32, pad_id=9).collect():
        assert sequence.ids[4 * sequence.n_tokens :] == b"\t\0\0\0" * (
            32 - sequence.n_tokens
        )
        for offset, length, doc_id, start in sequence.pieces:
            unpacked.append(
                (doc_id, start, sequence.ids[4 * offset : 4 * (offset + length)])
            )
    assert sort_rows(unpacked) == sort_rows(
        pieces.select("doc_id", "start", "ids").collect()
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert compute_packing_layout(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="1 pieces"):
        pack(spark.sql("SELECT 1 AS doc_id, 0 AS start, 33 AS length"), 32)
