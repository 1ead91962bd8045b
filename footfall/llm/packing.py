"""Pack document pieces into training sequences using minimum bin slack.

Pieces of equal length are interchangeable, so packing is planned on a histogram of lengths, whose
size depends only on the capacity. Each sequence starts with the longest remaining piece, and a
subset-sum search fills the rest as tightly as possible (Gupta and Ho, "A New Heuristic Algorithm
for the One-Dimensional Bin-Packing Problem", 1999). The pattern repeats while enough pieces remain.
Executors then number the pieces of each length and look up their positions in the plan.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.llm.corpus import (
    with_group_row_number,
    read_corpus_table,
    checkpoint,
    row_struct,
)
from footfall.llm.tokenizing import ID_BYTES, split_into_pieces, tokenize

TOKENS_PER_SEQUENCE = 2048
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1

_PLAN_COLUMNS = [
    "length",
    "first_piece",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return counts per length from `available` that maximize total length within `capacity`.

    Bit `s` of `reachable` is set if the lengths seen so far can sum to `s`. Longer pieces are tried
    first and the search stops at an exact fit, which saves short pieces for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (size for size in available if size <= capacity), reverse=True
    ):
        steps.append((length, reachable))
        remaining = min(available[length], capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            reachable |= (reachable << batch_size * length) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def least_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield `(pattern, num_sequences)` pairs that cover every piece in the histogram.

    After each pattern, one of its lengths has fewer pieces left than a sequence holds, and less than
    half its previous count. This gives at most `capacity * (log2(capacity) + 2)` patterns,
    regardless of the counts.
    """
    available = {length: count for length, count in sorted(histogram.items()) if count}
    while available:
        longest = max(available)
        pattern = solve_subset_sum(
            available | {longest: available[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_sequences = min(
            available[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            available[length] -= count * num_sequences
            if not available[length]:
                del available[length]
        yield pattern, num_sequences


def _build_packing_plan(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern and length, mapping a range of pieces to sequences and offsets."""
    rows, assigned, first_sequence = [], Counter(), 0
    for pattern, num_sequences in least_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            row = (
                length,
                assigned[length],
                count * num_sequences,
                count,
                first_sequence,
                offset,
            )
            rows.append(dict(zip(_PLAN_COLUMNS, row)))
            assigned[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLAN_COLUMNS, pa.int64()))
    )


def pack(pieces: DataFrame, capacity: int = TOKENS_PER_SEQUENCE) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    `pieces` must have `doc_id`, `start` and `length`. Existing `sequence_id` and `offset` columns
    are replaced and all others are preserved. Duplicate rows and rows with null ids are packed like
    any other, and empty input produces empty output. Raises ValueError if a length is null, less
    than 1 or greater than `capacity`.
    """
    rows = checkpoint(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have from 1 to {capacity} tokens"
        )
    plan = pieces.sparkSession.createDataFrame(_build_packing_plan(histogram, capacity))

    piece_idx = col("piece") - col("first_piece")
    return (
        with_group_row_number(
            rows.select(row_struct(), "length"), "length", col("row"), "piece"
        )
        .join(broadcast(plan), "length")
        .where((piece_idx >= 0) & (piece_idx < col("pieces")))
        .withColumn("nth", piece_idx)
        .selectExpr(
            "row.*",
            "first_sequence + nth div per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = TOKENS_PER_SEQUENCE, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its padded `ids`, `n_tokens` and `pieces` metadata."""
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    metadata = transform("pieces", lambda x: x.dropFields("ids"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), "n_tokens", metadata.alias("pieces")
    )


def build_document_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and split documents into pieces for `pack`, with token `ids` and their CRC-32.

    `tokenizer_dir` must contain the file `TOKENIZER_NAME` and defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    tokenized = tokenize(documents, tokenizer_file, END_ID, wordwise=True)
    pieces = split_into_pieces(tokenized, TOKENS_PER_SEQUENCE)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def compute_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the output of `build_document_pieces`, dropping token ids to avoid shuffling them."""
    return pack(build_document_pieces(documents, tokenizer_dir).drop("ids"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the packing layout of all documents for sequences of 2,048 tokens."""
    return compute_packing_layout(read_corpus_table(spark, tables_dir))
