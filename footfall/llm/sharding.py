"""Assign records to shards by weighted rendezvous hashing, using only DataFrame functions.

Each shard scores a record from a hash of the record key and shard id, and the lowest score wins.
Scores are exponentially distributed with the shard's weight as the rate, so a shard is selected
in proportion to its weight (Schindelhauer and Schomaker, "Weighted Distributed Hash Tables",
2005). Adding, removing or reweighting a shard leaves all other scores unchanged, so records move
only into or out of that shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    crc32,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.corpus import (
    with_group_row_number,
    read_corpus_table,
    checkpoint,
    text_bytes,
    row_struct,
)

NUM_SHARDS = 24

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard id for `key`. A weight of 0 disables a shard.

    Keys are cast to strings, so the number 7 and the string "7" map to the same shard.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(key.cast("string"), shard), 64 - _FRACTION_BITS
        )
        score = -log((bits + 0.5) / float(1 << _FRACTION_BITS)) / weight
        return when(weight > 0, struct(score.alias("wait"), shard.alias("shard")))

    return array_min(
        transform(lit([float(weight) for weight in weights]), score_shard)
    ).shard


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's `shard` and its position within that shard, `slot`.

    Slots are consecutive from 0 in a deterministic pseudorandom order. The shard depends only on
    the key and weights, so records with the same key, including null, share a shard but get distinct
    slots. Existing `shard` and `slot` columns are replaced and all others are preserved. Empty input
    produces empty output.
    """
    shard = rendezvous_shard(col(key), weights).alias("shard")
    sharded = records.drop("shard", "slot").select(row_struct(), shard)
    # Derive the slot from the whole record so that records with a hot key are also spread out.
    identity = col("row").withField(key, col("row")[key].cast("string"))
    return with_group_row_number(sharded, "shard", identity, "slot").select(
        "row.*", "shard", "slot"
    )


def find_moved_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the key, `from_shard` and `to_shard` of each record reassigned by a weight change."""
    return records.select(
        key,
        rendezvous_shard(col(key), old_weights).alias("from_shard"),
        rendezvous_shard(col(key), new_weights).alias("to_shard"),
    ).where("from_shard != to_shard")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with files ordered by `slot`."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to 24 equally weighted shards, and report their shard if a 25th is added."""
    doc_metadata = read_corpus_table(spark, tables_dir).select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + 8).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = rendezvous_shard(col("doc_id"), [1] * (NUM_SHARDS + 1))
    return assign_shards(checkpoint(doc_metadata), [1] * NUM_SHARDS).withColumn(
        "grown_shard", new_shard
    )
