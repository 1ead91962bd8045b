"""Test weighted shard assignment and rebalancing when the weights change."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from footfall.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_documents,
    write_shards,
)
from footfall.session import settings
from tests.llm.made_up import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    with_conflicting_columns,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_populates_all_shards_and_moves_records_only_to_new_shard(
    spark, corpus_dir, supplied
):
    rows = shard_documents(spark, corpus_dir).collect()
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in supplied("documents", "doc_id", "text")
    )
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        assign_shards(spark.range(40_000), [1, 0, 2, 5], "id")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert sizes == pytest.approx({0: 5_000, 2: 10_000, 3: 25_000}, rel=0.04)


@pytest.mark.parametrize(
    "after, side, shard, share",
    [
        ([1, 1, 1, 1, 1], "to", 4, 1 / 5),
        ([1, 0, 1, 1], "from", 1, 1 / 4),
        ([1, 1, 3, 1], "to", 2, 1 / 4),
    ],
)
def test_rebalancing_moves_minimal_records_to_or_from_changed_shard_only(
    spark, after, side, shard, share
):
    moved_df = find_moved_records(spark.range(40_000), [1, 1, 1, 1], after, "id")
    counts = dict(moved_df.groupBy(f"{side}_shard").count().collect())
    assert counts == pytest.approx({shard: 40_000 * share}, rel=0.04)


def test_assignment_is_independent_of_partitioning_and_key_type(spark):
    string_keys_df = spark.range(500).repartition(7).select(col("id").cast("string"))
    sharded_df = assign_shards(string_keys_df, [1, 2], "id").withColumn(
        "id", col("id").cast("long")
    )
    assert sort_rows(sharded_df.collect()) == sort_rows(
        assign_shards(spark.range(500), [1, 2], "id").collect()
    )


def test_slot_assignment_for_skewed_key_spans_multiple_tasks(spark):
    records = spark.range(8_000).withColumn("source", lit("hot"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sharded_df = assign_shards(records, [1, 1], "source")
        rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert len({row.shard for row in rows}) == 1 < len({row.task for row in rows})


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    documents = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    sharded_df = assign_shards(documents.withColumn("slot", lit("replaced")), [1, 1, 1])
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(written_df.collect())
    assert sort_rows(written_df.drop("shard", "slot").collect()) == sort_rows(
        documents.collect()
    )
    assert assign_shards(documents.limit(0), [1]).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents, [0, 0])
