"""Test the join, ranking and as-of join operators against plain Python reference results."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from footfall.operators.asof import asof_join
from footfall.operators.joins import join_null_safe, join_totals, prefilter
from footfall.operators.ranking import rank_by_buckets, top_k, with_share
from footfall.schemas import TIMESTAMP, INT, STRING, build_schema
from footfall.session import settings
from tests.building import count_rows, make_df, utc_timestamp

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=INT)


def create_key_value_df(spark, *rows):
    return make_df(
        spark,
        [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows],
        KEY_VALUE_SCHEMA,
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_key_value_df(spark, (None, 1), ("a", 2))
    right_df = create_key_value_df(spark, (None, 3)).withColumnRenamed("value", "other")
    assert set(count_rows(join_null_safe(left_df, right_df, ["key"], "left"))) == {
        (None, 1, 3),
        ("a", 2, None),
    }


@pytest.mark.parametrize("join", [join_totals, join_null_safe])
def test_join_to_totals_splits_skewed_key_across_tasks(spark, join):
    num_rows = 60_000
    skewed_df = spark.range(0, num_rows, 1, 8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id), -1) AS key"
    )
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, scaled_down_conf):
        joined_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row["count"] for row in rows) == {
        num_rows // 3: num_rows // 3,
        1: 2 * num_rows // 3,
    }
    assert max(Counter(row.task for row in rows).values()) < num_rows / 10


@pytest.mark.parametrize(
    ("max_keys", "kept"), [(2, {"a", None}), (1, {"a", "b", None})]
)
def test_prefilter_broadcasts_only_within_key_limit_and_preserves_matches(
    spark, max_keys, kept
):
    large_df = create_key_value_df(spark, ("a", 1), ("b", 2), (None, 3))
    keys_df = create_key_value_df(spark, ("a", 0), ("a", 0), (None, 0))
    assert (
        set(count_rows(prefilter(large_df, keys_df, ["key"], max_keys), "key")) == kept
    )


def test_top_k_ranks_each_group_from_one(spark):
    df = create_key_value_df(spark, ("a", 1), ("a", 3), ("a", 2), (None, 5))
    actual = count_rows(top_k(df, ["key"], [desc("value")], 2))
    assert set(actual) == {("a", 3, 1), ("a", 2, 2), (None, 5, 1)}


def test_share_is_null_unless_total_is_positive(spark):
    df = create_key_value_df(spark, (None, 1), (None, 3), ("a", 1), ("a", -1))
    actual = count_rows(with_share(df, ["key"], "value", "share"))
    assert set(actual) == {
        (None, 1, 0.25),
        (None, 3, 0.75),
        ("a", 1, None),
        ("a", -1, None),
    }


def test_ranks_are_consecutive_across_buckets(spark):
    values = random.Random(2).sample(range(1_000), 200)
    df = create_key_value_df(
        spark, *[(key, value) for key in ("a", None) for value in values]
    )
    ranked_df = rank_by_buckets(
        df, ["key"], [floor(col("value") / n) for n in (74, 37)], ["value"]
    )
    expected_ranks = list(enumerate(sorted(values), 1))
    assert set(count_rows(ranked_df)) == {
        (key, v, rank) for key in ("a", None) for rank, v in expected_ranks
    }


def test_asof_join_matches_brute_force_search(spark):
    rng = random.Random(3)
    start = utc_timestamp("1969-12-31T22:00")
    tolerance = dt.timedelta(minutes=12)

    def generate_rows(num_rows):
        timestamps = (
            start + dt.timedelta(minutes=rng.randrange(300)) for _ in range(num_rows)
        )
        return [
            {"key": rng.choice(["hot", "hot", "hot", "a", None]), "at": ts}
            for ts in timestamps
        ]

    def find_latest_match(key, at):
        candidates = [
            row["at"] for row in history if key is not None and row["key"] == key
        ]
        return max(
            (ts for ts in candidates if at - tolerance <= ts <= at), default=None
        )

    probes = generate_rows(400)
    history = generate_rows(60)
    schema = build_schema(key=STRING, at=TIMESTAMP)
    joined_df = asof_join(
        make_df(spark, probes, schema),
        make_df(spark, history, schema),
        ["key"],
        "at",
        "latest",
        tolerance,
    )
    assert count_rows(joined_df) == Counter(
        (row["key"], row["at"], find_latest_match(**row)) for row in probes
    )
