"""Test sketch estimates against exact results on inputs large enough to force approximation."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    md5,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall.schemas import MESSAGE_SCHEMA
from footfall.sketches import cardinality, distributions, membership
from tests.building import (
    TODAY,
    count_rows,
    list_data_files,
    day,
    event,
    make_df,
    utc_timestamp,
    message,
    payload,
)


def test_distinct_uuid_estimate_is_accurate_and_ignores_duplicates_nulls_and_empty_strings(
    spark,
):
    cardinalities = [0, 1, 10, 1_000, 20_000, 200_000]
    uuid = when(col("n") > 0, concat_ws("-", "site", "n")).when(col("n") == 0, "")
    events_df = (
        spark.range(2)
        .select(
            explode(lit(cardinalities)).alias("site"), lit(None).alias("event_date")
        )
        .withColumn("n", explode(sequence(lit(-1), "site")))
        .withColumn("uuid", uuid)
    )
    estimates = count_rows(
        cardinality.estimate_distinct_uuids(events_df),
        "site",
        "row_count",
        "distinct_uuids",
    )
    assert len(estimates) == len(cardinalities)
    for distinct_count, row_count, estimate in estimates:
        assert row_count == 2 * (distinct_count + 2)
        assert estimate == pytest.approx(distinct_count, rel=0.04)


def test_rolling_pages_merge_sketches_over_seven_calendar_days(spark, warehouse):
    rng = random.Random(5)
    dates = [day(-days_ago) for days_ago in (0, 1, 6, 7, 20)]
    paths_by_date = {
        date: {f"/{rng.randrange(9_000)}" for _ in range(3_000)} for date in dates
    }
    events = [
        event(event_date=date, path=path)
        for date in dates
        for path in paths_by_date[date]
    ]
    invalid_events = [
        event(path=""),
        event(site=None, path="/"),
        event(event_date=None, path="/"),
    ]
    cardinality.write_page_sketches(warehouse, make_df(spark, events + invalid_events))
    cardinality.write_page_sketches(warehouse, make_df(spark, events * 2), [TODAY])

    sketches_df = cardinality.get_page_sketch_table(warehouse).read()
    estimates = cardinality.estimate_rolling_distinct_pages(sketches_df).collect()
    assert len(estimates) == len(paths_by_date)
    for row in estimates:
        window_paths = [
            paths
            for date, paths in paths_by_date.items()
            if 0 <= (row.event_date - date).days <= 6
        ]
        assert row.active_days == len(window_paths)
        assert row.pages_1d == pytest.approx(
            len(paths_by_date[row.event_date]), rel=0.04
        )
        assert row.pages_7d == pytest.approx(len(set().union(*window_paths)), rel=0.04)


def test_delay_quantiles_are_observed_values_within_rank_error(spark):
    num_rows = 30_000
    sent_at = lit(utc_timestamp("2024-01-30T10:00:00"))
    # Delays start at -5,000.5 ms and increase by 1 ms, so the k-th delay floors to k - 5,002.
    received_at = timestamp_micros(
        unix_micros(sent_at) + (col("id") - 5_000) * 1_000 - 500
    )
    timed_df = spark.range(num_rows).select(
        "id", lit("ui.web"), received_at, lit(payload())
    )
    untimed_df = make_df(
        spark, map(message, [payload(timestamp="2024-01-30"), None]), MESSAGE_SCHEMA
    )

    (row,) = distributions.estimate_delay_quantiles(
        untimed_df.union(timed_df)
    ).collect()
    assert (row.received_date, row.message_count) == (TODAY, num_rows)
    for estimate, quantile in [
        (row.p50_ms, 0.5),
        (row.p95_ms, 0.95),
        (row.p99_ms, 0.99),
    ]:
        assert estimate + 5_002 == pytest.approx(
            quantile * num_rows, abs=0.001 * num_rows
        )
    assert (
        distributions.estimate_delay_quantiles(untimed_df.union(timed_df.limit(1)))
        .first()
        .p50_ms
        == -5_001
    )


def test_finds_frequent_referers_in_long_tailed_data(spark):
    num_rows, bucket = 400_000, col("id") % 1_000
    referer = (
        when(bucket < 330, "a third")
        .when(bucket < 335, "just heavy")
        .when(bucket < 338, "too light")
        .when(col("id") < 4_000, "heavy in one task")
        .otherwise(col("id").cast("string"))
    )
    events_df = spark.range(0, num_rows, 1, 8).select(referer.alias("referer"))
    exact_counts = count_rows(events_df)
    events_df = events_df.union(
        make_df(spark, [event(referer=""), event()]).select("referer")
    )

    heavy_hitters = distributions.find_frequent_referers(events_df).collect()
    assert {row.referer for row in heavy_hitters} == {
        "a third",
        "just heavy",
        "heavy in one task",
    }
    for row in heavy_hitters:
        assert row.total_rows == num_rows
        assert row.estimated_rows == pytest.approx(
            exact_counts[row.referer], abs=0.001 * num_rows
        )
    assert distributions.find_frequent_referers(make_df(spark, [event()])).isEmpty()


def test_sample_is_uniform_deterministic_and_ignores_order_and_duplicates(spark):
    common = [event("common", site="a" if n < 500 else "b") for n in range(2_000)]
    rare = [event(None), {}, {"host": "x"}, {"path": "x"}]
    sample_df = distributions.sample_by_type(make_df(spark, common + rare))
    assert count_rows(sample_df, "event", "type_events") == {
        ("common", 2_000): 200,
        (None, 4): 4,
    }
    assert count_rows(sample_df, "site")["a"] / 200 == pytest.approx(0.25, abs=0.1)

    duplicated_df = make_df(
        spark, (common + rare)[::-1] + common[:500] * 5
    ).repartition(5)
    assert (
        count_rows(distributions.sample_by_type(duplicated_df))
        == count_rows(sample_df)
        == Counter(set(count_rows(sample_df)))
    )
    assert count_rows(
        distributions.sample_by_type(duplicated_df, seed=1)
    ) != count_rows(sample_df)


def test_uuid_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, warehouse
):
    def make_uuids(start, end):
        return spark.range(start, end).select(
            md5(col("id").cast("string")).alias("uuid")
        )

    filter_table = membership.get_uuid_filter_table(warehouse)
    no_filter_df = membership.probe_uuid_filter(make_uuids(0, 1), filter_table.read())
    assert count_rows(no_filter_df, "maybe_stored") == {False: 1}

    membership.write_uuid_filter(
        warehouse, make_uuids(0, 100_000).union(make_uuids(0, 100_000))
    )
    present_df = membership.probe_uuid_filter(
        make_uuids(0, 100_000), filter_table.read()
    )
    absent_df = membership.probe_uuid_filter(
        make_uuids(100_000, 200_000), filter_table.read()
    )
    assert count_rows(present_df, "maybe_stored") == {True: 100_000}
    assert count_rows(absent_df, "maybe_stored")[True] < 300
    files = [
        Path(filter_table.path) / file for file in list_data_files(filter_table.path)
    ]
    assert sum(file.stat().st_size for file in files) < 3 * 100_000

    edge_cases_df = make_df(
        spark, [event(uuid=uuid) for uuid in (None, "", "twice", "twice")]
    )
    assert count_rows(
        membership.probe_uuid_filter(edge_cases_df, filter_table.read())
    ) == {("twice", 2, False): 1}
