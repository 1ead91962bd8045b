"""Test how events are filtered, deduplicated and aggregated into daily measures."""

from functools import reduce

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.operators.measures import (
    countable_events,
    event_digest,
    compute_report_rows,
    rows_and_rejects,
)
from footfall.reports.traffic import compute_recent_traffic
from footfall.schemas import (
    AD_IMPRESSION,
    DAILY_AD_ROTATION,
    DAILY_TRAFFIC,
    DONATION,
    REGISTRATION,
    SESSION,
)
from footfall.sources.snapshot import read_table
from tests.awkward import build_edge_case_tables
from tests.building import TODAY, YESTERDAY, count_rows, day, event, make_df


def traffic(spark, events, *columns):
    return count_rows(compute_recent_traffic(make_df(spark, events), TODAY), *columns)


def test_deduplicates_events_except_sessions(spark):
    events = [event(SESSION)] * 2 + [event(DONATION)] * 2
    assert traffic(spark, events, "session_count", "donation_count") == {(2, 1): 1}


def test_sessions_can_optionally_be_deduplicated(spark):
    events = make_df(spark, [event(SESSION)] * 2)
    assert countable_events(events, [SESSION], replays_count=()).count() == 1


def test_same_uuid_with_different_field_value_is_not_a_duplicate(spark):
    events = [event(DONATION, uuid="same", code=code) for code in ("a", "b", None)]
    assert traffic(spark, events, "donation_count") == {3: 1}


def test_only_exact_duplicates_share_a_digest(spark):
    near_duplicates = [
        {},
        {"host": ""},
        {"host": "null"},
        {"host": "x"},
        {"path": "x"},
        {"page": 0},
    ]
    near_duplicates += [
        {"host": "x", "path": "y"},
        {"host": 'x","path":"y'},
        {"host": "xy"},
    ]
    events = make_df(spark, near_duplicates * 2 + build_edge_case_tables()["ui_events"])
    assert sorted(count_rows(events.select(event_digest())).values()) == sorted(
        count_rows(events).values()
    )


def test_key_with_single_event_type_keeps_ids_and_has_null_for_other_measures(spark):
    expected = ("7", "3", TODAY, None, None, None, 1, None)
    assert traffic(spark, [event(REGISTRATION), event(AD_IMPRESSION, site="8")]) == {
        expected: 1
    }


def test_null_event_counts_produce_null_measures(spark):
    assert traffic(spark, [event(event_count=None)], "site", "session_count") == {
        ("7", None): 1
    }


def test_null_site_is_a_single_grouping_key_for_all_measures(spark):
    events = [event(SESSION, site=None), event(DONATION, site=None)]
    assert traffic(spark, events, "site", "session_count", "donation_count") == {
        (None, 1, 1): 1
    }


def test_recent_traffic_includes_only_today_and_yesterday(spark):
    events = [
        event(event_date=date) for date in (None, day(-2), YESTERDAY, TODAY, day(1))
    ]
    assert set(traffic(spark, events, "traffic_date")) == {YESTERDAY, TODAY}


def test_id_format_variants_share_a_report_row_but_are_not_deduplicated(spark):
    events = make_df(
        spark, [event(DONATION, uuid="same", site=site) for site in ("7", "007", "7.0")]
    )
    assert count_rows(
        compute_report_rows(events, DAILY_TRAFFIC), "site_id", "donation_count"
    ) == {(7, 2): 1}


def test_each_event_is_reported_or_rejected_with_a_reason(spark):
    ad_fields = {"ad_id": 1, "placement_id": 2}
    overrides = [
        {},
        {"site": "abc"},
        {"app": None},
        {"placement_id": None},
        {"ad_id": None},
    ]
    events = make_df(
        spark, [event(AD_IMPRESSION, **ad_fields | override) for override in overrides]
    )
    assert count_rows(
        compute_report_rows(events, DAILY_AD_ROTATION), "impression_count"
    ) == {1: 1}
    with rows_and_rejects(events.union(events), DAILY_AD_ROTATION) as (
        report_df,
        rejected_df,
    ):
        assert count_rows(report_df) == count_rows(
            compute_report_rows(events, DAILY_AD_ROTATION)
        )
        reasons = ["bad_app", "bad_site", "no_ad_id", "no_placement_id"]
        assert count_rows(rejected_df, "reason", "missed_count") == {
            (reason, 1): 1 for reason in reasons
        }


def test_single_aggregation_matches_chained_full_outer_joins(spark, data_dir):
    join_keys = ["site", "app", "event_date"]
    events = read_table(spark, str(data_dir / "sf0.01"), "ui_events").dropna(
        subset=join_keys
    )
    recent_df = events.where(col("event_date").isin(TODAY, YESTERDAY))

    def aggregate_measure(name, event_type):
        df = recent_df.where(col("event") == event_type)
        df = df if event_type == SESSION else df.distinct()
        return df.groupBy(*join_keys).agg(F.sum("event_count").alias(name))

    measure_dfs = [
        aggregate_measure(*measure) for measure in DAILY_TRAFFIC.measures.items()
    ]
    expected_df = reduce(
        lambda left, right: left.join(right, join_keys, "full"), measure_dfs
    )
    assert count_rows(compute_recent_traffic(events, TODAY)) == count_rows(expected_df)
