"""Test audits and order reports against hand-computed results."""

from decimal import Decimal

from footfall.quality.figures import ad_report_differences, find_missing_date_ranges
from footfall.quality.messages import find_arrival_gaps
from footfall.reports.acquisition import campaign_code_performance
from footfall.reports.orders import (
    campaign_revenue,
    find_corrected_orders,
    aggregate_orders_by_campaign,
)
from footfall.schemas import (
    DAILY_AD_ROTATION,
    DAILY_AD_TRAFFIC,
    DAILY_TRAFFIC,
    TIMESTAMP,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    build_schema,
)
from tests.building import (
    TODAY,
    count_rows,
    day,
    event,
    make_df,
    utc_timestamp,
    message,
    make_report_row,
)

DELIVERY_SCHEMA = build_schema(ORDER_SCHEMA, landed_at=TIMESTAMP)


def make_delivery(order_id, hour, amount, **fields):
    landed_at = utc_timestamp(f"2024-01-30T{hour:02}:00")
    return {
        "order_id": order_id,
        "landed_at": landed_at,
        "amount": amount and Decimal(amount),
        **fields,
    }


def test_finds_leading_interior_trailing_and_full_range_date_gaps(spark):
    report_df = make_df(
        spark,
        [make_report_row(traffic_date=day(n)) for n in (-7, -6, -3)],
        DAILY_TRAFFIC.schema,
    )
    events = [event(event_date=day(n)) for n in (-10, -9, -7, -3, -1, 0, 1)] + [
        event(site="8")
    ]
    gaps_df = find_missing_date_ranges(
        report_df, make_df(spark, events), day(-9), TODAY
    ).drop("application_id")
    assert set(count_rows(gaps_df)) == {
        (7, day(-9), day(-8), 2, 1),
        (7, day(-5), day(-4), 2, 0),
        (7, day(-2), day(0), 3, 2),
        (8, day(-9), day(0), 10, 1),
    }


def test_finds_arrival_gap_when_topic_stops_or_starts_late(spark):
    times = [
        f"2024-01-30T{hour:02}:{minute}"
        for hour in range(24)
        for minute in ("00", "30")
    ]
    messages = [message("{}", time) for time in times]
    messages += [message("{}", time, "stopped") for time in times[:2]]
    messages += [message("{}", time, "late") for time in times[4:]]
    gaps_df = find_arrival_gaps(make_df(spark, messages, MESSAGE_SCHEMA))
    assert set(
        count_rows(gaps_df, "topic", "gap_start", "gap_seconds", "still_open")
    ) == {
        ("stopped", utc_timestamp(times[1]), 23 * 3600, True),
        ("late", utc_timestamp(times[0]), 2 * 3600, False),
    }


def test_ad_reconciliation_flags_missing_days_only_within_report_date_range(spark):
    def make_rows(day_offsets, **keys):
        return [
            make_report_row(traffic_date=day(n), impression_count=5, **keys)
            for n in day_offsets
        ]

    placements_df = make_df(
        spark, make_rows([-2, 0], content_ad_placement_id=1), DAILY_AD_TRAFFIC.schema
    )
    ads_df = make_df(
        spark,
        make_rows([-3, -2, -1, 0], placement_id=1, ad_id=1),
        DAILY_AD_ROTATION.schema,
    )
    assert count_rows(ad_report_differences(placements_df, ads_df)) == {
        (day(-1), 3, 7, 1, 0, 5, 0, 0): 1
    }


def test_campaign_totals_include_sessions_and_orders_with_null_site_or_date(spark):
    sessions = [
        event(code="A", site=None),
        event(code="a ", event_date=None, event_count=3),
    ]
    orders_df = make_df(spark, [make_delivery(1, 9, 10, code="a")], DELIVERY_SCHEMA)
    campaigns_df = aggregate_orders_by_campaign(orders_df, make_df(spark, sessions))
    assert count_rows(campaigns_df) == {("a", 4, 1, 10, 0.25, 2.5): 1}


def test_campaign_reports_have_matching_session_counts(spark, awkward_snapshot):
    revenue, performance = (
        count_rows(
            query(spark, awkward_snapshot).where("session_count != 0"),
            "campaign",
            "session_count",
        )
        for query in (campaign_revenue, campaign_code_performance)
    )
    assert revenue == performance


def test_finds_reverted_and_same_batch_order_corrections(spark):
    reverted = [
        make_delivery(1, 9, 10),
        make_delivery(1, 10, 12),
        make_delivery(1, 11, 10),
    ]
    same_batch = [make_delivery(2, 9, 12), make_delivery(2, 9, 10)]
    nulled = [make_delivery(3, 9, 10), make_delivery(3, 10, None)]
    redelivered = [make_delivery(4, 9, 10), make_delivery(4, 10, 10)]
    corrections_df = find_corrected_orders(
        make_df(spark, reverted + same_batch + nulled + redelivered, DELIVERY_SCHEMA)
    )
    assert set(
        count_rows(corrections_df.drop("site", "order_date", "corrected_at"))
    ) == {
        (1, 3, 2, 10, 10, False),
        (2, 2, 2, 10, 12, True),
        (3, 2, 2, 10, None, False),
    }
