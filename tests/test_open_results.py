"""Test invariants of sketches and models, which have no SQL equivalent, on edge-case and empty tables."""

import math

import pytest

from footfall.models import abuse, ads, attribution, forecast, sites
from footfall.schemas import DAILY_TRAFFIC, EVENT_COLUMNS
from footfall.sketches import cardinality, distributions, membership

KEYS = {
    cardinality.approx_distinct_events: ["site", "event_date"],
    cardinality.approx_rolling_pages: ["site", "event_date"],
    distributions.approx_delay_quantiles: ["topic", "received_date"],
    distributions.approx_heavy_referers: ["referer"],
    distributions.sample_events_by_type: EVENT_COLUMNS,
    membership.approx_replay_screen: ["uuid"],
    forecast.forecast_daily_sessions: DAILY_TRAFFIC.keys,
    ads.predict_ad_click_rate: ["application_id", "site_id", "placement_id", "ad_id"],
    ads.recommend_placement_ads: ["site_id", "placement_id", "position"],
    attribution.infer_traffic_source: ["code", "referer"],
    sites.cluster_site_profiles: ["site_id"],
    abuse.detect_donation_abuse: ["site", "referer_host", "code", "burst_start"],
}


@pytest.mark.parametrize("query", KEYS, ids=lambda query: query.__name__)
def test_keys_are_unique_floats_are_finite_and_empty_input_returns_no_rows(
    spark, awkward_snapshot, empty_snapshot, query
):
    result_df = query(spark, awkward_snapshot)
    rows = result_df.toArrow().to_pylist()
    assert (
        len({tuple(row[key] for key in KEYS[query]) for row in rows}) == len(rows) > 0
    )
    float_values = [
        value for row in rows for value in row.values() if isinstance(value, float)
    ]
    assert all(map(math.isfinite, float_values))

    empty_df = query(spark, empty_snapshot)
    assert empty_df.isEmpty()
    assert empty_df.dtypes == result_df.dtypes
