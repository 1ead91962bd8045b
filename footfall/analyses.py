"""Registry of read-only analyses, each bound to its warehouse inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.graph import referrals
from footfall.models import abuse, ads, attribution, forecast, sites
from footfall.quality import duplicates, figures, landing, messages, store
from footfall.reports import acquisition, advertising, orders, traffic, trends
from footfall.schemas import DAILY_AD_TRAFFIC, ORDERS_FEED, REPORTS, UI_FEED
from footfall.sketches import cardinality, distributions, membership
from footfall.sources.period import WarehousePeriod

ANALYSES: dict[str, Callable[[WarehousePeriod], DataFrame]] = {
    # Traffic, ads and orders
    "daily_traffic_two_days": lambda period: traffic.compute_recent_traffic(
        period.events, period.last
    ),
    "traffic_upsert_change_set": lambda period: traffic.compute_planned_changes(
        period.events, period.traffic, period.last
    ),
    "site_conversion_funnel": lambda period: traffic.compute_weekly_funnel(
        period.events
    ),
    "monthly_traffic_totals": lambda period: trends.compute_monthly_totals(
        period.in_whole_months().traffic
    ),
    "traffic_weekly_trend": lambda period: period.looking_back(
        trends.LOOKBACK_DAYS,
        lambda extended: trends.compute_weekly_trend(extended.traffic),
    ),
    "top_sites_by_donations": lambda period: trends.get_top_sites(period.traffic),
    "traffic_anomalies": lambda period: period.looking_back(
        trends.LOOKBACK_DAYS,
        lambda extended: trends.find_anomalous_days(extended.traffic),
    ),
    "campaign_code_performance": lambda period: acquisition.compute_campaign_totals(
        period.events
    ),
    "traffic_source_mix": lambda period: acquisition.compute_source_mix(period.events),
    "top_donation_referrers": lambda period: acquisition.get_top_donation_referrers(
        period.events
    ),
    "top_entry_pages": lambda period: acquisition.get_top_entry_pages(period.events),
    "ad_rotation_share": lambda period: advertising.compute_rotation_shares(
        period.rotation
    ),
    "site_day_overview": lambda period: advertising.build_daily_overview(
        {name: period.report(report) for name, report in REPORTS.items()}
    ),
    "orders_per_session": lambda period: orders.compute_daily_sessions_and_orders(
        period.order_deliveries, period.events
    ),
    "campaign_revenue": lambda period: orders.aggregate_orders_by_campaign(
        period.order_deliveries, period.events
    ),
    "order_corrections": lambda period: orders.find_corrected_orders(
        period.order_deliveries
    ),
    # Audits
    "partition_coverage": lambda period: store.check_partition_coverage(
        period.warehouse.event_store,
        period.first or period.last - store.COVERAGE_SPAN,
        period.last,
    ),
    "unreported_events_audit": lambda period: store.summarise_reportability(
        period.all_events, period.last
    ),
    "field_completeness": lambda period: store.profile_event_fields(period.events),
    "replay_inflation": lambda period: duplicates.compute_daily_duplicate_inflation(
        period.events
    ),
    "uuid_conflicts": lambda period: duplicates.find_conflicting_uuids(period.events),
    "already_stored_batches": lambda period: duplicates.count_stored_rows_per_batch(
        period.landed(UI_FEED), period.all_events
    ),
    "landing_backlog": lambda period: landing.classify_landing_folders(
        period.landing_folders, period.landed(UI_FEED), period.landed(ORDERS_FEED)
    ),
    "late_arrival_profile": lambda period: messages.compute_arrival_lags(
        period.messages
    ),
    "message_fate_audit": lambda period: messages.classify_message_outcomes(
        period.messages
    ),
    "redelivery_spans": lambda period: messages.summarise_redeliveries(period.messages),
    "arrival_gaps": lambda period: messages.find_arrival_gaps(period.log),
    "message_schema_drift": lambda period: messages.profile_payload_fields(period.log),
    "reconcile_daily_traffic": lambda period: figures.reconcile_traffic_report(
        period.events,
        period.traffic,
        period.first or period.last.replace(day=1),
        period.last,
    ),
    "report_gaps": lambda period: figures.find_missing_date_ranges(
        period.traffic, period.events, period.first, period.last
    ),
    "reconcile_ad_reports": lambda period: figures.ad_report_differences(
        period.report(DAILY_AD_TRAFFIC), period.rotation
    ),
    "match_sessions_to_donations": lambda period: figures.compare_sessions_and_donations(
        period.events
    ),
    # Referral graph
    "page_referral_rank": lambda period: referrals.rank_pages(period.events),
    "page_click_depth": lambda period: referrals.compute_click_depths(period.events),
    "host_referral_groups": lambda period: referrals.find_host_components(
        period.events
    ),
    "page_donation_reach": lambda period: referrals.compute_donation_probabilities(
        period.events
    ),
    # Sketches
    "approx_distinct_events": lambda period: cardinality.estimate_distinct_uuids(
        period.events
    ),
    "approx_rolling_pages": lambda period: cardinality.estimate_rolling_distinct_pages(
        cardinality.get_page_sketch_table(period.warehouse).read()
    ),
    "approx_delay_quantiles": lambda period: distributions.estimate_delay_quantiles(
        period.log
    ),
    "approx_heavy_referers": lambda period: distributions.find_frequent_referers(
        period.events
    ),
    "sample_events_by_type": lambda period: distributions.sample_by_type(period.events),
    "approx_replay_screen": lambda period: membership.probe_uuid_filter(
        period.landed(UI_FEED),
        membership.get_uuid_filter_table(period.warehouse).read(),
    ),
    # Models
    "forecast_daily_sessions": lambda period: forecast.forecast_sessions(
        period.traffic, trained_until=period.last - dt.timedelta(days=1)
    ),
    "predict_ad_click_rate": lambda period: ads.held_out_click_rates(
        period.rotation, period.last_week_start
    ),
    "recommend_placement_ads": lambda period: ads.recommend_ads(period.rotation),
    "infer_traffic_source": lambda period: attribution.infer_sources(
        period.events, period.last
    ),
    "cluster_site_profiles": lambda period: sites.segment_sites(period.traffic),
    "fit_donation_response": lambda period: sites.donation_response(period.traffic),
    "detect_donation_abuse": lambda period: abuse.score_bursts(period.messages),
}
