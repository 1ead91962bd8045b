"""Compare every query expressible in SQL with its reference SQL on edge-case and empty tables."""

import pytest

from footfall.graph import referrals
from footfall.graph import sql as graph_sql
from footfall.models import sites
from footfall.models import sql as models_sql
from footfall.plans import (
    corrections,
    cycle,
    order_table,
    quarantine,
    regroup,
    report_upkeep,
    store_upkeep,
    summarise,
)
from footfall.plans import sql as plans_sql
from footfall.quality import duplicates, figures, landing, messages, store
from footfall.quality import sql as quality_sql
from footfall.reports import acquisition, advertising, orders, traffic, trends
from footfall.reports import sql as reports_sql
from footfall.streaming import (
    confirmations,
    daily,
    ingest,
    monitoring,
    replays,
    windows,
)
from footfall.streaming import sql as streaming_sql
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    ingest.ingest_ui_stream: streaming_sql.LANDED_EVENTS_SQL,
    regroup.regroup_ui_events: plans_sql.REGROUPED_EVENTS_SQL,
    regroup.regroup_orders: plans_sql.REGROUPED_ORDERS_SQL,
    regroup.regroup_and_archive_feeds: plans_sql.FOLDER_INVENTORY_SQL,
    summarise.summarise_daily_traffic: plans_sql.SUMMARISED_TRAFFIC_SQL,
    summarise.summarise_into_database: plans_sql.DATABASE_TRAFFIC_SQL,
    summarise.summarise_into_existing_table: plans_sql.NARROW_TABLE_TRAFFIC_SQL,
    order_table.upsert_orders_into_database: plans_sql.LATEST_ORDERS_SQL,
    corrections.restore_store_from_archive: plans_sql.RESTORED_STORE_SQL,
    corrections.retract_events_and_restate: plans_sql.RESTATED_TRAFFIC_SQL,
    cycle.traffic_end_to_end: plans_sql.TRAFFIC_FROM_MESSAGES_SQL,
    summarise.report_ad_traffic: plans_sql.SUMMARISED_AD_TRAFFIC_SQL,
    summarise.report_ad_rotation: plans_sql.SUMMARISED_AD_ROTATION_SQL,
    summarise.report_links_followed: plans_sql.SUMMARISED_LINKS_FOLLOWED_SQL,
    summarise.report_third_party_clicks: plans_sql.SUMMARISED_THIRD_PARTY_CLICKS_SQL,
    summarise.backfill_daily_traffic: plans_sql.BACKFILLED_TRAFFIC_SQL,
    summarise.upsert_touched_traffic: plans_sql.REFRESHED_TRAFFIC_SQL,
    summarise.quarantine_unreportable_events: plans_sql.UNREPORTABLE_EVENTS_SQL,
    report_upkeep.repair_report_keys: plans_sql.REPAIRED_TRAFFIC_SQL,
    quarantine.quarantine_bad_messages: plans_sql.QUARANTINED_MESSAGES_SQL,
    quarantine.recover_quarantined_messages: plans_sql.RECOVERED_MESSAGES_SQL,
    store_upkeep.split_typed_event_tables: plans_sql.TYPED_EVENTS_SQL,
    store_upkeep.deduplicate_event_store: plans_sql.DEDUPLICATED_EVENTS_SQL,
    traffic.daily_traffic_two_days: reports_sql.RECENT_TRAFFIC_SQL,
    traffic.refresh_touched_traffic: reports_sql.AFFECTED_TRAFFIC_SQL,
    traffic.traffic_upsert_change_set: reports_sql.PLANNED_CHANGES_SQL,
    traffic.site_conversion_funnel: reports_sql.WEEKLY_FUNNEL_SQL,
    trends.monthly_traffic_totals: reports_sql.MONTHLY_TOTALS_SQL,
    trends.traffic_weekly_trend: reports_sql.WEEKLY_TREND_SQL,
    trends.top_sites_by_donations: reports_sql.TOP_SITES_SQL,
    trends.traffic_anomalies: reports_sql.ANOMALOUS_DAYS_SQL,
    acquisition.campaign_code_performance: reports_sql.CAMPAIGN_TOTALS_SQL,
    acquisition.traffic_source_mix: reports_sql.SOURCE_MIX_SQL,
    acquisition.top_donation_referrers: reports_sql.DONATION_REFERRERS_SQL,
    acquisition.top_entry_pages: reports_sql.ENTRY_PAGES_SQL,
    advertising.ad_rotation_share: reports_sql.ROTATION_SHARES_SQL,
    advertising.site_day_overview: reports_sql.DAILY_OVERVIEW_SQL,
    orders.orders_per_session: reports_sql.DAILY_SESSIONS_AND_ORDERS_SQL,
    orders.campaign_revenue: reports_sql.ORDERS_BY_CAMPAIGN_SQL,
    orders.order_corrections: reports_sql.CORRECTED_ORDERS_SQL,
    store.partition_coverage: quality_sql.PARTITION_COVERAGE_SQL,
    store.unreported_events_audit: quality_sql.REPORTABILITY_SQL,
    store.field_completeness: quality_sql.FIELD_PROFILE_SQL,
    duplicates.replay_inflation: quality_sql.DUPLICATE_INFLATION_SQL,
    duplicates.uuid_conflicts: quality_sql.CONFLICTING_UUIDS_SQL,
    duplicates.already_stored_batches: quality_sql.STORED_BATCHES_SQL,
    landing.landing_backlog: quality_sql.FOLDER_STATES_SQL,
    messages.late_arrival_profile: quality_sql.ARRIVAL_LAGS_SQL,
    messages.message_fate_audit: quality_sql.MESSAGE_OUTCOMES_SQL,
    messages.redelivery_spans: quality_sql.REDELIVERIES_SQL,
    messages.arrival_gaps: quality_sql.ARRIVAL_GAPS_SQL,
    messages.message_schema_drift: quality_sql.PAYLOAD_FIELD_PROFILE_SQL,
    figures.reconcile_daily_traffic: quality_sql.REPORT_DIFFERENCES_SQL,
    figures.report_gaps: quality_sql.MISSING_DATE_RANGES_SQL,
    figures.reconcile_ad_reports: quality_sql.AD_REPORT_DIFFERENCES_SQL,
    figures.match_sessions_to_donations: quality_sql.SESSIONS_AND_DONATIONS_SQL,
    monitoring.preview_batch_heads: streaming_sql.BATCH_SAMPLES_SQL,
    monitoring.stream_ingest_health: streaming_sql.INGEST_HEALTH_SQL,
    daily.stream_daily_traffic: streaming_sql.LIVE_TRAFFIC_SQL,
    daily.stream_daily_traffic_watermarked: streaming_sql.FINAL_DAILY_TRAFFIC_SQL,
    daily.stream_sessions_vs_baseline: streaming_sql.SESSIONS_AND_BASELINE_SQL,
    replays.stream_drop_replays: streaming_sql.DEDUPLICATED_STREAM_SQL,
    windows.stream_five_minute_traffic: streaming_sql.FIVE_MINUTE_TRAFFIC_SQL,
    windows.stream_sliding_donations: streaming_sql.SLIDING_DONATIONS_SQL,
    windows.stream_site_activity_spells: streaming_sql.ACTIVITY_PERIODS_SQL,
    confirmations.stream_confirmation_match: streaming_sql.MATCHED_CONFIRMATIONS_SQL,
    referrals.page_referral_rank: graph_sql.PAGE_RANK_SQL,
    referrals.page_click_depth: graph_sql.CLICK_DEPTH_SQL,
    referrals.host_referral_groups: graph_sql.HOST_COMPONENTS_SQL,
    referrals.page_donation_reach: graph_sql.DONATION_PROBABILITIES_SQL,
    sites.fit_donation_response: models_sql.DONATION_RESPONSE_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_reference_sql_on_edge_case_tables(spark, awkward_snapshot, query):
    assert_matches_sql(
        query(spark, awkward_snapshot), REFERENCE_SQL[query], awkward_snapshot
    )


@parametrize_queries
def test_matches_reference_sql_on_empty_tables(spark, empty_snapshot, query):
    assert_matches_sql(
        query(spark, empty_snapshot), REFERENCE_SQL[query], empty_snapshot
    )
