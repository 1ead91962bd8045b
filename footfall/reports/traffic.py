"""The five traffic measures, computed from events without writing a report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, weekday

from footfall.functions.logic import safe_divide
from footfall.functions.times import summary_dates
from footfall.operators.arrivals import filter_completed_folders
from footfall.operators.measures import (
    key_fault,
    report_keys,
    compute_report_rows,
    sum_measures,
    recompute_affected_rows,
)
from footfall.operators.upsert import build_change_set
from footfall.schemas import DAILY_TRAFFIC, UI_FEED
from footfall.sources.snapshot import SNAPSHOT_DATE, read_table


def compute_recent_traffic(
    events: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Compute the measures for `as_of` and the previous day, grouped by raw site and app values.

    Unlike the daily report, this includes keys that are null or not valid IDs.
    """
    recent_events = events.where(col("event_date").between(*summary_dates(as_of)))
    return sum_measures(
        recent_events, ["site", "app", col("event_date").alias("traffic_date")]
    )


def compute_planned_changes(
    events: DataFrame, existing: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Preview a summary run's upsert, classifying each computed row as an insert or an update."""
    dates = summary_dates(as_of)
    computed = compute_report_rows(
        events.where(col("event_date").between(*dates)), DAILY_TRAFFIC
    )
    return build_change_set(
        existing.where(col("traffic_date").between(*dates)), computed, DAILY_TRAFFIC
    )


def compute_weekly_funnel(events: DataFrame) -> DataFrame:
    """Compute measures and conversion rates per application, site and week (starting Monday)."""
    valid_df = events.where(
        key_fault(DAILY_TRAFFIC).isNull() & col("event_date").isNotNull()
    )
    ids = [
        report_keys(DAILY_TRAFFIC)[name].alias(name)
        for name in ("application_id", "site_id")
    ]
    week_start = date_sub("event_date", weekday("event_date")).alias("week_start")
    sessions = col("session_count")
    registrations = col("registration_count")
    return (
        sum_measures(valid_df, [*ids, week_start])
        .fillna(0, DAILY_TRAFFIC.all_measures)
        .withColumns(
            {
                "donation_rate": safe_divide(col("donation_count"), sessions),
                "registration_rate": safe_divide(registrations, sessions),
                "confirmation_rate": safe_divide(
                    col("confirmed_registration_count"), registrations
                ),
            }
        )
    )


def daily_traffic_two_days(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute measures per site and app for `as_of` and the previous day in a snapshot."""
    return compute_recent_traffic(read_table(spark, tables_dir, "ui_events"), as_of)


def traffic_upsert_change_set(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the inserts and updates a summary run would apply to a snapshot's traffic report."""
    events = read_table(spark, tables_dir, "ui_events")
    return compute_planned_changes(
        events, read_table(spark, tables_dir, "daily_traffic"), as_of
    )


def refresh_touched_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the report rows affected by a snapshot's completed landing folders."""
    landed = filter_completed_folders(
        read_table(spark, tables_dir, "ui_landed"),
        read_table(spark, tables_dir, "landing_folders"),
        UI_FEED,
    )
    return recompute_affected_rows(
        read_table(spark, tables_dir, "ui_events"), landed, DAILY_TRAFFIC
    )


def site_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weekly donation, registration and confirmation rates from a snapshot."""
    return compute_weekly_funnel(read_table(spark, tables_dir, "ui_events"))
