"""Audits that reconcile the reports against the event store and against each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    every,
    explode,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from footfall.functions.logic import all_of, first_matching_label, all_not_null, total
from footfall.functions.times import date_literal
from footfall.operators.joins import union_by_name
from footfall.operators.measures import (
    countable_events,
    measure_sums,
    deduplicate_report,
    report_keys,
    compute_report_rows,
)
from footfall.schemas import (
    DAILY_AD_ROTATION,
    DAILY_AD_TRAFFIC,
    DAILY_TRAFFIC,
    DONATION,
    SESSION,
)
from footfall.sources.snapshot import SNAPSHOT_DATE, read_table


def reconcile_traffic_report(
    events: DataFrame, daily_traffic: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Return the measures from `first` to `last` whose stored and recomputed values differ.

    Stored rows with duplicate keys are summed, as a consumer of the report would sum them. Missing
    keys and measures are treated as 0.
    """
    keys = DAILY_TRAFFIC.keys
    measures = list(DAILY_TRAFFIC.measures)
    computed = compute_report_rows(
        events.where(col("event_date").between(first, last)), DAILY_TRAFFIC
    )
    rows_in_range = daily_traffic.where(
        all_not_null(keys) & col("traffic_date").between(first, last)
    )
    stored = rows_in_range.select(
        *keys, *[col(name).alias(f"stored_{name}") for name in measures]
    )
    comparisons = [
        struct(
            lit(name).alias("measure"),
            total(f"stored_{name}").alias("stored_value"),
            total(name).alias("computed_value"),
        )
        for name in measures
    ]
    return (
        union_by_name([computed, stored])
        .groupBy(*keys)
        .agg(array(*comparisons).alias("comparisons"))
        .select(*keys, inline("comparisons"))
        .withColumn("difference", col("computed_value") - col("stored_value"))
        .where(col("difference") != 0)
    )


def find_missing_date_ranges(
    daily_traffic: DataFrame, events: DataFrame, first: dt.date | None, last: dt.date
) -> DataFrame:
    """Find the report's missing date ranges from `first` to `last`, per application and site.

    `first` defaults to the report's earliest date. Every pair with a report row or an event in the
    period is checked over the whole period. `stored_events` counts the stored traffic events in
    each gap. Gaps with events can be backfilled; in the others, the site had no traffic.
    """
    keys = DAILY_TRAFFIC.keys
    site_keys = ["application_id", "site_id"]
    date = col("traffic_date")
    period_start = date_literal(
        first or daily_traffic.select(F.min(date)).first()[0] or last
    )
    traffic_events = events.where(col("event").isin(DAILY_TRAFFIC.event_types))
    stored = traffic_events.withColumns(report_keys(DAILY_TRAFFIC)).select(
        *keys, "event"
    )
    daily_coverage = (
        union_by_name([daily_traffic.select(*keys, date.alias("reported")), stored])
        .where(all_not_null(keys) & date.between(period_start, last))
        .groupBy(*keys)
        .agg(F.max("reported").alias("reported"), count("event").alias("events"))
    )
    # A gap starts with the period or after a reported day, and ends before the next reported day.
    site_window = Window.partitionBy(*site_keys).orderBy(date)
    gap_start = coalesce(date_add(F.max("reported").over(site_window), 1), period_start)
    gap_starts = array_distinct(array(period_start, gap_start))
    is_in_gap = isnull("reported") & (col("first_missing") == array_max("runs"))
    next_gap_start = lead("first_missing").over(
        Window.partitionBy(*site_keys).orderBy("first_missing")
    )
    return (
        daily_coverage.withColumn("runs", gap_starts)
        .withColumn("first_missing", explode("runs"))
        .groupBy(*site_keys, "first_missing")
        .agg(total(when(is_in_gap, col("events"))).alias("stored_events"))
        .withColumn("last_missing", coalesce(date_sub(next_gap_start, 2), lit(last)))
        .withColumn("missing_days", date_diff("last_missing", "first_missing") + 1)
        .where(col("missing_days") > 0)
        .select(
            *site_keys, "first_missing", "last_missing", "missing_days", "stored_events"
        )
    )


def ad_report_differences(
    daily_ad_traffic: DataFrame, daily_ad_rotation: DataFrame
) -> DataFrame:
    """Return the placements and dates whose measures differ from the sums over their ads.

    The two reports have different retention periods, so only overlapping dates are compared.
    Missing dates, keys and measures are treated as 0.
    """

    def rename_columns(df: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "impression_count": f"{prefix}_impressions",
            "click_count": f"{prefix}_clicks",
        }
        return df.withColumnsRenamed(
            {"content_ad_placement_id": "placement_id", **renames}
        )

    reports = (daily_ad_traffic, daily_ad_rotation)
    date_ranges = [
        df.select(F.min("traffic_date"), F.max("traffic_date")).first()
        for df in reports
    ]
    in_both_ranges = all_of(
        col("traffic_date").between(*map(date_literal, bounds))
        for bounds in date_ranges
    )
    placements = rename_columns(
        deduplicate_report(daily_ad_traffic, DAILY_AD_TRAFFIC), "placement"
    )
    ads = rename_columns(deduplicate_report(daily_ad_rotation, DAILY_AD_ROTATION), "ad")
    measures = [
        "placement_impressions",
        "ad_impressions",
        "placement_clicks",
        "ad_clicks",
    ]
    return (
        union_by_name([placements, ads])
        .where(in_both_ranges)
        .groupBy("traffic_date", "application_id", "site_id", "placement_id")
        .agg(*[total(name).alias(name) for name in measures])
        .where(
            "placement_impressions <> ad_impressions OR placement_clicks <> ad_clicks"
        )
    )


def compare_sessions_and_donations(events: DataFrame) -> DataFrame:
    """Count daily sessions and donations by raw site and app, and flag which types are present."""
    measures = {"session_count": SESSION, "donation_count": DONATION}
    presence = first_matching_label(
        {
            "sessions_only": every(col("event") == SESSION),
            "donations_only": every(col("event") == DONATION),
            "both": lit(True),
        }
    )
    return (
        countable_events(events, list(measures.values()))
        .groupBy("site", "app", col("event_date").alias("traffic_date"))
        .agg(*measure_sums(measures), presence.alias("presence"))
    )


def reconcile_daily_traffic(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = SNAPSHOT_DATE.replace(day=1),
    last: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Reconcile a snapshot's traffic report with its event store (default: month to date)."""
    events = read_table(spark, tables_dir, "ui_events")
    return reconcile_traffic_report(
        events, read_table(spark, tables_dir, "daily_traffic"), first, last
    )


def report_gaps(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Find date gaps in a snapshot's traffic report and show whether they can be backfilled."""
    events = read_table(spark, tables_dir, "ui_events")
    return find_missing_date_ranges(
        read_table(spark, tables_dir, "daily_traffic"), events, None, as_of
    )


def reconcile_ad_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the differences between a snapshot's placement-level and ad-level reports."""
    placements = read_table(spark, tables_dir, "daily_ad_traffic")
    return ad_report_differences(
        placements, read_table(spark, tables_dir, "daily_ad_rotation")
    )


def match_sessions_to_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare a snapshot's daily sessions and donations; either alone suggests broken tracking."""
    return compare_sessions_and_donations(read_table(spark, tables_dir, "ui_events"))
