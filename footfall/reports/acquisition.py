"""Traffic acquisition reports: campaigns, sources, referrers and entry pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from footfall.functions.logic import safe_divide, total
from footfall.functions.text import ascii_lower, normalize_campaign_code, empty_to_null
from footfall.functions.urls import url_host, strip_query
from footfall.operators.columns import with_computed_once
from footfall.operators.measures import countable_events, measure_sums
from footfall.operators.ranking import top_k, with_share
from footfall.schemas import DAILY_TRAFFIC, DONATION, SESSION
from footfall.sources.snapshot import read_table


def compute_campaign_totals(events: DataFrame) -> DataFrame:
    """Compute measure totals, site count, date range and donation rate per campaign."""
    site_totals = (
        countable_events(events, DAILY_TRAFFIC.event_types)
        .groupBy(normalize_campaign_code(col("code")).alias("campaign"), "site")
        .agg(
            F.min("event_date").alias("first"),
            F.max("event_date").alias("last"),
            *measure_sums(),
        )
    )
    return (
        site_totals.groupBy("campaign")
        .agg(
            count("site").alias("site_count"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            *[total(measure).alias(measure) for measure in DAILY_TRAFFIC.measures],
        )
        .withColumn(
            "donation_rate", safe_divide(col("donation_count"), col("session_count"))
        )
    )


def compute_source_mix(events: DataFrame) -> DataFrame:
    """Compute channel shares per site and event type, excluding sessions, which have no source."""
    types_with_source = [name for name in DAILY_TRAFFIC.event_types if name != SESSION]
    channel = empty_to_null(ascii_lower(col("source"))).alias("channel")
    channel_totals = (
        countable_events(events, types_with_source)
        .groupBy("site", "event", channel)
        .agg(total("event_count").alias("count_sum"))
    )
    return with_share(channel_totals, ["site", "event"], "count_sum", "share")


def get_top_donation_referrers(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each site's top `k` referrer hosts by donation clicks, excluding self-referrals."""
    referer_host = col("referer_host")
    referred_events = events.where(
        col("site").isNotNull() & col("referer").contains("://")
    )
    donations = countable_events(referred_events, [DONATION])
    host_totals = (
        with_computed_once(donations, "referer_host", url_host(col("referer")))
        .where(
            (referer_host != "") & ~referer_host.eqNullSafe(ascii_lower(col("host")))
        )
        .groupBy("site", "referer_host")
        .agg(total("event_count").alias("donation_count"))
    )
    top_hosts = top_k(
        host_totals, ["site"], [desc("donation_count"), "referer_host"], k
    )
    return top_hosts.select("site", "position", "referer_host", "donation_count")


def get_top_entry_pages(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each site's top `k` entry paths by session count, with their number of active days."""
    page_totals = (
        events.where((col("event") == SESSION) & col("site").isNotNull())
        .withColumn("entry_path", strip_query(col("path")))
        .where(col("entry_path") != "")
        .groupBy("site", "entry_path")
        .agg(
            total("event_count").alias("session_count"),
            count_distinct("event_date").alias("active_days"),
        )
    )
    top_pages = top_k(page_totals, ["site"], [desc("session_count"), "entry_path"], k)
    return top_pages.select(
        "site", "position", "entry_path", "session_count", "active_days"
    )


def campaign_code_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute totals per campaign code across all sites in a snapshot."""
    return compute_campaign_totals(read_table(spark, tables_dir, "ui_events"))


def traffic_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down a snapshot's donations, tab sessions and registrations by site and source."""
    return compute_source_mix(read_table(spark, tables_dir, "ui_events"))


def top_donation_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each site's top five external referrers by donation clicks in a snapshot."""
    return get_top_donation_referrers(read_table(spark, tables_dir, "ui_events"))


def top_entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each site's top ten entry pages by session count in a snapshot."""
    return get_top_entry_pages(read_table(spark, tables_dir, "ui_events"))
