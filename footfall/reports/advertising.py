"""Advertising reports: impression share per placement and a combined daily overview."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from footfall.functions.logic import all_not_null, safe_divide
from footfall.operators.joins import union_by_name
from footfall.operators.measures import deduplicate_report
from footfall.operators.ranking import with_share
from footfall.schemas import DAILY_AD_ROTATION, DAILY_TRAFFIC, REPORTS
from footfall.scratch import materialize
from footfall.sources.snapshot import read_table

# Measures included in the overview, as {report name: {source column: output column}}.
_OVERVIEW_MEASURES = {
    "daily_traffic": {
        "session_count": "session_count",
        "donation_count": "donation_count",
    },
    "daily_ad_traffic": {
        "impression_count": "ad_impressions",
        "click_count": "ad_clicks",
    },
    "daily_links_followed": {"click_count": "link_clicks"},
    "daily_third_party_clicks": {"click_count": "third_party_clicks"},
}


def compute_rotation_shares(daily_ad_rotation: DataFrame) -> DataFrame:
    """Compute each ad's impression share and click-through rate per site and placement.

    The click-through rate excludes impressions from days with a null click count.
    """
    placement_keys = ["site_id", "placement_id"]
    tracked_impressions = when(col("click_count").isNotNull(), col("impression_count"))
    ads = (
        deduplicate_report(daily_ad_rotation, DAILY_AD_ROTATION)
        .where(col("impression_count") > 0)
        .groupBy(*placement_keys, "ad_id")
        .agg(
            F.sum("impression_count").alias("impressions"),
            F.sum("click_count").alias("click_total"),
            safe_divide(F.sum("click_count"), F.sum(tracked_impressions)).alias(
                "click_rate"
            ),
        )
    )
    return with_share(
        materialize(ads), placement_keys, "impressions", "impression_share"
    ).select(
        *placement_keys,
        "ad_id",
        "impressions",
        "impression_share",
        "click_total",
        "click_rate",
    )


def build_daily_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Build one wide row per application, site and date present in any of the five reports."""
    keys = DAILY_TRAFFIC.keys
    report_dfs = []
    for name, measures in _OVERVIEW_MEASURES.items():
        max_exprs = [F.max(measure).alias(alias) for measure, alias in measures.items()]
        deduplicated = reports[name].groupBy(*REPORTS[name].keys).agg(*max_exprs)
        report_dfs.append(deduplicated.select(*keys, *measures.values()))
    report_dfs.append(reports["daily_ad_rotation"].select(*keys, "ad_id").distinct())

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    return (
        union_by_name(report_dfs)
        .where(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            *sum_columns(
                "session_count", "donation_count", "ad_impressions", "ad_clicks"
            ),
            count("ad_id").alias("ads_rotated"),
            *sum_columns("link_clicks", "third_party_clicks"),
        )
    )


def ad_rotation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each ad's impression share per placement in a snapshot."""
    return compute_rotation_shares(read_table(spark, tables_dir, "daily_ad_rotation"))


def site_day_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine a snapshot's five reports into one row per application, site and date."""
    return build_daily_overview(
        {name: read_table(spark, tables_dir, name) for name in REPORTS}
    )
