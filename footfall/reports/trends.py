"""Daily traffic trends: monthly rollups, weekly comparisons, top sites and anomalies.

Window functions here run over one site's daily rows, so the number of days bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    size,
    sort_array,
    trunc,
    unix_date,
    weekday,
)

from footfall.functions.logic import first_matching_label, safe_divide
from footfall.operators.measures import clean_traffic
from footfall.operators.ranking import top_k, with_share
from footfall.schemas import DAILY_TRAFFIC
from footfall.sources.snapshot import read_table

# Maximum history needed to compute the metrics for any given day.
LOOKBACK_DAYS = 30


def compute_monthly_totals(daily_traffic: DataFrame) -> DataFrame:
    """Sum measures by month, application and site, with monthly subtotals and a grand total."""
    sum_exprs = [F.sum(measure).alias(measure) for measure in DAILY_TRAFFIC.measures]
    month = "month"
    app = "application_id"
    site = "site_id"
    level = first_matching_label(
        {
            "app_site": col(app).isNotNull() & col(site).isNotNull(),
            "app": col(app).isNotNull(),
            "site": col(site).isNotNull(),
            "month": col(month).isNotNull(),
            "total": lit(True),
        }
    )
    grouping_sets = [[month, app, site], [month, app], [month, site], [month], []]
    # Pre-aggregate by month so that only monthly rows are expanded into the five grouping sets.
    return (
        clean_traffic(daily_traffic)
        .groupBy(trunc("traffic_date", "month").alias(month), app, site)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, month, app, site)
        .agg(*sum_exprs)
        .select(level.alias("level"), month, app, site, *DAILY_TRAFFIC.measures)
    )


def compute_weekly_trend(daily_traffic: DataFrame) -> DataFrame:
    """Compare each site's rolling seven-day session total with the preceding seven days.

    Also includes month-to-date donations. Missing days contribute nothing to the totals.
    """
    day_window = Window.partitionBy("site_id").orderBy(unix_date("traffic_date"))
    month_window = Window.partitionBy(
        "site_id", trunc("traffic_date", "month")
    ).orderBy("traffic_date")
    sessions_7d = F.sum("sessions").over(day_window.rangeBetween(-6, 0))
    previous_7d = coalesce(
        F.sum("sessions").over(day_window.rangeBetween(-13, -7)), lit(0)
    )
    return (
        clean_traffic(daily_traffic)
        .groupBy("site_id", "traffic_date")
        .agg(
            F.sum("session_count").alias("sessions"),
            F.sum("donation_count").alias("donations"),
        )
        .withColumns({"sessions_7d": sessions_7d, "previous_7d": previous_7d})
        .withColumn("week_ratio", safe_divide(col("sessions_7d"), col("previous_7d")))
        .withColumn("donations_month_to_date", F.sum("donations").over(month_window))
        .drop("donations")
    )


def get_top_sites(daily_traffic: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` sites by donations per application and day, with share of the total."""
    keys = ["application_id", "traffic_date"]
    donations = clean_traffic(daily_traffic).where(col("donation_count") > 0)
    top_sites = top_k(donations, keys, [desc("donation_count"), "site_id"], k)
    return with_share(
        top_sites, keys, "donation_count", "donation_share", whole=donations
    ).select(*keys, "position", "site_id", "donation_count", "donation_share")


def find_anomalous_days(
    daily_traffic: DataFrame,
    factor: float = 3,
    min_weeks: int = 3,
    min_baseline: float = 10,
) -> DataFrame:
    """Find days with a session count above `baseline * factor` or below `baseline / factor`.

    The baseline is the median for the same weekday over the previous four weeks. A day is evaluated
    only if at least `min_weeks` of those have data and the baseline is at least `min_baseline`.
    """
    weekday_window = (
        Window.partitionBy("application_id", "site_id", weekday("traffic_date"))
        .orderBy(unix_date("traffic_date"))
        .rangeBetween(-28, -7)
    )
    num_weeks = size("earlier")
    median_low, median_high = (
        get("earlier", ((num_weeks - i) / 2).cast("int")) for i in (1, 0)
    )
    sessions = col("session_count")
    baseline = col("baseline")
    direction = first_matching_label(
        {"spike": sessions > factor * baseline, "drop": factor * sessions < baseline}
    )
    return (
        clean_traffic(daily_traffic)
        .withColumn(
            "earlier", sort_array(collect_list("session_count").over(weekday_window))
        )
        .where(num_weeks >= min_weeks)
        .select(
            *DAILY_TRAFFIC.keys,
            "session_count",
            ((median_low + median_high) / 2).alias("baseline"),
        )
        .withColumn("direction", direction)
        .where((baseline >= min_baseline) & col("direction").isNotNull())
    )


def monthly_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up a snapshot's traffic report by month, with subtotals and a grand total."""
    return compute_monthly_totals(read_table(spark, tables_dir, "daily_traffic"))


def traffic_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute week-over-week sessions and month-to-date donations per site in a snapshot."""
    return compute_weekly_trend(read_table(spark, tables_dir, "daily_traffic"))


def top_sites_by_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten sites by donations per application and day in a snapshot."""
    return get_top_sites(read_table(spark, tables_dir, "daily_traffic"))


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect spikes and drops in each site's daily session count in a snapshot."""
    return find_anomalous_days(read_table(spark, tables_dir, "daily_traffic"))
