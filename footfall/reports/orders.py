"""Shop order reports: amount corrections, and revenue relative to traffic.

An order can be delivered more than once, sometimes with a corrected amount. These functions take
order deliveries with the `landed_at` of their landing folder and use the latest version of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    struct,
    unix_micros,
)

from footfall.functions.logic import all_not_null, safe_divide, total
from footfall.functions.text import normalize_campaign_code
from footfall.functions.times import utc_date
from footfall.operators.arrivals import filter_completed_folders
from footfall.operators.joins import union_by_name
from footfall.schemas import ORDERS_FEED, SESSION
from footfall.sources.snapshot import read_table


def _group_by_order(deliveries: DataFrame) -> GroupedData:
    """Group by site, order date and order ID, since IDs aren't unique across sites and dates."""
    with_id = deliveries.where(isnotnull("order_id"))
    return with_id.groupBy(
        "site", utc_date(col("created_at")).alias("order_date"), "order_id"
    )


def _version() -> Column:
    return struct("landed_at", "amount", "code")


def _aggregate_sessions_and_orders(
    deliveries: DataFrame, events: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate sessions, orders and revenue by `keys` based on site, code or `traffic_date`."""
    latest_orders = (
        _group_by_order(deliveries)
        .agg(F.max(_version()).alias("last"))
        .selectExpr(
            "site", "last.code", "order_date AS traffic_date", "order_id", "last.amount"
        )
    )
    sessions = events.where(col("event") == SESSION).select(
        "site", "code", col("event_date").alias("traffic_date"), "event_count"
    )
    return (
        union_by_name([sessions, latest_orders])
        .groupBy(*keys)
        .agg(
            total("event_count").alias("session_count"),
            count("order_id").alias("order_count"),
            total("amount").alias("revenue"),
        )
        .withColumn("order_rate", safe_divide(col("order_count"), col("session_count")))
    )


def compute_daily_sessions_and_orders(
    deliveries: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute daily sessions, orders and revenue per site."""
    keys = ["site", "traffic_date"]
    return _aggregate_sessions_and_orders(deliveries, events, *keys).where(
        all_not_null(keys)
    )


def aggregate_orders_by_campaign(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate sessions, orders, revenue and revenue per session by campaign across all sites."""
    totals = _aggregate_sessions_and_orders(
        deliveries, events, normalize_campaign_code(col("code")).alias("campaign")
    )
    revenue_per_session = safe_divide(
        col("revenue").cast("double"), col("session_count")
    )
    return totals.withColumn("revenue_per_session", revenue_per_session)


def find_corrected_orders(deliveries: DataFrame) -> DataFrame:
    """Find orders with multiple distinct amounts (including null) and their latest landing time.

    Deliveries within a folder are unordered. If the earliest or latest folder has conflicting
    amounts, the order is flagged as `tied`: `first_amount` is the minimum in the earliest folder
    and `last_amount` is the maximum in the latest.
    """
    first_version = F.min(_version())
    last_version = F.max(_version())
    reverse_time_key = struct(-unix_micros("landed_at"), "amount")
    is_unambiguous = first_version.amount.eqNullSafe(F.max(reverse_time_key).amount)
    is_unambiguous &= last_version.amount.eqNullSafe(F.min(reverse_time_key).amount)
    return (
        _group_by_order(deliveries)
        .agg(
            count("*").alias("deliveries"),
            count_distinct(struct("amount")).alias("amounts"),
            first_version.amount.alias("first_amount"),
            last_version.amount.alias("last_amount"),
            last_version.landed_at.alias("corrected_at"),
            (~is_unambiguous).alias("tied"),
        )
        .where(col("amounts") > 1)
    )


def read_ready_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a snapshot's order deliveries from landing folders that have a completion marker."""
    landed = read_table(spark, tables_dir, "orders_landed")
    return filter_completed_folders(
        landed, read_table(spark, tables_dir, "landing_folders"), ORDERS_FEED
    )


def orders_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each site's daily sessions, orders and revenue from a snapshot's two feeds."""
    events = read_table(spark, tables_dir, "ui_events")
    return compute_daily_sessions_and_orders(
        read_ready_orders(spark, tables_dir), events
    )


def campaign_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute shop revenue and sessions per campaign code in a snapshot."""
    events = read_table(spark, tables_dir, "ui_events")
    return aggregate_orders_by_campaign(read_ready_orders(spark, tables_dir), events)


def order_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find a snapshot's orders redelivered with a different amount, which restates past revenue."""
    return find_corrected_orders(read_ready_orders(spark, tables_dir))
