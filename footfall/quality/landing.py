"""Audit of the landing area backlog, including abandoned folders that will never be processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, lit, when

from footfall.functions.logic import first_matching_label, total
from footfall.functions.times import utc_date
from footfall.operators.joins import union_by_name
from footfall.schemas import ORDERS_FEED, UI_FEED
from footfall.sources.snapshot import read_table


def classify_landing_folders(
    folders: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each landing folder's `state`, row count and count of rows landed over a day late.

    A folder without a marker is 'writing' until a later folder in its feed is 'ready', and then
    'abandoned'. The regroup stage never consumes it, so its rows are lost unless they were resent.
    """
    dated_feeds = [
        (UI_FEED, events, col("event_date")),
        (ORDERS_FEED, orders, utc_date(col("created_at"))),
    ]
    landed = union_by_name(
        df.select(lit(feed).alias("feed"), "batch_id", date.alias("date"))
        for feed, df, date in dated_feeds
    )
    last_ready = (
        folders.where("has_marker")
        .groupBy("feed")
        .agg(F.max("landed_at").alias("last_ready"))
    )
    state = first_matching_label(
        {
            "ready": col("has_marker"),
            "abandoned": col("landed_at") < col("last_ready"),
            "writing": lit(True),
        }
    )
    is_late = date_diff(utc_date(col("landed_at")), "date") > 1
    return (
        folders.join(last_ready, "feed", "left")
        .join(
            landed.groupBy("feed", "batch_id", "date").count(),
            ["feed", "batch_id"],
            "left",
        )
        .groupBy("feed", "batch_id", "landed_at", state.alias("state"))
        .agg(
            total("count").alias("row_count"),
            total(when(is_late, col("count"))).alias("late_rows"),
        )
    )


def landing_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify a snapshot's landing folders as ready, being written or abandoned."""
    return classify_landing_folders(
        read_table(spark, tables_dir, "landing_folders"),
        read_table(spark, tables_dir, "ui_landed"),
        read_table(spark, tables_dir, "orders_landed"),
    )
