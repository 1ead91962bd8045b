"""Event-time windows over live traffic: five-minute counts, a sliding hour and activity periods.

These jobs process only events whose event time is within one day of their arrival time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, window

from footfall.functions.times import to_micros, interval_start, micros_between, utc_date
from footfall.operators.arrivals import get_events_with_valid_time
from footfall.schemas import (
    DONATION,
    EVENT_COLUMNS,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from footfall.sources.sandbox import open_sandbox
from footfall.streaming.job import MicroBatch, RunningTotals
from footfall.streaming.replays import DeduplicationState

WINDOW_STEP = dt.timedelta(minutes=5)
INACTIVITY_GAP = dt.timedelta(minutes=30)


def _window_start(duration: dt.timedelta) -> Column:
    return interval_start(col("event_time"), duration).alias("window_start")


class _EventTimeWindows(RunningTotals):
    def day(self) -> Column:
        return utc_date(col("window_start"))


class FiveMinuteTraffic(_EventTimeWindows):
    """Counts messages per site and event type in five-minute tumbling windows."""

    name = "five_minute_traffic"
    keys = build_schema(window_start=TIMESTAMP, site=STRING, event=STRING)
    figures = build_schema(message_count=LONG, count_sum=LONG)

    def plan(self, messages: DataFrame) -> DataFrame:
        measures = [
            lit(1).alias("message_count"),
            col("event_count").alias("count_sum"),
        ]
        return get_events_with_valid_time(messages).select(
            _window_start(WINDOW_STEP), "site", "event", *measures
        )


class SlidingDonations(_EventTimeWindows):
    """Sums deduplicated donations per site over a one-hour window sliding every five minutes."""

    name = "sliding_donations"
    keys = build_schema(site=STRING, window_start=TIMESTAMP)
    figures = build_schema(donation_events=LONG, donation_count=LONG)

    def plan(self, messages: DataFrame) -> DataFrame:
        donations = get_events_with_valid_time(messages, [DONATION]).where(
            col("site").isNotNull()
        )
        return donations.select(*EVENT_COLUMNS, "event_time")

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        with DeduplicationState(self).first_deliveries(batch_df, batch) as new_events:
            # Pre-aggregate into five-minute buckets so only those are expanded to twelve windows.
            buckets = new_events.groupBy("site", _window_start(WINDOW_STEP)).agg(
                count("*").alias("donation_events"),
                F.sum("event_count").alias("donation_count"),
            )
            sliding_window = window("window_start", "1 hour", "5 minutes")
            super().write(
                buckets.withColumn("window_start", sliding_window.start), batch
            )

    def fold(self, days: Sequence[dt.date] | None = None) -> None:
        super().fold(days)
        DeduplicationState(self).fold(days)


def merge_activity_intervals(
    intervals: DataFrame, max_gap: dt.timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Merge each site's consecutive activity intervals that are at most `max_gap` apart."""
    site_window = Window.partitionBy("site").orderBy("first_time")
    gap_micros = micros_between(lag("last_time").over(site_window), col("first_time"))
    return (
        intervals.withColumn("starts_spell", gap_micros > to_micros(max_gap))
        .withColumn("spell", count_if("starts_spell").over(site_window))
        .groupBy("site", "spell")
        .agg(
            F.min("first_time").alias("spell_start"),
            F.max("last_time").alias("spell_end"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("spell")
    )


class ActivityPeriods(_EventTimeWindows):
    """Sessionizes each site's events into periods separated by over 30 minutes of inactivity.

    A session window would send all of a busy site's events through one task and emit a period only
    after it ends. Instead, the job stores the first and last event time of each 30-minute tumbling
    window, whose events always belong to the same period. These intervals are merged on read, with
    at most 48 rows per site and day.
    """

    name = "activity_spells"
    keys = build_schema(site=STRING, window_start=TIMESTAMP)
    figures = build_schema(
        first_time=TIMESTAMP, last_time=TIMESTAMP, message_count=LONG
    )
    merges = {"first_time": F.min, "last_time": F.max}

    def plan(self, messages: DataFrame) -> DataFrame:
        times = [col("event_time").alias(name) for name in self.merges]
        return (
            get_events_with_valid_time(messages)
            .where(col("site").isNotNull())
            .select(
                "site",
                _window_start(INACTIVITY_GAP),
                *times,
                lit(1).alias("message_count"),
            )
        )

    def result(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Return activity periods, including open ones, within the given days (default: all)."""
        return merge_activity_intervals(self.totals(days))


def stream_five_minute_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count a snapshot's messages per five-minute event-time window, site and event type."""
    return FiveMinuteTraffic(open_sandbox(spark)).run_on_snapshot(tables_dir)


def stream_sliding_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the donations in a snapshot's messages per site and one-hour sliding window."""
    return SlidingDonations(open_sandbox(spark)).run_on_snapshot(tables_dir)


def stream_site_activity_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each site's activity periods from a snapshot's messages."""
    return ActivityPeriods(open_sandbox(spark)).run_on_snapshot(tables_dir)
