"""Streaming daily traffic: running totals, finalized totals, and a baseline comparison."""

from __future__ import annotations

import datetime as dt
from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    least,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from footfall.functions.logic import safe_divide
from footfall.functions.times import utc_date
from footfall.operators.arrivals import arrived_in_time
from footfall.operators.joins import union_by_name
from footfall.operators.measures import key_fault, measure_sums, named_keys
from footfall.operators.parsing import (
    add_reject_reasons,
    parse_messages,
    parse_valid_events,
)
from footfall.plans.store_upkeep import compact
from footfall.schemas import (
    DAILY_TRAFFIC,
    DATE,
    EVENT_COLUMNS,
    INT,
    LONG,
    SESSION,
    STRING,
    build_schema,
)
from footfall.session import cached, run_concurrently
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import open_sandbox
from footfall.sources.snapshot import read_table
from footfall.sources.warehouse import Warehouse
from footfall.streaming.job import MicroBatch, RunningTotals, day_partitions
from footfall.streaming.replays import DeduplicationState, is_session

BASELINE_DAYS = 28

_KEY_SCHEMA = build_schema(application_id=INT, site_id=INT, traffic_date=DATE)


class _DailyTotals(RunningTotals):
    """Aggregates the five traffic measures over events that arrive by the end of the next day.

    Invalid messages and events with an invalid site or app ID go to the job's quarantine table.
    Quarantined records and session events are not deduplicated.
    """

    keys = _KEY_SCHEMA
    figures = build_schema(**dict.fromkeys(DAILY_TRAFFIC.measures, LONG))

    def day(self) -> Column:
        return col("traffic_date")

    def plan(self, messages: DataFrame) -> DataFrame:
        is_valid = col("valid")
        key_error = key_fault(DAILY_TRAFFIC)
        is_traffic = (
            is_valid & col("event").isin(DAILY_TRAFFIC.event_types) & arrived_in_time()
        )
        reject = struct(
            "message_id", "topic", "payload", is_valid, key_error.alias("key_fault")
        )
        return parse_messages(messages).select(
            "received_at",
            when(is_traffic & key_error.isNull(), struct(*EVENT_COLUMNS)).alias(
                "counted"
            ),
            when(~is_valid | (is_traffic & key_error.isNotNull()), reject).alias(
                "reject"
            ),
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            steps = (self._set_aside, self._count)
            run_concurrently(
                self.spark, [partial(step, batch_df, batch) for step in steps]
            )

    @abstractmethod
    def publish(
        self, batch_df: DataFrame, deltas: DataFrame, batch: MicroBatch
    ) -> None:
        """Update the job's output after the batch's `deltas` have been added to the totals."""

    def fold(self, days: Sequence[dt.date] | None = None) -> None:
        super().fold(days)
        DeduplicationState(self).fold(days)

    def _set_aside(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        rejects = add_reject_reasons(
            batch_df.where(col("reject").isNotNull()).select("reject.*")
        )
        reason = when(col("valid"), col("key_fault")).otherwise(col("reason"))
        quarantine = self.warehouse.rejected_messages(self.name)
        quarantine.append(rejects.withColumn("reason", reason), batch.name)

    def _count(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        events = batch_df.where(col("counted").isNotNull()).select("counted.*")
        with DeduplicationState(self).first_deliveries(
            events.where(~is_session()), batch
        ) as new_events:
            counted = new_events.unionByName(events.where(is_session()))
            with cached(
                counted.groupBy(*named_keys(DAILY_TRAFFIC)).agg(*measure_sums())
            ) as deltas:
                self.parts.append(deltas.withColumn("day", self.day()), batch.name)
                self.publish(batch_df, deltas, batch)


class LiveDailyTraffic(_DailyTotals):
    """Keeps the daily traffic report current: each batch upserts the keys that it changed."""

    name = "live_daily_traffic"

    def publish(
        self, batch_df: DataFrame, deltas: DataFrame, batch: MicroBatch
    ) -> None:
        days = [day for (day,) in deltas.select("traffic_date").distinct().collect()]
        updated_totals = self.totals(days).join(deltas, self.keys.names, "left_semi")
        self.warehouse.report(DAILY_TRAFFIC).upsert(updated_totals)

    def result(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        return self.warehouse.report(DAILY_TRAFFIC).read(day_partitions(days))


class FinalDailyTraffic(_DailyTotals):
    """Emits each day's measures once, when the latest event is one day past the end of that day.

    Events that arrive after this cutoff are dropped regardless of batch boundaries, and open days
    have no rows yet. Producer clocks can be a year ahead, so the latest arrival time must also
    have passed the cutoff. Unlike the other streaming jobs, this one does not wait for lagging log
    partitions: events read after their day has closed appear only in `totals`.
    """

    name = "final_daily_traffic"

    @property
    def closed_days(self) -> PartitionedTable:
        schema = build_schema(self.keys, self.figures)
        return self.warehouse.table(
            f"live/{self.name}/closed", schema, traffic_date=DATE
        )

    @property
    def progress(self) -> PartitionedTable:
        """The table of each batch's latest event date and latest arrival date."""
        schema = build_schema(batch=STRING, event=DATE, arrival=DATE)
        return self.warehouse.table(f"live/{self.name}/progress", schema)

    def publish(
        self, batch_df: DataFrame, deltas: DataFrame, batch: MicroBatch
    ) -> None:
        latest_dates = batch_df.select(
            lit(batch.name).alias("batch"),
            F.max("counted.event_date").alias("event"),
            utc_date(F.max("received_at")).alias("arrival"),
        )
        self.progress.append(latest_dates, batch.name)

        def get_last_closed_date(condition: Column) -> Column:
            max_event, max_arrival = (
                F.max(when(condition, col(name))) for name in ("event", "arrival")
            )
            return when(
                max_event.isNotNull(), date_sub(least(max_event, max_arrival), 2)
            )

        watermarks = map(get_last_closed_date, (col("batch") != batch.name, lit(True)))
        previous, current = self.progress.read().select(*watermarks).first()
        if current != previous:
            to_close = self.parts.read().where(col("day") <= current)
            to_close = (
                to_close if previous is None else to_close.where(col("day") > previous)
            )
            self.closed_days.append(self.merged(to_close), batch.name)

    def result(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        return self.closed_days.read(day_partitions(days))

    def fold(self, days: Sequence[dt.date] | None = None) -> None:
        super().fold(days)
        compact(self.progress)


def with_baseline(sessions: DataFrame, daily_traffic: DataFrame) -> DataFrame:
    """Add each key's `baseline` (mean stored sessions over the prior 28 days) and ratio to it."""
    keys = DAILY_TRAFFIC.keys
    history = daily_traffic.select(*keys, col("session_count").alias("stored"))
    baseline_window = (
        Window.partitionBy("application_id", "site_id")
        .orderBy(unix_date("traffic_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    return (
        union_by_name([sessions.select(*keys, "session_count"), history.dropna()])
        .groupBy(*keys)
        .agg(
            F.max("session_count").alias("session_count"),
            F.max("stored").alias("stored"),
        )
        .select(
            *keys,
            "session_count",
            avg("stored").over(baseline_window).alias("baseline"),
        )
        .where(col("session_count").isNotNull())
        .withColumn(
            "baseline_ratio", safe_divide(col("session_count"), col("baseline"))
        )
    )


class SessionsVsBaseline(RunningTotals):
    """Compares each site's running daily session count with its baseline.

    The baseline is computed from `daily_traffic`, which defaults to the warehouse report as of the
    time the result is read.
    """

    name = "sessions_vs_baseline"
    keys = _KEY_SCHEMA
    figures = build_schema(session_count=LONG)

    def __init__(self, warehouse: Warehouse, daily_traffic: DataFrame | None = None):
        super().__init__(warehouse)
        self._daily_traffic = daily_traffic

    def day(self) -> Column:
        return col("traffic_date")

    def plan(self, messages: DataFrame) -> DataFrame:
        return (
            parse_valid_events(messages, [SESSION])
            .where(arrived_in_time() & key_fault(DAILY_TRAFFIC).isNull())
            .select(
                *named_keys(DAILY_TRAFFIC),
                zeroifnull("event_count").alias("session_count"),
            )
        )

    def result(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        history = self._daily_traffic
        if history is None:
            history = self.warehouse.report(DAILY_TRAFFIC).read()
        if days:
            start_date = min(days) - dt.timedelta(days=BASELINE_DAYS)
            history = history.where(col("traffic_date").between(start_date, max(days)))
        return with_baseline(self.totals(days), history)


def stream_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily traffic report from scratch by streaming a snapshot's messages."""
    return LiveDailyTraffic(open_sandbox(spark)).run_on_snapshot(tables_dir)


def stream_daily_traffic_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return final traffic measures for the days closed as of a snapshot's last message."""
    return FinalDailyTraffic(open_sandbox(spark)).run_on_snapshot(tables_dir)


def stream_sessions_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare daily sessions in a snapshot's messages with the baseline from its report."""
    history = read_table(spark, tables_dir, DAILY_TRAFFIC.name)
    return SessionsVsBaseline(open_sandbox(spark), history).run_on_snapshot(tables_dir)
