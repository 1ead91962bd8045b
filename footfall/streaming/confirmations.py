"""Match registration confirmations to registrations, which may arrive in either order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit, xxhash64

from footfall.functions.times import utc_date, whole_units_between
from footfall.operators.arrivals import get_events_with_valid_time
from footfall.operators.asof import asof_join
from footfall.operators.joins import MAX_BROADCAST_KEYS, join_totals
from footfall.plans.store_upkeep import compact
from footfall.schemas import (
    CONFIRMATION,
    DATE,
    TIMESTAMP,
    LONG,
    REGISTRATION,
    STRING,
    build_schema,
)
from footfall.session import cached
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import open_sandbox
from footfall.streaming.job import MicroBatch, StreamJob, day_partitions

# Events have no visitor ID, so confirmations can only be matched by campaign.
CAMPAIGN_KEY = ["site", "app", "code"]
MAX_CONFIRMATION_DELAY = dt.timedelta(days=1)


def _find_new_matches(events: DataFrame, batch: MicroBatch) -> DataFrame:
    """Match the batch's confirmations and rematch earlier ones affected by its registrations."""
    is_new = col("batch") == batch.number
    registrations = events.where(col("event") == REGISTRATION)
    confirmations = events.where(col("event") == CONFIRMATION)
    min_event_time = F.min("event_time").alias("since")
    earliest_new_df = (
        registrations.where(is_new).groupBy(*CAMPAIGN_KEY).agg(min_event_time)
    )
    candidates_df = join_totals(
        confirmations, earliest_new_df, CAMPAIGN_KEY, "left"
    ).where(is_new | (col("event_time") >= col("since")))
    matched_df = asof_join(
        candidates_df,
        registrations,
        CAMPAIGN_KEY,
        "event_time",
        "registered_at",
        MAX_CONFIRMATION_DELAY,
    )
    changed_df = matched_df.where(is_new | (col("registered_at") >= col("since")))
    return changed_df.withColumnRenamed("event_time", "confirmed_at")


class ConfirmationMatcher(StreamJob):
    """Matches each confirmation to its campaign's latest registration in the preceding 24 hours.

    A stream-stream join would pair every confirmation in a high-volume campaign with each of its
    registrations. Instead, both event types are stored in a table partitioned by day. Each batch
    runs an as-of join for its own confirmations and for earlier ones that may have a closer match
    among its registrations.
    """

    name = "confirmation_match"

    @property
    def seen(self) -> PartitionedTable:
        key_fields = dict.fromkeys(CAMPAIGN_KEY, STRING)
        schema = build_schema(
            message_id=LONG,
            event=STRING,
            **key_fields,
            event_time=TIMESTAMP,
            batch=LONG,
        )
        return self.warehouse.table(f"live/{self.name}/seen", schema, day=DATE)

    @property
    def matches(self) -> PartitionedTable:
        schema = build_schema(
            message_id=LONG,
            site=STRING,
            confirmed_at=TIMESTAMP,
            registered_at=TIMESTAMP,
        )
        return self.warehouse.table(f"live/{self.name}/matches", schema, day=DATE)

    def plan(self, messages: DataFrame) -> DataFrame:
        return (
            get_events_with_valid_time(messages, [REGISTRATION, CONFIRMATION])
            .select("message_id", "event", *CAMPAIGN_KEY, "event_time")
            .withColumn("day", utc_date(col("event_time")))
        )

    def write(self, df: DataFrame, batch: MicroBatch) -> None:
        with cached(df):
            self.seen.append(df.withColumn("batch", lit(batch.number)), batch.name)
            with cached(self.nearby(df)) as campaign_events:
                self.matches.append(
                    _find_new_matches(campaign_events, batch), batch.name
                )

    def nearby(self, df: DataFrame) -> DataFrame:
        """Read stored events for the campaigns in `df`, within one day of the dates in `df`.

        Campaign keys are broadcast unless there are too many, so other campaigns' events are
        filtered out as they are read.
        """
        counts_by_day = dict(
            df.groupBy("day").agg(count_distinct(xxhash64(*CAMPAIGN_KEY))).collect()
        )
        events = self.seen.read(
            [day + offset * MAX_CONFIRMATION_DELAY]
            for day in counts_by_day
            for offset in (-1, 0, 1)
        )
        key_hashes_df = df.select(xxhash64(*CAMPAIGN_KEY).alias("touched")).distinct()
        if sum(counts_by_day.values()) <= MAX_BROADCAST_KEYS:
            key_hashes_df = broadcast(key_hashes_df)
        return events.join(
            key_hashes_df, xxhash64(*CAMPAIGN_KEY) == col("touched"), "left_semi"
        )

    def fold(self, days: Sequence[dt.date] | None = None) -> None:
        """Compact small files in the given day partitions (all by default)."""
        for table in (self.seen, self.matches):
            compact(table, day_partitions(days))

    def result(self) -> DataFrame:
        """Return each confirmation's current match. New data can only advance `registered_at`."""
        wait_seconds = whole_units_between(
            col("registered_at"), col("confirmed_at"), dt.timedelta(seconds=1)
        )
        return (
            self.matches.read()
            .groupBy("message_id", "site", "confirmed_at")
            .agg(F.max("registered_at").alias("registered_at"))
            .withColumn("wait_seconds", wait_seconds)
        )


def stream_confirmation_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each confirmation in a snapshot with its matched registration and delay, if any."""
    return ConfirmationMatcher(open_sandbox(spark)).run_on_snapshot(tables_dir)
