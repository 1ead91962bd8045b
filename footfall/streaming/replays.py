"""Streaming deduplication of replayed events, regardless of how far apart duplicates are read."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from footfall.operators.arrivals import arrived_in_time
from footfall.operators.joins import MAX_BROADCAST_KEYS
from footfall.operators.measures import event_digest
from footfall.operators.parsing import parse_valid_events
from footfall.plans.store_upkeep import compact
from footfall.schemas import (
    BINARY,
    DATE,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    TIMESTAMP,
    LANDED_EVENT_SCHEMA,
    SESSION,
    STRING,
    build_schema,
)
from footfall.session import cached
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import open_sandbox
from footfall.streaming.job import MicroBatch, StreamJob, day_partitions


def is_session() -> Column:
    """Return whether an event is a session. Sessions are exempt from deduplication."""
    return col("event").eqNullSafe(SESSION)


class DeduplicationState:
    """Stores the SHA-256 digest of each event a job has accepted, partitioned by event date."""

    def __init__(self, job: StreamJob):
        schema = build_schema(digest=BINARY, batch=STRING)
        self.table = job.warehouse.table(
            f"live/{job.name}/digests", schema, event_date=DATE
        )

    @contextmanager
    def first_deliveries(
        self, events: DataFrame, batch: MicroBatch
    ) -> Iterator[DataFrame]:
        """Yield the distinct `events` not seen in any other batch, and record their digests.

        A retried batch gets the same rows. Only digests for the batch's dates are read and, unless
        the batch is too large to broadcast, only those that match the batch are shuffled.
        """
        with cached(
            events.distinct().withColumn("digest", event_digest(events.columns))
        ) as hashed:
            date_counts = dict(hashed.groupBy("event_date").count().collect())
            seen = self.table.read(day_partitions(date_counts)).where(
                col("batch") != batch.name
            )
            if sum(date_counts.values()) <= MAX_BROADCAST_KEYS:
                batch_hashes = broadcast(hashed.select(xxhash64("digest").alias("own")))
                seen = seen.join(
                    batch_hashes, xxhash64("digest") == col("own"), "left_semi"
                )
            with cached(hashed.join(seen, "digest", "left_anti")) as new_events:
                self.table.append(
                    new_events.withColumn("batch", lit(batch.name)), batch.name
                )
                yield new_events.drop("digest")

    def fold(self, days: Sequence[dt.date] | None = None) -> None:
        compact(self.table, day_partitions(days))


class EventDeduplicator(StreamJob):
    """Deduplicates events. Late and undated events skip the check and go to a side output."""

    name = "drop_replays"

    @property
    def passed(self) -> PartitionedTable:
        return self.warehouse.table("live/events", EVENT_SCHEMA, event_date=DATE)

    @property
    def unchecked(self) -> PartitionedTable:
        schema = build_schema(LANDED_EVENT_SCHEMA, received_at=TIMESTAMP, reason=STRING)
        return self.warehouse.table("live/unchecked_events", schema)

    def plan(self, messages: DataFrame) -> DataFrame:
        reason = when(col("event_date").isNull(), "undated").when(
            ~arrived_in_time(), "late"
        )
        return parse_valid_events(messages).select(
            "message_id", "received_at", *EVENT_COLUMNS, reason.alias("reason")
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            self.unchecked.append(batch_df.where(col("reason").isNotNull()), batch.name)
            on_time = batch_df.where(col("reason").isNull()).select(*EVENT_COLUMNS)
            with DeduplicationState(self).first_deliveries(
                on_time.where(~is_session()), batch
            ) as new_events:
                # The output is nearly the whole batch, so skip clustering to avoid another shuffle.
                output_df = new_events.unionByName(on_time.where(is_session()))
                self.passed.append(output_df, batch.name, cluster=False)

    def result(self) -> DataFrame:
        return self.passed.read()

    def fold(self, days: Sequence[dt.date] | None = None) -> None:
        """Compact small files for the given days (default: all)."""
        DeduplicationState(self).fold(days)
        compact(self.passed, day_partitions(days))


def stream_drop_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the on-time events in a snapshot's messages, deduplicating all but sessions."""
    return EventDeduplicator(open_sandbox(spark)).run_on_snapshot(tables_dir)
