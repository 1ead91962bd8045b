"""Base classes for streaming jobs: source, checkpointing, batch naming and running totals.

Log partitions and topics can lag behind one another by any amount, and a watermark would drop
records from the lagging ones. The queries are therefore stateless. Jobs keep their state in tables
partitioned by day, and each batch reads only the partitions that it affects.
"""

from __future__ import annotations

import datetime as dt
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.functions.times import format_duration
from footfall.operators.arrivals import filter_by_topics
from footfall.schemas import DATE, build_schema
from footfall.sources.files import FileSystem
from footfall.sources.message_log import open_message_log
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import deliver_messages
from footfall.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. Its name is stable across retries and unique across checkpoints."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number:010d}"


class StreamJob(ABC):
    """A checkpointed query over the message log.

    Spark replays the last batch after a failure, so `write` must use the batch name as an
    idempotency key. Tables and landing areas accept each name only once.
    """

    name: ClassVar[str]
    subscribed_topics_only: ClassVar[bool] = True

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def plan(self, messages: DataFrame) -> DataFrame:
        """Build the streaming query over the raw messages."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch of query output, which may be empty."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, until_drained: bool = False) -> StreamingQuery:
        """Start or resume the job, using the profile's batch interval or `availableNow`."""
        profile = self.warehouse.profile
        messages = open_message_log(self.spark, profile.source)
        if self.subscribed_topics_only:
            messages = filter_by_topics(messages, profile.source.topics)
        checkpoint = self.warehouse.path("checkpoints", self.name)
        stream_id = self._stream_id(checkpoint)
        interval_trigger = {
            "processingTime": format_duration(profile.streaming.batch_interval)
        }
        return (
            self.plan(messages)
            .writeStream.queryName(f"{self.name}-{stream_id}")
            .option("checkpointLocation", checkpoint)
            .trigger(**({"availableNow": True} if until_drained else interval_trigger))
            .foreachBatch(
                lambda df, batch_id: self.write(df, MicroBatch(stream_id, batch_id))
            )
            .start()
        )

    def run(self, until_drained: bool = False) -> None:
        """Run the job and block until it terminates."""
        query = self.start(until_drained)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def drain(self) -> None:
        """Process all available messages, then stop."""
        self.run(until_drained=True)

    def run_on_snapshot(self, tables_dir: str, parts: int = 2) -> DataFrame:
        """Stream a snapshot in `parts` chunks, restarting between them, and return the result."""
        for _ in deliver_messages(self.warehouse, tables_dir, parts):
            self.drain()
        return self.result()

    def _stream_id(self, checkpoint: str) -> str:
        fs = FileSystem(self.spark, checkpoint)
        path = f"{checkpoint}/stream-id"
        if not fs.exists(path):
            fs.write_text(path, uuid.uuid4().hex[:12])
        return fs.read_text(path)


def day_partitions(days: Iterable[dt.date] | None) -> list[list[dt.date]] | None:
    """Convert days to partition values for a table partitioned by day. None selects all days."""
    return None if days is None else [[day] for day in days]


class RunningTotals(StreamJob):
    """An aggregation where each batch appends partial aggregates to a table partitioned by day.

    `plan` returns each message's `keys` and its contribution to the measures in `figures`. Partial
    aggregates are summed unless `merges` specifies another function, so the result does not depend
    on the order in which messages are read.
    """

    keys: ClassVar[StructType]
    figures: ClassVar[StructType]
    merges: ClassVar[Mapping[str, Callable[[str], Column]]] = {}

    @abstractmethod
    def day(self) -> Column:
        """Return a row's partition date as an expression over its keys."""

    @property
    def parts(self) -> PartitionedTable:
        schema = build_schema(self.keys, self.figures)
        return self.warehouse.table(f"live/{self.name}/parts", schema, day=DATE)

    def merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            self.merges.get(name, F.sum)(name).alias(name)
            for name in self.figures.names
        ]
        return df.groupBy(*self.keys.names).agg(*agg_exprs)

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.parts.append(
            self.merged(batch_df).withColumn("day", self.day()), batch.name
        )

    def totals(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Return the running totals per key for the given days (default: all)."""
        return self.merged(self.parts.read(day_partitions(days)))

    def result(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        return self.totals(days)

    def fold(self, days: Iterable[dt.date] | None = None) -> None:
        """Compact partial aggregates into one row per key for the given days (default: all)."""
        version = self.parts.finish_rewrites()
        partials = self.parts.read(day_partitions(days))
        compacted = self.merged(partials).withColumn("day", self.day())
        self.parts.replace(partials.inputFiles(), compacted, version)
