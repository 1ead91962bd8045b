"""Ingest monitoring: volume and validity per topic, and samples of the raw messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

from footfall.functions.times import interval_start, utc_date
from footfall.operators.parsing import parse_messages
from footfall.operators.ranking import top_k
from footfall.schemas import TIMESTAMP, LONG, STRING, build_schema
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import open_sandbox
from footfall.sources.warehouse import Warehouse
from footfall.streaming.job import MicroBatch, RunningTotals, StreamJob

INTERVAL = dt.timedelta(minutes=5)
SAMPLE_SIZE = 10


class IngestHealth(RunningTotals):
    """Counts messages, invalid messages and bytes per topic and five-minute arrival window."""

    name = "ingest_health"
    subscribed_topics_only = False
    keys = build_schema(topic=STRING, batch_start=TIMESTAMP)
    figures = build_schema(message_count=LONG, invalid_count=LONG, payload_bytes=LONG)

    def day(self) -> Column:
        return utc_date(col("batch_start"))

    def plan(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages).select(
            "topic",
            interval_start(col("received_at"), INTERVAL).alias("batch_start"),
            lit(1).alias("message_count"),
            (~col("valid")).cast("int").alias("invalid_count"),
            zeroifnull(octet_length("payload")).alias("payload_bytes"),
        )

    def result(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        ratio = (col("invalid_count") / col("message_count")).alias("invalid_share")
        count_columns = ["message_count", "invalid_count"]
        return self.totals(days).select(
            *self.keys.names, *count_columns, ratio, "payload_bytes"
        )


def _get_first_messages(messages: DataFrame) -> DataFrame:
    return top_k(messages, ["batch_start"], ["received_at", "message_id"], SAMPLE_SIZE)


class BatchSampler(StreamJob):
    """Samples the first ten raw messages of each five-minute arrival window.

    A window's first ten messages are always among the per-batch first ten for that window, so
    storing those needs no state and works regardless of batch boundaries. Set `echo` to also print
    the first ten messages of each batch.
    """

    name = "batch_heads"

    def __init__(self, warehouse: Warehouse, echo: bool = False):
        super().__init__(warehouse)
        self._echo = echo

    @property
    def candidates(self) -> PartitionedTable:
        schema = build_schema(
            batch_start=TIMESTAMP,
            received_at=TIMESTAMP,
            message_id=LONG,
            payload=STRING,
        )
        return self.warehouse.table(f"live/{self.name}", schema)

    def plan(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "batch_start", interval_start(col("received_at"), INTERVAL)
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.candidates.append(_get_first_messages(batch_df), batch.name)
        if self._echo:
            batch_df.orderBy("received_at", "message_id").show(
                SAMPLE_SIZE, truncate=False
            )

    def result(self) -> DataFrame:
        samples = _get_first_messages(self.candidates.read())
        return samples.select("batch_start", "position", "message_id", "payload")


def stream_ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a snapshot's volume and invalid ratio per topic and five-minute arrival window."""
    return IngestHealth(open_sandbox(spark)).run_on_snapshot(tables_dir)


def preview_batch_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a snapshot's first ten messages on subscribed topics per five-minute window."""
    return BatchSampler(open_sandbox(spark)).run_on_snapshot(tables_dir)
