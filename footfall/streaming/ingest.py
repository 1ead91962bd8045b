"""Ingest: parse the subscribed topics and write each batch to the landing area for regrouping.

`footfall ingest <profile>` runs the job with the profile's source, consumer group and topics. The
batch interval is five minutes unless the profile overrides it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from footfall.operators.parsing import add_reject_reasons, parse_messages
from footfall.schemas import LANDED_EVENT_SCHEMA, UI_FEED
from footfall.session import cached
from footfall.sources.sandbox import open_sandbox
from footfall.streaming.job import MicroBatch, StreamJob


class IngestJob(StreamJob):
    """Writes each batch's valid messages to a landing folder with a completion marker.

    Invalid messages are quarantined. A failed write fails the batch, which is retried on restart,
    so no message is lost or written twice.
    """

    name = "ingest"

    def plan(self, messages: DataFrame) -> DataFrame:
        invalid_payload = when(~col("valid"), col("payload")).alias("payload")
        parsed = parse_messages(messages)
        return parsed.select(
            *LANDED_EVENT_SCHEMA.names, "topic", "valid", invalid_payload
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        is_valid = col("valid")
        with cached(batch_df):
            valid_count, invalid_count = batch_df.select(
                count_if(is_valid), count_if(~is_valid)
            ).first()
            if invalid_count:
                quarantine = self.warehouse.rejected_messages()
                quarantine.append(
                    add_reject_reasons(batch_df.where(~is_valid)), batch.name
                )
            if valid_count:
                landing = self.warehouse.landing(UI_FEED)
                landing.land(
                    batch.name,
                    batch_df.where(is_valid).select(*LANDED_EVENT_SCHEMA.names),
                )

    def result(self) -> DataFrame:
        """Return the landed events that are still waiting to be processed."""
        landing = self.warehouse.landing(UI_FEED)
        return landing.read(landing.ready())


def ingest_ui_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest a snapshot and return the ID and event of each valid message on a subscribed topic."""
    return IngestJob(open_sandbox(spark)).run_on_snapshot(tables_dir)
