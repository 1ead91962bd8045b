"""Quarantine invalid messages and recover the ones that can be repaired."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators.parsing import (
    add_reject_reasons,
    parse_messages,
    repair_rejects,
)
from footfall.schemas import LANDED_EVENT_SCHEMA, UI_FEED
from footfall.session import cached
from footfall.sources.partitioned import new_change_id
from footfall.sources.sandbox import open_sandbox
from footfall.sources.snapshot import read_messages
from footfall.sources.warehouse import Warehouse

_REPAIRABLE_REASONS = ("bad_integer", "bad_timestamp")

log = logging.getLogger(__name__)


def quarantine_invalid(warehouse: Warehouse, messages: DataFrame) -> None:
    """Parse raw messages and append the invalid ones to the quarantine with their reject reasons."""
    rejects = parse_messages(messages).where(~col("valid"))
    warehouse.rejected_messages().append(add_reject_reasons(rejects))


def recover(warehouse: Warehouse) -> int:
    """Write repairable quarantined messages to a new landing batch, and return their count.

    A single commit publishes the batch and removes its messages from the quarantine, so interrupted
    or repeated runs never lose or duplicate a message.
    """
    quarantine = warehouse.rejected_messages()
    landing = warehouse.landing(UI_FEED)
    version = quarantine.finish_rewrites()
    candidates = quarantine.read([reason] for reason in _REPAIRABLE_REASONS)
    with cached(repair_rejects(candidates)) as repair_results:
        recovered = repair_results.where("repaired").select(*LANDED_EVENT_SCHEMA.names)
        recovered_count = recovered.count()
        if recovered_count:
            moves = {
                landing.prepare(
                    recovered
                ): f"{landing.path}/{new_change_id('recovered')}"
            }
            unrepairable = repair_results.where(~col("repaired"))
            quarantine.replace(candidates.inputFiles(), unrepairable, version, moves)
    log.info("recovered %d messages", recovered_count)
    return recovered_count


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine a snapshot's invalid messages from all topics.

    Return the quarantine table, with each message's payload, reject reason and invalid field.
    """
    warehouse = open_sandbox(spark)
    quarantine_invalid(warehouse, read_messages(spark, tables_dir))
    return warehouse.rejected_messages().read()


def recover_quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the events recovered from a snapshot's invalid messages.

    Recovery runs twice to show that each event lands only once.
    """
    warehouse = open_sandbox(spark)
    quarantine_invalid(warehouse, read_messages(spark, tables_dir))
    recover(warehouse)
    recover(warehouse)
    landing = warehouse.landing(UI_FEED)
    return landing.read(landing.ready())
