"""Run all three pipeline stages once, from pending messages to the daily traffic report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.regroup import regroup_feeds
from footfall.plans.summarise import summarise
from footfall.schemas import DAILY_TRAFFIC
from footfall.sources.sandbox import deliver_messages, open_sandbox
from footfall.sources.snapshot import SNAPSHOT_DATE
from footfall.sources.warehouse import Warehouse
from footfall.streaming.ingest import IngestJob


def run_cycle(
    warehouse: Warehouse, as_of: dt.date | None = None, to_database: bool = False
) -> int:
    """Ingest, regroup and summarise pending messages; return the number of report rows computed."""
    IngestJob(warehouse).drain()
    regroup_feeds(warehouse)
    return summarise(warehouse, DAILY_TRAFFIC, as_of, to_database)


def traffic_end_to_end(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the report from only a snapshot's messages, in two cycles with a restart in between."""
    warehouse = open_sandbox(spark)
    for _ in deliver_messages(warehouse, tables_dir):
        run_cycle(warehouse, as_of)
    return warehouse.report(DAILY_TRAFFIC).read()
