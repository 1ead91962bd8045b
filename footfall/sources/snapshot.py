"""Snapshots: a deployment's tables exported to one folder, as `<table>.parquet`.

Every function in this package that takes `(spark, tables_dir)` reads from a snapshot folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from footfall.schemas import (
    EVENT_SCHEMA,
    FOLDER_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    REPORTS,
    build_schema,
)
from footfall.sources.files import FileSystem

# Default as-of date for a snapshot, used unless the caller specifies another.
SNAPSHOT_DATE = dt.date(2024, 1, 30)

SNAPSHOT_SCHEMAS = {
    "ui_messages": MESSAGE_SCHEMA,
    "ui_events": EVENT_SCHEMA,
    "ui_landed": build_schema(build_schema(batch_id=LONG), EVENT_SCHEMA),
    "orders_landed": ORDER_SCHEMA,
    "landing_folders": FOLDER_SCHEMA,
    **{name: report.schema for name, report in REPORTS.items()},
}

_SMALL_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a snapshot's message log, repartitioning small logs so parsing uses every core.

    Parsing costs far more than reading, and a small log may be a single row group, which would run
    as one task. A large log already has enough input splits and is not shuffled.
    """
    messages = read_table(spark, tables_dir, "ui_messages")
    path = f"{tables_dir}/ui_messages.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    if FileSystem(spark, path).size(path) < num_cores * _SMALL_BYTES_PER_CORE:
        return messages.repartition(num_cores, "message_id")
    return messages
