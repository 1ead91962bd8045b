"""Upsert the latest record for each order into a database table used for the shop's reporting."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from footfall.reports.orders import read_ready_orders
from footfall.schemas import (
    INT,
    ORDER_SCHEMA,
    ORDERS_FEED,
    SUMMARY_RECORD_TYPE,
    build_schema,
)
from footfall.sources.keyed import KeyedTable
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import open_sandbox
from footfall.sources.warehouse import Warehouse

# Deduplication keeps each order's record that sorts highest on these columns. Nulls sort lowest.
_DEDUP_ORDER_COLUMNS = [
    "landed_at",
    "amount",
    "created_at",
    "batch_id",
    "site",
    "app",
    "code",
]

log = logging.getLogger(__name__)


def get_order_table(warehouse: Warehouse) -> KeyedTable:
    schema = build_schema(ORDER_SCHEMA, record_type_id=INT)
    return warehouse.database_table(ORDERS_FEED, schema, ["order_id"])


def get_rejected_orders_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table for order records with a null `order_id`."""
    return warehouse.table("quarantine/orders", ORDER_SCHEMA)


def upsert_orders(warehouse: Warehouse, orders: DataFrame) -> int:
    """Upsert each order's latest record by `landed_at`, and return the number written.

    Updates overwrite every field, so folders must be processed in the order they landed.
    The operation is idempotent for both the order table and the quarantine.
    """
    quarantine = get_rejected_orders_table(warehouse)
    table = get_order_table(warehouse)
    quarantine.finish_appends()
    null_key_orders = orders.where(isnull("order_id")).select(*ORDER_SCHEMA.names)
    quarantine.append(null_key_orders.exceptAll(quarantine.read()))

    latest = (
        orders.where(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.max(struct(*_DEDUP_ORDER_COLUMNS)).alias("latest"))
        .select(
            "order_id", "latest.*", lit(SUMMARY_RECORD_TYPE).alias("record_type_id")
        )
    )
    written_count = table.upsert(
        latest, [name for name in table.schema.names if name not in table.keys]
    )
    log.info("wrote %d orders to %s", written_count, table.table)
    return written_count


def upsert_orders_into_database(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = dt.datetime(2024, 1, 16, tzinfo=dt.UTC),
) -> DataFrame:
    """Upsert a snapshot's orders in two runs, split by landing time, and return the order table."""
    warehouse = open_sandbox(spark)
    orders = read_ready_orders(spark, tables_dir)
    before_cutoff = col("landed_at") < cutoff
    for run_filter in (before_cutoff, ~before_cutoff):
        upsert_orders(warehouse, orders.where(run_filter))
    return get_order_table(warehouse).read()
