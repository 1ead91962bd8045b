"""Regrouping: load completed landing folders into the partitioned stores, and archive them."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from footfall.operators.joins import union_by_name
from footfall.schemas import FEEDS, ORDER_SCHEMA, ORDERS_FEED, UI_FEED, build_schema
from footfall.session import run_concurrently
from footfall.sources.files import create_empty_df, read_parquet
from footfall.sources.landing import input_folder_name
from footfall.sources.partitioned import is_written_by
from footfall.sources.sandbox import open_sandbox, restore_event_store, restore_landing
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def regroup(warehouse: Warehouse, feed: str) -> list[str]:
    """Append a feed's completed landing folders to its store, and return the folder names.

    The append and the archiving share one commit, so each folder is loaded exactly once even if a
    run is interrupted and restarted. Folders without a completion marker are left in place, and
    nothing is written if no folder is ready.
    """
    landing = warehouse.landing(feed)
    store = warehouse.store(feed)
    store.finish_appends()
    ready_folders = landing.ready()
    moves = landing.archive_moves(ready_folders)
    non_empty_folders = landing.holding_files(ready_folders)
    if non_empty_folders:
        store.append(landing.read(non_empty_folders), then_move=moves)
    else:
        for source, target in moves.items():
            landing.files.move(source, target)
    log.info("regrouped %d folders of the %s feed", len(ready_folders), feed)
    return ready_folders


def regroup_feeds(warehouse: Warehouse) -> dict[str, list[str]]:
    """Regroup orders and UI events, once each, and return the processed folders by feed."""
    tasks = [partial(regroup, warehouse, feed) for feed in FEEDS]
    return dict(zip(FEEDS, run_concurrently(warehouse.spark, tasks)))


def build_folder_inventory(warehouse: Warehouse) -> DataFrame:
    """List every `folder` of each `feed` with its `location` (landing or archive) and `row_count`."""
    spark, dfs = warehouse.spark, []
    count_columns = [input_folder_name().alias("folder"), lit(1).alias("rows")]
    for feed in FEEDS:
        landing = warehouse.landing(feed)
        for location, path in (
            ("landing", landing.path),
            ("archive", landing.archive_path),
        ):
            folder_names = landing.files.subfolders(path)
            location_columns = [
                lit(feed).alias("feed"),
                lit(location).alias("location"),
            ]
            folder_column = explode(lit(folder_names).cast("array<string>")).alias(
                "folder"
            )
            dfs.append(
                spark.range(1).select(
                    *location_columns, folder_column, lit(0).alias("rows")
                )
            )
            if folder_names:
                df = read_parquet(
                    spark, [f"{path}/{name}" for name in folder_names], build_schema()
                )
                dfs.append(df.select(*location_columns, *count_columns))
    return (
        union_by_name(dfs)
        .groupBy("feed", "folder", "location")
        .agg(F.sum("rows").alias("row_count"))
    )


def summarise_event_store(warehouse: Warehouse, initial_change_id: str) -> DataFrame:
    """Aggregate the event store by type and date.

    `added_rows` counts the rows written by any commit other than `initial_change_id`.
    """
    stored = warehouse.event_store.read().withColumn(
        "added", ~is_written_by(initial_change_id)
    )
    return stored.groupBy("event", "event_date").agg(
        count("*").alias("row_count"),
        count_if("added").alias("added_rows"),
        F.sum("event_count").alias("count_sum"),
    )


def regroup_ui_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regroup a snapshot's UI folders; return store totals and added rows by type and date."""
    warehouse = open_sandbox(spark)
    initial_change_id, _ = run_concurrently(
        spark,
        [
            partial(restore_event_store, warehouse, tables_dir),
            partial(restore_landing, warehouse, tables_dir, UI_FEED),
        ],
    )
    regroup(warehouse, UI_FEED)
    return summarise_event_store(warehouse, initial_change_id)


def regroup_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regroup a snapshot's order folders; return row, order and amount totals by date."""
    warehouse = open_sandbox(spark)
    restore_landing(warehouse, tables_dir, ORDERS_FEED)
    regroup(warehouse, ORDERS_FEED)
    # The order store has no declared schema, so it has no columns until data is written.
    stored = union_by_name(
        [create_empty_df(spark, ORDER_SCHEMA), warehouse.order_store.read()]
    )
    return stored.groupBy(col("orderDate").alias("order_date")).agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("amount").alias("amount_sum"),
    )


def regroup_and_archive_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regroup both feeds of a snapshot twice, and return the inventory of all landing folders."""
    warehouse = open_sandbox(spark)
    run_concurrently(
        spark, [partial(restore_landing, warehouse, tables_dir, feed) for feed in FEEDS]
    )
    regroup_feeds(warehouse)
    regroup_feeds(warehouse)
    is_archived = col("location") == "archive"
    return build_folder_inventory(warehouse).select(
        col("folder").cast("long").alias("batch_id"),
        "feed",
        "location",
        "row_count",
        when(is_archived, col("row_count")).otherwise(0).alias("stored_rows"),
    )
