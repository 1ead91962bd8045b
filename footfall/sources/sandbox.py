"""Sandboxes: temporary warehouses in scratch space that can be populated from a snapshot.

They allow jobs that write data to be tested on real data without affecting a deployment. Restoring
a snapshot writes its rows, unmodified, in the layout that the jobs expect.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from footfall.schemas import ORDERS_FEED, UI_FEED, Report
from footfall.scratch import new_scratch_path
from footfall.sources.files import FileSystem
from footfall.sources.landing import SUCCESS_MARKER
from footfall.sources.partitioned import new_change_id
from footfall.sources.snapshot import read_messages, read_table
from footfall.sources.warehouse import Warehouse

# Small row groups let a stream split its input evenly across tasks, even with few inbox files.
_INBOX_OPTIONS = {"parquet.block.size": 4 << 20}


def open_sandbox(spark: SparkSession) -> Warehouse:
    """Open an empty warehouse in scratch space."""
    return Warehouse.open(
        spark, "sandbox", FOOTFALL_ROOT=new_scratch_path(spark, "sandbox")
    )


def restore_event_store(warehouse: Warehouse, tables_dir: str) -> str:
    """Populate the event store from a snapshot and return the change ID."""
    return warehouse.event_store.append(
        read_table(warehouse.spark, tables_dir, "ui_events")
    )


def restore_report(warehouse: Warehouse, tables_dir: str, report: Report) -> None:
    """Populate a report table from a snapshot."""
    warehouse.report(report).append(
        read_table(warehouse.spark, tables_dir, report.name)
    )


def restore_database_report(
    warehouse: Warehouse, tables_dir: str, report: Report
) -> None:
    """Recreate a report's database table from a snapshot, with 32-bit measures as deployed."""
    int_measures = {name: col(name).cast("int") for name in report.all_measures}
    df = read_table(warehouse.spark, tables_dir, report.name).withColumns(int_measures)
    table = warehouse.database_table(report.name, df.schema, report.keys)
    table.create_if_missing()
    table.database.load(df, table.table)


def restore_landing(warehouse: Warehouse, tables_dir: str, feed: str) -> None:
    """Recreate a feed's landing folders from a snapshot."""
    spark = warehouse.spark
    table = {UI_FEED: "ui_landed", ORDERS_FEED: "orders_landed"}[feed]
    landed_df = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    populate_landing_folders(
        warehouse, feed, landed_df, read_table(spark, tables_dir, "landing_folders")
    )


def populate_landing_folders(
    warehouse: Warehouse, feed: str, landed_df: DataFrame, folders_df: DataFrame
) -> None:
    """Write rows to the feed's batch folders, with success markers as listed in `folders_df`."""
    landing = warehouse.landing(feed)
    batches_df = folders_df.where(col("feed") == feed)
    df = landed_df.join(batches_df, "batch_id", "left_semi").withColumn(
        "folder", col("batch_id")
    )
    staging_dir = warehouse.path("restore", new_change_id(feed))
    df.hint("rebalance", "folder").write.partitionBy("folder").parquet(staging_dir)
    for batch_id, has_marker in batches_df.select("batch_id", "has_marker").collect():
        source_dir = f"{staging_dir}/folder={batch_id}"
        target_dir = f"{landing.path}/{batch_id}"
        landing.files.make_folder(source_dir)
        landing.files.move(source_dir, target_dir)
        if has_marker:
            landing.files.write_text(f"{target_dir}/{SUCCESS_MARKER}", "")


def restore_archive(warehouse: Warehouse, tables_dir: str, feed: str) -> None:
    """Recreate a feed's landing folders from a snapshot and archive those with a success marker."""
    restore_landing(warehouse, tables_dir, feed)
    landing = warehouse.landing(feed)
    landing.files.move_below(landing.path, landing.archive_path, landing.ready())


def deliver_messages(
    warehouse: Warehouse, tables_dir: str, num_chunks: int = 2
) -> Iterator[int]:
    """Replay a snapshot's messages into the sandbox inbox in chunks, ordered by arrival time.

    Yields the chunk index after each chunk, so the caller can run its jobs to completion and
    restart them on the next one.
    """
    spark = warehouse.spark
    source = warehouse.profile.source
    if source.kind != "files":
        raise ValueError(
            f"profile {warehouse.profile.name} has no inbox to deliver messages to"
        )
    arrival_time = unix_seconds("received_at")
    arrivals_df = read_table(spark, tables_dir, "ui_messages").select(
        arrival_time.alias("second")
    )
    bounds = arrivals_df.approxQuantile(
        "second", [n / num_chunks for n in range(1, num_chunks)], 0.01
    )
    chunk_col = sum(((arrival_time > bound).cast("int") for bound in bounds), lit(0))

    staging_dir = warehouse.path("restore", new_change_id("messages"))
    writer = read_messages(spark, tables_dir).withColumn("part", chunk_col).write
    writer.options(**_INBOX_OPTIONS).partitionBy("part").parquet(staging_dir)
    fs = FileSystem(spark, staging_dir)
    for chunk in range(num_chunks):
        for name in fs.names(f"{staging_dir}/part={chunk}"):
            fs.move(
                f"{staging_dir}/part={chunk}/{name}", f"{source.address}/{chunk}-{name}"
            )
        yield chunk
