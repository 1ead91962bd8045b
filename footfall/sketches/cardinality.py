"""Approximate distinct counts using HyperLogLog (HLL) sketches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from footfall.functions.logic import all_not_null
from footfall.schemas import DATE, STRING, build_schema
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import open_sandbox
from footfall.sources.snapshot import read_table
from footfall.sources.warehouse import Warehouse

# 2^13 registers give a 1.2% standard error and use at most 8 kB (far less at low cardinality).
_HLL_LG_CONFIG_K = 13


def _build_hll_sketch(column: str) -> Column:
    # Sketches use sort-based aggregation, which is cheaper on hashes than on raw strings.
    return hll_sketch_agg(when(col(column) != "", xxhash64(column)), _HLL_LG_CONFIG_K)


def estimate_distinct_uuids(events: DataFrame) -> DataFrame:
    """Return the exact row count and estimated distinct non-empty UUIDs per site and day."""
    return events.groupBy("site", "event_date").agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(_build_hll_sketch("uuid")).alias("distinct_uuids"),
    )


def get_page_sketch_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table that stores one HLL sketch of page paths per site and day."""
    schema = build_schema(site=STRING, event_date=DATE, paths=BinaryType())
    return warehouse.table("summaries/pages", schema, event_date=DATE)


def write_page_sketches(
    warehouse: Warehouse, events: DataFrame, dates: Sequence[dt.date] | None = None
) -> None:
    """Overwrite the sketch partitions for `dates`, or the whole table if `dates` is None."""
    page_events = events.where(
        all_not_null(["site", "event_date"]) & (col("path") != "")
    )
    if dates is not None:
        page_events = page_events.where(col("event_date").isin(list(dates)))
    sketches = page_events.groupBy("site", "event_date").agg(
        _build_hll_sketch("path").alias("paths")
    )
    partitions = None if dates is None else [[date] for date in dates]
    get_page_sketch_table(warehouse).overwrite(sketches, partitions)


def estimate_rolling_distinct_pages(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct pages per site from daily sketches."""
    window_7d = (
        Window.partitionBy("site").orderBy(unix_date("event_date")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "site",
        "event_date",
        count("*").over(window_7d).cast("int").alias("active_days"),
        hll_sketch_estimate("paths").alias("pages_1d"),
        hll_sketch_estimate(hll_union_agg("paths").over(window_7d)).alias("pages_7d"),
    )


def approx_distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate a snapshot's distinct event IDs per site and day, as a cheap check for replays."""
    return estimate_distinct_uuids(read_table(spark, tables_dir, "ui_events"))


def approx_rolling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct pages for each site in a snapshot."""
    warehouse = open_sandbox(spark)
    write_page_sketches(warehouse, read_table(spark, tables_dir, "ui_events"))
    return estimate_rolling_distinct_pages(get_page_sketch_table(warehouse).read())
