"""Event store quality checks: partition coverage, field completeness and unreportable events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    when,
)

from footfall.functions.logic import first_matching_label, total
from footfall.functions.text import parse_id, empty_to_null
from footfall.functions.times import date_range, today
from footfall.schemas import EVENT_COLUMNS, EVENT_TYPES
from footfall.sources.sandbox import open_sandbox, restore_event_store
from footfall.sources.snapshot import SNAPSHOT_DATE, read_table
from footfall.sources.stores import EventStore

# Default lookback window for the partition coverage check.
COVERAGE_SPAN = dt.timedelta(days=31)


def check_partition_coverage(
    store: EventStore,
    first: dt.date,
    last: dt.date,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Return a presence flag, row count and site count per requested event type and date."""
    expected_partitions = (
        store.spark.range(1)
        .select(explode(lit(list(event_types))).alias("event"))
        .withColumn("event_date", explode(sequence(lit(first), lit(last))))
    )
    partition_counts = (
        store.events(event_types, date_range(first, last))
        .groupBy("event", "event_date")
        .agg(count("*").alias("row_count"), count_distinct("site").alias("site_count"))
    )
    is_present = (col("row_count") > 0).alias("present")
    return (
        expected_partitions.join(partition_counts, ["event", "event_date"], "left")
        .fillna(0)
        .select("event", "event_date", is_present, "row_count", "site_count")
    )


def summarise_reportability(
    events: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Count events by date and status: the first matching exclusion reason, or `reportable`."""
    status = first_matching_label(
        {
            "no_type": empty_to_null(col("event")).isNull(),
            "no_date": col("event_date").isNull(),
            "unknown_type": ~col("event").isin(*EVENT_TYPES),
            "bad_site": parse_id(col("site")).isNull(),
            "bad_app": parse_id(col("app")).isNull(),
            "future": col("event_date") > (as_of or today()),
            "reportable": lit(True),
        }
    )
    return events.groupBy("event_date", status.alias("status")).agg(
        count("*").alias("row_count"), F.sum("event_count").alias("count_sum")
    )


def profile_event_fields(events: DataFrame) -> DataFrame:
    """Count nulls, empty strings and exact distinct values per event type and field.

    Pre-aggregating by value profiles all fields in a single pass and distributes even
    high-cardinality fields across all tasks.
    """
    fields = [
        col(name).cast("string").alias(name)
        for name in EVENT_COLUMNS
        if name != "event"
    ]
    value = col("value")
    value_count = col("count")
    return (
        events.unpivot("event", fields, "field", "value")
        .groupBy("event", "field", "value")
        .count()
        .groupBy("event", "field")
        .agg(
            F.sum(value_count).alias("row_count"),
            total(when(value.isNull(), value_count)).alias("null_count"),
            total(when(value == "", value_count)).alias("empty_count"),
            count(value).alias("distinct_count"),
        )
    )


def partition_coverage(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = SNAPSHOT_DATE - COVERAGE_SPAN,
    last: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Check a snapshot's partition coverage for the declared event types (default: one month)."""
    warehouse = open_sandbox(spark)
    restore_event_store(warehouse, tables_dir)
    return check_partition_coverage(warehouse.event_store, first, last)


def unreported_events_audit(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Count a snapshot's stored events by date and reason for exclusion from the reports."""
    return summarise_reportability(read_table(spark, tables_dir, "ui_events"), as_of)


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile field completeness for each event type in a snapshot."""
    return profile_event_fields(read_table(spark, tables_dir, "ui_events"))
