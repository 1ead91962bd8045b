"""Repair duplicate and null keys in a report that has no key constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.functions.logic import all_not_null
from footfall.schemas import DAILY_TRAFFIC, DATE, LONG, Report, build_schema
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import open_sandbox
from footfall.sources.snapshot import read_table
from footfall.sources.warehouse import Warehouse


def merge_duplicate_keys(stored: DataFrame, report: Report) -> DataFrame:
    """Merge rows by key, counting them in `merged_rows`, and drop rows with a null required key.

    Measures increase during the day, so the maximum of each is kept. The minimum record type is
    kept, which is the summary type if the summary job wrote any of the rows.
    """
    return (
        stored.where(all_not_null(report.required_keys))
        .groupBy(*report.keys)
        .agg(
            *[F.max(measure).alias(measure) for measure in report.all_measures],
            F.min("record_type_id").alias("record_type_id"),
            count("*").alias("merged_rows"),
        )
    )


def write_repaired_report(
    warehouse: Warehouse, report: Report, stored: DataFrame
) -> PartitionedTable:
    """Write a copy of a report with unique keys, and quarantine rows with a null required key."""
    schema = build_schema(report.schema, merged_rows=LONG)
    repaired = warehouse.table(
        f"reports/{report.name}_repaired", schema, traffic_date=DATE
    )
    warehouse.rejected_rows(report).overwrite(
        stored.where(~all_not_null(report.required_keys))
    )
    repaired.overwrite(merge_duplicate_keys(stored, report))
    return repaired


def repair_report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a snapshot's daily traffic report without duplicate or null keys and read it back."""
    stored = read_table(spark, tables_dir, DAILY_TRAFFIC.name)
    return write_repaired_report(open_sandbox(spark), DAILY_TRAFFIC, stored).read()
