"""Upsert newly computed report rows into a stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from footfall.operators.joins import join_null_safe
from footfall.schemas import SUMMARY_RECORD_TYPE, Report


def build_change_set(
    stored: DataFrame, computed: DataFrame, report: Report
) -> DataFrame:
    """Add the `action` (insert or update) and matching `stored_rows` count to each computed row."""
    stored_counts = stored.groupBy(*report.keys).agg(count("*").alias("stored_rows"))
    return join_null_safe(computed, stored_counts, report.keys, "left").select(
        *report.keys,
        when(col("stored_rows").isNull(), "insert").otherwise("update").alias("action"),
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        *report.measures,
    )


def apply_upsert(stored: DataFrame, computed: DataFrame, report: Report) -> DataFrame:
    """Return the stored rows after upserting `computed`, which must have one row per key.

    New measures, including nulls, overwrite the old values and are never added to them. Report keys
    have no uniqueness constraint, so every matching stored row is updated and duplicates remain.
    A left join plus the inserts avoids a full outer join, whose skewed keys Spark cannot split.
    """
    record_type = lit(SUMMARY_RECORD_TYPE)
    new_values = struct(*report.measures, record_type.alias("record_type_id"))
    updates = computed.select(*report.keys, new_values.alias("_fresh"))
    updated = join_null_safe(stored, updates, report.keys, "left").withColumns(
        {
            name: when(col("_fresh").isNull(), col(name)).otherwise(col("_fresh")[name])
            for name in [*report.measures, "record_type_id"]
        }
    )
    inserted = (
        build_change_set(stored, computed, report)
        .where(col("action") == "insert")
        .withColumn("record_type_id", record_type)
    )
    return updated.unionByName(inserted, allowMissingColumns=True).select(
        *report.schema.names
    )
