"""Audits for events that were delivered or stored more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, try_divide, when, xxhash64

from footfall.functions.logic import first_matching_label, total
from footfall.operators.columns import with_computed_once
from footfall.operators.joins import prefilter
from footfall.operators.measures import count_copies, event_digest
from footfall.schemas import EVENT_COLUMNS
from footfall.scratch import materialize
from footfall.sources.snapshot import read_table


def compute_daily_duplicate_inflation(events: DataFrame) -> DataFrame:
    """Compare raw and deduplicated row and event counts for each event type and date."""
    return (
        events.groupBy("event", "event_date", "event_count", event_digest())
        .agg(count("*").alias("copies"))
        .groupBy("event", "event_date")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(col("copies") * col("event_count")).alias("count_sum"),
            F.sum("event_count").alias("distinct_count_sum"),
        )
        .withColumn("inflation", try_divide("count_sum", "distinct_count_sum"))
    )


def _has_multiple_values(column: str) -> Column:
    partly_null = count(column).between(1, count("*") - 1)
    return partly_null | (F.min(column) != F.max(column))


def find_conflicting_uuids(events: DataFrame) -> DataFrame:
    """Return UUIDs that have conflicting rows, along with the columns that differ.

    Most UUIDs occur only once, so counting their hashes filters those out before comparing rows.
    """
    events_with_uuid = events.where(col("uuid") != "")
    uuid_hash = xxhash64("uuid")
    hash_counts = events_with_uuid.groupBy(uuid_hash.alias("repeated")).count()
    duplicates = materialize(hash_counts.where(col("count") > 1).select("repeated"))
    candidates = events_with_uuid.join(
        duplicates, uuid_hash == col("repeated"), "left_semi"
    )

    columns = sorted(set(EVENT_COLUMNS) - {"uuid"})
    differing_columns = concat_ws(
        ",", *[when(_has_multiple_values(name), name) for name in columns]
    )
    return (
        count_copies(candidates)
        .groupBy("uuid")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variant_count"),
            differing_columns.alias("differing_columns"),
        )
        .where(col("variant_count") > 1)
    )


def count_stored_rows_per_batch(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows in each landed batch that match a stored event on all 17 columns.

    Both sides are reduced to distinct digests first, so the store is shuffled only once, with small
    rows, and a frequently replayed event does not become a hot key.
    """
    candidates = prefilter(stored, landed, ["uuid", "event", "event_date"])
    digests = with_computed_once(candidates, "digest", event_digest())
    stored_digests = digests.select("digest").distinct().withColumn("held", lit(True))
    landed_counts = landed.groupBy("batch_id", event_digest().alias("digest")).count()
    stored_rows = col("stored_rows")
    status = first_matching_label(
        {
            "all": stored_rows == col("row_count"),
            "none": stored_rows == 0,
            "some": lit(True),
        }
    )
    return (
        landed_counts.join(stored_digests, "digest", "left")
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("row_count"),
            total(when(col("held"), col("count"))).alias("stored_rows"),
        )
        .withColumn("status", status)
    )


def replay_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much replays inflate a snapshot's daily counts per event type."""
    return compute_daily_duplicate_inflation(read_table(spark, tables_dir, "ui_events"))


def uuid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find a snapshot's event UUIDs that still occur more than once after full-row deduplication."""
    return find_conflicting_uuids(read_table(spark, tables_dir, "ui_events"))


def already_stored_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether all, some or none of each landed batch's events are in a snapshot's store."""
    landed = read_table(spark, tables_dir, "ui_landed")
    return count_stored_rows_per_batch(
        landed, read_table(spark, tables_dir, "ui_events")
    )
