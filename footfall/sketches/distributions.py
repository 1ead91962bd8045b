"""Approximate quantiles, heavy hitters and stratified sampling."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log2,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from footfall.functions.times import utc_date, whole_units_between
from footfall.operators.joins import join_null_safe
from footfall.operators.measures import event_digest
from footfall.operators.parsing import parse_valid_events
from footfall.operators.ranking import top_k
from footfall.schemas import EVENT_COLUMNS
from footfall.scratch import materialize
from footfall.sources.snapshot import read_messages, read_table

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Spread the map-side sketches over this many groups so that no single task merges them all.
_MERGE_GROUPS = 512


def estimate_delay_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p95 and p99 event-to-arrival delay per topic and received date.

    Each quantile is an observed delay in milliseconds, with a rank error of at most n / `accuracy`.
    """
    delay_ms = whole_units_between(
        col("event_time"), col("received_at"), dt.timedelta(milliseconds=1)
    )
    estimates = percentile_approx(delay_ms, list(_QUANTILES.values()), accuracy)
    return (
        parse_valid_events(messages)
        .where(col("event_time").isNotNull())
        .groupBy("topic", utc_date(col("received_at")).alias("received_date"))
        .agg(
            count("*").alias("message_count"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def find_frequent_referers(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find, in one pass, the referers on at least `min_share` of the rows that have a referer.

    Counts come from frequent-items sketches, with an error below `tolerance` as a fraction of all
    rows. There are no false negatives, and any false positive is within `tolerance` of `min_share`.
    """
    # A sketch with m slots has an error of at most 3.5 / m of the rows and tracks 0.75 * m items.
    max_error = tolerance / 2
    max_items_tracked = math.ceil(0.75 * 3.5 / max_error)
    max_candidates = math.ceil(1 / (min_share - tolerance))
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    top_referers = expr(f"approx_top_k_estimate(sketch, {max_candidates})")
    return (
        events.where(col("referer") != "")
        .select("referer", merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(referer, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant so that empty input yields no rows instead of an unusable sketch.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(inline(top_referers), "total_rows")
        .toDF("referer", "estimated_rows", "total_rows")
        .where(col("estimated_rows") >= (min_share - max_error) * col("total_rows"))
    )


def sample_by_type(
    events: DataFrame, sample_size: int = 200, seed: int = 42
) -> DataFrame:
    """Sample up to `sample_size` distinct events per type, adding each type's distinct count.

    Selects the events with the smallest seeded hashes (bottom-k sampling), so the sample is uniform
    and unaffected by row order or duplicates. Events are first counted by the log2 magnitude of
    their hash, which identifies exactly the small set of candidates that must be sorted.
    """
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    null_flags = [col(name).isNull() for name in EVENT_COLUMNS]
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), *EVENT_COLUMNS, *null_flags), 1
    )
    magnitude = floor(log2(sample_hash + 1.0)).alias("magnitude")

    df = events.select(*EVENT_COLUMNS)
    type_window = Window.partitionBy("event")
    preceding_count = F.sum("count").over(type_window.orderBy("magnitude")) - col(
        "count"
    )
    candidate_buckets = materialize(
        df.select("event", magnitude, event_digest())
        .distinct()
        .groupBy("event", "magnitude")
        .count()
        .withColumns(
            {"type_events": F.sum("count").over(type_window), "below": preceding_count}
        )
        .where(col("below") < sample_size)
        .select("event", "magnitude", "type_events")
    )
    candidates = join_null_safe(
        df.select("*", magnitude), candidate_buckets, ["event", "magnitude"]
    )
    sampled_events = top_k(candidates.distinct(), ["event"], [sample_hash], sample_size)
    return sampled_events.select(*EVENT_COLUMNS, "type_events")


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate a snapshot's p50, p95 and p99 delivery delay per topic and day."""
    return estimate_delay_quantiles(read_messages(spark, tables_dir))


def approx_heavy_referers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the referer URLs that account for at least 0.5% of a snapshot's referred events."""
    return find_frequent_referers(read_table(spark, tables_dir, "ui_events"))


def sample_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministically sample up to 200 snapshot events per type, so rare types are included."""
    return sample_by_type(read_table(spark, tables_dir, "ui_events"))
