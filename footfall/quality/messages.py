"""Audits of producer behaviour: late arrivals, redeliveries, outages and schema drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    date_diff,
    inline,
    lead,
    lit,
    posexplode,
    reverse,
    size,
    struct,
    substring,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
)

from footfall.functions.logic import first_matching_label, total
from footfall.functions.strict_json import parse_members, token_string, token_type
from footfall.functions.times import (
    to_micros,
    interval_start,
    micros_between,
    utc_date,
    whole_units_between,
)
from footfall.operators.arrivals import arrived_in_time, filter_by_topics
from footfall.operators.columns import with_computed_once
from footfall.operators.measures import key_fault
from footfall.operators.parsing import parse_messages, parse_valid_events
from footfall.schemas import DAILY_TRAFFIC, EVENT_COLUMNS, PAYLOAD_FIELDS, SESSION
from footfall.scratch import materialize_with_metrics
from footfall.sources.snapshot import read_messages, read_table

_SECOND = dt.timedelta(seconds=1)
_REDELIVERY_LIMITS = {
    "within_minute": dt.timedelta(minutes=1),
    "within_hour": dt.timedelta(hours=1),
    "within_day": dt.timedelta(days=1),
}


def _session_delivery_key() -> Column:
    """Return a grouping key that exempts sessions from deduplication, as every delivery counts."""
    return when(col("event") == SESSION, col("message_id")).alias("delivery")


def compute_arrival_lags(messages: DataFrame) -> DataFrame:
    """Count events per type and date, bucketed by the lag in days to their first arrival.

    Regular summary runs miss events that arrive more than one day after their event date.
    """
    lag = col("lag")
    return (
        parse_valid_events(messages)
        .where(col("event_date").isNotNull())
        .groupBy(*EVENT_COLUMNS, _session_delivery_key())
        .agg(date_diff(utc_date(F.min("received_at")), "event_date").alias("lag"))
        .groupBy("event", "event_date")
        .agg(
            count_if(lag < 0).alias("early_events"),
            count_if(lag == 0).alias("same_day_events"),
            count_if(lag == 1).alias("next_day_events"),
            count_if(lag > 1).alias("missed_events"),
            total(when(lag > 1, col("event_count"))).alias("missed_count"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def classify_message_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages by outcome (`fate`): 'counted' in daily traffic, or the first exclusion reason.

    For each date, the `count_sum` of counted messages equals the total of the five traffic measures.
    """
    exclusion_reason = first_matching_label(
        {
            "invalid": ~col("valid"),
            "other_type": ~coalesce(
                col("event").isin(DAILY_TRAFFIC.event_types), lit(False)
            ),
            "undated": col("event_date").isNull(),
            "no_key": key_fault(DAILY_TRAFFIC).isNotNull(),
            "late": ~arrived_in_time(),
        }
    )
    classified = parse_messages(messages).withColumn("fault", exclusion_reason)
    # Excluded messages need no deduplication, so they are pre-aggregated before the shuffle.
    dedup_key = when(
        col("fault").isNull(), struct(*EVENT_COLUMNS, _session_delivery_key())
    )
    group_columns = [
        when(classified.valid, col(name)).alias(name)
        for name in ("event_date", "event_count")
    ]
    delivery_counts = classified.groupBy("fault", dedup_key, *group_columns).count()

    def build_outcome(label: str, count: Column) -> Column:
        return struct(
            coalesce("fault", lit(label)).alias("fate"), count.alias("messages")
        )

    outcomes = array(
        build_outcome("counted", lit(1)), build_outcome("replay", col("count") - 1)
    )
    return (
        delivery_counts.select("event_date", "event_count", inline(outcomes))
        .where(col("messages") > 0)
        .groupBy("event_date", "fate")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum(col("messages") * col("event_count")).alias("count_sum"),
        )
    )


def summarise_redeliveries(messages: DataFrame) -> DataFrame:
    """Count redelivered events per type by the time between their first and last delivery.

    This shows how long a consumer must retain deduplication state to catch replays.
    """
    span_seconds = whole_units_between(
        F.min("received_at"), F.max("received_at"), _SECOND
    )
    within_limit_counts = [
        count_if(col("span") <= limit // _SECOND).alias(name)
        for name, limit in _REDELIVERY_LIMITS.items()
    ]
    return (
        parse_valid_events(messages)
        .groupBy(*EVENT_COLUMNS)
        .agg((F.count("*") - 1).alias("replays"), span_seconds.alias("span"))
        .where(col("replays") > 0)
        .groupBy("event")
        .agg(
            F.count("*").alias("replayed_events"),
            F.sum("replays").alias("replay_count"),
            *within_limit_counts,
            F.max("span").alias("longest_seconds"),
        )
    )


def find_arrival_gaps(
    messages: DataFrame, threshold: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """Find each topic's arrival gaps that are longer than `threshold`.

    `expected_messages` is estimated from the topic's mean rate: a high value indicates an outage,
    a low one a low-traffic topic. Gaps also run from the log's earliest arrival to the topic's
    first, and from the topic's last to the log's latest; the latter is marked `still_open`.
    Arrivals are pre-aggregated into time buckets too short to contain a gap, so each window
    partition is bounded by the time range rather than the message volume.
    """
    bucket_start = interval_start(col("received_at"), threshold).alias("slice")
    buckets, log_bounds = materialize_with_metrics(
        messages.groupBy("topic", bucket_start).agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
            F.count("*").alias("messages"),
        ),
        oldest=unix_micros(F.min("first")),
        newest=unix_micros(F.max("last")),
    )
    log_start, log_end = (
        timestamp_micros(lit(log_bounds[key] or 0)) for key in ("oldest", "newest")
    )

    def build_gap(gap_start: Column, gap_end: Column, still_open: bool) -> Column:
        bounds = gap_start.alias("gap_start"), gap_end.alias("gap_end")
        return struct(*bounds, lit(still_open).alias("still_open"))

    topic_window = Window.partitionBy("topic")
    ordered_window = topic_window.orderBy("first")
    gap_before = build_gap(
        coalesce(F.lag("last").over(ordered_window), log_start), col("first"), False
    )
    gap_after = build_gap(
        col("last"), when(lead("first").over(ordered_window).isNull(), log_end), True
    )
    observed_micros = micros_between(
        F.min("first").over(topic_window), F.max("last").over(topic_window)
    )
    mean_rate = try_divide(F.sum("messages").over(topic_window), observed_micros)
    start, end = col("gap_start"), col("gap_end")
    return (
        buckets.withColumns(
            {"gaps": array(gap_before, gap_after), "mean_rate": mean_rate}
        )
        .select("topic", inline("gaps"), "mean_rate")
        .where(micros_between(start, end) > to_micros(threshold))
        .withColumn("gap_seconds", whole_units_between(start, end, _SECOND))
        .withColumn("expected_messages", col("mean_rate") * micros_between(start, end))
        .drop("mean_rate")
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen dates per topic, top-level field and JSON type.

    Producers use few distinct layouts, so messages are counted per layout before exploding fields.
    """

    def to_signature(member: Column) -> Column:
        return struct(
            member.key.alias("key"), substring(member.value, 1, 1).alias("initial")
        )

    parsed = with_computed_once(
        messages, "layout", transform(parse_members(col("payload")), to_signature)
    )
    layouts = parsed.groupBy("topic", "layout").agg(
        F.count("*").alias("messages"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    last_position = size("layout") - array_position(
        reverse("layout.key"), col("member.key")
    )
    field = token_string(col("member.key"))
    return (
        layouts.select("*", posexplode("layout").alias("place", "member"))
        .where(col("place") == last_position)
        .groupBy(
            "topic",
            field.alias("field"),
            token_type(col("member.initial")).alias("json_type"),
            field.isin(*PAYLOAD_FIELDS.values()).alias("declared"),
        )
        .agg(
            F.sum("messages").alias("message_count"),
            utc_date(F.min("first")).alias("first_seen"),
            utc_date(F.max("last")).alias("last_seen"),
        )
    )


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile arrival lag on a snapshot's live topics, including events that summary runs miss."""
    return compute_arrival_lags(filter_by_topics(read_messages(spark, tables_dir)))


def message_fate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count a snapshot's live-topic messages by their outcome in the daily traffic report."""
    return classify_message_outcomes(filter_by_topics(read_messages(spark, tables_dir)))


def redelivery_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise redelivery delays on a snapshot's live topics."""
    return summarise_redeliveries(filter_by_topics(read_messages(spark, tables_dir)))


def arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find arrival gaps longer than 30 minutes on each of a snapshot's topics."""
    return find_arrival_gaps(read_table(spark, tables_dir, "ui_messages"))


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile JSON fields and types in a snapshot's messages, including those dropped on ingest."""
    return profile_payload_fields(read_messages(spark, tables_dir))
