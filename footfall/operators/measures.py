"""Event deduplication and aggregation of measures by key.

Events are delivered at least once. A replay is a row that duplicates another in all 17 event
columns, and the event is counted once. Sessions are the exception: every delivery is counted.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from footfall.functions.logic import first_matching_label, all_not_null
from footfall.functions.text import parse_id
from footfall.operators.joins import join_null_safe, prefilter
from footfall.schemas import DAILY_TRAFFIC, EVENT_COLUMNS, SESSION, Report
from footfall.session import cached

_EXACT_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def event_digest(columns: Sequence[str] = EVENT_COLUMNS) -> Column:
    """Return the SHA-256 of an event's columns, for use as a compact deduplication key."""
    return unhex(sha2(to_json(struct(*columns), _EXACT_TIMESTAMP_OPTIONS), 256))


def count_copies(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count in `copies`."""
    return events.groupBy(*EVENT_COLUMNS).agg(count("*").alias("copies"))


def countable_events(
    events: DataFrame,
    event_types: Collection[str],
    replays_count: Collection[str] = (SESSION,),
) -> DataFrame:
    """Return events of `event_types`, deduplicated except for the types in `replays_count`.

    Those types skip the deduplication shuffle, so column pruning still applies to them. The other
    types are partitioned by all columns, so a high-traffic site does not cause skew.
    """
    rows = events.select(*EVENT_COLUMNS)
    passthrough_types = [
        event_type for event_type in event_types if event_type in replays_count
    ]
    dedup_types = [
        event_type for event_type in event_types if event_type not in replays_count
    ]
    event = col("event")
    return rows.where(event.isin(passthrough_types)).unionByName(
        rows.where(event.isin(dedup_types)).distinct()
    )


def measure_sums(measures: Mapping[str, str] = DAILY_TRAFFIC.measures) -> list[Column]:
    """Build a sum of `event_count` for each measure's event type; null if there are no values."""
    return [
        F.sum(when(col("event") == event_type, col("event_count"))).alias(measure)
        for measure, event_type in measures.items()
    ]


def sum_measures(
    events: DataFrame,
    keys: Sequence[Column | str],
    measures: Mapping[str, str] = DAILY_TRAFFIC.measures,
) -> DataFrame:
    """Sum each measure into its own column, for every key with an event of a measured type.

    Equivalent to a null-safe full outer join of per-measure aggregates, in a single aggregation.
    """
    countable = countable_events(events, list(measures.values()))
    return countable.groupBy(*keys).agg(*measure_sums(measures))


def report_keys(report: Report) -> dict[str, Column]:
    """Map each key column of a report to the expression that derives it from an event."""
    return {
        "application_id": parse_id(col("app")),
        "site_id": parse_id(col("site")),
        **{dim.name: col(dim.event_column) for dim in report.dimensions},
        "traffic_date": col("event_date"),
    }


def named_keys(report: Report) -> list[Column]:
    """Return a report's aliased key expressions, for selecting or grouping events."""
    return [key.alias(name) for name, key in report_keys(report).items()]


def key_fault(report: Report) -> Column:
    """Return the reason a dated event has no valid report key, or null if the key is valid."""
    required_columns = [
        dim.event_column for dim in report.dimensions if not dim.nullable
    ]
    return first_matching_label(
        {
            "bad_site": parse_id(col("site")).isNull(),
            "bad_app": parse_id(col("app")).isNull(),
            **{f"no_{column}": col(column).isNull() for column in required_columns},
        }
    )


def compute_report_rows(events: DataFrame, report: Report) -> DataFrame:
    """Aggregate events with a valid key into a report's keys and computed measures."""
    valid_events = events.where(
        key_fault(report).isNull() & col("event_date").isNotNull()
    )
    return sum_measures(valid_events, named_keys(report), report.measures)


def get_affected_keys(events: DataFrame, report: Report) -> DataFrame:
    """Return the distinct report keys that the events contribute to."""
    return (
        events.where(col("event").isin(report.event_types))
        .withColumns(report_keys(report))
        .where(all_not_null(report.required_keys))
        .select(*report.keys)
        .distinct()
    )


def recompute_rows(events: DataFrame, keys: DataFrame, report: Report) -> DataFrame:
    """Recompute the report rows for the given keys, omitting keys with no events."""
    candidates = prefilter(events.withColumns(report_keys(report)), keys, report.keys)
    rows = compute_report_rows(candidates.select(*EVENT_COLUMNS), report)
    return join_null_safe(rows, keys, report.keys, "left_semi")


def recompute_affected_rows(
    stored_events: DataFrame, new_events: DataFrame, report: Report
) -> DataFrame:
    """Recompute the report rows affected by new events, however late, from all their events."""
    events = stored_events.select(*EVENT_COLUMNS).union(
        new_events.select(*EVENT_COLUMNS)
    )
    return recompute_rows(events, get_affected_keys(new_events, report), report)


@contextmanager
def rows_and_rejects(
    events: DataFrame, report: Report
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a report's rows and the dated events rejected for an invalid key, from a single scan.

    Each rejected event forms its own group in the aggregation. It includes a `reason` and the
    `missed_count` that it would have added to the report.
    """
    reason = key_fault(report)
    reject = when(reason.isNotNull(), struct(*EVENT_COLUMNS, reason.alias("reason")))
    dated_events = events.where(col("event_date").isNotNull())
    group_keys = [*named_keys(report), reject.alias("reject")]
    with cached(sum_measures(dated_events, group_keys, report.measures)) as sums:
        is_report_row = col("reject").isNull()
        missed_count = coalesce(*report.measures)
        yield (
            sums.where(is_report_row).drop("reject"),
            sums.where(~is_report_row).select(
                "reject.*", missed_count.alias("missed_count")
            ),
        )


def deduplicate_report(stored_rows: DataFrame, report: Report) -> DataFrame:
    """Drop stored report rows with a null required key and merge rows with duplicate keys.

    Reports have no load timestamp and measures only increase during a day, so the maximum value of
    a measure is also its latest.
    """
    max_measures = [
        F.max(measure).cast("long").alias(measure) for measure in report.all_measures
    ]
    return (
        stored_rows.where(all_not_null(report.required_keys))
        .groupBy(*report.keys)
        .agg(*max_measures)
    )


def clean_traffic(daily_traffic: DataFrame) -> DataFrame:
    """Deduplicate the daily traffic report by key and fill null measures with 0."""
    return deduplicate_report(daily_traffic, DAILY_TRAFFIC).fillna(
        0, DAILY_TRAFFIC.all_measures
    )
