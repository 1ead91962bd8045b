"""Filters for messages and landed rows by topic, arrival time and folder completeness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from footfall.functions.times import to_micros, micros_between, utc_midnight
from footfall.operators.parsing import parse_valid_events
from footfall.schemas import LIVE_TOPICS

# Maximum allowed difference between event time and arrival time, in either direction.
MAX_CLOCK_SKEW = dt.timedelta(hours=24)


def filter_by_topics(
    messages: DataFrame, topics: Sequence[str] = LIVE_TOPICS
) -> DataFrame:
    """Return the messages from the given topics."""
    return messages.where(col("topic").isin(*topics))


def late_arrival_cutoff() -> Column:
    """Return the cutoff for late arrivals: the end of the UTC day after the event date."""
    return utc_midnight(date_add("event_date", 2))


def arrived_in_time() -> Column:
    """Check whether an event arrived before the late-arrival cutoff; null if it has no date."""
    return col("received_at") < late_arrival_cutoff()


def has_valid_event_time() -> Column:
    """Check whether `event_time` is within `MAX_CLOCK_SKEW` of arrival; null if it is missing."""
    clock_skew = F.abs(micros_between(col("event_time"), col("received_at")))
    return clock_skew <= to_micros(MAX_CLOCK_SKEW)


def get_events_with_valid_time(
    messages: DataFrame, event_types: Collection[str] | None = None
) -> DataFrame:
    """Return valid events within the allowed clock skew, optionally limited to `event_types`."""
    return parse_valid_events(messages, event_types).where(has_valid_event_time())


def filter_completed_folders(
    landed: DataFrame, folders: DataFrame, feed: str
) -> DataFrame:
    """Keep landed rows whose folder is marked complete, and add the folder's `landed_at`."""
    completed_folders = folders.where((col("feed") == feed) & col("has_marker"))
    return landed.join(completed_folders.select("batch_id", "landed_at"), "batch_id")
