"""UTC date and timestamp helpers, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_literal(date: dt.date | None) -> Column:
    """Build a date literal from a string; plain `F.lit` shifts dates in the Gregorian cutover gap."""
    return lit(date and date.isoformat()).cast("date")


def utc_midnight(date: Column) -> Column:
    """Return the timestamp at which `date` starts in UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def interval_start(timestamp: Column, duration: dt.timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(
        seconds - pmod(seconds, lit(int(duration.total_seconds())))
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def whole_units_between(start: Column, end: Column, unit: dt.timedelta) -> Column:
    """Return the number of whole `unit`s from `start` to `end`, using exact floor division."""
    elapsed_micros = micros_between(start, end)
    unit_micros = lit(to_micros(unit))
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, unit_micros), unit_micros
    )


def to_micros(duration: dt.timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // dt.timedelta(microseconds=1)


def format_duration(duration: dt.timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{int(duration.total_seconds())} seconds"


def today() -> dt.date:
    """Return the current UTC date."""
    return dt.datetime.now(dt.UTC).date()


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """Return all dates from `first` to `last`, inclusive."""
    if last < first:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    return [first + dt.timedelta(days) for days in range((last - first).days + 1)]


def summary_dates(as_of: dt.date | None = None) -> list[dt.date]:
    """Return the dates a summary run recomputes: `as_of` (default: today) and the day before."""
    end_date = as_of or today()
    return date_range(end_date - dt.timedelta(days=1), end_date)
