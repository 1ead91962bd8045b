"""Summary stage: compute the daily reports from the event store and write them.

A regular run fully recomputes today and yesterday, so it is idempotent and picks up events that
arrive up to a day late. Events that arrive later need a refresh while they are still in the landing
area, or a backfill once they are stored.

`footfall summarise <profile> [--as-of DATE]` runs this stage and prints the computed row count.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.times import date_range, summary_dates
from footfall.operators.arrivals import filter_completed_folders
from footfall.operators.joins import union_by_name
from footfall.operators.measures import rows_and_rejects, recompute_affected_rows
from footfall.schemas import (
    DAILY_AD_ROTATION,
    DAILY_AD_TRAFFIC,
    DAILY_LINKS_FOLLOWED,
    DAILY_THIRD_PARTY_CLICKS,
    DAILY_TRAFFIC,
    EVENT_COLUMNS,
    UI_FEED,
    Report,
)
from footfall.session import run_concurrently
from footfall.sources.sandbox import (
    open_sandbox,
    restore_database_report,
    restore_event_store,
    restore_landing,
    restore_report,
)
from footfall.sources.snapshot import SNAPSHOT_DATE, read_table
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _recompute(
    warehouse: Warehouse,
    report: Report,
    dates: Sequence[dt.date],
    events: DataFrame | None,
    write: Callable[[DataFrame], int],
) -> int:
    """Compute and `write` a report for consecutive dates, and overwrite their quarantined events."""
    if events is None:
        events = warehouse.event_store.events(report.event_types, dates)
    events_in_range = events.where(col("event_date").between(dates[0], dates[-1]))
    quarantine = warehouse.rejected_events(report)
    with rows_and_rejects(events_in_range, report) as (rows, rejects):
        write_rejects = partial(
            quarantine.overwrite, rejects, [[date] for date in dates]
        )
        row_count, _ = run_concurrently(
            warehouse.spark, [partial(write, rows), write_rejects]
        )
    log.info(
        "computed %d rows of %s, %s to %s", row_count, report.name, dates[0], dates[-1]
    )
    return row_count


def summarise(
    warehouse: Warehouse,
    report: Report = DAILY_TRAFFIC,
    as_of: dt.date | None = None,
    to_database: bool = False,
    events: DataFrame | None = None,
) -> int:
    """Upsert report rows for `as_of` (default: today) and the previous day; return the row count.

    Unless `events` is provided, reads only the event store partitions for those dates and the
    report's event types. Events without a valid report key are quarantined.
    """
    target = warehouse.report_target(report, to_database)
    return _recompute(warehouse, report, summary_dates(as_of), events, target.upsert)


def refresh_report(
    warehouse: Warehouse, report: Report = DAILY_TRAFFIC, to_database: bool = False
) -> int:
    """Upsert report rows of any date affected by ready landing folders; return the row count.

    Run this before the regroup stage consumes those folders, never concurrently with it. Only the
    event store partitions for the pending events' dates are read.
    """
    landing = warehouse.landing(UI_FEED)
    store = warehouse.event_store
    store.finish_appends()
    pending = landing.read(landing.ready())
    dates = [
        date for (date,) in pending.select("event_date").dropna().distinct().collect()
    ]
    rows = recompute_affected_rows(
        store.events(report.event_types, dates), pending, report
    )
    row_count = warehouse.report_target(report, to_database).upsert(rows)
    log.info("refreshed %d rows of %s", row_count, report.name)
    return row_count


def backfill_report(
    warehouse: Warehouse,
    first: dt.date,
    last: dt.date,
    report: Report = DAILY_TRAFFIC,
    to_database: bool = False,
    events: DataFrame | None = None,
) -> int:
    """Rebuild report rows for `first` through `last` from the event store; return the row count.

    Unlike a summary run, this also deletes stored keys with no matching events. Reports that other
    systems also write to are upserted instead, to preserve their external measures. Dates outside
    the range are left unchanged.
    """
    target = warehouse.report_target(report, to_database)
    replace = partial(target.replace_dates, first=first, last=last)
    write = target.upsert if report.external_measures else replace
    return _recompute(warehouse, report, date_range(first, last), events, write)


def summarise_daily_traffic(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarise a snapshot's event store and return the full daily traffic report."""
    warehouse = open_sandbox(spark)
    run_concurrently(
        spark,
        [
            partial(restore_event_store, warehouse, tables_dir),
            partial(restore_report, warehouse, tables_dir, DAILY_TRAFFIC),
        ],
    )
    summarise(warehouse, DAILY_TRAFFIC, as_of)
    return warehouse.report(DAILY_TRAFFIC).read()


def summarise_into_database(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarise stored events, rerun with landed events added, and return the database report."""
    warehouse = open_sandbox(spark)
    stored = read_table(spark, tables_dir, "ui_events")
    landed = filter_completed_folders(
        read_table(spark, tables_dir, "ui_landed"),
        read_table(spark, tables_dir, "landing_folders"),
        UI_FEED,
    )
    for events in (stored, stored.unionByName(landed.select(*EVENT_COLUMNS))):
        summarise(warehouse, DAILY_TRAFFIC, as_of, to_database=True, events=events)
    return warehouse.database_report(DAILY_TRAFFIC).read()


def summarise_into_existing_table(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarise into a snapshot's 32-bit database table; return its rows and overflowing sums."""
    warehouse = open_sandbox(spark)
    restore_database_report(warehouse, tables_dir, DAILY_TRAFFIC)
    events = read_table(spark, tables_dir, "ui_events")
    summarise(warehouse, DAILY_TRAFFIC, as_of, to_database=True, events=events)
    target = warehouse.database_report(DAILY_TRAFFIC)
    return union_by_name([target.read(), target.oversized.read()])


def _run_snapshot_summary(
    spark: SparkSession, tables_dir: str, report: Report, as_of: dt.date
) -> DataFrame:
    warehouse = open_sandbox(spark)
    restore_report(warehouse, tables_dir, report)
    summarise(
        warehouse, report, as_of, events=read_table(spark, tables_dir, "ui_events")
    )
    return warehouse.report(report).read()


def report_ad_traffic(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarise a snapshot and return impressions per placement, preserving existing clicks."""
    return _run_snapshot_summary(spark, tables_dir, DAILY_AD_TRAFFIC, as_of)


def report_ad_rotation(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarise a snapshot and return impressions per placement and ad."""
    return _run_snapshot_summary(spark, tables_dir, DAILY_AD_ROTATION, as_of)


def report_links_followed(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarise a snapshot and return followed links per origin code."""
    return _run_snapshot_summary(spark, tables_dir, DAILY_LINKS_FOLLOWED, as_of)


def report_third_party_clicks(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarise a snapshot and return third-party clicks per origin code."""
    return _run_snapshot_summary(spark, tables_dir, DAILY_THIRD_PARTY_CLICKS, as_of)


def quarantine_unreportable_events(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarise a snapshot and return quarantined events with reasons and unreported counts."""
    warehouse = open_sandbox(spark)
    summarise(
        warehouse,
        DAILY_TRAFFIC,
        as_of,
        events=read_table(spark, tables_dir, "ui_events"),
    )
    return warehouse.rejected_events(DAILY_TRAFFIC).read()


def upsert_touched_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a snapshot's full daily traffic report, refreshed from its ready landing folders."""
    warehouse = open_sandbox(spark)
    run_concurrently(
        spark,
        [
            partial(restore_event_store, warehouse, tables_dir),
            partial(restore_landing, warehouse, tables_dir, UI_FEED),
            partial(restore_report, warehouse, tables_dir, DAILY_TRAFFIC),
        ],
    )
    refresh_report(warehouse)
    return warehouse.report(DAILY_TRAFFIC).read()


def backfill_daily_traffic(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = SNAPSHOT_DATE.replace(day=1),
    last: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return a snapshot's full daily traffic report after a backfill (default: month to date)."""
    warehouse = open_sandbox(spark)
    restore_report(warehouse, tables_dir, DAILY_TRAFFIC)
    backfill_report(
        warehouse, first, last, events=read_table(spark, tables_dir, "ui_events")
    )
    return warehouse.report(DAILY_TRAFFIC).read()
