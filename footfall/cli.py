"""Command-line interface: `footfall <job> <profile> [options]`."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from footfall.analyses import ANALYSES
from footfall.functions.times import today
from footfall.plans.corrections import restore_lost_events, retract
from footfall.plans.cycle import run_cycle
from footfall.plans.dumps import import_dumps, import_parquet
from footfall.plans.order_table import upsert_orders
from footfall.plans.quarantine import recover
from footfall.plans.regroup import regroup_feeds
from footfall.plans.report_upkeep import write_repaired_report
from footfall.plans.store_upkeep import (
    compact,
    publish_typed_tables,
    write_deduplicated_store,
)
from footfall.plans.summarise import backfill_report, refresh_report, summarise
from footfall.profiles import load_profile
from footfall.schemas import DAILY_TRAFFIC, REPORTS, Report
from footfall.scratch import clear_scratch
from footfall.session import build_session
from footfall.sketches.cardinality import write_page_sketches
from footfall.sketches.membership import write_uuid_filter
from footfall.sources.period import WarehousePeriod
from footfall.sources.warehouse import Warehouse
from footfall.streaming.confirmations import ConfirmationMatcher
from footfall.streaming.daily import (
    FinalDailyTraffic,
    LiveDailyTraffic,
    SessionsVsBaseline,
)
from footfall.streaming.ingest import IngestJob
from footfall.streaming.monitoring import BatchSampler, IngestHealth
from footfall.streaming.replays import EventDeduplicator
from footfall.streaming.windows import (
    ActivityPeriods,
    FiveMinuteTraffic,
    SlidingDonations,
)

_LIVE_JOBS = {
    job.name: job
    for job in (
        LiveDailyTraffic,
        FinalDailyTraffic,
        SessionsVsBaseline,
        EventDeduplicator,
        FiveMinuteTraffic,
        SlidingDonations,
        ActivityPeriods,
        ConfirmationMatcher,
        IngestHealth,
    )
}

_ARGUMENTS = {
    "profile": {"help": "the name of the deployment's profile"},
    "--profiles": {
        "metavar": "FOLDER",
        "help": "where the profile is, if it isn't built in",
    },
    "--drain": {
        "action": "store_true",
        "help": "stop once what has arrived is processed",
    },
    "--as-of": {
        "type": dt.date.fromisoformat,
        "metavar": "DATE",
        "help": "the day that counts as today; default: the UTC date",
    },
    "--report": {
        "choices": [*REPORTS, "all"],
        "default": DAILY_TRAFFIC.name,
        "metavar": "NAME",
        "help": "one of %(choices)s; default: %(default)s",
    },
    "--database": {
        "action": "store_true",
        "help": "use the database's report, not Parquet",
    },
    "--days": {"type": int, "help": "days to cover up to today; default: everything"},
    "--output": {
        "metavar": "FOLDER",
        "help": "a new Parquet folder for the whole result",
    },
    "job": {"choices": _LIVE_JOBS},
    "namespace": {"help": "the namespace whose events should never have counted"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of %(choices)s",
    },
    "first": {"type": dt.date.fromisoformat, "help": "the first date"},
    "last": {"type": dt.date.fromisoformat, "help": "the last date"},
    "folders": {"nargs": "+"},
}


def _get_selected_reports(options: argparse.Namespace) -> list[Report]:
    return [
        report for name, report in REPORTS.items() if options.report in (name, "all")
    ]


def _build_period(warehouse: Warehouse, options: argparse.Namespace) -> WarehousePeriod:
    end_date = options.as_of or today()
    start_date = (
        None if options.days is None else end_date - dt.timedelta(days=options.days - 1)
    )
    return WarehousePeriod(warehouse, start_date, end_date)


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest the subscribed topics into the landing zone and quarantine invalid messages."""
    IngestJob(warehouse).run(options.drain)


def _preview(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print and save the first ten raw messages of each batch."""
    BatchSampler(warehouse, echo=True).run(options.drain)


def _run_live_job(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming aggregation over the message log."""
    _LIVE_JOBS[options.job](warehouse).run(options.drain)


def _merge_live_batches(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge the micro-batch outputs in a streaming job's tables."""
    _LIVE_JOBS[options.job](warehouse).fold(_build_period(warehouse, options).dates)


def _store_and_archive(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Store and archive the completed landing folders of both feeds."""
    for feed, folders in regroup_feeds(warehouse).items():
        print(f"{feed}: {len(folders)} folders")


def _summarise(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Recompute a report for today and yesterday."""
    for report in _get_selected_reports(options):
        row_count = summarise(warehouse, report, options.as_of, options.database)
        print(f"{report.name}: {row_count} rows")


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Recompute the report rows affected by pending events, however late they arrived."""
    for report in _get_selected_reports(options):
        print(
            f"{report.name}: {refresh_report(warehouse, report, options.database)} rows"
        )


def _run_pipeline(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest available messages, store and archive them, and aggregate daily traffic."""
    print(
        f"{DAILY_TRAFFIC.name}: {run_cycle(warehouse, options.as_of, options.database)} rows"
    )


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Backfill a report for a date range from the event store."""
    for report in _get_selected_reports(options):
        row_count = backfill_report(
            warehouse, options.first, options.last, report, options.database
        )
        print(f"{report.name}: {row_count} rows")


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write a copy of a report without duplicate or null keys."""
    for report in _get_selected_reports(options):
        report_df = warehouse.report_target(report, options.database).read()
        print(write_repaired_report(warehouse, report, report_df).path)


def _recover(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Reprocess repairable quarantined messages into the landing zone."""
    print(f"recovered {recover(warehouse)} messages")


def _import_dumps(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load folders of JSON-lines files into the event store."""
    import_dumps(warehouse, options.folders)


def _import_parquet(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load Parquet events into the event store; column names must match the JSON fields."""
    import_parquet(warehouse, options.folders)


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact small files in the event store."""
    print(f"replaced {compact(warehouse.event_store)} files")


def _restore(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Restore missing events from the archive to the event store."""
    restore_lost_events(warehouse)


def _retract(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Remove a namespace's events from the store and correct the daily traffic report."""
    print(f"rewrote {retract(warehouse, options.namespace)} partitions")


def _upsert_orders(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Upsert the latest record for each archived order into the database."""
    print(
        f"orders: {upsert_orders(warehouse, _build_period(warehouse, options).landed_orders)} rows"
    )


def _retired(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the folders of replaced files, which a retention policy may remove at any time."""
    for folder in warehouse.retired_folders():
        print(folder)


def _deduplicate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write a deduplicated copy of the event store."""
    print(write_deduplicated_store(warehouse, warehouse.event_store.read()).path)


def _publish_types(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write a narrow table for each declared event type."""
    publish_typed_tables(warehouse, dates=_build_period(warehouse, options).dates)


def _build_sketches(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the daily distinct-page sketches and the membership filter for all stored UUIDs."""
    period = _build_period(warehouse, options)
    write_page_sketches(warehouse, period.events, period.dates)
    write_uuid_filter(warehouse, period.all_events)


def _analyse(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a report, audit or model, and write its result or print the first rows."""
    result = ANALYSES[options.analysis](_build_period(warehouse, options))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Run a job on a deployment."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str,
        handler: Callable[[Warehouse, argparse.Namespace], None],
        *extra_args: str,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, command=name)
        for argument in ("profile", "--profiles", *extra_args):
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command("ingest", _ingest, "--drain")
    add_command("regroup", _store_and_archive)
    add_command("summarise", _summarise, "--report", "--as-of", "--database")
    add_command("cycle", _run_pipeline, "--as-of", "--database")
    add_command("preview", _preview, "--drain")
    add_command("live", _run_live_job, "job", "--drain")
    add_command("fold", _merge_live_batches, "job", "--as-of", "--days")
    add_command("refresh", _refresh, "--report", "--database")
    add_command("backfill", _backfill, "first", "last", "--report", "--database")
    add_command("repair", _repair, "--report", "--database")
    add_command("recover", _recover)
    add_command("import-dumps", _import_dumps, "folders")
    add_command("import-parquet", _import_parquet, "folders")
    add_command("compact", _compact)
    add_command("restore", _restore)
    add_command("retract", _retract, "namespace")
    add_command("upsert-orders", _upsert_orders, "--as-of", "--days")
    add_command("retired", _retired)
    add_command("deduplicate", _deduplicate)
    add_command("publish-types", _publish_types, "--as-of", "--days")
    add_command("sketch", _build_sketches, "--as-of", "--days")
    add_command("analyse", _analyse, "analysis", "--as-of", "--days", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        profile = load_profile(options.profile, options.profiles)
    except (FileNotFoundError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session(f"footfall {options.command}")
    options.run(Warehouse(spark, profile), options)
    clear_scratch(spark)
