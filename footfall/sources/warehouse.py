"""A deployment's paths and tables, resolved from its profile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructType

from footfall.profiles import Profile, load_profile
from footfall.schemas import (
    DATE,
    EVENT_SCHEMA,
    LANDED_EVENT_SCHEMA,
    LONG,
    ORDERS_FEED,
    REJECT_SCHEMA,
    STRING,
    TYPED_SCHEMAS,
    UI_FEED,
    Report,
    build_schema,
)
from footfall.sources.database import Database, connect
from footfall.sources.files import FileSystem
from footfall.sources.keyed import DatabaseReport, KeyedTable
from footfall.sources.landing import LandingArea
from footfall.sources.partitioned import PartitionedTable, retired_folders
from footfall.sources.stores import EventStore, OrderStore, ReportTable

# Table locations other than the stores, as (folder under the root, table glob) pairs.
_TABLE_FOLDERS = [
    *[(area, "*") for area in ("reports", "typed", "summaries", "live")],
    *[(area, "*/[a-z]*") for area in ("quarantine", "live")],
]


@dataclass(frozen=True)
class Warehouse:
    """Catalog of job inputs and outputs. No setup is required; a missing table reads as empty."""

    spark: SparkSession
    profile: Profile

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        profile_name: str,
        profile_dir: str | None = None,
        **variables: str,
    ) -> Warehouse:
        """Open the warehouse for the named profile."""
        return cls(spark, load_profile(profile_name, profile_dir, **variables))

    def path(self, *parts: str) -> str:
        return "/".join([self.profile.root, *parts])

    def table(
        self, name: str, schema: StructType, **partition_by: DataType
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path(name), build_schema(**partition_by), schema
        )

    def landing(self, feed: str) -> LandingArea:
        schema = {UI_FEED: LANDED_EVENT_SCHEMA, ORDERS_FEED: None}[feed]
        layout = self.profile.layout
        landing_path = self.path(layout.landing, feed)
        archive_path = self.path(layout.archive, feed)
        return LandingArea(self.spark, landing_path, archive_path, schema)

    @property
    def event_store(self) -> EventStore:
        return EventStore(self.spark, self.path(self.profile.layout.store, UI_FEED))

    @property
    def deduplicated_store(self) -> EventStore:
        """A deduplicated copy of the event store, with each event's delivery count in `copies`."""
        path = self.path(self.profile.layout.store, f"{UI_FEED}_deduplicated")
        return EventStore(self.spark, path, build_schema(EVENT_SCHEMA, copies=LONG))

    @property
    def order_store(self) -> OrderStore:
        layout = self.profile.layout
        path = self.path(layout.store, ORDERS_FEED)
        return OrderStore(self.spark, path, layout.order_time_column)

    def store(self, feed: str) -> PartitionedTable:
        return {UI_FEED: self.event_store, ORDERS_FEED: self.order_store}[feed]

    def typed_events(self, event_type: str) -> PartitionedTable:
        """Return the narrow table for a declared event type."""
        return self.table(
            f"typed/{event_type}", TYPED_SCHEMAS[event_type], event_date=DATE
        )

    def report(self, report: Report) -> ReportTable:
        return ReportTable(self.spark, self.path("reports", report.name), report)

    def database_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a table in the profile's database, applying any table name override."""
        return KeyedTable(*self._in_database(name), schema, keys)

    def database_report(self, report: Report) -> DatabaseReport:
        computed_schema = StructType(
            [report.schema[name] for name in [*report.keys, *report.measures]]
        )
        schema = build_schema(computed_schema, reason=STRING)
        quarantine_table = self.table(
            f"quarantine/figures/{report.name}", schema, traffic_date=DATE
        )
        return DatabaseReport(*self._in_database(report.name), report, quarantine_table)

    def report_target(
        self, report: Report, in_database: bool
    ) -> ReportTable | DatabaseReport:
        return self.database_report(report) if in_database else self.report(report)

    def rejected_messages(self, job_name: str = "ingest") -> PartitionedTable:
        """Return the quarantine table for a job's rejected messages and their raw payloads."""
        return self.table(
            f"quarantine/messages/{job_name}", REJECT_SCHEMA, reason=STRING
        )

    def rejected_events(self, report: Report) -> PartitionedTable:
        """Return the quarantine table for events that cannot be mapped to a report key."""
        schema = build_schema(EVENT_SCHEMA, reason=STRING, missed_count=LONG)
        return self.table(f"quarantine/events/{report.name}", schema, event_date=DATE)

    def rejected_rows(self, report: Report) -> PartitionedTable:
        """Return the quarantine table for report rows with a missing key."""
        return self.table(f"quarantine/rows/{report.name}", report.schema)

    def retired_folders(self) -> Iterator[str]:
        """Yield folders that can be deleted without affecting any table's data or commit history."""
        fs = FileSystem(self.spark, self.profile.root)
        for area, table_glob in [(self.profile.layout.store, "*"), *_TABLE_FOLDERS]:
            yield from retired_folders(fs, self.path(area), table_glob)

    def _in_database(self, name: str) -> tuple[Database, str]:
        settings = self.profile.database
        if settings is None:
            raise ValueError(f"profile {self.profile.name} names no database")
        return connect(self.spark, settings), settings.tables.get(name, name)
