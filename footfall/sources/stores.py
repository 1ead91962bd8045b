"""The event store, the order store and the daily report tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, regexp_count, sha2, when
from pyspark.sql.types import StructType

from footfall.functions.times import date_range, utc_date
from footfall.operators.joins import join_null_safe
from footfall.operators.upsert import apply_upsert
from footfall.schemas import (
    DATE,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    TIMESTAMP,
    SUMMARY_RECORD_TYPE,
    STRING,
    Report,
    build_schema,
)
from footfall.session import cached
from footfall.sources.event_files import read_events
from footfall.sources.partitioned import (
    DEFAULT_PARTITION,
    PARTITION_ESCAPE_PATTERN,
    PartitionedTable,
    folder_name,
)

_MAX_FOLDER_NAME_BYTES = 255


def _event_type_partition_value(event: Column) -> Column:
    """Return the `eventType` value: the type, or its SHA-256 if it is invalid as a folder name."""
    escape_count = regexp_count(event, lit(PARTITION_ESCAPE_PATTERN.pattern))
    name_bytes = len("eventType=") + octet_length(event) + 2 * escape_count
    is_invalid = (name_bytes > _MAX_FOLDER_NAME_BYTES) | event.contains("\0")
    return when(is_invalid | (event == DEFAULT_PARTITION), sha2(event, 256)).when(
        event != "", event
    )


class EventStore(PartitionedTable):
    """All events, including duplicate deliveries, partitioned by `eventType` and `eventDate`.

    The partition columns are copies, so rows keep their exact type even when a folder name cannot:
    null and empty types share the default partition, and a type that is invalid as a folder name is
    stored under its SHA-256. Files that use the JSON field names as column names are also
    supported, so an existing store of such files can be used without migration.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA
    ):
        super().__init__(
            spark, path, build_schema(eventType=STRING, eventDate=DATE), schema
        )

    def with_partition_columns(self, rows: DataFrame) -> DataFrame:
        event_type = _event_type_partition_value(col("event"))
        return rows.withColumns(
            {"eventType": event_type, "eventDate": col("event_date")}
        )

    def scan(self, paths: list[str], schema: StructType) -> DataFrame:
        return read_events(self.spark, paths, schema, basePath=self.path)

    def events(
        self,
        event_types: Iterable[str] | None = None,
        dates: Iterable[dt.date | None] | None = None,
    ) -> DataFrame:
        """Read events from the partitions for the given types and dates (all by default)."""
        if event_types is None:
            folders = self._files.names(self.path)
        else:
            types_df = self.spark.createDataFrame(
                pa.table({"event": pa.array(event_types, pa.string())})
            )
            folders = self.folders_of(
                types_df.select(_event_type_partition_value(col("event"))).collect()
            )
        if dates is not None:
            date_folders = {folder_name("eventDate", date) for date in dates}
            folders = list(map("/".join, product(folders, date_folders)))
        return self.read_folders(folders).select(*EVENT_COLUMNS)


class OrderStore(PartitionedTable):
    """Orders with the shop's source schema, partitioned by the date of `time_column`.

    Timestamps use their UTC date. Dates, strings and timestamps without a time zone use the date as
    written.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str):
        super().__init__(spark, path, build_schema(orderDate=DATE), schema=None)
        self._time_column = time_column

    def with_partition_columns(self, rows: DataFrame) -> DataFrame:
        order_time = col(self._time_column)
        if rows.schema[self._time_column].dataType == TIMESTAMP:
            return rows.withColumn("orderDate", utc_date(order_time))
        return rows.withColumn("orderDate", order_time.try_cast("date"))


class ReportTable(PartitionedTable):
    """A daily report in Parquet, partitioned by date so a run rewrites only the affected dates."""

    def __init__(self, spark: SparkSession, path: str, report: Report):
        super().__init__(spark, path, build_schema(traffic_date=DATE), report.schema)
        self.report = report

    def upsert(self, updates_df: DataFrame) -> int:
        """Upsert `updates_df` on the report keys and return the number of keys upserted."""
        version = self.finish_rewrites()
        with cached(updates_df):
            counts_by_date = dict(updates_df.groupBy("traffic_date").count().collect())
            if counts_by_date:
                existing_df = self.read([date] for date in counts_by_date)
                self.replace(
                    existing_df.inputFiles(),
                    apply_upsert(existing_df, updates_df, self.report),
                    version,
                )
        return sum(counts_by_date.values())

    def restate(
        self, keys_df: DataFrame, updates_df: DataFrame, dates: Iterable[dt.date]
    ) -> None:
        """Upsert `updates_df` and delete the other keys in `keys_df`. All must fall on `dates`."""
        version = self.finish_rewrites()
        existing_df = self.read([date] for date in dates)
        with cached(updates_df):
            stale_keys_df = join_null_safe(
                keys_df, updates_df, self.report.keys, "left_anti"
            )
            retained_df = join_null_safe(
                existing_df, stale_keys_df, self.report.keys, "left_anti"
            )
            self.replace(
                existing_df.inputFiles(),
                apply_upsert(retained_df, updates_df, self.report),
                version,
            )

    def replace_dates(self, df: DataFrame, first: dt.date, last: dt.date) -> int:
        """Overwrite dates `first` through `last` with `df` and return the number of rows written."""
        with cached(
            df.withColumn("record_type_id", lit(SUMMARY_RECORD_TYPE))
        ) as summary_df:
            self.overwrite(summary_df, [[date] for date in date_range(first, last)])
            return summary_df.count()
