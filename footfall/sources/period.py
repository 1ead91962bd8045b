"""Analysis inputs read from a deployment's warehouse, optionally filtered to a date range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit

from footfall.functions.times import date_range, utc_midnight
from footfall.operators.arrivals import filter_by_topics
from footfall.schemas import (
    BOOLEAN,
    DAILY_AD_ROTATION,
    DAILY_TRAFFIC,
    EVENT_SCHEMA,
    FEEDS,
    TIMESTAMP,
    ORDER_SCHEMA,
    ORDERS_FEED,
    STRING,
    UI_FEED,
    Report,
    build_schema,
)
from footfall.sources.event_files import read_events
from footfall.sources.files import read_parquet
from footfall.sources.landing import input_folder_name
from footfall.sources.message_log import read_message_log
from footfall.sources.warehouse import Warehouse

_LISTING_SCHEMA = build_schema(
    feed=STRING, batch_id=STRING, landed_at=TIMESTAMP, has_marker=BOOLEAN
)


@dataclass(frozen=True)
class WarehousePeriod:
    """A view of a warehouse's tables and landing areas, with `last` treated as the current date.

    If `first` is set, data is filtered to the inclusive range from `first` to `last`. Otherwise all
    data is included, even undated and future-dated rows.
    """

    warehouse: Warehouse
    first: dt.date | None
    last: dt.date

    @property
    def dates(self) -> list[dt.date] | None:
        return self.first and date_range(self.first, self.last)

    @property
    def last_week_start(self) -> dt.date:
        return self.last - dt.timedelta(days=6)

    def looking_back(
        self,
        days: int,
        analysis: Callable[[WarehousePeriod], DataFrame],
        date_col: str = "traffic_date",
    ) -> DataFrame:
        """Run `analysis` with a lookback of `days` days, then filter its output to this period."""
        extended_period = replace(
            self, first=self.first and self.first - dt.timedelta(days)
        )
        return self._dated(analysis(extended_period), col(date_col))

    def in_whole_months(self) -> WarehousePeriod:
        return replace(self, first=self.first and self.first.replace(day=1))

    @property
    def all_events(self) -> DataFrame:
        """The unfiltered event store, for audits that check for missing or incorrect dates."""
        return self.warehouse.event_store.read()

    @property
    def events(self) -> DataFrame:
        return self.warehouse.event_store.events(dates=self.dates)

    @property
    def log(self) -> DataFrame:
        """Messages from all topics received during the period, subject to log retention."""
        messages = read_message_log(self.warehouse.spark, self.warehouse.profile.source)
        return messages.where(self._covers(col("received_at")))

    @property
    def messages(self) -> DataFrame:
        return filter_by_topics(self.log, self.warehouse.profile.source.topics)

    def report(self, report: Report) -> DataFrame:
        return self.warehouse.report(report).read(self.dates and zip(self.dates))

    @property
    def traffic(self) -> DataFrame:
        return self.report(DAILY_TRAFFIC)

    @property
    def rotation(self) -> DataFrame:
        return self.report(DAILY_AD_ROTATION)

    @property
    def order_deliveries(self) -> DataFrame:
        """All archived records for orders created during the period."""
        return self._archived_orders().where(self._covers(col("created_at")))

    @property
    def landed_orders(self) -> DataFrame:
        """Archived order records that landed during the period."""
        return self._archived_orders().where(self._covers(col("landed_at")))

    @property
    def landing_folders(self) -> DataFrame:
        rows = [
            (feed, *row)
            for feed in FEEDS
            for row in self.warehouse.landing(feed).listing()
        ]
        return self.warehouse.spark.createDataFrame(rows, _LISTING_SCHEMA)

    def landed(self, feed: str) -> DataFrame:
        """Read a feed's landing area, adding each row's source folder name as `batch_id`."""
        df = self._in_subfolders(feed, self.warehouse.landing(feed).path)
        return df.withColumn("batch_id", input_folder_name())

    def _archived_orders(self) -> DataFrame:
        """Read archived orders; their file modification times are the only source of `landed_at`."""
        orders = self._in_subfolders(
            ORDERS_FEED, self.warehouse.landing(ORDERS_FEED).archive_path
        )
        return orders.withColumn("landed_at", col("_metadata.file_modification_time"))

    def _in_subfolders(self, feed: str, path: str) -> DataFrame:
        names = self.warehouse.landing(feed).files.subfolders(path)
        paths = [f"{path}/{name}" for name in names]
        if feed == UI_FEED:
            return read_events(self.warehouse.spark, paths, EVENT_SCHEMA)
        return read_parquet(self.warehouse.spark, paths, ORDER_SCHEMA)

    def _dated(self, df: DataFrame, date_col: Column) -> DataFrame:
        return df.where(date_col.between(self.first, self.last)) if self.first else df

    def _covers(self, timestamp_col: Column) -> Column:
        if self.first is None:
            return lit(True)
        start = utc_midnight(lit(self.first))
        end = utc_midnight(date_add(lit(self.last), 1))
        return (timestamp_col >= start) & (timestamp_col < end)
