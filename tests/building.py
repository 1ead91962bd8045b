"""Helpers for building small test tables. All events, hosts and payloads are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, SESSION
from footfall.sources.snapshot import SNAPSHOT_SCHEMAS
from footfall.sources.warehouse import Warehouse

TODAY = dt.date(2024, 1, 30)
YESTERDAY = dt.date(2024, 1, 29)

_id_counter = count(10_000_000)


def day(offset: int) -> dt.date:
    return TODAY + dt.timedelta(days=offset)


def utc_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def event(event_type: str | None = SESSION, **fields: object) -> dict:
    """Build an event that defaults to site 7, app 3, `TODAY` and a unique uuid."""
    defaults = {"site": "7", "app": "3", "event_count": 1, "event_date": TODAY}
    return {"uuid": f"u{next(_id_counter)}", "event": event_type, **defaults, **fields}


def make_report_row(**fields: object) -> dict:
    return {"application_id": 3, "site_id": 7, "traffic_date": TODAY, **fields}


def payload(event_type: str | None = SESSION, **fields: object) -> str:
    defaults = {"site": 7, "app": 3, "count": 1, "timestamp": "2024-01-30T10:00:00Z"}
    return json.dumps(
        {"uuid": f"u{next(_id_counter)}", "event": event_type, **defaults, **fields}
    )


def message(
    text: str | None, received: str = "2024-01-30T10:00:05", topic: str = "ui.web"
) -> dict:
    metadata = {"message_id": next(_id_counter), "topic": topic}
    return {**metadata, "received_at": utc_timestamp(received), "payload": text}


def table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, keyed by tuple, or by scalar value for a single column."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    values = [column.to_pylist() for column in arrow_table.columns]
    return Counter(values[0] if len(values) == 1 else zip(*values))


def write_to_inbox(warehouse: Warehouse, messages: Iterable[Mapping]) -> None:
    """Add messages to a sandbox's inbox."""
    inbox = Path(warehouse.profile.source.address)
    inbox.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(messages, MESSAGE_SCHEMA), inbox / "_draft")
    (inbox / "_draft").rename(inbox / f"{next(_id_counter)}.parquet")


def write_snapshot(
    output_dir: Path, base_dir: Path | None = None, **rows: Iterable[Mapping]
) -> str:
    """Write a snapshot of the given rows, appended to those from `base_dir` if provided."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        base_rows = (
            pq.read_table(base_dir / f"{name}.parquet").to_pylist() if base_dir else []
        )
        pq.write_table(
            table([*base_rows, *rows.get(name, [])], schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def list_data_files(path: str) -> set[str]:
    """Return the Parquet files visible to a table's readers, relative to the table root."""
    relative_paths = (file.relative_to(path) for file in Path(path).rglob("*.parquet"))
    return {str(file) for file in relative_paths if not file.parts[0].startswith("_")}
