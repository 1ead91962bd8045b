"""Import message log dumps or externally stored events into the event store.

Each table records imported files in a manifest, committed together with their rows. Every file is
therefore imported exactly once, even if an import is interrupted, repeated or rerun on a folder
with new files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from footfall.operators.parsing import add_reject_reasons, is_blank, parse_messages
from footfall.schemas import EVENT_COLUMNS, EVENT_SCHEMA, STRING, build_schema
from footfall.session import cached
from footfall.sources.event_files import read_events
from footfall.sources.files import FileSystem, escape_glob
from footfall.sources.partitioned import PartitionedTable, new_change_id
from footfall.sources.warehouse import Warehouse

_REJECTED_LINE_SCHEMA = build_schema(
    file=STRING, reason=STRING, bad_field=STRING, payload=STRING
)


def get_rejected_lines_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table of rejected lines, each with its source file."""
    return warehouse.table("quarantine/lines", _REJECTED_LINE_SCHEMA, reason=STRING)


def _append_new_files(
    table: PartitionedTable,
    input_files: Sequence[str],
    read_files: Callable[..., DataFrame],
) -> None:
    """Load the input files not yet imported using `read_files`, and append them to the table."""
    fs = FileSystem(table.spark, table.path)
    manifest_dir = f"{table.path}/_imported"
    table.finish_appends()
    new_files = set(input_files)
    for name in fs.names(manifest_dir):
        new_files -= set(fs.read_text(f"{manifest_dir}/{name}").splitlines())
    if new_files:
        change_id = new_change_id("import")
        fs.write_text(f"{manifest_dir}/_{change_id}", "\n".join(sorted(new_files)))
        df = read_files(*(escape_glob(unquote(file)) for file in sorted(new_files)))
        table.append(
            df,
            change_id,
            {f"{manifest_dir}/_{change_id}": f"{manifest_dir}/{change_id}"},
        )


def import_dumps(warehouse: Warehouse, folders: Sequence[str]) -> None:
    """Store each valid line of the files in `folders`, and quarantine the invalid ones.

    Lines are validated with the same rules as ingested payloads. Blank lines are skipped.
    """
    input_files = warehouse.spark.read.text(list(folders)).inputFiles()
    is_invalid = ~col("valid")
    reject_columns = [
        when(is_invalid, col(name)).alias(name) for name in ("file", "payload")
    ]

    with ExitStack() as stack:

        @cache
        def parse_files(*files: str) -> DataFrame:
            lines = warehouse.spark.read.text(list(files)).where(
                ~is_blank(col("value"))
            )
            events = parse_messages(
                lines.selectExpr("_metadata.file_path file", "value payload")
            )
            return stack.enter_context(
                cached(events.select(*EVENT_COLUMNS, "valid", *reject_columns))
            )

        def read_rejects(*files: str) -> DataFrame:
            return add_reject_reasons(parse_files(*files).where(is_invalid))

        _append_new_files(
            warehouse.event_store,
            input_files,
            lambda *files: parse_files(*files).where("valid"),
        )
        _append_new_files(
            get_rejected_lines_table(warehouse), input_files, read_rejects
        )


def import_parquet(warehouse: Warehouse, folders: Sequence[str]) -> None:
    """Import events from all Parquet files under `folders`, in either column naming scheme."""

    def read_files(*paths: str) -> DataFrame:
        return read_events(
            warehouse.spark, list(paths), EVENT_SCHEMA, recursiveFileLookup="true"
        )

    _append_new_files(
        warehouse.event_store, read_files(*folders).inputFiles(), read_files
    )
