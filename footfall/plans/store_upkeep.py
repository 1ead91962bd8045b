"""Event store maintenance: small-file compaction, deduplication and publishing typed tables."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit

from footfall.functions.text import empty_to_null
from footfall.operators.joins import union_by_name
from footfall.operators.measures import count_copies
from footfall.schemas import EVENT_COLUMNS, EVENT_TYPES, SESSION
from footfall.scratch import materialize
from footfall.session import run_concurrently
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import open_sandbox
from footfall.sources.snapshot import read_table
from footfall.sources.stores import EventStore
from footfall.sources.warehouse import Warehouse

MAX_ROWS_PER_FILE = 1_000_000
MAX_PARTITIONS_PER_REWRITE = 256

log = logging.getLogger(__name__)


def chunk_partitions(
    folders: Sequence[str], size: int = MAX_PARTITIONS_PER_REWRITE
) -> Iterator[Sequence[str]]:
    """Split partition folders into chunks small enough for a single rewrite."""
    return (folders[start : start + size] for start in range(0, len(folders), size))


def _with_file_positions(df: DataFrame) -> DataFrame:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return df.withColumns({"_file": file_path, "_row": row_index})


def _find_files_to_compact(
    df: DataFrame, partition_by: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the files of partitions that need compaction, each with its starting row offset."""
    window = Window.partitionBy(*partition_by)
    min_file_count = ceil(F.sum("_rows").over(window) / max_rows)
    has_too_many_files = count("*").over(window) > min_file_count
    has_oversized_file = F.max("_rows").over(window) > max_rows
    row_offset = F.sum("_rows").over(window.orderBy("_file")) - col("_rows")
    return (
        df.groupBy(*partition_by, "_file")
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_untidy": has_too_many_files | has_oversized_file,
                "_rows_before": row_offset,
            }
        )
        .where("_untidy")
        .select("_file", "_rows_before", *partition_by)
    )


def _compact_partitions(
    table: PartitionedTable, folders: Sequence[str], max_rows: int
) -> int:
    version = table.finish_rewrites()
    partition_columns = table.partition_by.names
    df = _with_file_positions(table.read_folders(folders))
    file_offsets = materialize(_find_files_to_compact(df, partition_columns, max_rows))
    files_to_compact = file_offsets.select("_file", *partition_columns).collect()
    if files_to_compact:
        output_file_index = floor((col("_rows_before") + col("_row")) / max_rows)
        repartitioned = (
            _with_file_positions(
                table.read(file_info[1:] for file_info in files_to_compact)
            )
            .join(file_offsets.drop(*partition_columns), "_file")
            .repartition(*partition_columns, output_file_index)
            .drop("_file", "_row", "_rows_before")
        )
        old_files = [file_info[0] for file_info in files_to_compact]
        table.replace(
            old_files, repartitioned, version, cluster=False, maxRecordsPerFile=max_rows
        )
    return len(files_to_compact)


def compact(
    table: PartitionedTable,
    partitions: Iterable[Sequence[object]] | None = None,
    max_rows: int = MAX_ROWS_PER_FILE,
    at_once: int = MAX_PARTITIONS_PER_REWRITE,
) -> int:
    """Compact partitions and return the number of files replaced.

    Each partition is rewritten into the fewest files of at most `max_rows` rows. A row's position
    in its partition is its index within its file plus the row count of the preceding files, so
    output files are filled without sending a whole partition through a single task.

    Only row counts are read for partitions that are already compact. Concurrently appended files
    are left unchanged. Partitions are listed and committed in chunks of `at_once`, without
    affecting readers of other partitions.
    """
    table.finish_rewrites()
    folders = table.folders() if partitions is None else table.folders_of(partitions)
    replaced_count = sum(
        _compact_partitions(table, chunk, max_rows)
        for chunk in chunk_partitions(folders, at_once)
    )
    log.info("compacted %d files of %s", replaced_count, table.path)
    return replaced_count


def compute_partition_sizes(store: EventStore) -> DataFrame:
    """Return the row count, `event_count` sum and data file count of each store partition."""
    by_file = store.read().groupBy(
        empty_to_null(col("event")).alias("event_type"),
        "event_date",
        "_metadata.file_path",
    )
    return (
        by_file.agg(
            count("*").alias("row_count"), F.sum("event_count").alias("count_sum")
        )
        .groupBy("event_type", "event_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("count_sum").alias("count_sum"),
            count("*").alias("files"),
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, recording the number of occurrences in `copies`.

    Every session row is kept, with `copies` set to 1, because the reports count repeated sessions.
    """
    is_session = col("event").eqNullSafe(SESSION)
    sessions = events.where(is_session).select(*EVENT_COLUMNS, lit(1).alias("copies"))
    return count_copies(events.where(~is_session)).unionByName(sessions)


def write_deduplicated_store(warehouse: Warehouse, events: DataFrame) -> EventStore:
    """Write a separate, deduplicated event store with the same layout and report measures."""
    store = warehouse.deduplicated_store
    store.overwrite(deduplicate_events(events))
    return store


def publish_typed_tables(
    warehouse: Warehouse,
    events: DataFrame | None = None,
    dates: Sequence[dt.date] | None = None,
) -> None:
    """Overwrite each declared event type's narrow table, or only its `dates`, without a shuffle.

    Each table reads only the store partitions for its event type, unless `events` is provided.
    """
    partitions = None if dates is None else [[date] for date in dates]
    date_filter = lit(True) if dates is None else col("event_date").isin(*dates)

    def publish(event_type: str) -> None:
        source = (
            warehouse.event_store.events([event_type], dates)
            if events is None
            else events
        )
        df = source.where((col("event") == event_type) & date_filter)
        warehouse.typed_events(event_type).overwrite(df, partitions, cluster=False)

    run_concurrently(
        warehouse.spark, [partial(publish, event_type) for event_type in EVENT_TYPES]
    )


def deduplicate_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a deduplicated copy of a snapshot's event store and read it back."""
    events = read_table(spark, tables_dir, "ui_events")
    store = write_deduplicated_store(open_sandbox(spark), events)
    return store.read().select(*EVENT_COLUMNS, "copies")


def split_typed_event_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a snapshot's events as eight typed tables and return their union."""
    warehouse = open_sandbox(spark)
    publish_typed_tables(warehouse, read_table(spark, tables_dir, "ui_events"))
    combined = union_by_name(
        warehouse.typed_events(event_type).read() for event_type in EVENT_TYPES
    )
    return combined.select(
        *[name for name in EVENT_COLUMNS if name in combined.columns]
    )
