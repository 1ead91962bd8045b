"""Event store corrections: restore missing events and retract events by namespace."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators.joins import prefilter
from footfall.operators.measures import recompute_rows, get_affected_keys
from footfall.plans.regroup import summarise_event_store
from footfall.plans.store_upkeep import chunk_partitions
from footfall.schemas import DAILY_TRAFFIC, EVENT_COLUMNS, UI_FEED
from footfall.scratch import materialize
from footfall.session import run_concurrently
from footfall.sources.sandbox import (
    open_sandbox,
    restore_archive,
    restore_event_store,
    restore_report,
)
from footfall.sources.stores import EventStore
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _find_event_partitions(store: EventStore, events: DataFrame) -> list[str]:
    partition_values = store.with_partition_columns(events).select(
        *store.partition_by.names
    )
    return store.folders_of(partition_values.distinct().collect())


def restore_lost_events(warehouse: Warehouse) -> None:
    """Append archived events that are missing from the store, including missing duplicates.

    Only partitions with archived rows are read, and only those with missing rows are written.
    The append is a single commit, so an interrupted or repeated run never restores a row twice.
    """
    store = warehouse.event_store
    store.finish_appends()
    archived = warehouse.landing(UI_FEED).read_archive().select(*EVENT_COLUMNS)
    stored = store.read_folders(_find_event_partitions(store, archived)).select(
        *EVENT_COLUMNS
    )
    store.append(archived.exceptAll(prefilter(stored, archived, EVENT_COLUMNS)))


def retract(warehouse: Warehouse, namespace: str) -> int:
    """Delete a namespace's events, restate daily traffic and return the affected partition count.

    Affected report keys are recomputed from the remaining events, or deleted if none remain. The
    report is restated first, while the events are still stored, so a restart finds the same keys.
    """
    store = warehouse.event_store
    store.finish_rewrites()
    in_namespace = col("namespace").eqNullSafe(namespace)
    folders = _find_event_partitions(store, store.events().where(in_namespace))

    affected_keys = materialize(
        get_affected_keys(
            store.read_folders(folders).where(in_namespace), DAILY_TRAFFIC
        )
    )
    dates = [
        date for (date,) in affected_keys.select("traffic_date").distinct().collect()
    ]
    remaining = store.events(DAILY_TRAFFIC.event_types, dates).where(~in_namespace)
    recomputed = recompute_rows(remaining, affected_keys, DAILY_TRAFFIC)
    warehouse.report(DAILY_TRAFFIC).restate(affected_keys, recomputed, dates)

    for chunk in chunk_partitions(folders):
        version = store.finish_rewrites()
        events = store.read_folders(chunk)
        store.replace(
            events.inputFiles(), events.where(~in_namespace), version, cluster=False
        )
    log.info("retracted %s from %d partitions", namespace, len(folders))
    return len(folders)


def restore_store_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore a snapshot's missing events from its completed folders.

    Return a summary of the event store by type and date.
    """
    warehouse = open_sandbox(spark)
    initial_change_id, _ = run_concurrently(
        spark,
        [
            partial(restore_event_store, warehouse, tables_dir),
            partial(restore_archive, warehouse, tables_dir, UI_FEED),
        ],
    )
    restore_lost_events(warehouse)
    return summarise_event_store(warehouse, initial_change_id).withColumnRenamed(
        "added_rows", "restored_rows"
    )


def retract_events_and_restate(
    spark: SparkSession, tables_dir: str, namespace: str = "beta"
) -> DataFrame:
    """Retract a namespace's events from a snapshot and return the full daily traffic report."""
    warehouse = open_sandbox(spark)
    run_concurrently(
        spark,
        [
            partial(restore_event_store, warehouse, tables_dir),
            partial(restore_report, warehouse, tables_dir, DAILY_TRAFFIC),
        ],
    )
    retract(warehouse, namespace)
    return warehouse.report(DAILY_TRAFFIC).read()
