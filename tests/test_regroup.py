"""Test ingestion of landing folders into the partitioned stores."""

from dataclasses import replace
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.plans.regroup import build_folder_inventory, regroup, regroup_feeds
from footfall.profiles import Layout
from footfall.schemas import (
    DONATION,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    TIMESTAMP,
    ORDERS_FEED,
    SESSION,
    STRING,
    UI_FEED,
    build_schema,
)
from footfall.sources.warehouse import Warehouse
from tests.building import (
    TODAY,
    count_rows,
    list_data_files,
    event,
    utc_timestamp,
    table,
)
from tests.stopping import run_with_rename_failure


def land(
    warehouse, folder_name, rows=(), feed=UI_FEED, schema=EVENT_SCHEMA, marked=True
):
    folder = Path(warehouse.landing(feed).path) / folder_name
    folder.mkdir(parents=True)
    if rows:
        pq.write_table(table(rows, schema), folder / "part.parquet")
    if marked:
        (folder / "_SUCCESS").touch()


def test_ingests_and_archives_only_folders_with_success_marker(warehouse):
    land(warehouse, "full", [event(SESSION)] * 2 + [event(None, event_date=None)])
    land(warehouse, "empty")
    land(warehouse, "running", [event()], marked=False)

    assert regroup(warehouse, UI_FEED) == ["empty", "full"]
    assert set(
        count_rows(build_folder_inventory(warehouse), "folder", "location", "row_count")
    ) == {
        ("full", "archive", 3),
        ("empty", "archive", 0),
        ("running", "landing", 1),
    }
    store = warehouse.event_store
    assert {str(Path(file).parent) for file in list_data_files(store.path)} == {
        "eventType=MainEntry/eventDate=2024-01-30",
        "eventType=__HIVE_DEFAULT_PARTITION__/eventDate=__HIVE_DEFAULT_PARTITION__",
    }
    for file in list_data_files(store.path):
        assert tuple(pq.read_schema(Path(store.path) / file).names) == EVENT_COLUMNS


def test_writes_nothing_when_no_folders_are_ready(warehouse):
    assert regroup_feeds(warehouse) == {ORDERS_FEED: [], UI_FEED: []}
    assert not Path(warehouse.profile.root).exists()

    land(warehouse, "running", [event()], marked=False)
    (Path(warehouse.landing(UI_FEED).path) / "notes.txt").write_text("no folder")
    assert regroup_feeds(warehouse) == {ORDERS_FEED: [], UI_FEED: []}
    assert [path.name for path in Path(warehouse.profile.root).iterdir()] == ["landing"]
    assert set(count_rows(build_folder_inventory(warehouse), "folder")) == {"running"}


def test_retry_after_any_rename_failure_ingests_rows_exactly_once(spark, tmp_path):
    first_event = event(SESSION)
    second_event = event(DONATION)
    post_crash_event = event(SESSION)
    for fail_at in count():
        warehouse = Warehouse.open(
            spark, "sandbox", FOOTFALL_ROOT=str(tmp_path / str(fail_at))
        )
        land(warehouse, "1", [first_event])
        land(warehouse, "2", [second_event])
        if not run_with_rename_failure(fail_at, partial(regroup, warehouse, UI_FEED)):
            break
        land(warehouse, "3", [post_crash_event])
        regroup(warehouse, UI_FEED)

        uuid_counts = count_rows(warehouse.event_store.read(), "uuid")
        assert uuid_counts == {
            row["uuid"]: 1 for row in (first_event, second_event, post_crash_event)
        }
        landing = warehouse.landing(UI_FEED)
        assert landing.files.names(landing.archive_path) == ["1", "2", "3"]
        assert landing.files.names(landing.path) == []
    assert fail_at >= 5


def test_already_archived_folder_name_fails_before_writing(warehouse):
    land(warehouse, "1", [event()])
    regroup(warehouse, UI_FEED)
    land(warehouse, "1", [event()])
    with pytest.raises(FileExistsError):
        regroup(warehouse, UI_FEED)
    assert warehouse.event_store.read().count() == 1


def test_orders_merge_schemas_and_are_partitioned_by_utc_date(warehouse):
    base_schema = build_schema(created_at=TIMESTAMP)
    extended_schema = build_schema(created_at=TIMESTAMP, coupon=STRING)
    land(
        warehouse,
        "1",
        [{"created_at": utc_timestamp("2024-01-30T23:59:59")}],
        ORDERS_FEED,
        base_schema,
    )
    land(
        warehouse,
        "2",
        [{"created_at": None, "coupon": "c"}],
        ORDERS_FEED,
        extended_schema,
    )
    regroup(warehouse, ORDERS_FEED)
    assert count_rows(warehouse.order_store.read(), "orderDate", "coupon") == {
        (TODAY, None): 1,
        (None, "c"): 1,
    }


def test_profile_overrides_folder_names_and_order_time_column(warehouse):
    layout = Layout("waiting", "done", "kept", order_time_column="placedOn")
    warehouse = replace(warehouse, profile=replace(warehouse.profile, layout=layout))
    orders = [{"placedOn": "2024-01-30T23:00:00Z"}, {"placedOn": "no date"}]
    land(warehouse, "1", orders, ORDERS_FEED, build_schema(placedOn=STRING))
    regroup(warehouse, ORDERS_FEED)

    assert count_rows(warehouse.order_store.read(), "orderDate") == {TODAY: 1, None: 1}
    folders = {path.name for path in Path(warehouse.profile.root).iterdir()}
    assert folders == {"waiting", "done", "kept"}
