"""Test restoring lost events, retracting events, and reading files that use JSON field names."""

from functools import partial
from itertools import count

from footfall.plans.corrections import restore_lost_events, retract
from footfall.plans.regroup import regroup
from footfall.plans.store_upkeep import compact
from footfall.schemas import (
    AD_IMPRESSION,
    DAILY_TRAFFIC,
    DONATION,
    PAYLOAD_FIELDS,
    UI_FEED,
)
from footfall.sources.warehouse import Warehouse
from tests.building import count_rows, list_data_files, event, make_df, make_report_row
from tests.stopping import run_with_rename_failure


def test_restore_adds_only_missing_events_after_crash_at_any_rename(spark, tmp_path):
    duplicate_event = event(uuid="twice")
    intact_event = event(DONATION, uuid="whole")
    untyped_event = {"uuid": "untyped"}
    for fail_at in count():
        warehouse = Warehouse.open(
            spark, "sandbox", FOOTFALL_ROOT=str(tmp_path / str(fail_at))
        )
        store = warehouse.event_store
        archive_path = warehouse.landing(UI_FEED).archive_path
        store.append(make_df(spark, [duplicate_event, intact_event, intact_event]))
        make_df(
            spark, [duplicate_event, duplicate_event, intact_event, untyped_event]
        ).write.parquet(f"{archive_path}/batch")
        files_before = list_data_files(store.path)

        crashed = run_with_rename_failure(
            fail_at, partial(restore_lost_events, warehouse)
        )
        restore_lost_events(warehouse)
        assert count_rows(store.read(), "uuid") == {
            "twice": 2,
            "whole": 2,
            "untyped": 1,
        }
        assert (
            files_before < list_data_files(store.path)
            and len(list_data_files(store.path)) == len(files_before) + 2
        )
        if not crashed:
            break


def test_retraction_corrects_all_affected_keys_after_crash(spark, tmp_path):
    events = [
        event(namespace="beta"),
        event(),
        event(DONATION),
        event(site="8", namespace="beta"),
    ]
    report_rows = [
        make_report_row(site_id=site, session_count=9) for site in (7, 7, 8, 9)
    ]
    for fail_at in count(0, 2):
        warehouse = Warehouse.open(
            spark, "sandbox", FOOTFALL_ROOT=str(tmp_path / str(fail_at))
        )
        store = warehouse.event_store
        report = warehouse.report(DAILY_TRAFFIC)
        store.append(make_df(spark, events))
        report.append(make_df(spark, report_rows, DAILY_TRAFFIC.schema))
        donation_files = store.events([DONATION]).inputFiles()

        crashed = run_with_rename_failure(fail_at, partial(retract, warehouse, "beta"))
        retract(warehouse, "beta")
        assert count_rows(report.read(), "site_id", "session_count") == {
            (7, 1): 2,
            (9, 9): 1,
        }
        assert count_rows(store.read(), "namespace") == {None: 2}
        assert store.events([DONATION]).inputFiles() == donation_files
        if not crashed:
            break


def test_files_with_json_field_names_preserve_values_in_landing_area_and_store(
    spark, warehouse
):
    store = warehouse.event_store
    landing = warehouse.landing(UI_FEED)
    events_df = make_df(
        spark, [event(AD_IMPRESSION, ad_id=1, placement_id=2, event_count=3), {}]
    )
    legacy_df = store.with_partition_columns(events_df).withColumnsRenamed(
        PAYLOAD_FIELDS
    )
    legacy_df.write.partitionBy("eventType", "eventDate").parquet(store.path)
    landing.land("theirs", events_df.withColumnsRenamed(PAYLOAD_FIELDS))
    landing.land("ours", events_df)

    regroup(warehouse, UI_FEED)
    assert count_rows(store.events()) == dict.fromkeys(count_rows(events_df), 3)
    compact(store)
    assert count_rows(
        spark.read.parquet(store.path), *events_df.columns
    ) == dict.fromkeys(count_rows(events_df), 3)
