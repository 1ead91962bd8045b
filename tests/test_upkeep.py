"""Tests for compaction, typed tables, dump imports and recovery. Bad payloads are synthetic."""

from collections import Counter
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from footfall.plans.dumps import import_dumps, import_parquet, get_rejected_lines_table
from footfall.plans.quarantine import quarantine_invalid, recover
from footfall.plans.store_upkeep import (
    compact,
    compute_partition_sizes,
    publish_typed_tables,
    deduplicate_events,
)
from footfall.reports.traffic import compute_recent_traffic
from footfall.schemas import (
    AD_IMPRESSION,
    DONATION,
    MESSAGE_SCHEMA,
    PAYLOAD_FIELDS,
    SESSION,
    TYPED_SCHEMAS,
    UI_FEED,
)
from footfall.sources.snapshot import read_table
from footfall.sources.warehouse import Warehouse
from tests.awkward import TYPES
from tests.building import (
    TODAY,
    count_rows,
    list_data_files,
    event,
    make_df,
    message,
    payload,
)
from tests.stopping import run_with_rename_failure


def test_compaction_minimises_file_count_within_row_limit(spark, warehouse):
    store = warehouse.event_store
    for sessions in (3, 9, 1, 10):
        store.append(
            make_df(
                spark,
                [event(SESSION)] * sessions
                + [event(event_type) for event_type in TYPES],
            )
        )
    store.append(
        make_df(spark, [event(DONATION) for _ in range(11)] + [event(AD_IMPRESSION)])
    )
    rows_before = count_rows(store.read())
    files_before = list_data_files(store.path)

    assert compact(store, max_rows=10) == len(files_before) - 1
    assert count_rows(store.read()) == rows_before
    expected = {event_type or None: 1 for event_type in TYPES} | {
        SESSION: 3,
        DONATION: 2,
        AD_IMPRESSION: 1,
    }
    assert (
        dict(count_rows(compute_partition_sizes(store), "event_type", "files").keys())
        == expected
    )
    row_counts = [
        pq.read_metadata(Path(store.path) / file).num_rows
        for file in list_data_files(store.path)
    ]
    assert max(row_counts) == 10
    assert compact(store, max_rows=10) == 0


def test_compaction_can_be_limited_to_selected_partitions(spark, warehouse):
    store = warehouse.event_store
    for _ in range(2):
        store.append(make_df(spark, [event(SESSION), event(DONATION)]))
    compact(store, [(SESSION, TODAY)])
    assert set(count_rows(compute_partition_sizes(store), "event_type", "files")) == {
        (SESSION, 1),
        (DONATION, 2),
    }


def test_compaction_commits_partitions_in_batches(spark, warehouse):
    store = warehouse.event_store
    for _ in range(2):
        store.append(
            make_df(spark, [event(SESSION), event(DONATION), event(AD_IMPRESSION)])
        )
    assert run_with_rename_failure(3, partial(compact, store, at_once=2))
    assert store.events([DONATION]).count() == 2
    compact(store, at_once=2)
    assert store.finish_rewrites() == 2 and len(list_data_files(store.path)) == 3


def test_compaction_recovers_from_failure_at_any_step(spark, tmp_path):
    for fail_at in count():
        warehouse = Warehouse.open(
            spark, "sandbox", FOOTFALL_ROOT=str(tmp_path / str(fail_at))
        )
        store = warehouse.event_store
        for _ in range(2):
            store.append(make_df(spark, [event(uuid="same")]))
        if not run_with_rename_failure(fail_at, partial(compact, store)):
            break
        compact(store)
        assert count_rows(store.read(), "uuid") == {"same": 2}
        assert len(list_data_files(store.path)) == 1
    assert fail_at >= 4


def test_compaction_preserves_concurrent_appends(spark, warehouse, monkeypatch):
    store = warehouse.event_store
    for _ in range(2):
        store.append(make_df(spark, [event(uuid="before")]))
    replace = store.replace

    def append_then_replace(*args, **kwargs):
        warehouse.event_store.append(make_df(spark, [event(uuid="meanwhile")]))
        replace(*args, **kwargs)

    monkeypatch.setattr(store, "replace", append_then_replace)
    compact(store)
    assert count_rows(store.read(), "uuid") == {"before": 2, "meanwhile": 1}


def test_deduplication_preserves_traffic_metrics(spark, data_dir):
    events_df = read_table(spark, str(data_dir / "sf0.01"), "ui_events")
    deduplicated_df = deduplicate_events(events_df)
    assert (
        deduplicated_df.count()
        < events_df.count()
        == sum(count_rows(deduplicated_df, "copies").elements())
    )
    assert count_rows(compute_recent_traffic(deduplicated_df, TODAY)) == count_rows(
        compute_recent_traffic(events_df, TODAY)
    )


def test_typed_tables_have_expected_schema_even_when_empty(spark, warehouse):
    for _ in range(2):
        publish_typed_tables(
            warehouse, make_df(spark, [event(SESSION, source="dropped")])
        )
    for event_type, schema in TYPED_SCHEMAS.items():
        typed_table = warehouse.typed_events(event_type)
        assert typed_table.read().schema == schema
        assert typed_table.read().count() == (event_type == SESSION)
        for file in list_data_files(typed_table.path):
            assert file.startswith(f"event_date={TODAY}/")
            file_columns = pq.read_schema(Path(typed_table.path) / file).names
            assert file_columns == [
                name for name in schema.names if name != "event_date"
            ]


def test_typed_tables_are_written_without_a_shuffle(spark, warehouse):
    events_df = make_df(spark, [event() for _ in range(30)]).coalesce(3)
    publish_typed_tables(warehouse, events_df)
    num_partitions = len(count_rows(events_df.select(spark_partition_id())))
    assert len(list_data_files(warehouse.typed_events(SESSION).path)) == num_partitions


def test_typed_tables_can_be_refreshed_for_selected_dates(spark, warehouse):
    typed_table = warehouse.typed_events(SESSION)
    for dates in (None, [TODAY]):
        warehouse.event_store.append(make_df(spark, [event(), event(event_date=None)]))
        publish_typed_tables(warehouse, dates=dates)
    assert count_rows(typed_table.read(), "event_date") == {TODAY: 2, None: 1}


def test_incremental_import_loads_each_file_once_after_failure_at_any_step(
    spark, tmp_path
):
    for fail_at in count(0, 2):
        warehouse = Warehouse.open(
            spark, "sandbox", FOOTFALL_ROOT=str(tmp_path / str(fail_at))
        )
        dumps_dir = tmp_path / f"dumps {fail_at}"
        dumps_dir.mkdir()
        run = partial(import_dumps, warehouse, [str(dumps_dir)])
        (dumps_dir / "old [1].jsonl").write_text(f"{payload(uuid='old')}\njunk")
        was_interrupted = run_with_rename_failure(fail_at, run)
        (dumps_dir / "new.jsonl").write_text(payload(uuid="new"))
        run()
        assert count_rows(warehouse.event_store.read(), "uuid") == {"old": 1, "new": 1}
        assert count_rows(get_rejected_lines_table(warehouse).read(), "payload") == {
            "junk": 1
        }
        if not was_interrupted:
            break


def test_dump_import_quarantines_malformed_lines_and_is_idempotent(warehouse, tmp_path):
    duplicate = payload(uuid="repeated")
    dumps = {
        "one": [duplicate, "", "junk", duplicate],
        "two": [f"[{duplicate}]", " ", payload(uuid="b")],
    }
    for name, lines in dumps.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "dump.jsonl").write_text("\n".join(lines))

    for _ in range(2):
        import_dumps(warehouse, [str(tmp_path / name) for name in dumps])
        assert count_rows(warehouse.event_store.read(), "uuid") == {
            "repeated": 2,
            "b": 1,
        }
        assert count_rows(
            get_rejected_lines_table(warehouse).read(), "reason", "payload"
        ) == {
            ("not_json", "junk"): 1,
            ("not_object", f"[{duplicate}]"): 1,
        }


def test_parquet_import_maps_json_field_names_and_is_idempotent(
    spark, warehouse, tmp_path
):
    events_df = make_df(
        spark, [event(AD_IMPRESSION, ad_id=1, placement_id=2), event(), {}]
    )
    external_df = events_df.withColumn("kind", events_df.event).withColumnsRenamed(
        PAYLOAD_FIELDS
    )
    external_df.write.partitionBy("kind").parquet(str(tmp_path / "elsewhere"))
    for _ in range(2):
        import_parquet(warehouse, [str(tmp_path / "elsewhere")])
        assert count_rows(
            warehouse.event_store.read(), *events_df.columns
        ) == count_rows(events_df)


def test_recovery_writes_messages_exactly_once_after_failure_at_any_step(
    spark, tmp_path
):
    unrecoverable = [payload(count="x"), "junk"]
    rejected_df = make_df(
        spark, map(message, [payload(count="4"), *unrecoverable]), MESSAGE_SCHEMA
    )
    for fail_at in count():
        warehouse = Warehouse.open(
            spark, "sandbox", FOOTFALL_ROOT=str(tmp_path / str(fail_at))
        )
        quarantine_invalid(warehouse, rejected_df)
        was_interrupted = run_with_rename_failure(fail_at, partial(recover, warehouse))
        recover(warehouse)

        landing = warehouse.landing(UI_FEED)
        assert count_rows(landing.read(landing.ready()), "event_count") == {4: 1}
        assert count_rows(warehouse.rejected_messages().read(), "payload") == Counter(
            unrecoverable
        )
        if not was_interrupted:
            break
    assert fail_at >= 4
