"""Test partitioned table reads, writes and crash recovery."""

from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from footfall.schemas import DONATION, EVENT_SCHEMA, INT, SESSION, STRING, build_schema
from footfall.sources.files import FileSystem
from footfall.sources.partitioned import RewriteConflict
from tests.building import (
    TODAY,
    YESTERDAY,
    count_rows,
    list_data_files,
    day,
    event,
    make_df,
)
from tests.stopping import run_with_rename_failure

SCHEMA = build_schema(part=STRING, value=INT)


def rows(spark, *values):
    return make_df(spark, [dict(zip(SCHEMA.names, row)) for row in values], SCHEMA)


def test_missing_store_or_partition_returns_empty_df_with_schema(spark, warehouse):
    store = warehouse.event_store
    assert store.events([SESSION], [TODAY]).schema == EVENT_SCHEMA
    assert store.read().isEmpty()
    assert not Path(store.path).exists()

    store.append(make_df(spark, [event(SESSION)]))
    assert store.events([DONATION], [TODAY]).isEmpty()
    assert store.events([SESSION, DONATION], [TODAY, YESTERDAY]).count() == 1


def test_reads_only_requested_partitions(spark, warehouse):
    store = warehouse.event_store
    store.append(
        make_df(spark, [event(SESSION), event(DONATION), event(event_date=day(-5))])
    )
    (file,) = store.events([SESSION], [TODAY, YESTERDAY]).inputFiles()
    assert "/eventType=MainEntry/eventDate=2024-01-30/" in file


def test_overwrites_partitions_with_null_or_special_character_values(spark, warehouse):
    table = warehouse.table("table", SCHEMA, part=STRING)
    partition_values = [None, "a/b=c", "50% + é", "*[x]{y}?", "a:b#c", " "]
    table.append(rows(spark, *[(part, 1) for part in partition_values], ("other", 1)))
    table.overwrite(
        rows(spark, *[(part, 2) for part in partition_values]),
        [[part] for part in partition_values],
    )
    assert count_rows(table.read()) == {(part, 2): 1 for part in partition_values} | {
        ("other", 1): 1
    }


def test_append_is_idempotent_per_change_id(spark, warehouse):
    table = warehouse.table("table", SCHEMA, part=STRING)
    for change_id in ("first", "second", "first"):
        table.append(rows(spark, ("a", 1)), change_id)
    assert table.read().count() == 2


def test_overwrite_clears_partitions_without_new_rows_and_retains_old_files(
    spark, warehouse
):
    table = warehouse.table("table", SCHEMA, part=STRING)
    table.append(rows(spark, ("a", 1), ("b", 1), ("c", 1)))
    table.overwrite(rows(spark, ("a", 2)), [["a"], ["b"]])
    assert set(count_rows(table.read())) == {("a", 2), ("c", 1)}
    assert len(list(Path(table.path).glob("_retired/*/*/*.parquet"))) == 2


def test_failed_write_commits_no_files_and_can_be_retried(spark, warehouse):
    table = warehouse.table("table", SCHEMA, part=STRING)
    value = when(col("id") < 3, 1).otherwise(raise_error("failed on purpose"))
    failing_df = spark.range(0, 4, 1, 4).select(
        lit("a").alias("part"), value.alias("value")
    )
    with pytest.raises(Exception, match="failed on purpose"):
        table.append(failing_df, "batch", cluster=False)
    assert list_data_files(table.path) == set()

    table.append(rows(spark, ("a", 2)), "batch")
    assert count_rows(table.read()) == {("a", 2): 1}


def test_interrupted_rewrite_is_atomic_for_readers(spark, warehouse):
    old_rows = {("a", 1): 1, ("b", 1): 1}
    new_rows = {("a", 2): 1, ("c", 2): 1}
    outcomes = []
    for fail_at in count():
        table = warehouse.table(f"table-{fail_at}", SCHEMA, part=STRING)
        table.append(rows(spark, *old_rows))
        if not run_with_rename_failure(
            fail_at, partial(table.overwrite, rows(spark, *new_rows))
        ):
            break
        try:
            assert count_rows(table.read()) == old_rows
            outcomes.append("not begun")
        except RuntimeError:
            table.finish_rewrites()
            assert count_rows(table.read()) == new_rows
            outcomes.append("finished later")
    assert set(outcomes) == {"not begun", "finished later"}


def test_append_does_not_affect_pending_rewrite(spark, warehouse):
    table = warehouse.table("table", SCHEMA, part=STRING)
    table.append(rows(spark, ("a", 1)))
    assert run_with_rename_failure(2, partial(table.overwrite, rows(spark, ("a", 2))))
    table.append(rows(spark, ("a", 3)))
    with pytest.raises(RuntimeError, match="is being changed"):
        table.read()

    table.finish_rewrites()
    assert count_rows(table.read()) == {("a", 2): 1, ("a", 3): 1}


def test_long_event_types_round_trip_and_are_hashed_only_when_required(
    spark, warehouse
):
    store = warehouse.event_store
    event_types = ["a" * 81, "b" * 245, "c" * 246, "/" * 82, "d" * 300, "e\0"]
    store.append(make_df(spark, map(event, event_types)))
    for event_type in event_types:
        assert count_rows(store.events([event_type], [TODAY]), "event") == {
            event_type: 1
        }
    assert set(count_rows(store.read().where("eventType = event"), "event")) == set(
        event_types[:2]
    )


@pytest.mark.parametrize("stored", [[("a", 1)], []])
def test_conflicting_rewrite_fails_and_leaves_partition_unchanged(
    spark, warehouse, stored
):
    table = warehouse.table("table", SCHEMA, part=STRING)
    table.append(rows(spark, *stored))
    version = table.finish_rewrites()
    input_files = table.read([["a"]]).inputFiles()
    table.overwrite(rows(spark, ("a", 2)), [["a"]])
    with pytest.raises(RewriteConflict):
        table.replace(input_files, rows(spark, ("a", 3)), version)

    assert count_rows(table.read()) == {("a", 2): 1}
    table.overwrite(rows(spark, ("a", 4)))
    assert count_rows(table.read()) == {("a", 4): 1}


def test_pending_rewrite_does_not_block_reads_or_rewrites_of_other_partitions(
    spark, warehouse
):
    table = warehouse.table("table", SCHEMA, part=STRING)
    table.append(rows(spark, ("a", 1), ("ab", 1)))
    version = table.finish_rewrites()
    assert run_with_rename_failure(
        3, partial(table.overwrite, rows(spark, ("ab", 2)), [["ab"]])
    )
    table.replace(table.read([["a"]]).inputFiles(), rows(spark, ("a", 2)), version)
    assert count_rows(table.read()) == {("a", 2): 1, ("ab", 2): 1}


def test_claim_fails_when_target_is_created_concurrently(spark, tmp_path, monkeypatch):
    fs, (source, target) = FileSystem(spark, str(tmp_path)), (
        tmp_path / "mine",
        tmp_path / "name",
    )
    for folder in (source, target):
        fs.write_text(f"{folder}/owner", folder.name)
    unchecked_rename = fs._system.rename
    monkeypatch.setattr(
        fs, "move", lambda *paths: unchecked_rename(*map(fs._path, paths))
    )
    assert not fs.claim(str(source), str(target))
    assert fs.names(str(target)) == fs.names(str(source)) == ["owner"]


def test_append_stays_idempotent_after_retired_files_are_removed(
    spark, warehouse, tmp_path
):
    table = warehouse.table("live/job/parts", SCHEMA, part=STRING)
    table.append(rows(spark, ("a", 1)), "batch")
    table.overwrite(rows(spark, ("a", 2)))
    assert run_with_rename_failure(3, partial(table.overwrite, rows(spark, ("a", 3))))

    (retired_folder,) = warehouse.retired_folders()
    Path(retired_folder).rename(tmp_path / "cold storage")
    table.finish_rewrites()
    table.append(rows(spark, ("a", 1)), "batch")
    assert count_rows(table.read()) == {("a", 3): 1}
