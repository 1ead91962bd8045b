"""Tests for summary runs and backfills that write to Parquet and in-process databases."""

import sqlite3
import uuid
from contextlib import closing
from dataclasses import replace
from decimal import Decimal
from functools import partial
from itertools import count

import pytest

from footfall.functions.times import today
from footfall.plans.order_table import (
    get_order_table,
    get_rejected_orders_table,
    upsert_orders,
)
from footfall.plans.report_upkeep import write_repaired_report
from footfall.plans.summarise import backfill_report, refresh_report, summarise
from footfall.profiles import DatabaseSettings
from footfall.schemas import (
    AD_IMPRESSION,
    DAILY_AD_TRAFFIC,
    DAILY_LINKS_FOLLOWED,
    DAILY_TRAFFIC,
    DONATION,
    TIMESTAMP,
    INT,
    LINK_FOLLOWED,
    LONG,
    ORDER_SCHEMA,
    STRING,
    UI_FEED,
    build_schema,
)
from footfall.sources.warehouse import Warehouse
from tests.building import (
    TODAY,
    YESTERDAY,
    count_rows,
    list_data_files,
    day,
    event,
    make_df,
    utc_timestamp,
    make_report_row,
)
from tests.stopping import run_with_rename_failure

REPORT_COLUMNS = ("site_id", "session_count", "donation_count", "record_type_id")


def store(warehouse, *events):
    warehouse.event_store.append(make_df(warehouse.spark, events))


def seed_report(warehouse, *rows, report=DAILY_TRAFFIC):
    warehouse.report(report).append(make_df(warehouse.spark, rows, report.schema))
    return warehouse.report(report)


@pytest.fixture(params=["sqlite", "jdbc"])
def with_database(request, warehouse):
    if request.param == "sqlite":
        return warehouse
    derby_settings = DatabaseSettings(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        connections=2,
        tables={"daily_traffic": "traffic.daily_traffic"},
    )
    return replace(
        warehouse, profile=replace(warehouse.profile, database=derby_settings)
    )


def test_summarise_overwrites_metrics_even_with_null_and_preserves_other_rows(
    warehouse,
):
    report = seed_report(
        warehouse,
        *[make_report_row(session_count=9, donation_count=9, record_type_id=2)] * 2,
        make_report_row(site_id=8, session_count=5),
        make_report_row(site_id=None, session_count=4),
    )
    store(warehouse, event(), event(DONATION, site="9"), event(site=None))

    for _ in range(2):
        assert summarise(warehouse, as_of=TODAY) == 2
        assert count_rows(report.read(), *REPORT_COLUMNS) == {
            (7, 1, None, 1): 2,
            (8, 5, None, None): 1,
            (None, 4, None, None): 1,
            (9, None, 1, 1): 1,
        }
        assert count_rows(
            warehouse.rejected_events(DAILY_TRAFFIC).read(), "reason"
        ) == {"bad_site": 1}


def test_summarise_does_not_rewrite_other_date_partitions(warehouse):
    report = seed_report(
        warehouse, make_report_row(), make_report_row(traffic_date=day(-2))
    )
    files_before = list_data_files(report.path)
    store(warehouse, event(), event(event_date=day(-2)))
    summarise(warehouse, as_of=TODAY)
    (unchanged_file,) = files_before & list_data_files(report.path)
    assert unchanged_file.startswith("traffic_date=2024-01-28/")


def test_summarise_handles_missing_store_and_defaults_to_today(warehouse):
    assert summarise(warehouse) == 0
    store(warehouse, event(event_date=today()))
    assert summarise(warehouse) == 1


def test_preserves_click_counts_from_external_systems(warehouse):
    row = make_report_row(content_ad_placement_id=2, impression_count=9, click_count=4)
    report = seed_report(warehouse, row, report=DAILY_AD_TRAFFIC)
    store(
        warehouse,
        *[event(AD_IMPRESSION, placement_id=placement_id) for placement_id in (2, 3)],
    )
    summarise(warehouse, DAILY_AD_TRAFFIC, TODAY)
    assert set(count_rows(report.read(), "impression_count", "click_count")) == {
        (1, 4),
        (1, None),
    }

    store(warehouse, event(AD_IMPRESSION, placement_id=2))
    backfill_report(warehouse, day(-5), TODAY, DAILY_AD_TRAFFIC)
    assert set(count_rows(report.read(), "impression_count", "click_count")) == {
        (2, 4),
        (1, None),
    }


def test_rerun_after_failure_at_any_step_produces_same_report(spark, tmp_path):
    for fail_at in count():
        warehouse = Warehouse.open(
            spark, "sandbox", FOOTFALL_ROOT=str(tmp_path / str(fail_at))
        )
        report = seed_report(
            warehouse, make_report_row(session_count=9), make_report_row(site_id=8)
        )
        run = partial(
            summarise, warehouse, as_of=TODAY, events=make_df(spark, [event()])
        )
        if not run_with_rename_failure(fail_at, run):
            break
        run()
        assert count_rows(report.read(), "site_id", "session_count") == {
            (7, 1): 1,
            (8, None): 1,
        }
    assert fail_at >= 4


def test_backfill_includes_late_events_and_deletes_keys_without_events(warehouse):
    dates = (None, day(-9), day(-4))
    report = seed_report(
        warehouse,
        *[make_report_row(traffic_date=date, session_count=9) for date in dates],
    )
    store(warehouse, event(event_date=day(-5)), event(event_date=day(-9)))
    for _ in range(2):
        backfill_report(warehouse, day(-5), YESTERDAY)
        actual = count_rows(report.read(), "traffic_date", "session_count")
        assert actual == {(None, 9): 1, (day(-9), 9): 1, (day(-5), 1): 1}


def test_refresh_recomputes_only_keys_with_pending_events(spark, warehouse):
    def make_click(code):
        return event(LINK_FOLLOWED, code=code, event_date=day(-20))

    replayed_click = make_click(None)
    store(warehouse, replayed_click, make_click("untouched"))
    warehouse.landing(UI_FEED).land(
        "late", make_df(spark, [replayed_click, make_click(None), event()])
    )

    assert refresh_report(warehouse, DAILY_LINKS_FOLLOWED) == 1
    stored_df = warehouse.report(DAILY_LINKS_FOLLOWED).read()
    assert count_rows(stored_df, "origin_code", "traffic_date", "click_count") == {
        (None, day(-20), 2): 1
    }


def test_repair_merges_duplicates_and_quarantines_null_keys(warehouse):
    report = seed_report(
        warehouse,
        make_report_row(session_count=5, donation_count=1, record_type_id=2),
        make_report_row(session_count=3, donation_count=2, record_type_id=1),
        make_report_row(site_id=None),
    )
    repaired = write_repaired_report(warehouse, DAILY_TRAFFIC, report.read())
    assert count_rows(repaired.read(), *REPORT_COLUMNS, "merged_rows") == {
        (7, 5, 2, 1, 2): 1
    }
    assert count_rows(warehouse.rejected_rows(DAILY_TRAFFIC).read(), "site_id") == {
        None: 1
    }


def test_database_upsert_updates_or_inserts_without_duplicates(with_database):
    run = partial(summarise, with_database, as_of=TODAY, to_database=True)
    store(with_database, event(event_count=2**31 - 1))
    assert run() == 1
    store(with_database, event(), event(DONATION, site="8"), event(site="abc"))
    assert (run(), run()) == (2, 2)

    stored_df = with_database.database_report(DAILY_TRAFFIC).read()
    assert stored_df.dtypes == with_database.report(DAILY_TRAFFIC).read().dtypes
    assert count_rows(stored_df, *REPORT_COLUMNS) == {
        (7, 2**31, None, 1): 1,
        (8, None, 1, 1): 1,
    }
    assert set(count_rows(stored_df, "traffic_date")) == {TODAY}


def test_database_backfill_replaces_only_requested_dates(spark, with_database):
    target = with_database.database_report(DAILY_TRAFFIC)
    rows = [
        make_report_row(traffic_date=day(offset), session_count=9)
        for offset in (-6, -5, -1, 0)
    ]
    target.upsert(make_df(spark, rows, DAILY_TRAFFIC.schema))
    store(with_database, event(event_date=day(-5)), event(event_date=day(-6)))

    backfill_report(with_database, day(-5), YESTERDAY, to_database=True)
    actual = count_rows(target.read(), "traffic_date", "session_count")
    assert actual == {(day(-6), 9): 1, (day(-5), 1): 1, (TODAY, 9): 1}


def test_retried_database_load_does_not_duplicate_rows(
    spark, with_database, monkeypatch
):
    target = with_database.database_report(DAILY_TRAFFIC)
    load = target.database.load
    monkeypatch.setattr(
        target.database, "load", lambda *args: [load(*args), load(*args)]
    )
    for sessions in (5, None):
        target.upsert(
            make_df(
                spark, [make_report_row(session_count=sessions)], DAILY_TRAFFIC.schema
            )
        )
        assert count_rows(target.read(), "site_id", "session_count") == {
            (7, sessions): 1
        }


def test_database_upsert_is_injection_safe_and_matches_null_keys(with_database):
    # The first code is a synthetic SQL injection attempt.
    codes = ["x'); DROP TABLE daily_links_followed; --", "a-b;c", "é", None]
    store(
        with_database,
        *[event(LINK_FOLLOWED, code=code, event_count=-1) for code in codes],
    )
    for _ in range(2):
        summarise(with_database, DAILY_LINKS_FOLLOWED, TODAY, to_database=True)
    stored_df = with_database.database_report(DAILY_LINKS_FOLLOWED).read()
    assert count_rows(stored_df, "origin_code", "click_count") == {
        (code, -1): 1 for code in codes
    }


def test_sum_overflowing_its_column_is_quarantined_until_in_range(spark, with_database):
    target = with_database.database_report(DAILY_TRAFFIC)
    types = {
        f.name: INT if f.dataType == LONG else f.dataType for f in DAILY_TRAFFIC.schema
    }
    int_table = with_database.database_table(
        DAILY_TRAFFIC.name, build_schema(**types), DAILY_TRAFFIC.keys
    )
    int_table.create_if_missing()
    int_table.database.load(
        make_df(spark, [make_report_row(session_count=9)] * 2, int_table.schema),
        int_table.table,
    )

    store(with_database, event(event_count=2**31 - 1), event(), event(site="8"))
    for _ in range(2):
        assert summarise(with_database, as_of=TODAY, to_database=True) == 1
        assert count_rows(target.read(), *REPORT_COLUMNS) == {
            (7, 9, None, None): 2,
            (8, 1, None, 1): 1,
        }
        quarantined = count_rows(target.oversized.read(), "session_count", "reason")
        assert quarantined == {(2**31, "out_of_range"): 1}

    store(with_database, event(event_count=-1))
    assert summarise(with_database, as_of=TODAY, to_database=True) == 2
    assert count_rows(target.read(), *REPORT_COLUMNS) == {
        (7, 2**31 - 1, None, 1): 2,
        (8, 1, None, 1): 1,
    }
    assert target.oversized.read().isEmpty()


def test_upsert_looks_up_staged_dates_without_full_table_scan(
    spark, warehouse, monkeypatch
):
    target = warehouse.database_report(DAILY_TRAFFIC)
    plan_steps = []
    target.rows.create_if_missing()
    execute = target.database.execute

    def explain_and_execute(*statements):
        with closing(sqlite3.connect(warehouse.path("reports.sqlite"))) as connection:
            for statement in statements:
                plan_steps.extend(
                    row[-1]
                    for row in connection.execute(f"EXPLAIN QUERY PLAN {statement}")
                )
        execute(*statements)

    monkeypatch.setattr(target.database, "execute", explain_and_execute)
    target.upsert(make_df(spark, [make_report_row()], DAILY_TRAFFIC.schema))
    report_steps = [step for step in plan_steps if " held" in step]
    assert report_steps and all(
        "SEARCH" in step and "(traffic_date" in step for step in report_steps
    )
    assert not any("CORRELATED" in step for step in plan_steps)


def test_upsert_supports_arbitrary_schemas_and_keys(spark, with_database):
    schema = build_schema(region=STRING, code=STRING, visits=INT, note=STRING)
    table = with_database.database_table("campaigns", schema, ["region", "code"])

    def to_df(*rows):
        return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)

    assert (
        table.upsert(
            to_df(("eu", "a", 1, "kept"), ("eu", "b", 1, "")), ["visits", "note"]
        )
        == 2
    )
    assert (
        table.upsert(to_df(("eu", "a", None, "new"), ("us", "a", 2, "new")), ["visits"])
        == 2
    )
    assert set(count_rows(table.read())) == {
        ("eu", "a", None, "kept"),
        ("eu", "b", 1, ""),
        ("us", "a", 2, None),
    }
    with pytest.raises(ValueError, match="null key"):
        table.upsert(to_df(("eu", None)), ["visits"])


def test_latest_order_record_overwrites_all_fields_without_precision_loss(
    spark, with_database
):
    def make_orders_df(landed_at, *rows):
        metadata = {"landed_at": utc_timestamp(landed_at)}
        return make_df(
            spark,
            [row | metadata for row in rows],
            build_schema(ORDER_SCHEMA, landed_at=TIMESTAMP),
        )

    precise_values = {
        "amount": Decimal("-9999999999.99"),
        "created_at": utc_timestamp("2024-01-02T03:04:05.000006"),
    }
    first_df = make_orders_df(
        "2024-01-03", {"order_id": 1, "code": "old"}, {"site": "7"}, {"site": "7"}
    )
    second_df = make_orders_df(
        "2024-01-04", {"order_id": 1, **precise_values}, {"order_id": 1}, {"site": "8"}
    )
    assert [
        upsert_orders(with_database, df) for df in (first_df, second_df, second_df)
    ] == [1, 1, 1]
    actual = count_rows(
        get_order_table(with_database).read(),
        "order_id",
        "code",
        *precise_values,
        "record_type_id",
    )
    assert actual == {(1, None, *precise_values.values(), 1): 1}
    assert count_rows(get_rejected_orders_table(with_database).read(), "site") == {
        "7": 2,
        "8": 1,
    }
