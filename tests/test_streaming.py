"""Tests for streaming jobs across batches, restarts and failures. Bad payloads are synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.plans.regroup import regroup
from footfall.schemas import (
    CONFIRMATION,
    DAILY_TRAFFIC,
    DONATION,
    MESSAGE_SCHEMA,
    REGISTRATION,
    UI_FEED,
)
from footfall.sources.sandbox import restore_report
from footfall.streaming import sql
from footfall.streaming.confirmations import ConfirmationMatcher
from footfall.streaming.daily import (
    FinalDailyTraffic,
    LiveDailyTraffic,
    SessionsVsBaseline,
)
from footfall.streaming.ingest import IngestJob
from footfall.streaming.monitoring import BatchSampler, IngestHealth
from footfall.streaming.replays import EventDeduplicator, DeduplicationState
from footfall.streaming.windows import (
    ActivityPeriods,
    FiveMinuteTraffic,
    SlidingDonations,
)
from tests.building import (
    TODAY,
    count_rows,
    day,
    write_to_inbox,
    make_df,
    utc_timestamp,
    message,
    payload,
    make_report_row,
)
from tests.comparing import assert_matches_sql


@pytest.fixture
def warehouse(warehouse):
    fast_settings = replace(warehouse.profile.streaming, batch_seconds=1)
    return replace(
        warehouse, profile=replace(warehouse.profile, streaming=fast_settings)
    )


def process_batches(job, *batches):
    for batch in batches:
        write_to_inbox(job.warehouse, batch)
        job.drain()


def make_on_time_message(time_text, event_type=DONATION, **fields):
    """Build a message whose arrival time equals its event time."""
    return message(
        payload(event_type, timestamp=f"{time_text}:00Z", **fields), time_text
    )


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (IngestJob, sql.LANDED_EVENTS_SQL),
        (BatchSampler, sql.BATCH_SAMPLES_SQL),
        (IngestHealth, sql.INGEST_HEALTH_SQL),
        (EventDeduplicator, sql.DEDUPLICATED_STREAM_SQL),
        (LiveDailyTraffic, sql.LIVE_TRAFFIC_SQL),
        (FinalDailyTraffic, sql.FINAL_DAILY_TRAFFIC_SQL),
        (FiveMinuteTraffic, sql.FIVE_MINUTE_TRAFFIC_SQL),
        (SlidingDonations, sql.SLIDING_DONATIONS_SQL),
        (ActivityPeriods, sql.ACTIVITY_PERIODS_SQL),
        (ConfirmationMatcher, sql.MATCHED_CONFIRMATIONS_SQL),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_result_is_unaffected_by_batch_boundaries_and_retries(
    warehouse, data_dir, job_type, expected
):
    class FailOnceJob(job_type):
        failures = 0

        def write(self, df, batch):
            super().write(df, batch)
            if batch.number >= 1 and not self.failures:
                self.failures += 1
                raise OSError("stopped between the write and the checkpoint")

        def drain(self):
            try:
                super().drain()
            except StreamingQueryException as error:
                assert "stopped between" in str(error)
                super().drain()

    job = FailOnceJob(warehouse)
    tables_dir = str(data_dir / "sf0.001")
    assert_matches_sql(job.run_on_snapshot(tables_dir, parts=3), expected, tables_dir)
    assert job.failures == 1


def test_landing_write_failure_fails_batch_and_restart_recovers(warehouse):
    job = IngestJob(warehouse)
    blocking_file = Path(warehouse.path("landing"))
    write_to_inbox(warehouse, [message(payload(uuid="kept")), message("junk")])
    blocking_file.write_text("a file where the folder should be")
    with pytest.raises(StreamingQueryException):
        job.drain()

    blocking_file.unlink()
    job.drain()
    assert count_rows(job.result(), "uuid") == {"kept": 1}
    assert count_rows(warehouse.rejected_messages().read(), "payload") == {"junk": 1}


def test_landing_skips_already_archived_batch(spark, warehouse):
    landing = warehouse.landing(UI_FEED)
    df = make_df(spark, [{"uuid": "once"}])
    landing.land("batch", df)
    regroup(warehouse, UI_FEED)
    landing.land("batch", df)
    assert landing.ready() == []


def test_only_batches_with_valid_messages_create_a_directory(warehouse):
    invalid_messages = [message("junk"), message(payload(), topic="ui.staging")]
    process_batches(
        IngestJob(warehouse),
        [message(payload())],
        invalid_messages,
        [message(payload())],
    )
    assert len(warehouse.landing(UI_FEED).ready()) == 2


def test_running_ingest_processes_new_messages(warehouse):
    job = IngestJob(warehouse)
    query = job.start()
    try:
        for uuid in ("first", "second"):
            write_to_inbox(warehouse, [message(payload(uuid=uuid))])
            query.processAllAvailable()
    finally:
        query.stop()
    assert count_rows(job.result(), "uuid") == {"first": 1, "second": 1}


def test_deduplication_ignores_processing_delay_and_keeps_minimal_state(warehouse):
    job = EventDeduplicator(warehouse)
    old = payload(DONATION, uuid="old", timestamp="2024-01-01")
    future_dated = payload(DONATION, uuid="ahead", timestamp="2025-01-01")
    undated = payload(uuid="undated", timestamp=None)
    process_batches(
        job,
        [message(old, "2024-01-01"), message(future_dated, "2024-01-01")],
        [
            message(old, "2024-01-02T23:59:59"),
            make_on_time_message("2024-01-20T10:00", uuid="recent"),
        ],
        [message(old, "2024-01-20T11:00"), message(undated, "2024-01-20T11:00")],
        [
            message(future_dated, "2024-01-20T12:00"),
            *[make_on_time_message("2024-01-20T12:00", "MainEntry", uuid="s")] * 2,
        ],
    )
    job.fold()
    process_batches(job, [message(old, "2024-01-01T01:00")])
    assert count_rows(job.result(), "uuid") == {
        "old": 1,
        "ahead": 1,
        "recent": 1,
        "s": 2,
    }
    unchecked = count_rows(job.unchecked.read(), "uuid", "reason")
    assert set(unchecked) == {("old", "late"), ("undated", "undated")}
    assert DeduplicationState(job).table.read().count() == 3


def test_live_report_updates_after_each_batch_and_quarantines_rejects(warehouse):
    job = LiveDailyTraffic(warehouse)
    donation = payload(DONATION, count=2)
    process_batches(job, map(message, [donation, "junk", payload(site="abc")]))
    assert count_rows(job.result(), "session_count", "donation_count") == {(None, 2): 1}

    process_batches(
        job,
        map(message, [donation, payload(), "junk", payload(timestamp=str(day(-2)))]),
    )
    assert count_rows(job.result(), "session_count", "donation_count") == {(1, 2): 1}
    rejected_df = warehouse.rejected_messages(job.name).read()
    assert count_rows(rejected_df, "reason") == {"not_json": 2, "bad_site": 1}
    assert DeduplicationState(job).table.read().count() == 1


def test_daily_window_is_emitted_once_when_event_time_is_a_day_past_its_end(warehouse):
    job = FinalDailyTraffic(warehouse)
    future_dated = message(
        payload(DONATION, timestamp="2030-01-01"), "2024-01-20T10:00"
    )
    process_batches(
        job,
        [
            make_on_time_message("2024-01-20T10:00"),
            future_dated,
            make_on_time_message("2024-01-21T23:59"),
        ],
    )
    assert job.result().isEmpty()

    late_messages = [
        message(payload(DONATION, timestamp="2024-01-20T09:00:00Z"), received_at)
        for received_at in ("2024-01-21T23:59:30", "2024-01-22T00:01")
    ]
    process_batches(
        job, [late_messages[0], make_on_time_message("2024-01-22T00:00", "MainEntry")]
    )
    job.fold()
    process_batches(job, [late_messages[1]])
    assert count_rows(job.result(), "traffic_date", "donation_count") == {
        (day(-10), 2): 1
    }
    assert day(-8) not in count_rows(DeduplicationState(job).table.read(), "event_date")


def test_late_message_merges_two_activity_periods(warehouse):
    job = ActivityPeriods(warehouse)
    process_batches(
        job,
        [
            make_on_time_message("2024-01-30T10:00"),
            make_on_time_message("2024-01-30T11:00"),
        ],
    )
    assert job.result().count() == 2

    process_batches(
        job, [message(payload(timestamp="2024-01-30T10:30:00Z"), "2024-01-31T10:30")]
    )
    merged_period = (
        "7",
        utc_timestamp("2024-01-30T10:00"),
        utc_timestamp("2024-01-30T11:00"),
        3,
    )
    assert count_rows(job.result([TODAY])) == {merged_period: 1}
    assert job.result([day(1)]).isEmpty()


def test_late_registration_updates_confirmation_match(warehouse):
    job = ConfirmationMatcher(warehouse)

    def register_and_get_wait_seconds(event_time):
        process_batches(
            job,
            [
                message(
                    payload(REGISTRATION, code="c", timestamp=event_time),
                    "2024-01-30T01:00",
                )
            ],
        )
        return count_rows(job.result(), "wait_seconds")

    process_batches(
        job, [make_on_time_message("2024-01-30T00:10", CONFIRMATION, code="c")]
    )
    assert count_rows(job.result(), "wait_seconds") == {None: 1}
    assert register_and_get_wait_seconds("2024-01-29T23:00:00Z") == {4200: 1}
    assert register_and_get_wait_seconds("2024-01-30T00:09:58.5Z") == {1: 1}


def test_match_candidates_are_limited_to_campaigns_in_batch(spark, warehouse):
    job = ConfirmationMatcher(warehouse)
    process_batches(
        job,
        [
            make_on_time_message("2024-01-30T10:00", REGISTRATION, code=code)
            for code in range(50)
        ],
    )
    batch_df = make_df(
        spark,
        [make_on_time_message("2024-01-30T11:00", CONFIRMATION, code=3)],
        MESSAGE_SCHEMA,
    )
    assert count_rows(job.nearby(job.plan(batch_df)), "code") == {"3": 1}


def test_baseline_is_mean_of_previous_28_days(spark, warehouse):
    history = [(-29, 1_000), (-28, 10), (-1, 30), (-1, 5), (-2, None), (0, 1_000)]
    rows = [
        make_report_row(traffic_date=day(offset), session_count=sessions)
        for offset, sessions in history
    ]
    warehouse.report(DAILY_TRAFFIC).append(make_df(spark, rows, DAILY_TRAFFIC.schema))
    job = SessionsVsBaseline(warehouse)
    process_batches(
        job,
        [message(payload(count=4))],
        [message(payload(count=6)), message(payload(site=8))],
    )
    actual = count_rows(
        job.result(), "site_id", "session_count", "baseline", "baseline_ratio"
    )
    assert actual == {(7, 10, 20.0, 0.5): 1, (8, 1, None, None): 1}


def test_log_compaction_preserves_result_and_later_batches_accumulate(warehouse):
    job = FiveMinuteTraffic(warehouse)
    process_batches(
        job,
        [
            make_on_time_message("2024-01-30T10:00"),
            make_on_time_message("2024-01-29T10:00"),
        ],
        [make_on_time_message("2024-01-30T10:01")],
    )
    before = count_rows(job.result())
    job.fold([TODAY])
    assert count_rows(job.result()) == before
    assert job.parts.read().count() == 2

    process_batches(job, [make_on_time_message("2024-01-30T10:02")])
    assert count_rows(job.result([TODAY]), "message_count") == {3: 1}


def in_reverse(messages):
    batch_size = len(messages) // 3 + 1
    return [
        messages[start : start + batch_size]
        for start in (2 * batch_size, batch_size, 0)
    ]


def topic_by_topic(messages):
    web_messages = [msg for msg in messages if msg["topic"] == "ui.web"]
    return [
        web_messages[:100],
        web_messages[100:],
        [msg for msg in messages if msg["topic"] != "ui.web"],
    ]


@pytest.mark.parametrize("batches_of", [in_reverse, topic_by_topic])
@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (IngestHealth, sql.INGEST_HEALTH_SQL),
        (EventDeduplicator, sql.DEDUPLICATED_STREAM_SQL),
        (LiveDailyTraffic, sql.LIVE_TRAFFIC_SQL),
        (SessionsVsBaseline, sql.SESSIONS_AND_BASELINE_SQL),
        (FiveMinuteTraffic, sql.FIVE_MINUTE_TRAFFIC_SQL),
        (SlidingDonations, sql.SLIDING_DONATIONS_SQL),
        (ActivityPeriods, sql.ACTIVITY_PERIODS_SQL),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_result_is_independent_of_message_order(
    warehouse, data_dir, job_type, expected, batches_of
):
    tables_dir = str(data_dir / "sf0.001")
    messages = (
        pq.read_table(f"{tables_dir}/ui_messages.parquet")
        .sort_by("received_at")
        .to_pylist()
    )
    job = job_type(warehouse)
    if job_type is SessionsVsBaseline:
        restore_report(warehouse, tables_dir, DAILY_TRAFFIC)
    process_batches(job, *batches_of(messages))
    assert_matches_sql(job.result(), expected, tables_dir)
    if job_type is LiveDailyTraffic:
        rejected_df = warehouse.rejected_messages(job.name).read().select("message_id")
        assert_matches_sql(rejected_df, sql.UNCOUNTED_MESSAGES_SQL, tables_dir)
    if job_type is EventDeduplicator:
        unchecked_df = job.unchecked.read().select("message_id")
        assert_matches_sql(unchecked_df, sql.UNCHECKED_EVENTS_SQL, tables_dir)
