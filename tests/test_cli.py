"""Test the CLI against a deployment populated with synthetic and sample data."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from footfall import cli
from footfall.analyses import ANALYSES
from footfall.plans.regroup import regroup
from footfall.quality import figures, messages, store
from footfall.reports import acquisition, trends
from footfall.schemas import DAILY_TRAFFIC, FEEDS, ORDERS_FEED, REPORTS, SESSION
from footfall.scratch import materialize
from footfall.sources import sandbox
from footfall.sources.warehouse import Warehouse
from footfall.streaming.monitoring import IngestHealth
from tests.building import count_rows, write_to_inbox, message, payload

AS_OF = ("--as-of", "2024-01-30")


def write_profile(profile_dir, topics):
    (profile_dir / "staging.toml").write_text(f"""
        root = "{profile_dir}/data"
        source = {{ kind = "files", address = "{profile_dir}/in", group = "g", topics = "{topics}" }}
        """)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_job(profile_dir, job, *options):
        cli.main([job, "staging", *options, "--profiles", str(profile_dir)])
        return capsys.readouterr().out

    return run_job


@pytest.fixture(scope="module")
def filled_deployment(spark, data_dir, tmp_path_factory):
    """Load a snapshot into a warehouse, regroup its orders and return the profile directory."""
    profile_dir = tmp_path_factory.mktemp("deployment")
    tables_dir = str(data_dir / "sf0.01")
    write_profile(profile_dir, "ui.web,ui.mobile")
    warehouse = Warehouse.open(spark, "staging", str(profile_dir))
    sandbox.restore_event_store(warehouse, tables_dir)
    for report in REPORTS.values():
        sandbox.restore_report(warehouse, tables_dir, report)
    for feed in FEEDS:
        sandbox.restore_landing(warehouse, tables_dir, feed)
    list(sandbox.deliver_messages(warehouse, tables_dir))
    regroup(warehouse, ORDERS_FEED)
    return profile_dir


def test_jobs_run_with_named_profile(spark, tmp_path, run):
    write_profile(tmp_path, "a, b")
    warehouse = Warehouse.open(spark, "staging", str(tmp_path))
    payloads = [payload(), payload(count="2"), payload(timestamp="2024-01-05")]
    write_to_inbox(
        warehouse,
        [message(text, topic=topic) for text in payloads for topic in ("b", "c")],
    )

    assert payloads[1] in run(tmp_path, "preview", "--drain")
    assert run(tmp_path, "cycle", *AS_OF) == "daily_traffic: 1 rows\n"
    assert run(tmp_path, "recover") == "recovered 1 messages\n"
    assert run(tmp_path, "refresh") == "daily_traffic: 1 rows\n"
    assert run(tmp_path, "regroup") == "orders: 0 folders\nui: 1 folders\n"
    assert run(tmp_path, "compact") == "replaced 2 files\n"
    assert run(tmp_path, "summarise", "--report", "all", *AS_OF).count(
        " rows\n"
    ) == len(REPORTS)
    run(tmp_path, "backfill", "2024-01-01", "2024-01-30")
    run(tmp_path, "restore")
    assert run(tmp_path, "retract", "beta") == "rewrote 0 partitions\n"
    assert "/store/ui/_retired/" in run(tmp_path, "retired")
    run(tmp_path, "publish-types")
    run(tmp_path, "live", IngestHealth.name, "--drain")
    run(tmp_path, "fold", IngestHealth.name, *AS_OF)

    assert count_rows(warehouse.report(DAILY_TRAFFIC).read(), "session_count") == {
        3: 1,
        1: 1,
    }
    assert warehouse.typed_events(SESSION).read().count() == 3
    health_df = IngestHealth(warehouse).result()
    assert count_rows(health_df, "topic", "message_count") == {("b", 3): 1, ("c", 3): 1}
    with pytest.raises(ValueError, match="names no database"):
        run(tmp_path, "summarise", "--database")


@pytest.mark.parametrize("analysis", ANALYSES)
def test_every_analysis_resolves_its_inputs(
    spark, filled_deployment, tmp_path, run, analysis
):
    if analysis in ("approx_rolling_pages", "approx_replay_screen"):
        run(filled_deployment, "sketch", *AS_OF)
    output_path = str(tmp_path / "result")
    run(filled_deployment, "analyse", analysis, *AS_OF, "--output", output_path)
    assert not spark.read.parquet(output_path).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        trends.monthly_traffic_totals,
        acquisition.campaign_code_performance,
        store.field_completeness,
        figures.report_gaps,
        messages.arrival_gaps,
    ],
)
def test_analysis_covers_full_history_without_days_option(
    spark, filled_deployment, data_dir, tmp_path, run, query
):
    output_path = str(tmp_path / "result")
    run(filled_deployment, "analyse", query.__name__, *AS_OF, "--output", output_path)
    assert count_rows(spark.read.parquet(output_path)) == count_rows(
        query(spark, str(data_dir / "sf0.01"))
    )


@pytest.mark.parametrize(
    "query", [trends.traffic_weekly_trend, trends.traffic_anomalies]
)
def test_days_option_filters_output_without_truncating_lookback(
    spark, filled_deployment, data_dir, tmp_path, run, query
):
    output_path = str(tmp_path / "result")
    run(
        filled_deployment,
        "analyse",
        query.__name__,
        *AS_OF,
        "--days",
        "7",
        "--output",
        output_path,
    )
    expected_df = query(spark, str(data_dir / "sf0.01")).where(
        "traffic_date >= '2024-01-24'"
    )
    assert count_rows(spark.read.parquet(output_path)) == count_rows(expected_df) != {}


def test_invalid_profile_reports_error_without_traceback(tmp_path, run, capsys):
    (tmp_path / "staging.toml").write_text('root = "/anywhere"')
    with pytest.raises(SystemExit):
        run(tmp_path, "regroup")
    assert "lacks a setting or has an unknown one: 'source'" in capsys.readouterr().err


def test_job_cleans_up_only_its_own_scratch_directory(spark, tmp_path, run):
    scratch_dir = Path(
        urlparse(materialize(spark.range(1)).inputFiles()[0]).path
    ).parents[1]
    other_job_dir = scratch_dir.with_name(f"{scratch_dir.name}-of-another-job")
    other_job_dir.mkdir()
    write_profile(tmp_path, "a")
    run(tmp_path, "regroup")
    assert other_job_dir.exists() and not scratch_dir.exists()
