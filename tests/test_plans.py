"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from footfall.operators.measures import compute_report_rows
from footfall.quality import messages
from footfall.reports import acquisition, advertising, traffic
from footfall.schemas import DAILY_TRAFFIC
from footfall.sketches import distributions
from footfall.sources.snapshot import read_table
from tests.planning import get_plan_operators, get_query_plan


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return str(data_dir / "sf0.001")


def test_traffic_measures_avoid_joins_and_aggregate_before_each_shuffle(
    spark, snapshot
):
    operators = get_plan_operators(
        compute_report_rows(read_table(spark, snapshot, "ui_events"), DAILY_TRAFFIC)
    )
    shuffle_inputs = [
        child for parent, child in zip(operators, operators[1:]) if parent == "Exchange"
    ]
    assert shuffle_inputs == ["HashAggregate", "HashAggregate"]
    assert not any("Join" in name for name in operators)


def test_pushes_down_date_and_type_filters_and_prunes_session_columns(spark, snapshot):
    plan = get_query_plan(traffic.daily_traffic_two_days(spark, snapshot))
    pushed_filters = re.findall("PushedFilters: (.*)", plan)
    assert len(pushed_filters) == 2
    assert all(
        "(event_date,2024-01-29)" in filters and "(event," in filters
        for filters in pushed_filters
    )
    assert sorted(
        schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)
    ) == [5, 17]


@pytest.mark.parametrize(
    "query",
    [
        messages.late_arrival_profile,
        messages.message_fate_audit,
        messages.message_schema_drift,
        distributions.approx_delay_quantiles,
    ],
)
def test_payloads_are_parsed_in_single_plan_node(spark, snapshot, query):
    lines = get_query_plan(query(spark, snapshot), "simple").splitlines()
    assert sum("from_json" in line for line in lines) == 1


def test_top_k_limit_is_applied_before_shuffle(spark, snapshot):
    operators = get_plan_operators(acquisition.top_entry_pages(spark, snapshot))
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


def test_site_day_overview_combines_reports_without_joins(spark, snapshot):
    operators = get_plan_operators(advertising.site_day_overview(spark, snapshot))
    assert not any("Join" in name for name in operators)
