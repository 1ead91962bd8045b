"""Test all three pipeline stages end to end, from messages to the report."""

import pytest

from footfall.plans.cycle import run_cycle
from footfall.schemas import (
    CONFIRMATION,
    DAILY_TRAFFIC,
    DONATION,
    REGISTRATION,
    SESSION,
    TAB_SESSION,
    UI_FEED,
)
from tests.building import (
    TODAY,
    YESTERDAY,
    count_rows,
    day,
    write_to_inbox,
    message,
    payload,
)


def messages(site, count, date, event_types):
    timestamp = f"{date}T10:00:00Z"
    return [
        message(payload(event_type, site=site, count=count, timestamp=timestamp))
        for event_type in event_types
    ]


@pytest.mark.parametrize("to_database", [False, True])
def test_cycle_updates_report_incrementally_and_is_idempotent(warehouse, to_database):
    target = (warehouse.database_report if to_database else warehouse.report)(
        DAILY_TRAFFIC
    )

    def run_cycle_and_read_report():
        run_cycle(warehouse, TODAY, to_database)
        return count_rows(
            target.read(), "site_id", "traffic_date", *DAILY_TRAFFIC.measures
        )

    write_to_inbox(warehouse, messages(20, 1, TODAY, [SESSION] * 5))
    write_to_inbox(warehouse, messages(20, 1, YESTERDAY, [SESSION] * 6))
    expected = {
        (20, TODAY, 5, None, None, None, None): 1,
        (20, YESTERDAY, 6, None, None, None, None): 1,
    }
    assert run_cycle_and_read_report() == expected

    event_types = [SESSION, DONATION, TAB_SESSION, REGISTRATION, CONFIRMATION]
    write_to_inbox(
        warehouse, messages(21, 2, TODAY, [*event_types, DONATION, CONFIRMATION])
    )
    write_to_inbox(warehouse, messages(21, 2, YESTERDAY, [*event_types, SESSION]))
    expected |= {(21, TODAY, 2, 4, 2, 2, 4): 1, (21, YESTERDAY, 4, 2, 2, 2, 2): 1}
    assert run_cycle_and_read_report() == expected

    assert run_cycle_and_read_report() == expected


def test_every_subscribed_message_is_stored_or_quarantined(warehouse):
    outside_window = [payload(timestamp=str(date)) for date in (day(-2), day(1))]
    # Synthetic invalid input: plain text, a non-numeric count, and an invalid site ID.
    invalid_payloads = ["junk", payload(count="x"), payload(site="abc")]
    write_to_inbox(
        warehouse, map(message, [payload(), *outside_window, *invalid_payloads])
    )
    write_to_inbox(warehouse, [message(payload(), topic="ui.staging")])

    assert run_cycle(warehouse, TODAY) == 1
    assert count_rows(warehouse.report(DAILY_TRAFFIC).read(), "session_count") == {1: 1}
    assert count_rows(warehouse.event_store.read(), "eventDate") == {
        day(-2): 1,
        TODAY: 2,
        day(1): 1,
    }
    assert count_rows(warehouse.rejected_messages().read(), "payload") == dict.fromkeys(
        invalid_payloads[:2], 1
    )
    assert count_rows(warehouse.rejected_events(DAILY_TRAFFIC).read(), "site") == {
        "abc": 1
    }
    assert warehouse.landing(UI_FEED).ready() == []
