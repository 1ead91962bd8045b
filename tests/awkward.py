"""Synthetic edge-case rows for every rule, including deliberately malformed payloads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from footfall.schemas import (
    AD_IMPRESSION,
    CONFIRMATION,
    DONATION,
    EVENT_TYPES,
    LINK_FOLLOWED,
    REGISTRATION,
    THIRD_PARTY_CLICK,
)
from tests.building import (
    YESTERDAY,
    event,
    utc_timestamp,
    message,
    payload,
    make_report_row,
)

INT_MAX = 2**31 - 1

TYPES = [
    None,
    "",
    " ",
    "a/b=c",
    "%41",
    "*?[x]{y}",
    "é" * 30,
    "x" * 500,
    "a\0b",
    "a\nb",
    "..",
    "_x",
]
TYPES += ["__HIVE_DEFAULT_PARTITION__", "007", "7", "a+b c", "MAINENTRY"]
IDS = [
    None,
    "",
    "007",
    "7.0",
    " 7",
    "7\n",
    "+7",
    "-7",
    "٧",
    "999999999",
    "1234567890",
    "0",
]
CODES = [
    None,
    "",
    " ",
    " Ab ",
    "\tab",
    "ÄB",
    "äb",
    "İ",
    "it's",
    "a;b-c",
    "\U0001f600",
    "\uffee",
]
DATES = [None, dt.date.min, dt.date(1582, 10, 10), dt.date(1969, 12, 31), dt.date.max]
REFERERS = [
    None,
    "",
    "://",
    "x://A.TEST:80/",
    "HTTP://a.test/p",
    "http://a.test/p?q#r",
    "a.test/p",
]
REFERERS += ["https://http://a.test/", "http://\U0001f600.test", "http://\uffee.test"]
REFERERS += ["http://a.test\n"]

PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\x0b",
    "{}",
    " {}\n",
    "{} {}",
    "{},{}",
    "{}]",
    "{}]}",
    '{}],"value":[{}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"\\q"}',
    '{"a":"line\nbreak"}',
    "null",
    '""',
    "[]",
    "[{}]",
    "1 2",
    '{"count":"x","count":3,"site":1,"site":"two"}',
    '{"count":3,"count":"3"}',
    '{"count":3,"count":null}',
    '{"co\\u0075nt":"4"}',
    '{"Count":"x","device":{"count":"x","count":1},"list":[[1],[]]}',
    '{"count":{"a":1,"a":2}}',
    '{"count":1.0}',
    '{"count":1e2}',
    '{"count":-2147483648,"page":2147483647}',
    '{"count":2147483648}',
    '{"count":99999999999999999999999}',
    '{"count":true,"page":[1]}',
    '{"count":"","adId":"-1"}',
    '{"count":"007","timestamp":0}',
    '{"count":"1234567890"}',
    '{"timestamp":253402300799999}',
    '{"timestamp":253402300800000}',
    '{"timestamp":-1}',
    '{"timestamp":"1706608800000"}',
    '{"timestamp":"2023-02-29"}',
    '{"timestamp":"2024-1-30"}',
    '{"timestamp":" 2024-01-30"}',
    '{"timestamp":"2024-01-30\\n"}',
    '{"timestamp":"2024-01-30 nonsense"}',
    '{"timestamp":"2024-01-30T25:00:00Z"}',
    '{"timestamp":"0000-01-01"}',
    '{"site":7.5,"app":true,"code":{"a":[1,"b"]},"host":[],"path":" x ","":1,"a.b":2}',
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows to add to a snapshot, keyed by table name."""
    events = [{}, {}] + [event(event_type) for event_type in TYPES]
    for event_type in EVENT_TYPES:
        ad = {"ad_id": 1, "placement_id": 2}
        events += [event(event_type, site=site, **ad) for site in IDS]
        events += [event(event_type, app=app, **ad) for app in IDS]
        events += [
            event(event_type, event_count=n, site="900", **ad)
            for n in (INT_MAX, INT_MAX, -1)
        ]
        events += [event(event_type, event_count=None, site="901", **ad)] * 3
    for event_type in (DONATION, LINK_FOLLOWED, THIRD_PARTY_CLICK):
        events += [
            event(event_type, code=code, source=code, uuid="shared") for code in CODES
        ]
        home_page = {"host": "a.test", "path": "/", "site": "902"}
        events += [
            event(event_type, referer=referer, **home_page) for referer in REFERERS
        ]
    events += [event(event_date=event_date, path="/") for event_date in DATES]
    for path in ("/p", "?", ""):
        events.append(event(host="a.test", path=path, referer="http://a.test/"))
    events += [
        event(host="a.test/", path="p"),
        event(host="A.test"),
        event(AD_IMPRESSION, ad_id=1),
    ]

    messages = [
        message(text, topic=topic)
        for text in PAYLOADS
        for topic in ("ui.web", "UI.WEB/x")
    ]
    messages += [message(payload(event_type)) for event_type in TYPES]
    messages += [message(payload(DONATION, site=site)) for site in IDS]
    extreme_times = ("0001-01-01", "9999-12-31", "2025-01-30T00:00:00Z")
    for event_time in (*extreme_times, "2024-01-25T23:30:00-08:00"):
        text = payload(DONATION, timestamp=event_time)
        arrivals = (
            "2024-01-24T00:00:00",
            "2024-01-26T23:59:59.999",
            "2024-01-27",
            "2024-01-30",
        )
        messages += [message(text, received) for received in arrivals]
    for event_type, event_time in [
        (REGISTRATION, "2024-01-28T10:00:00Z"),
        (CONFIRMATION, "2024-01-28T10:00:00Z"),
        (CONFIRMATION, "2024-01-28T10:30:00Z"),
        (CONFIRMATION, "2024-01-28T11:00:00.001Z"),
        (CONFIRMATION, "2024-01-29T10:00:00Z"),
        (CONFIRMATION, "2024-01-29T10:00:00.001Z"),
    ]:
        text = payload(event_type, site=903, code="c", timestamp=event_time)
        messages.append(message(text, "2024-01-29T10:00:00"))

    midnight = utc_timestamp("2024-01-30")
    folders = [
        {
            "batch_id": batch_id,
            "feed": feed,
            "has_marker": has_marker,
            "landed_at": midnight,
        }
        for batch_id, feed, has_marker in [
            (-1, "ui", True),
            (1, "ui", True),
            (2, "ui", False),
            (3, "orders", True),
            (4, "orders", True),
            (5, "UI", True),
        ]
    ]
    landed = [
        row | {"batch_id": batch} for batch in (-1, 3, 5, 6) for row in events[::5]
    ]
    orders = [
        {
            "order_id": order_id,
            "batch_id": batch,
            "site": "7",
            "amount": amount,
            "created_at": ts,
        }
        for order_id in (None, 1)
        for batch, amount in [
            (3, None),
            (4, Decimal("-1.50")),
            (1, Decimal(9)),
            (6, Decimal(9)),
        ]
        for ts in (
            None,
            utc_timestamp("1969-12-31T23:59:59.5"),
            utc_timestamp("2024-01-29T23:59:59.999"),
        )
    ]
    report_rows = [
        {},
        make_report_row(site_id=None),
        make_report_row(traffic_date=None),
    ]
    report_rows += [
        make_report_row(traffic_date=date, session_count=1) for date in DATES[2:]
    ]
    for value in (None, 0, -1, INT_MAX, INT_MAX):
        measures = (
            "session_count",
            "donation_count",
            "impression_count",
            "click_count",
        )
        ad = {"content_ad_placement_id": 2, "placement_id": 2, "ad_id": 1}
        measure_values = dict.fromkeys(measures, value)
        report_rows += [
            make_report_row(site_id=site, **measure_values, **ad) for site in (7, 901)
        ]
        report_rows += [
            make_report_row(site_id=900, traffic_date=YESTERDAY, **measure_values)
        ]
    return {
        "ui_events": events,
        "ui_messages": messages,
        "ui_landed": landed,
        "orders_landed": orders,
        "landing_folders": folders,
        "daily_traffic": report_rows,
        "daily_ad_traffic": report_rows,
        "daily_ad_rotation": report_rows,
        "daily_links_followed": report_rows,
        "daily_third_party_clicks": report_rows,
    }
