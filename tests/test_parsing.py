"""Test payload parsing with synthetic payloads, many of them intentionally malformed."""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql.functions import col

from footfall.operators.parsing import (
    add_reject_reasons,
    parse_messages,
    repair_rejects,
    parse_valid_events,
)
from footfall.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA
from tests.awkward import PAYLOADS
from tests.building import TODAY, count_rows, make_df, utc_timestamp, message, payload


def create_messages_df(spark, payloads):
    return make_df(spark, map(message, payloads), MESSAGE_SCHEMA)


def reference_validation_result(text):
    """Return a payload's expected reject reason and invalid field using Python's JSON parser."""
    if text is None or not text.strip(" \t\r\n"):
        return "empty", None
    try:
        parsed = json.loads(text, parse_constant=int)
    except ValueError:
        return "not_json", None
    if not isinstance(parsed, dict):
        return "not_object", None
    for field in ("page", "adId", "placementId", "count"):
        number = parsed.get(field)
        if number is not None and not (
            type(number) is int and -(2**31) <= number < 2**31
        ):
            return "bad_integer", field
    if parsed.get("timestamp") is not None:
        try:
            date_part = re.split("[T ]", parsed["timestamp"])[0]
            dt.date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", date_part)[0])
        except (TypeError, ValueError):
            return "bad_timestamp", "timestamp"
    return None, None


def generate_mutated_payloads(num_payloads):
    rng = random.Random(1)
    seed_payloads = [payload(page=2, device={"ids": [1, "]"]}), *filter(None, PAYLOADS)]
    tokens = [
        *'{}[]",:\\ \n0-.eT',
        "null",
        '"count":',
        '"timestamp":',
        "\\u0041",
        "é",
        "",
    ]
    for _ in range(num_payloads):
        text = rng.choice(seed_payloads[: rng.choice([1, len(seed_payloads)])])
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = text[:index] + rng.choice(tokens) + text[index + rng.randint(0, 2) :]
        yield text


def test_validation_matches_strict_json_parser(spark):
    payloads = list({*PAYLOADS, *generate_mutated_payloads(20_000)})
    parsed_df = parse_messages(create_messages_df(spark, payloads).repartition(8))
    results = {
        text: (None, None) for text in count_rows(parsed_df.where("valid"), "payload")
    }
    rejects_df = add_reject_reasons(parsed_df.where(~col("valid")))
    results |= {
        row[0]: row[1:]
        for row in count_rows(rejects_df, "payload", "reason", "bad_field")
    }

    assert [
        text for text in payloads if results[text] != reference_validation_result(text)
    ] == []
    assert len({reason for reason, _ in results.values()}) == 6


def test_renames_fields_and_casts_numbers_to_strings(spark):
    text = payload(
        uuid=" U ", site=20, code=123, adId=5, placementId=6, count=2, Count=9, other=1
    )
    (row,) = (
        parse_valid_events(create_messages_df(spark, [text]))
        .select(*EVENT_COLUMNS)
        .collect()
    )
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "uuid": " U ",
        "event": "MainEntry",
        "site": "20",
        "app": "3",
        "code": "123",
        "ad_id": 5,
        "placement_id": 6,
        "event_count": 2,
        "event_date": TODAY,
    }


@pytest.mark.parametrize(
    ("written", "event_time"),
    [
        ("2024-01-30T23:30:00-08:00", utc_timestamp("2024-01-31T07:30:00")),
        ("2024-01-30T00:00:00.25Z", utc_timestamp("2024-01-30T00:00:00.25")),
        ("2024-01-30T10:00:00", None),
        ("2024-01-30", None),
    ],
)
def test_event_date_uses_local_date_and_event_time_requires_timezone(
    spark, written, event_time
):
    events_df = parse_valid_events(
        create_messages_df(spark, [payload(timestamp=written)])
    )
    assert count_rows(events_df, "event_date", "event_time") == {(TODAY, event_time): 1}


def test_event_type_filter_matches_escaped_values_and_ignores_other_fields(spark):
    escaped = payload(uuid="escaped").replace("MainEntry", "M\\u0061inEntry")
    payloads = [
        payload(uuid="plain"),
        escaped,
        payload("Other", path="/MainEntry"),
        None,
    ]
    events_df = parse_valid_events(create_messages_df(spark, payloads), ["MainEntry"])
    assert count_rows(events_df, "uuid") == {"plain": 1, "escaped": 1}


def test_repairs_only_quoted_digits_and_epoch_milliseconds(spark):
    end_of_day_ms = int(utc_timestamp("2024-01-30T23:59:59").timestamp() * 1000)
    repairable = [payload(count="007"), payload(count="3", timestamp=end_of_day_ms)]
    unrepairable = [
        payload(count="-1"),
        payload(count="3", page=1.5),
        payload(timestamp="1"),
        "junk",
    ]
    result_df = repair_rejects(create_messages_df(spark, repairable + unrepairable))
    assert count_rows(result_df.where("repaired"), "event_count", "event_date") == {
        (7, TODAY): 1,
        (3, TODAY): 1,
    }
    assert set(count_rows(result_df.where(~col("repaired")), "payload")) == set(
        unrepairable
    )


def test_preserves_numeric_literals_in_string_fields(spark):
    literals = [
        "1.10",
        "1e3",
        "-0",
        "12345678.5",
        "1e999",
        "7",
        '[1.0,"2.50",{"a":-0}]',
    ]
    expected_by_literal = {literal: literal for literal in literals} | {
        '"a:1.10\\" 5"': 'a:1.10" 5'
    }

    def make_messages(count):
        payloads = [
            f'{{"site" : {text}, "x": 0.50, "count": {count}, "code":{text}}}'
            for text in expected_by_literal
        ]
        return make_df(spark, map(message, payloads), MESSAGE_SCHEMA)

    expected = {(text, text, 2): 1 for text in expected_by_literal.values()}
    assert (
        count_rows(
            parse_valid_events(make_messages("2")), "site", "code", "event_count"
        )
        == expected
    )
    assert (
        count_rows(repair_rejects(make_messages('"2"')), "site", "code", "event_count")
        == expected
    )
