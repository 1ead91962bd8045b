"""Parsing of raw JSON payloads into events, and classification and repair of rejected messages.

A payload is valid if it is a single standard JSON object whose integer fields are absent, null or
unquoted 32-bit integers, and whose timestamp is absent, null or a string that starts with a valid
yyyy-MM-dd date. Field names are case-sensitive and a duplicate field takes its last value.
All transformations are row-wise and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_variant_null,
    schema_of_variant,
    substring,
    timestamp_millis,
    when,
)

from footfall.functions.logic import all_of, any_of, first_matching_label, let
from footfall.functions.strict_json import (
    get_member,
    parse_members,
    parse_single_value,
    token_integer,
    token_string,
    preserve_number_literals,
)
from footfall.functions.text import parse_id
from footfall.functions.times import utc_date
from footfall.operators.columns import with_computed_once
from footfall.schemas import EVENT_COLUMNS, EVENT_SCHEMA, INT, PAYLOAD_FIELDS, STRING

_TEXT_COLUMNS = [field.name for field in EVENT_SCHEMA if field.dataType == STRING]
_INTEGER_COLUMNS = [field.name for field in EVENT_SCHEMA if field.dataType == INT]
_TYPED_COLUMNS = [*_INTEGER_COLUMNS, "event_date"]

_DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]|\z)"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def is_blank(payload: Column) -> Column:
    """Check whether a payload is null or contains only spaces, tabs and line breaks."""
    return payload.isNull() | payload.rlike(_BLANK_PATTERN)


def _extract_date(timestamp: Column) -> Column:
    return when(
        timestamp.rlike(_DATE_PREFIX_PATTERN),
        substring(timestamp, 1, 10).try_cast("date"),
    )


def _parse_payload(column_types: Mapping[str, str]) -> Column:
    fields = ",".join(
        f"`{PAYLOAD_FIELDS[name]}`:{dtype}" for name, dtype in column_types.items()
    )
    return parse_single_value(col("payload"), f"struct<{fields}>")[0]


@cache
def _parse_event_fields() -> Column:
    """Parse the 17 event fields; null unless the payload is a JSON object with valid integers.

    The typed parse fails on an invalid value even if a duplicate field overrides it, so the few
    payloads it rejects are reparsed with variants, which preserve the last value and its type.
    """

    def parse_as(integer_type: str) -> Column:
        column_types = dict.fromkeys(EVENT_COLUMNS, "string")
        return _parse_payload(
            column_types | dict.fromkeys(_INTEGER_COLUMNS, integer_type)
        )

    def cast_integer_fields(raw_fields: Column) -> Column:
        converted, validity_checks = raw_fields, []
        for field in (PAYLOAD_FIELDS[name] for name in _INTEGER_COLUMNS):
            value = raw_fields[field]
            integer = when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))
            converted = converted.withField(field, integer)
            validity_checks.append(
                value.isNull() | is_variant_null(value) | integer.isNotNull()
            )
        return when(all_of(validity_checks), converted)

    fields = coalesce(parse_as("int"), let(parse_as("variant"), cast_integer_fields))
    return preserve_number_literals(fields, col("payload"), _TEXT_COLUMNS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse `payload` and add the 17 event columns, `event_time` and `valid`.

    `event_date` is the date as written, without time zone conversion. `event_time` is set only for
    full timestamps with a zone offset. The added columns are undefined where `valid` is false.
    """
    raw_fields = {name: col(f"_sent.{PAYLOAD_FIELDS[name]}") for name in EVENT_COLUMNS}
    timestamp = raw_fields["event_date"]
    date = _extract_date(timestamp)
    derived_fields = {
        "event_date": date,
        "event_time": when(
            timestamp.rlike(_ISO_TIMESTAMP_PATTERN), timestamp.try_cast("timestamp")
        ),
        "valid": col("_sent").isNotNull() & (timestamp.isNull() | date.isNotNull()),
    }
    parsed = with_computed_once(messages, "_sent", _parse_event_fields())
    return parsed.withColumns(raw_fields | derived_fields).drop("_sent")


def parse_valid_events(
    messages: DataFrame, event_types: Collection[str] | None = None
) -> DataFrame:
    """Return valid parsed messages without their payloads, optionally limited to `event_types`.

    A matching payload must contain either the literal type name or an escape sequence. A substring
    search is much cheaper than parsing, so payloads with neither are filtered out first.
    """
    if event_types is None:
        return parse_messages(messages).where("valid").drop("valid", "payload")
    may_match = any_of(col("payload").contains(text) for text in [*event_types, "\\"])
    return parse_valid_events(messages.where(may_match)).where(
        col("event").isin(*event_types)
    )


def _with_raw_tokens(messages: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the messages with a `_members` column, and the raw JSON token of each typed field."""
    tokens = {
        name: get_member(col("_members"), PAYLOAD_FIELDS[name])
        for name in _TYPED_COLUMNS
    }
    return (
        with_computed_once(messages, "_members", parse_members(col("payload"))),
        tokens,
    )


def add_reject_reasons(rejects: DataFrame) -> DataFrame:
    """Add the rejection `reason` and, where applicable, the `bad_field` of each invalid `payload`.

    This is more thorough and more expensive than `parse_messages`, so pass only invalid messages.
    """
    payload = col("payload")
    tokenized, tokens = _with_raw_tokens(rejects)
    values = {name: token_integer(tokens[name]) for name in _INTEGER_COLUMNS}
    values["event_date"] = _extract_date(token_string(tokens["event_date"]))
    bad_field = first_matching_label(
        {
            PAYLOAD_FIELDS[name]: tokens[name].isNotNull() & values[name].isNull()
            for name in values
        }
    )
    is_not_object = col("_members").isNull()
    reason = (
        when(is_blank(payload), "empty")
        .when(
            is_not_object & parse_single_value(payload, "string").isNull(), "not_json"
        )
        .when(is_not_object, "not_object")
        .when(col("bad_field") == PAYLOAD_FIELDS["event_date"], "bad_timestamp")
        .otherwise("bad_integer")
    )
    return (
        tokenized.withColumn("bad_field", bad_field)
        .withColumn("reason", reason)
        .drop("_members")
    )


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Reparse invalid messages, accepting quoted integers and epoch-millisecond timestamps.

    Adds the 17 event columns and `repaired`, which is true if no other validation error remains.
    """
    tokenized, tokens = _with_raw_tokens(rejects)
    parsed_text_fields = _parse_payload(dict.fromkeys(_TEXT_COLUMNS, "string"))
    text_fields = preserve_number_literals(
        parsed_text_fields, col("payload"), _TEXT_COLUMNS
    )

    columns = {name: col(f"_texts.{name}") for name in _TEXT_COLUMNS}
    for name in _INTEGER_COLUMNS:
        columns[name] = coalesce(
            token_integer(tokens[name]), parse_id(token_string(tokens[name]))
        )
    millis = token_integer(tokens["event_date"], "bigint")
    timestamp = timestamp_millis(when(millis.between(0, _MAX_EPOCH_MILLIS), millis))
    columns["event_date"] = coalesce(
        _extract_date(token_string(tokens["event_date"])), utc_date(timestamp)
    )
    is_repaired = col("_members").isNotNull() & all_of(
        token.isNull() | col(name).isNotNull() for name, token in tokens.items()
    )
    return (
        with_computed_once(tokenized, "_texts", text_fields)
        .withColumns({name: columns[name] for name in EVENT_COLUMNS})
        .withColumn("repaired", is_repaired)
        .drop("_members", "_texts")
    )
