"""Test configuration profiles and the Kafka source. All addresses and passwords are fake."""

import datetime as dt

import pytest
from pyspark.sql.types import BinaryType

from footfall.profiles import load_profile
from footfall.schemas import TIMESTAMP, INT, LONG, STRING, build_schema
from footfall.sources.message_log import convert_kafka_records, build_kafka_options
from tests.building import count_rows, make_df, utc_timestamp


def test_profile_loads_kafka_and_database_settings(monkeypatch):
    monkeypatch.setenv("FOOTFALL_DB_PASSWORD", 'made-up "$ecret"')
    profile = load_profile("example")
    assert build_kafka_options(profile.source) == {
        "kafka.bootstrap.servers": "broker-1.example:9092,broker-2.example:9092",
        "subscribe": "ui.web,ui.mobile",
        "groupIdPrefix": "footfall",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500000000",
    }
    assert profile.database.password == 'made-up "$ecret"'
    assert "made-up" not in repr(profile)


def test_batch_interval_defaults_to_five_minutes():
    profile = load_profile("sandbox", FOOTFALL_ROOT="/anywhere")
    assert profile.streaming.batch_interval == dt.timedelta(minutes=5)


def test_error_identifies_missing_profile_or_env_var(monkeypatch):
    monkeypatch.delenv("FOOTFALL_ROOT", raising=False)
    with pytest.raises(FileNotFoundError, match="nowhere.toml"):
        load_profile("nowhere")
    with pytest.raises(ValueError, match="FOOTFALL_ROOT"):
        load_profile("sandbox")


def test_converts_kafka_records_to_messages_with_unique_ids(spark):
    schema = build_schema(
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
        value=BinaryType(),
    )
    received_at = utc_timestamp("2024-01-30T10:00")
    records = [
        dict(zip(schema.names, (topic, partition, offset, received_at, "é".encode())))
        for topic in ("a", "b")
        for partition in (0, 1, 4_095)
        for offset in (0, 1, 2**44 - 1)
    ]
    messages_df = convert_kafka_records(make_df(spark, records, schema), ["a", "b"])
    assert len(count_rows(messages_df, "message_id")) == len(records)
    assert set(count_rows(messages_df, "received_at", "payload")) == {
        (received_at, "é")
    }
