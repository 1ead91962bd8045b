"""Readers for the raw message log, backed by Kafka or a folder of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array_position, col, lit, shiftleft
from pyspark.sql.streaming import DataStreamReader

from footfall.profiles import SourceSettings
from footfall.schemas import MESSAGE_SCHEMA
from footfall.sources.files import FileSystem

_OFFSET_BITS = 44
_PARTITION_BITS = 12


def open_message_log(spark: SparkSession, source: SourceSettings) -> DataFrame:
    """Open the log as a streaming DataFrame of (message_id, topic, received_at, payload)."""
    return _load_messages(spark, spark.readStream, source)


def read_message_log(spark: SparkSession, source: SourceSettings) -> DataFrame:
    """Read the messages currently in the log as a batch DataFrame."""
    return _load_messages(spark, spark.read, source)


def _load_messages(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    source: SourceSettings,
) -> DataFrame:
    if source.kind == "kafka":
        records = reader.format("kafka").options(**build_kafka_options(source)).load()
        return convert_kafka_records(records, source.topics)
    FileSystem(spark, source.address).make_folder(source.address)
    return (
        reader.schema(MESSAGE_SCHEMA).options(**source.options).parquet(source.address)
    )


def build_kafka_options(source: SourceSettings) -> dict[str, str]:
    """Build the options for Spark's Kafka source.

    The consumer group is used as a prefix, because jobs sharing one group would split the messages
    between them. Offsets are stored in each job's checkpoint.
    """
    return {
        "kafka.bootstrap.servers": source.address,
        "subscribe": ",".join(source.topics),
        "groupIdPrefix": source.group,
        "startingOffsets": "earliest",
        **source.options,
    }


def convert_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to the message schema.

    `message_id` bit-packs the topic's index in `topics`, the partition and the offset, so append
    new topics to the end of a profile's list to keep existing IDs stable.
    """
    topic_index = array_position(lit(list(topics)), col("topic")) - 1
    topic_partition_id = shiftleft(topic_index, _PARTITION_BITS) + col("partition")
    return records.select(
        (shiftleft(topic_partition_id, _OFFSET_BITS) + col("offset")).alias(
            "message_id"
        ),
        "topic",
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )
