"""Group WARC records into captures: the request, response and metadata of a single fetch.

Records from the same fetch reference each other through `WARC-Concurrent-To`. The direction varies
by crawler and the records may be in different files, so they are joined by id in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    regexp_extract,
    struct,
    when,
)

from footfall.llm.corpus import read_corpus_table, checkpoint
from footfall.llm.warc import read_warc, write_warc
from footfall.scratch import new_scratch_path

_RESPONSE_TYPES = ("response", "revisit", "resource")


def _with_capture_id(records_df: DataFrame) -> DataFrame:
    """Add a `capture_id` column identifying the capture each record belongs to."""
    record_type = col("record_type")
    priority = (
        when(record_type.isin(*_RESPONSE_TYPES), 0)
        .when(record_type == "request", 1)
        .otherwise(2)
    )
    sort_key = struct(priority.alias("standing"), "record_id").alias("one")
    ranked_df = records_df.select("record_id", "concurrent_to", sort_key)
    links_df = ranked_df.select(
        "one", explode("concurrent_to").alias("record_id")
    ).join(ranked_df.select("record_id", col("one").alias("other")), "record_id")
    # Metadata's parent is a response, falling back to a request. A request's parent is a response.
    parents_df = checkpoint(
        links_df.where(col("one.standing") != col("other.standing"))
        .groupBy(greatest("one", "other").record_id.alias("record_id"))
        .agg(F.min(least("one", "other")).record_id.alias("leader"))
    )
    ancestors_df = parents_df.join(parents_df.toDF("leader", "top"), "leader", "left")
    return (
        records_df.join(ancestors_df, "record_id", "left")
        .withColumn("capture_id", coalesce("top", "leader", "record_id"))
        .drop("top", "leader")
    )


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Group the records from `read_warc` into one nested row per capture.

    Each row has a `capture_id`, `request` and `response` structs, and an array of `metadata`
    records. The response may be a revisit or a resource, and its id is used as the capture id.
    The structs include every column of `records_df`, so drop unneeded columns, such as payloads,
    first.

    Missing components are null or empty: an unmatched request or metadata record becomes a
    capture without a response. Records are deduplicated by id, and if a capture has multiple
    requests, the one with the lowest id is kept. Records with a null id or of any other type,
    such as `warcinfo`, are dropped.
    """
    record_type = col("record_type")
    valid_df = records_df.where(
        record_type.isin(*_RESPONSE_TYPES, "request", "metadata")
        & isnotnull("record_id")
    )
    valid_df = checkpoint(
        valid_df.select(
            "record_id", record_type, "concurrent_to", struct("*").alias("record")
        )
    )
    deduped_df = _with_capture_id(valid_df).dropDuplicates(["record_id"])

    def filter_by_type(*record_types: str) -> Column:
        return F.filter(
            "records", lambda record: record.record_type.isin(*record_types)
        )

    sorted_records = array_sort(
        collect_list("record"),
        lambda left, right: when(left.record_id < right.record_id, -1).otherwise(1),
    )
    return (
        deduped_df.repartition("capture_id")
        .groupBy("capture_id")
        .agg(sorted_records.alias("records"))
        .select(
            "capture_id",
            get(filter_by_type("request"), 0).alias("request"),
            get(filter_by_type(*_RESPONSE_TYPES), 0).alias("response"),
            filter_by_type("metadata").alias("metadata"),
        )
    )


def build_archive_inventory(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Return the payload size, digest and record type of each page written by `write_warc`.

    For a revisit, the size and digest are read from the original response it `refers_to`.
    """
    metadata_text = when(
        col("record_type") == "metadata", col("payload").cast("string")
    )
    records_df = read_warc(spark, warc_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        col("fields")["warc-refers-to"].alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        regexp_extract(metadata_text, r"page-id: (-?\d+)", 1)
        .try_cast("long")
        .alias("page_id"),
    )
    pages_df = checkpoint(
        assemble_captures(records_df).select(
            "capture_id",
            get("metadata.page_id", 0).alias("page_id"),
            coalesce("response.refers_to", "capture_id").alias("holder"),
            "response.record_type",
            "response.payload_bytes",
            "response.payload_digest",
        )
    )
    payloads_df = pages_df.selectExpr(
        "capture_id AS holder",
        "page_id AS holding_page",
        "payload_bytes",
        "payload_digest",
    )
    refers_to = when(col("record_type") == "revisit", col("holding_page")).alias(
        "refers_to"
    )
    return (
        pages_df.select("page_id", "holder", "record_type")
        .join(payloads_df, "holder", "left")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", refers_to)
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages to scratch storage, deduplicating payloads, and return the inventory."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, tables_dir, "pages"), warc_dir)
    return build_archive_inventory(spark, warc_dir)
