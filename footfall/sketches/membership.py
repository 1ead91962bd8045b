"""A Bloom filter of stored UUIDs, persisted as a table so it need not fit on one machine.

The filter is split into 512-bit blocks, one per row (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). A UUID sets one bit in each of the eight words of one block,
so building is a bitwise OR aggregation and probing is a join on the block number. At two bytes per
UUID, the false positive rate is about 0.1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from footfall.functions.logic import all_of
from footfall.schemas import LONG, build_schema
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.sandbox import open_sandbox
from footfall.sources.snapshot import read_table
from footfall.sources.warehouse import Warehouse

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_UUIDS_PER_BLOCK = 32


def get_uuid_filter_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the Bloom filter table. Every row stores the total block count in `blocks`."""
    schema = build_schema(blocks=LONG, block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG))
    return warehouse.table("summaries/uuids", schema)


def _with_uuid_hashes(df: DataFrame, num_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "block": pmod(xxhash64("uuid"), lit(num_blocks)),
            "bits": xxhash64(lit(1), "uuid"),
        }
    )


def _bit_mask(word: str) -> Column:
    """Return a UUID's single-bit mask for `word`, derived from six bits of its second hash."""
    return expr(
        f"shiftleft(1L, int(shiftright(bits, {6 * _WORD_COLUMNS.index(word)}) & 63))"
    )


def write_uuid_filter(warehouse: Warehouse, events: DataFrame) -> None:
    """Rebuild the stored Bloom filter from the events' UUIDs, sized by estimated cardinality."""
    uuids = events.where(col("uuid") != "").select("uuid")
    (distinct_count,) = uuids.agg(approx_count_distinct("uuid")).first()
    num_blocks = distinct_count // _UUIDS_PER_BLOCK + 1
    word_aggs = [bit_or(_bit_mask(word)).alias(word) for word in _WORD_COLUMNS]
    bloom_filter = _with_uuid_hashes(uuids, num_blocks).groupBy("block").agg(*word_aggs)
    get_uuid_filter_table(warehouse).overwrite(
        bloom_filter.withColumn("blocks", lit(num_blocks))
    )


def probe_uuid_filter(landed_events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct landed UUID, its row count, and whether the filter might contain it."""
    first_row = bloom_filter.select("blocks").first()
    uuids = (
        landed_events.where(col("uuid") != "")
        .groupBy("uuid")
        .agg(count("*").alias("landed_rows"))
    )
    all_bits_set = all_of(
        col(word).bitwiseAND(_bit_mask(word)) != 0 for word in _WORD_COLUMNS
    )
    return (
        _with_uuid_hashes(uuids, first_row.blocks if first_row else 1)
        .join(bloom_filter, "block", "left")
        .select(
            "uuid",
            "landed_rows",
            coalesce(all_bits_set, lit(False)).alias("maybe_stored"),
        )
    )


def approx_replay_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag a snapshot's landed UUIDs that may already be stored; only those need an exact check."""
    warehouse = open_sandbox(spark)
    write_uuid_filter(warehouse, read_table(spark, tables_dir, "ui_events"))
    return probe_uuid_filter(
        read_table(spark, tables_dir, "ui_landed"),
        get_uuid_filter_table(warehouse).read(),
    )
