"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from footfall.scratch import materialize_with_metrics, write_with_metrics
from footfall.session import settings

# Key columns for joining results back to their source rows. See `row_key`.
ROW_KEY = ["place", "variant"]

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NULL_ID_SORT_KEY = 2**63 - 1
_ROW_NUMBER_BUCKETS = 1024


class CachedBroadcast:
    """Broadcast variable for instances of this package's classes, serialized with cloudpickle.

    A plain broadcast would import the package on executors. Each worker deserializes the value
    once and caches it across tasks.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    def destroy(self) -> None:
        self._broadcast.destroy()


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from `tables_dir`.

    Also sets a small Arrow batch size on the session unless one is already configured. The JVM and
    Python each hold several copies of a batch, and tasks process far less text at a time anyway.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 3 << 20)
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    return text_or_empty(col_name).cast("binary").alias("bytes")


def row_key() -> list[Column]:
    """Return a non-null composite key that defines a total order over documents.

    `place` is the document id, with null ids sorted last. `variant` is a hash of the text that
    distinguishes different texts with the same id. Rows with the same id and text share a key.
    """
    id_sort_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))
    return [id_sort_key.alias("place"), xxhash64(text_or_empty()).alias("variant")]


def row_struct() -> Column:
    """Nest all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `num_folds` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def checkpoint_with_totals(df: DataFrame, **totals: Column) -> tuple[DataFrame, dict]:
    """Checkpoint `df` to shared scratch storage and compute `totals`, which are 0 for empty input.

    Shuffle files are cleaned up immediately, so a job only needs disk space for its largest step.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        checkpointed_df, metrics = materialize_with_metrics(df, **totals)
    return checkpointed_df, {name: value or 0 for name, value in metrics.items()}


def checkpoint(df: DataFrame) -> DataFrame:
    return checkpoint_with_totals(df)[0]


def checkpoint_at(df: DataFrame, path: str) -> DataFrame:
    """Like `checkpoint`, but write to `path`, which must not already be in use."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_with_metrics(df, path)[0]


def with_group_row_number(
    df: DataFrame, group_col: str, key_struct: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by a hash of `key_struct`.

    Rows are bucketed by the leading bits of the hash. Each bucket is sorted independently and
    offset by the row count of preceding buckets, so a group of any size is spread over many tasks.
    """
    hashed_df = df.withColumn(
        "draw", xxhash64(to_json(key_struct, {"timeZone": "UTC"}))
    )
    bucketed_df = hashed_df.withColumn(
        "band", shiftright("draw", 65 - _ROW_NUMBER_BUCKETS.bit_length())
    )
    bucket_size = count("*")
    offsets_df = bucketed_df.groupBy(group_col, "band").agg(
        (
            F.sum(bucket_size).over(Window.partitionBy(group_col).orderBy("band"))
            - bucket_size
        ).alias("before")
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(group_col, "band").orderBy("draw")
    )
    return (
        bucketed_df.withColumn(output_col, bucket_row_number)
        .join(offsets_df, [group_col, "band"])
        .withColumn(output_col, col("before") + col(output_col) - 1)
        .drop("draw", "band", "before")
    )
