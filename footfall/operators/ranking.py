"""Top-k, ranking and share-of-total operators that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from footfall.functions.logic import safe_divide
from footfall.operators.joins import join_null_safe


def top_k(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position`.

    For `k` up to 1,000, Spark also applies the limit in each map task, so a group's final task
    receives at most `k` rows per map task regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def with_share(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    output_col: str,
    whole: DataFrame | None = None,
) -> DataFrame:
    """Add each row's share of its group's `value_col` total in `whole`, which defaults to `df`.

    The share is null unless the total is positive. Totals are aggregated and joined back because a
    window would process each group in a single task.
    """
    totals = (
        (df if whole is None else whole)
        .groupBy(*group_keys)
        .agg(F.sum(value_col).alias("_total"))
    )
    joined = join_null_safe(df, totals, group_keys)
    return joined.withColumn(
        output_col, safe_divide(col(value_col), col("_total"))
    ).drop("_total")


def rank_by_buckets(
    df: DataFrame,
    group_keys: Sequence[str],
    buckets: Sequence[Column],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a 1-based `rank` within each group, sorted by `buckets` (coarse to fine) then `order_by`.

    Each finest-level bucket is sorted independently and offset by the sizes of the preceding
    buckets, which spreads a group over many tasks. The number of sub-buckets per bucket should be
    bounded.
    """
    bucket_cols = [f"_band_{level}" for level in range(len(buckets))]
    bucketed = df.withColumns(dict(zip(bucket_cols, buckets)))
    rank_in_bucket = row_number().over(
        Window.partitionBy(*group_keys, *bucket_cols).orderBy(*order_by)
    )
    ranked = bucketed.withColumn("rank", rank_in_bucket)
    keys = list(group_keys)
    for bucket_col in bucket_cols:
        cumulative_count = F.sum(count("*")).over(
            Window.partitionBy(*keys).orderBy(bucket_col)
        )
        keys.append(bucket_col)
        offsets = bucketed.groupBy(*keys).agg(
            (cumulative_count - count("*")).alias("_offset")
        )
        ranked = join_null_safe(ranked, offsets, keys)
        ranked = ranked.withColumn("rank", col("_offset") + col("rank")).drop("_offset")
    return ranked.drop(*bucket_cols)
