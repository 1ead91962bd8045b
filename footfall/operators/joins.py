"""Null-safe and skew-aware joins, and a size-limited broadcast prefilter for large inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from footfall.functions.logic import all_of
from footfall.scratch import materialize_with_count
from footfall.session import FORCE_SKEW_JOIN_CONF

# At eight bytes per key, this limits the broadcast hash table to tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner joins and all left join types."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join rows to an aggregate on `keys`, allowing skewed partitions to be split.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys and would not be shuffled, so it is rebalanced
    first. Unless already configured, the session is also set to force skew join optimization even
    when that adds a shuffle.
    """
    conf = rows.sparkSession.conf
    if conf.get(FORCE_SKEW_JOIN_CONF, None) is None:
        conf.set(FORCE_SKEW_JOIN_CONF, "true")
    return rows.join(totals.hint("rebalance"), list(keys), how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the union by key replaces a chain of null-safe full outer joins with one shuffle,
    and hot keys are partially aggregated before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefilter(
    large_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop rows of `large_df` that cannot match `lookup_df`, before they are shuffled.

    All matching rows are kept, but false positives are possible, so follow up with an exact join.
    The distinct key hashes of `lookup_df` are counted and broadcast only if there are at most
    `max_keys`. Otherwise, `large_df` is returned unfiltered.
    """
    key_hash = xxhash64(*keys)
    hashes, hash_count = materialize_with_count(
        lookup_df.select(key_hash.alias("_wanted")).distinct()
    )
    if hash_count > max_keys:
        return large_df
    return large_df.join(broadcast(hashes), key_hash == col("_wanted"), "left_semi")
