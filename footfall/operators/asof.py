"""An as-of join that avoids both a range join and sorting a key's full history in one task."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from footfall.functions.logic import all_not_null
from footfall.functions.times import to_micros, interval_start, micros_between


def asof_join(
    left: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    tolerance: dt.timedelta,
    slice_length: dt.timedelta = dt.timedelta(minutes=5),
) -> DataFrame:
    """Add `output_col`, the latest `time_col` in `history` at or before that of each `left` row.

    A match must have equal keys (nulls never match) and be at most `tolerance` earlier. Unmatched
    rows get null. Each key's timeline is reduced to distinct timestamps and partitioned into time
    slices. A row takes the latest match in its own slice, falling back to the value carried forward
    from earlier slices, which needs only one row per slice.
    """
    timeline = (
        left.select(*keys, time_col, lit(None).cast("timestamp").alias("_seen"))
        .unionByName(history.select(*keys, time_col, col(time_col).alias("_seen")))
        .where(all_not_null([*keys, time_col]))
        .groupBy(*keys, time_col)
        .agg(F.max("_seen").alias("_seen"))
        .withColumn("_slice", interval_start(col(time_col), slice_length))
    )
    earlier_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = timeline.groupBy(*keys, "_slice").agg(
        F.max(F.max("_seen")).over(earlier_slices).alias("_carried")
    )
    latest_in_slice = F.max("_seen").over(
        Window.partitionBy(*keys, "_slice").orderBy(time_col)
    )
    latest = coalesce("_in_slice", "_carried")
    within_tolerance = micros_between(latest, col(time_col)) <= to_micros(tolerance)
    matches = (
        timeline.withColumn("_in_slice", latest_in_slice)
        .join(carried_forward, [*keys, "_slice"])
        .select(*keys, time_col, when(within_tolerance, latest).alias(output_col))
    )
    return left.join(matches, [*keys, time_col], "left").select(
        *left.columns, output_col
    )
