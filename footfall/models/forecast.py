"""Session forecasts from per-site weekly seasonality and per-application level and trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    explode,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from footfall.operators.measures import clean_traffic
from footfall.sources.snapshot import SNAPSHOT_DATE, read_table

_SERIES_KEY = ["application_id", "site_id"]
# A day is an outlier (spike or outage) if off by more than this factor after adding the tolerance.
_OUTLIER_FACTOR = 2
_OUTLIER_TOLERANCE = 5
# Strength, in sessions, of the prior that shrinks each site's weekday factors toward 1.
_SEASONALITY_PRIOR_SESSIONS = 30
# Half-life of the exponentially decaying weights used to fit level and trend.
_HALF_LIFE_DAYS = 28
# Ridge penalty on the slope, which shrinks the trend of a short history toward zero.
_TREND_RIDGE = 2_000


def _replace_outliers(history: DataFrame) -> DataFrame:
    """Add `sessions`, with outliers replaced by a typical value, and its weekly mean as `usual`.

    The typical value is the weekly median times the weekday's median ratio to the weekly median.
    """
    week_window = Window.partitionBy(*_SERIES_KEY, ceil(col("day") / 7))
    weekday_window = Window.partitionBy(*_SERIES_KEY, "weekday")
    padded = greatest("session_count", lit(0)) + _OUTLIER_TOLERANCE
    typical = col("typical")
    is_inlier = padded.between(typical / _OUTLIER_FACTOR, typical * _OUTLIER_FACTOR)
    return (
        history.repartition(*_SERIES_KEY)
        .withColumn("typical", median(padded).over(week_window))
        .withColumn("typical", typical * median(padded / typical).over(weekday_window))
        .withColumn(
            "sessions", when(is_inlier, padded).otherwise(typical) - _OUTLIER_TOLERANCE
        )
        .withColumn("usual", avg("sessions").over(week_window))
    )


def _weighted_mean(values: Column) -> Column:
    return try_divide(F.sum(col("weight") * values), F.sum("weight"))


def forecast_sessions(
    daily_traffic: DataFrame,
    trained_until: dt.date,
    horizon_days: int = 7,
    min_training_days: int = 14,
) -> DataFrame:
    """Forecast daily sessions for `horizon_days` after `trained_until`, using data up to that date.

    Each forecast is a recency-weighted linear trend, fitted to the deseasonalized series, times
    the weekday factor. All applications of a site share the same seasonality.
    """
    history = _replace_outliers(
        clean_traffic(daily_traffic.where(col("traffic_date") <= trained_until)).select(
            *_SERIES_KEY,
            "session_count",
            date_diff("traffic_date", lit(trained_until)).cast("double").alias("day"),
            weekday("traffic_date").alias("weekday"),
        )
    )
    observed, expected = (
        F.sum(name) + _SEASONALITY_PRIOR_SESSIONS for name in ("sessions", "usual")
    )
    seasonality = history.groupBy("site_id", "weekday").agg(
        (observed / expected).alias("factor")
    )

    day = col("day")
    level = col("sessions") / col("factor")
    mean_day = _weighted_mean(day)
    mean_level = _weighted_mean(level)
    covariance = _weighted_mean(day * level) - mean_day * mean_level
    variance = _weighted_mean(day * day) - mean_day * mean_day
    slope = covariance * F.sum("weight") / (variance * F.sum("weight") + _TREND_RIDGE)
    trends = (
        history.join(seasonality, ["site_id", "weekday"])
        .withColumn("weight", F.pow(2.0, day / _HALF_LIFE_DAYS))
        .groupBy(*_SERIES_KEY)
        .agg(
            count("*").cast("int").alias("training_days"),
            slope.alias("slope"),
            (mean_level + slope * (F.max(day) - mean_day)).alias("last_level"),
        )
        .where(col("training_days") >= min_training_days)
    )
    projected_level = col("last_level") + col("slope") * col("ahead")
    forecast = greatest(projected_level * coalesce("factor", lit(1.0)), lit(0.0))
    return (
        trends.withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("traffic_date", date_add(lit(trained_until), "ahead"))
        .withColumn("weekday", weekday("traffic_date"))
        .join(seasonality, ["site_id", "weekday"], "left")
        .select(
            *_SERIES_KEY, "traffic_date", "training_days", forecast.alias("forecast")
        )
    )


def forecast_daily_sessions(
    spark: SparkSession,
    tables_dir: str,
    trained_until: dt.date = SNAPSHOT_DATE - dt.timedelta(days=8),
) -> DataFrame:
    """Forecast a snapshot's last seven complete days, training on the preceding days."""
    return forecast_sessions(
        read_table(spark, tables_dir, "daily_traffic"), trained_until
    )
