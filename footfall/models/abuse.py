"""Detect scripted bursts of donation clicks.

A channel is a combination of site, referrer host and campaign code. A script may rotate its code or
host on every click, so each site's clicks are also aggregated by host only and by code only. In each
of these time series, a burst is a run of high-activity time slots of any length. The baseline click
rate is estimated from the series' clicks outside the burst, smoothed with a prior from the site's
other series, and adjusted for network-wide daily seasonality. Each burst is then scored by comparing
two hypotheses: organic traffic and scripted traffic.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    lag,
    lit,
    log,
    log1p,
    nth_value,
    pmod,
    struct,
    to_json,
    unix_seconds,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.text import empty_to_null
from footfall.functions.urls import url_host
from footfall.operators.arrivals import has_valid_event_time, filter_by_topics
from footfall.operators.joins import join_totals
from footfall.operators.parsing import parse_valid_events
from footfall.schemas import DONATION, EVENT_COLUMNS
from footfall.scratch import materialize
from footfall.sources.snapshot import read_messages

_CHANNEL_KEY = ["site", "referer_host", "code"]
_SCOPES = {
    "channel": _CHANNEL_KEY,
    "host": ["site", "referer_host"],
    "code": ["site", "code"],
}
_SERIES_KEY = ["scope", *_CHANNEL_KEY]
_SLOT_DURATION = dt.timedelta(minutes=5)
_SLOTS_PER_HOUR = dt.timedelta(hours=1) // _SLOT_DURATION
_SLOTS_PER_DAY = 24 * _SLOTS_PER_HOUR
# Maximum number of consecutive quiet slots within a burst.
_MAX_GAP_SLOTS = 1
# A series is suspiciously regular if its variance is below this fraction of the Poisson variance,
# given at least this many active slots and this median number of clicks per slot.
_CLOCKWORK_VARIANCE = 0.25
_CLOCKWORK_SLOTS = 24
_CLOCKWORK_CLICKS = 5
# Priors for scripted traffic: the fraction of bursts that are scripted, and their expected size.
_SCRIPTED_SHARE = 0.003
_SCRIPTED_CLICKS = 20
_SCRIPTED_MULTIPLE = 10


def _clicks_per_slot(messages: DataFrame) -> DataFrame:
    """Count deduplicated donation clicks per channel and five-minute slot."""
    clicked_at = when(has_valid_event_time(), col("event_time")).otherwise(
        col("received_at")
    )
    return (
        parse_valid_events(messages, [DONATION])
        .where(col("site").isNotNull())
        .groupBy(*EVENT_COLUMNS)
        .agg(F.min(clicked_at).alias("at"))
        .groupBy(
            "site",
            empty_to_null(url_host(col("referer"))).alias("referer_host"),
            "code",
            floor(unix_seconds("at") / _SLOT_DURATION.total_seconds()).alias("slot"),
        )
        .agg(
            count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
        )
    )


def _aggregate_by_series(slots: DataFrame) -> DataFrame:
    """Aggregate clicks per series and slot, tracking the minimum and maximum channel hash."""
    scopes = [
        struct(
            lit(scope).alias("scope"),
            *[when(lit(name in keys), col(name)).alias(name) for name in _CHANNEL_KEY],
        )
        for scope, keys in _SCOPES.items()
    ]
    channel_hash = xxhash64(to_json(struct(*_CHANNEL_KEY)))
    value_cols = [
        "slot",
        "n",
        "first",
        "last",
        channel_hash.alias("low"),
        channel_hash.alias("high"),
    ]
    exploded = slots.select(inline(array(*scopes)), *value_cols)
    return exploded.groupBy(*_SERIES_KEY, "slot").agg(*_slot_aggregates())


def _slot_aggregates() -> list[Column]:
    agg_funcs = {"n": F.sum, "first": F.min, "last": F.max, "low": F.min, "high": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _estimate_daily_seasonality(slots: DataFrame) -> tuple[list[float], int]:
    """Return a day's cumulative share of all clicks before each slot, and the observed slot count.

    The estimate uses the number of active sites at each hour, which a script barely affects.
    """
    hour = floor(col("slot") / _SLOTS_PER_HOUR)
    by_hour = slots.select("site", "slot").distinct().groupBy(pmod(hour, lit(24)))
    activity, hours_observed = [1] * 24, [0] * 24
    for hour_of_day, active_sites, days in by_hour.agg(
        count("*"), count_distinct(hour)
    ).collect():
        activity[hour_of_day], hours_observed[hour_of_day] = (
            active_sites / days + 1,
            days,
        )
    total_activity = sum(map(mul, activity, hours_observed)) * _SLOTS_PER_HOUR or 1
    shares = (
        weight / total_activity for weight in activity for _ in range(_SLOTS_PER_HOUR)
    )
    return list(accumulate(shares, initial=0.0)), sum(hours_observed) * _SLOTS_PER_HOUR


def _detect_bursts(series: DataFrame, slots_observed: int) -> DataFrame:
    """Find runs of slots in which a series exceeds its threshold, which is usually zero clicks.

    The threshold is the series' median, or zero if its clicks are too regular to be human.
    """
    series_window = Window.partitionBy(*_SERIES_KEY)
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    by_clicks = series_window.orderBy(desc("n")).rowsBetween(*unbounded_frame)
    median = nth_value("n", slots_observed // 2 + 1).over(by_clicks)
    has_enough_data = (median >= _CLOCKWORK_CLICKS) & (
        count("*").over(series_window) >= _CLOCKWORK_SLOTS
    )
    is_too_regular = has_enough_data & (
        var_pop("n").over(series_window) < _CLOCKWORK_VARIANCE * median
    )
    threshold = zeroifnull(when(~is_too_regular, median))
    gap_slots = col("slot") - lag("slot").over(series_window.orderBy("slot")) - 1
    return (
        series.withColumns(
            {"level": threshold, "series_clicks": F.sum("n").over(series_window)}
        )
        .where(col("n") > col("level"))
        .withColumn("opens", gap_slots > _MAX_GAP_SLOTS)
        .withColumn("burst", count_if("opens").over(series_window.orderBy("slot")))
        .groupBy(*_SERIES_KEY, "series_clicks", "burst")
        .agg(
            *_slot_aggregates(),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
    )


def _log_likelihood(clicks: Column, mean: Column) -> Column:
    """Return log P(clicks | clicks >= 1), using a geometric distribution to allow overdispersion."""
    return (clicks - 1) * log(mean / (1 + mean)) - log1p(mean)


def score_bursts(messages: DataFrame, min_clicks: int = 2) -> DataFrame:
    """Return bursts of at least `min_clicks` with `expected_clicks` and `scripted_probability`.

    `scope` is the series' aggregation level. Host- and code-level bursts are only returned if they
    span multiple channels. Window functions run over a series' slots, so each window partition has
    at most 288 rows per day regardless of traffic.
    """
    slots = materialize(_clicks_per_slot(messages))
    series = materialize(_aggregate_by_series(slots))
    cumulative_shares, slots_observed = _estimate_daily_seasonality(slots)
    site_totals = (
        series.groupBy(*_SERIES_KEY)
        .agg(F.sum("n").alias("n"))
        .groupBy("scope", "site")
        .agg(F.sum("n").alias("site_clicks"), count("*").alias("site_series"))
    )
    is_distinct = (col("scope") == "channel") | (col("low") != col("high"))
    bursts = _detect_bursts(series, slots_observed).where(
        is_distinct & (col("n") >= min_clicks)
    )
    bursts = bursts.withColumnsRenamed(
        {"n": "clicks", "first": "burst_start", "last": "burst_end"}
    )

    def share_before(slot: Column) -> Column:
        intraday_share = get(
            lit(cumulative_shares), pmod(slot, _SLOTS_PER_DAY).cast("int")
        )
        return floor(slot / _SLOTS_PER_DAY) * cumulative_shares[-1] + intraday_share

    # Exclude the whole burst so that a script can't inflate its own baseline. The site's other
    # series provide the prior, with a pseudocount of one click.
    burst_exposure = share_before(col("last_slot") + 2) - share_before(
        col("first_slot") - 1
    )
    prior_mean = (col("site_clicks") - col("series_clicks") + 1) / col("site_series")
    baseline_exposure = greatest(1 - burst_exposure, lit(0)) + 1 / prior_mean
    baseline = (
        (col("series_clicks") - col("clicks") + 1) / baseline_exposure * burst_exposure
    )
    clicks = col("clicks")
    expected = col("expected_clicks")
    log_odds = (
        math.log(_SCRIPTED_SHARE / (1 - _SCRIPTED_SHARE))
        + _log_likelihood(clicks, _SCRIPTED_MULTIPLE * expected + _SCRIPTED_CLICKS)
        - _log_likelihood(clicks, expected)
    )
    return (
        join_totals(bursts, site_totals, ["scope", "site"])
        .select(
            *_SERIES_KEY,
            "burst_start",
            "burst_end",
            "clicks",
            baseline.alias("expected_clicks"),
        )
        .withColumn("scripted_probability", 1 / (1 + exp(-log_odds)))
    )


def detect_donation_abuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the donation click bursts in a snapshot by their probability of being scripted."""
    return score_bursts(filter_by_topics(read_messages(spark, tables_dir)))
