"""Traffic source attribution from an event's referer and campaign code.

The model is a rule list that backs off from specific to general features. A feature becomes a rule
if one source has a clear lead among the labelled events with that feature, and each event gets the
source of its most specific matching rule. Rules are stored as a DataFrame, so there is no limit on
the number of features or sources.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sqrt,
    when,
    xxhash64,
)

from footfall.functions.text import ascii_lower, normalize_campaign_code, empty_to_null
from footfall.functions.urls import url_host
from footfall.operators.joins import join_null_safe, join_totals
from footfall.operators.ranking import top_k
from footfall.schemas import EVENT_COLUMNS
from footfall.scratch import materialize
from footfall.sources.snapshot import SNAPSHOT_DATE, read_table

_CASE_KEY = ["host", "code"]
# Minimum lead over the runner-up source, in standard deviations, required to create a rule.
_MIN_MARGIN = 2.0


def _host_pattern(host: Column) -> Column:
    """Mask the second-level domain and digits, so 'mail.one.test' matches 'mail.two.test'."""
    domain_lookahead = r"(?=[^.]*\.[^.]*\z)"
    return regexp_replace(
        regexp_replace(host, f"[a-z]++{domain_lookahead}", "a"), "[0-9]+", "9"
    )


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode `host` and `code` into one row per feature hash and `level` (0 is most specific)."""
    with_patterns = df.withColumns(
        {
            "host_shape": _host_pattern(col("host")),
            "code_kind": regexp_replace(
                normalize_campaign_code(col("code")), "[0-9]+", "9"
            ),
        }
    )
    features = [
        ("host", "code"),
        ("host", "code_kind"),
        ("host_shape", "code_kind"),
        ("host",),
        ("host_shape",),
        ("code_kind",),
    ]
    hashes = array(*[xxhash64(*feature) for feature in features])
    return with_patterns.select(*df.columns, posexplode(hashes).alias("level", "clue"))


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn attribution rules from `events` counts per `host`, `code` and `label`."""
    feature_keys = ["level", "clue"]
    votes = (
        _explode_features(examples)
        .groupBy(*feature_keys, "label")
        .agg(F.sum("events").alias("votes"))
    )
    margin = 2 * F.max("votes") - F.sum("votes")
    return (
        top_k(votes, feature_keys, [desc("votes"), "label"], 2)
        .groupBy(*feature_keys)
        .agg(
            min_by("label", "position").alias("ruled_source"),
            (margin >= _MIN_MARGIN * sqrt(F.sum("votes"))).alias("clear"),
        )
        .where("clear")
        .drop("clear")
    )


def infer_sources(events: DataFrame, trained_before: dt.date) -> DataFrame:
    """Count the unlabelled events and predict the source for each code and referer.

    The model is trained only on events dated before `trained_before`. If no rule matches, the
    prediction falls back to the most common source in the training data.
    """
    source = empty_to_null(ascii_lower(col("source")))
    label = when(col("event_date") < trained_before, source).alias("label")
    # Hosts never contain "/", so this sentinel separates a missing referer from one with no host.
    host = coalesce(url_host(col("referer")), lit("/"))
    counts = materialize(
        events.select(*EVENT_COLUMNS)
        .distinct()
        .groupBy("code", "referer", label)
        .agg(count("*").alias("events"), count_if(source.isNull()).alias("unlabelled"))
        .withColumn("host", host)
    )
    labelled = counts.where(col("label").isNotNull())
    event_total = F.sum("events").alias("events")
    rules = learn_rules(labelled.groupBy(*_CASE_KEY, "label").agg(event_total))
    most_common = (
        labelled.groupBy("label")
        .agg(event_total)
        .orderBy(desc("events"), "label")
        .first()
    )
    fallback = lit(most_common and most_common.label).cast("string")

    matched_level = when(col("ruled_source").isNotNull(), col("level"))
    features = _explode_features(counts.select(*_CASE_KEY).distinct())
    predictions = (
        join_totals(features, rules, ["level", "clue"], "left")
        .groupBy(*_CASE_KEY)
        .agg(
            coalesce(min_by("ruled_source", matched_level), fallback).alias(
                "predicted_source"
            )
        )
    )
    unlabelled_counts = counts.groupBy(*_CASE_KEY, "referer").agg(
        F.sum("unlabelled").alias("unlabelled_events")
    )
    return join_null_safe(unlabelled_counts, predictions, _CASE_KEY).drop("host")


def infer_traffic_source(
    spark: SparkSession,
    tables_dir: str,
    trained_before: dt.date = SNAPSHOT_DATE - dt.timedelta(days=6),
) -> DataFrame:
    """Predict the source per code and referer, training on data before the snapshot's last week."""
    return infer_sources(read_table(spark, tables_dir, "ui_events"), trained_before)
