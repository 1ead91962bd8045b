"""Click-through rate (CTR) prediction and ad recommendations for placements."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftright,
    struct,
    try_divide,
)

from footfall.functions.logic import all_not_null, total
from footfall.operators.measures import deduplicate_report
from footfall.operators.ranking import rank_by_buckets, top_k
from footfall.schemas import DAILY_AD_ROTATION
from footfall.scratch import materialize, materialize_with_metrics
from footfall.sources.snapshot import SNAPSHOT_DATE, read_table

_PLACEMENT_KEY = ["site_id", "placement_id"]
# Keys of each model factor, coarse to fine, and the strength of its prior of 1 in pseudo-clicks.
_PRIOR_CLICKS = {
    ("placement_id",): 5,
    ("ad_id",): 5,
    ("placement_id", "ad_id"): 50,
    ("site_id", "placement_id"): 50,
    ("site_id", "placement_id", "ad_id"): 100,
}
_MIN_RATE = 1e-6


@dataclass(frozen=True)
class ClickModel:
    """Multiplicative CTR model: the overall rate times factors for placement, ad and interactions.

    Each factor is a gamma-Poisson estimate of observed clicks over the clicks expected from the
    coarser factors, so it shrinks toward 1 on sparse data and is 1 for unseen keys. Factors are
    stored as DataFrames and applied with joins, so the model size is not limited.
    """

    overall_rate: float
    factors: tuple[tuple[Sequence[str], DataFrame], ...] = ()

    @classmethod
    def fit(cls, daily_counts: DataFrame) -> ClickModel:
        """Fit the model on rows with site, placement, ad, `impression_count` and `click_count`."""
        ad_totals, metrics = materialize_with_metrics(
            daily_counts.groupBy(*_PLACEMENT_KEY, "ad_id").agg(
                F.sum("impression_count").alias("shown"),
                F.sum("click_count").alias("clicked"),
            ),
            shown=total("shown"),
            clicked=total("clicked"),
        )
        model = cls((metrics["clicked"] + 0.5) / (metrics["shown"] + 1))
        expected_clicks = F.sum(col("shown") * col("predicted_rate"))
        for keys, prior in _PRIOR_CLICKS.items():
            factor = ((F.sum("clicked") + prior) / (expected_clicks + prior)).alias(
                "factor"
            )
            factor_df = materialize(model.predict(ad_totals).groupBy(*keys).agg(factor))
            model = cls(model.overall_rate, (*model.factors, (keys, factor_df)))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted_rate` between 0 and 1, using the factors whose keys are in `df`."""
        rate = col("predicted_rate")
        scored = df.withColumn("predicted_rate", lit(self.overall_rate))
        columns = scored.columns
        for keys, factor_df in self.factors:
            if set(keys) <= set(columns):
                scored = (
                    scored.join(factor_df, list(keys), "left")
                    .withColumn("predicted_rate", rate * coalesce("factor", lit(1.0)))
                    .select(*columns)
                )
        clipped_rate = least(greatest(rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
        return scored.withColumn("predicted_rate", clipped_rate)


def filter_valid_days(daily_ad_rotation: DataFrame) -> DataFrame:
    """Deduplicate the report and keep rows with impressions > 0 and 0 <= clicks <= impressions."""
    impressions = col("impression_count")
    return deduplicate_report(daily_ad_rotation, DAILY_AD_ROTATION).where(
        (impressions > 0) & col("click_count").between(0, impressions)
    )


def held_out_click_rates(
    daily_ad_rotation: DataFrame, held_out_from: dt.date
) -> DataFrame:
    """Return each ad's held-out impressions and clicks with the CTR predicted from earlier days."""
    daily_counts = filter_valid_days(daily_ad_rotation)
    model = ClickModel.fit(daily_counts.where(col("traffic_date") < held_out_from))
    held_out = (
        daily_counts.where(col("traffic_date") >= held_out_from)
        .groupBy("application_id", *_PLACEMENT_KEY, "ad_id")
        .agg(
            F.sum("impression_count").alias("impressions"),
            F.sum("click_count").alias("click_total"),
        )
    )
    return model.predict(held_out)


def _top_k_unseen(
    seen: DataFrame, group_keys: list[str], candidates: DataFrame, k: int
) -> DataFrame:
    """Return the `k` unseen candidates with the highest predicted CTR for each group in `seen`.

    If a group has seen n ads, its results are among the top n + k candidates, so it is joined to
    those ranks only rather than to every candidate.
    """
    candidate_keys = [key for key in group_keys if key in candidates.columns]
    # All ads without training data share one rate, so ties are bucketed by ad ID range.
    coarse_bucket = floor(-1_000 * log("predicted_rate"))
    fine_bucket = struct(-col("predicted_rate"), shiftright("ad_id", 12))
    ranked = rank_by_buckets(
        candidates, candidate_keys, [coarse_bucket, fine_bucket], ["ad_id"]
    )
    required_ranks = (
        seen.groupBy(*group_keys)
        .count()
        .select(*group_keys, explode(sequence(lit(1), col("count") + k)).alias("rank"))
    )
    unseen = required_ranks.join(ranked, [*candidate_keys, "rank"]).join(
        seen, [*group_keys, "ad_id"], "left_anti"
    )
    return top_k(unseen, group_keys, ["rank"], k).select(
        *group_keys, "position", "ad_id"
    )


def recommend_ads(daily_ad_rotation: DataFrame, k: int = 3) -> DataFrame:
    """Recommend the top `k` ads by predicted CTR that each site placement has never shown.

    `rotation_rate` is the observed CTR of the placement's current ads, and `lift` is the predicted
    CTR divided by it. An ad with a lift above 1 is expected to increase the placement's clicks.
    """
    daily_counts = filter_valid_days(daily_ad_rotation)
    model = ClickModel.fit(daily_counts)
    placement_ads = daily_ad_rotation.select(*_PLACEMENT_KEY, "ad_id").where(
        all_not_null([*_PLACEMENT_KEY, "ad_id"])
    )
    shown_ads = materialize(placement_ads.distinct())

    seen_pairs = shown_ads.select("placement_id", "ad_id").distinct()
    scored_ads = model.predict(shown_ads.select("ad_id").distinct())
    unseen_pairs = _top_k_unseen(seen_pairs, ["placement_id"], scored_ads, k).drop(
        "position"
    )
    candidates = materialize(model.predict(seen_pairs.unionByName(unseen_pairs)))

    rotation_rate = F.sum("click_count") / F.sum("impression_count")
    return (
        model.predict(_top_k_unseen(shown_ads, _PLACEMENT_KEY, candidates, k))
        .join(
            daily_counts.groupBy(*_PLACEMENT_KEY).agg(
                rotation_rate.alias("rotation_rate")
            ),
            _PLACEMENT_KEY,
            "left",
        )
        .withColumn("lift", try_divide("predicted_rate", "rotation_rate"))
    )


def predict_ad_click_rate(
    spark: SparkSession,
    tables_dir: str,
    held_out_from: dt.date = SNAPSHOT_DATE - dt.timedelta(days=6),
) -> DataFrame:
    """Predict ad CTRs for a snapshot's last week, training on the preceding weeks."""
    return held_out_click_rates(
        read_table(spark, tables_dir, "daily_ad_rotation"), held_out_from
    )


def recommend_placement_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend three ads to add to the rotation of each site placement in a snapshot."""
    return recommend_ads(read_table(spark, tables_dir, "daily_ad_rotation"))
