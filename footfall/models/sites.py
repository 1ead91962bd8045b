"""Site models: clustering by measure shares and regression of donations on sessions."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    try_divide,
    when,
)

from footfall.operators.measures import clean_traffic
from footfall.scratch import materialize
from footfall.session import run_concurrently
from footfall.sources.snapshot import read_table

_SHARES = {
    "session_share": "session_count",
    "donation_share": "donation_count",
    "tab_share": "tab_session_count",
    "registration_share": "registration_count",
}
_EPSILON = 1e-9


def segment_sites(daily_traffic: DataFrame, k: int = 4, num_runs: int = 3) -> DataFrame:
    """Compute each active site's shares of four measures and assign a k-means `segment` from them.

    k-means can converge to a poor local optimum, so the best of `num_runs` seeded runs is used.
    """
    measure_total = sum(map(col, _SHARES.values()))
    profiles = materialize(
        clean_traffic(daily_traffic)
        .groupBy("site_id")
        .agg(*[F.sum(measure).alias(measure) for measure in _SHARES.values()])
        .where(measure_total > 0)
        .select(
            "site_id",
            *[
                (col(measure) / measure_total).alias(name)
                for name, measure in _SHARES.items()
            ],
        )
    )
    features = array(*_SHARES)
    distinct_points = sorted(
        point for (point,) in profiles.select(features).distinct().take(k + 1)
    )
    if len(distinct_points) <= k:
        # MLlib fails with fewer distinct points than clusters, so give each point its own segment.
        position = array_position(
            lit(distinct_points).cast("array<array<double>>"), features
        )
        return profiles.withColumn("segment", (position - 1).cast("int"))

    profiles = profiles.withColumn("features", array_to_vector(features))
    estimators = [
        KMeans(
            k=k,
            initSteps=k + 1,
            maxIter=100,
            tol=1e-6,
            seed=seed,
            predictionCol="segment",
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession, [partial(kmeans.fit, profiles) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("features")


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def donation_response(daily_traffic: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily donations on sessions per site, with its R-squared.

    The sums use exact integer arithmetic, so a constant series is detected and yields null.
    """
    x, y = (
        col(name).cast("decimal(19,0)") for name in ("session_count", "donation_count")
    )

    def co_moment(left: Column, right: Column) -> Column:
        return (count("*") * F.sum(left * right) - F.sum(left) * F.sum(right)).cast(
            "double"
        )

    slope = try_divide(co_moment(x, y), co_moment(x, x))
    fit_stats = {
        "slope": slope,
        "intercept": avg("donation_count") - slope * avg("session_count"),
        "r_squared": slope * try_divide(co_moment(x, y), co_moment(y, y)),
    }
    return (
        clean_traffic(daily_traffic)
        .groupBy("site_id")
        .agg(
            count("*").alias("observations"),
            *[_snap_to_zero(value).alias(name) for name, value in fit_stats.items()],
        )
    )


def cluster_site_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster a snapshot's sites into four segments by their measure shares."""
    return segment_sites(read_table(spark, tables_dir, "daily_traffic"))


def fit_donation_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the marginal donations per session for each site in a snapshot."""
    return donation_response(read_table(spark, tables_dir, "daily_traffic"))
