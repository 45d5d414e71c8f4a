"""Cluster stores into segments by their mix of order times and order types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.clock import clock_time
from checklake.operators.aggregates import summarize
from checklake.operators.versions import get_current_checks
from checklake.sources.dataset import read_check_versions
from checklake.sources.scratch import materialize

NUM_SEGMENTS = 4
MIN_CHECKS = 10
MAX_ITERATIONS = 1000
# Far above floating-point noise from summation order, and far below the centroid shift caused by
# reassigning one store.
CONVERGENCE_TOLERANCE = 1e-10
SEEDS = range(20)

# Each feature is the share of a store's checks that meet a condition on local hour or order type.
SHARE_CONDITIONS = {
    "lunch_share": "hour BETWEEN 9 AND 14",
    "dinner_share": "hour BETWEEN 18 AND 21",
    "night_share": "hour >= 22 OR hour <= 8",
    "dine_in_share": "otNum = 1",
    "delivery_share": "otNum = 3",
}


def build_store_profiles(
    versions: DataFrame, min_checks: int = MIN_CHECKS
) -> DataFrame:
    """Compute share features for stores with at least `min_checks` checks with a valid local open time."""
    hour = F.hour(clock_time("opnLcl")).alias("hour")
    checks = get_current_checks(versions, "locRef", "otNum", hour)
    profiles = summarize(
        checks.where("locRef IS NOT NULL AND hour IS NOT NULL"),
        ["locRef"],
        n_checks="count(*)",
        **{
            name: f"count_if({condition}) / count(*)"
            for name, condition in SHARE_CONDITIONS.items()
        },
    )
    return profiles.where(f"n_checks >= {min_checks}")


def assign_segments(profiles: DataFrame, n_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each store's k-means `segment`, trying seeds until a run converges with no empty cluster."""
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*SHARE_CONDITIONS))
    )
    k = profiles.select(*SHARE_CONDITIONS).distinct().limit(n_segments).count()
    if k < 2:
        return profiles.withColumn("segment", F.lit(0))
    for seed in SEEDS:
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=k,
            tol=CONVERGENCE_TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        model = kmeans.setPredictionCol("segment").fit(features_df)
        if model.summary.numIter < MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"No start led to {k} stable segments")


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into up to four segments by order time and order type."""
    profiles = build_store_profiles(
        read_check_versions(spark, data_dir, "opnLcl", "otNum")
    )
    return assign_segments(materialize(profiles, "store_profiles"))
