"""Predict how long a check stays open from features available at order time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.clock import clock_time
from checklake.functions.lists import array_length
from checklake.operators.aggregates import summarize
from checklake.operators.lookup import join_lookup_table
from checklake.operators.versions import CHECK_ID
from checklake.reports.dining_room import VISIT_FIELDS, build_visits
from checklake.session import create_report_df
from checklake.sources.dataset import read_check_versions
from checklake.sources.scratch import materialize, new_scratch_folder

FIRST_SCORED_DAY = date(2025, 3, 31)

NUM_HASHED_FEATURES = 1024
RIDGE_PENALTY = 0.002
# Added as one training row with null features, so a chain with no history still gets a prediction.
PRIOR_MINUTES = 45.0
# Shrinkage strength: a store's correction is halved when it is estimated from this many checks.
STORE_PRIOR_CHECKS = 20

# Party size, order size and hour affect dine-in and takeaway orders differently, so each is crossed
# with the order type. Null is treated as its own category.
_CATEGORICAL_FEATURES = {
    "order_type": "otNum",
    "centre": "rvcNum",
    "party": "otNum, if(gstCnt > 8, 8, gstCnt)",
    "order_size": "otNum, least(n_lines, 12)",
    "time_of_day": "otNum, hour(opened_local) div 3",
}
_STORE_GROUP_KEYS = ["locRef", "otNum"]


@dataclass(frozen=True)
class DurationModel:
    """A chain-wide ridge regression on log minutes, with a residual correction per store and order type.

    Both are fitted by aggregation. The regression's sufficient statistics have a fixed size and the
    corrections are a DataFrame, so driver memory does not grow with the number of checks or stores.
    """

    regression: PipelineModel
    corrections: DataFrame

    @classmethod
    def fit(cls, visits: DataFrame) -> DurationModel:
        prior_df = create_report_df(
            visits.sparkSession, [(PRIOR_MINUTES,)], "actual_minutes double"
        )
        train_df = _with_categorical_features(
            visits.unionByName(prior_df, allowMissingColumns=True)
        ).withColumn("label", F.log1p("actual_minutes"))
        hasher = FeatureHasher(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        ridge = LinearRegression(
            regParam=RIDGE_PENALTY, standardization=False, solver="normal"
        )
        regression = Pipeline(stages=[hasher, ridge]).fit(train_df)
        corrections = summarize(
            regression.transform(train_df),
            _STORE_GROUP_KEYS,
            correction=f"sum(label - prediction) / (count(*) + {STORE_PRIOR_CHECKS})",
        )
        return cls(regression, corrections)

    def save(self, location: str) -> None:
        self.regression.save(f"{location}/regression")
        self.corrections.write.parquet(f"{location}/corrections")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> DurationModel:
        regression = PipelineModel.load(f"{location}/regression")
        return cls(regression, spark.read.parquet(f"{location}/corrections"))

    def predict(self, visits: DataFrame) -> DataFrame:
        """Add `predicted_minutes`. Unseen stores fall back to the chain-wide prediction."""
        scored_df = self.regression.transform(_with_categorical_features(visits))
        joined_df = join_lookup_table(
            scored_df, self.corrections, _STORE_GROUP_KEYS, CHECK_ID
        )
        minutes_sql = "greatest(expm1(prediction + coalesce(correction, 0)), 0) AS predicted_minutes"
        return joined_df.selectExpr(*visits.columns, minutes_sql)


def _with_categorical_features(visits: DataFrame) -> DataFrame:
    feature_exprs = (
        f"string(array({inputs})) AS {name}"
        for name, inputs in _CATEGORICAL_FEATURES.items()
    )
    return visits.selectExpr("*", *feature_exprs)


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read closed checks with their `actual_minutes` and the model's input columns."""
    feature_fields = ("gstCnt", "otNum", "rvcNum")
    fields = (*VISIT_FIELDS, *feature_fields, "opnLcl", "detailLines.lineNum")
    visits = build_visits(
        read_check_versions(spark, data_dir, *fields),
        *feature_fields,
        clock_time("opnLcl").alias("opened_local"),
        array_length("detailLines").alias("n_lines"),
    )
    labeled_df = visits.withColumn("actual_minutes", F.expr("(closed - opened) / 60"))
    return labeled_df.where("business_date IS NOT NULL").drop("opened", "closed")


def check_duration_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_scored_day: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on checks before `first_scored_day`, save the model, and score the remaining checks."""
    location = location or new_scratch_folder(spark, "duration_model")
    visits = materialize(read_visits(spark, data_dir), "visits")
    is_train = F.col("business_date") < first_scored_day
    DurationModel.fit(visits.where(is_train)).save(location)
    scored_df = DurationModel.load(spark, location).predict(visits.where(~is_train))
    return scored_df.select(CHECK_ID, "actual_minutes", "predicted_minutes")
