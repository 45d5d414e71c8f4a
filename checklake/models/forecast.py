"""Forecast a week of sales per store as its recent level times its day-of-week seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from checklake.functions.money import money
from checklake.operators.aggregates import summarize
from checklake.reports.sales import (
    SALES_FIELDS,
    STORE_DAY_KEYS,
    sum_cents_per_store_day,
)
from checklake.sources.dataset import read_check_versions
from checklake.sources.scratch import materialize

FIRST_FORECAST_DAY = date(2025, 3, 31)
HORIZON_DAYS = 7

HALF_LIFE_DAYS = 21
# Daily sales are clipped to [median / OUTLIER_RATIO, median * OUTLIER_RATIO] within each store.
OUTLIER_RATIO = 3
# Weight of the chain-wide seasonality prior, in days of a store's own history per weekday.
CHAIN_PRIOR_WEIGHT = 6


def forecast_sales(
    daily_sales: DataFrame, first_day: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast `predicted_sales` per store for `horizon` days from earlier `sales`, given in cents.

    All stores are fitted at once by aggregating over one row per store and day.
    """
    store_window = "PARTITION BY locRef"
    clipped_sales = (
        f"least(greatest(sales, typical / {OUTLIER_RATIO}), typical * {OUTLIER_RATIO})"
    )
    history_df = (
        daily_sales.where(f"business_date < '{first_day}'")
        .selectExpr("*", f"greatest(median(sales) OVER ({store_window}), 1) AS typical")
        .selectExpr(
            "locRef",
            "weekday(business_date) AS weekday",
            f"{clipped_sales} AS sales",
            f"datediff(max(business_date) OVER ({store_window}), business_date) AS age",
        )
        .selectExpr("*", f"greatest(pow(0.5, age / {HALF_LIFE_DAYS}), 1e-9) AS weight")
        .selectExpr(
            "*",
            f"sum(weight * sales) OVER ({store_window}) / sum(weight) OVER ({store_window}) AS level",
        )
    )
    weekday_stats = summarize(
        history_df,
        ["locRef", "weekday"],
        level="max(level)",
        n="sum(weight)",
        sales="sum(weight * sales)",
    )
    chain_factors = summarize(
        weekday_stats, ["weekday"], factor="sum(sales) / sum(n * level)"
    )
    chain_seasonality = chain_factors.selectExpr(
        "map_from_entries(collect_list(struct(weekday, factor)))"
    )

    store_stats = summarize(
        weekday_stats.withColumn("chain", chain_seasonality.scalar()),
        ["locRef"],
        # Deseasonalize so the level is not inflated for a store observed only on weekends.
        level="sum(sales) / sum(n * chain[weekday])",
        own="map_from_entries(collect_list(struct(weekday, struct(n, sales))))",
    ).withColumn("chain", chain_seasonality.scalar())
    horizon_df = store_stats.selectExpr(
        "*",
        f"explode(sequence(DATE '{first_day}', DATE '{first_day}' + {horizon - 1})) AS day",
    ).selectExpr(
        "locRef",
        "day AS business_date",
        "level * coalesce(chain[weekday(day)], 1) AS like_chain",
        "own[weekday(day)] AS seen",
    )
    blended_sales = (
        f"(coalesce(seen.sales, 0) + {CHAIN_PRIOR_WEIGHT} * like_chain) "
        f"/ (coalesce(seen.n, 0) + {CHAIN_PRIOR_WEIGHT})"
    )
    return horizon_df.selectExpr(
        *STORE_DAY_KEYS, f"{blended_sales} / 100 AS predicted_sales"
    )


def store_sales_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return the forecast for the week starting on `first_day`, with actual sales where available."""
    versions = read_check_versions(spark, data_dir, *SALES_FIELDS)
    daily_sales = materialize(
        sum_cents_per_store_day(versions).where("locRef IS NOT NULL"), "store_days"
    )
    joined_df = forecast_sales(daily_sales, first_day).join(
        daily_sales, STORE_DAY_KEYS, "left"
    )
    return joined_df.select(
        *STORE_DAY_KEYS, money("sales", "actual_sales"), "predicted_sales"
    )
