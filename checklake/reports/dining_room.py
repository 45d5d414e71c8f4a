"""Dining room reports: table turnover, peak occupancy and open check aging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.batch_keys import batch_date
from checklake.functions.clock import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    to_epoch_seconds,
    valid_date,
)
from checklake.functions.money import to_cents, money
from checklake.operators.aggregates import summarize
from checklake.operators.running import (
    SLICE_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from checklake.operators.versions import CHECK_ID, get_current_checks
from checklake.sources.dataset import open_bronze, read_check_versions

VISIT_FIELDS = ("clsdFlag", "opnBusDt", "opnUTC", "clsdUTC")


def build_visits(versions_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return closed checks with `opened` and `closed` in epoch seconds, where `closed >= opened`."""
    checks_df = get_current_checks(
        versions_df,
        "locRef",
        "clsdFlag",
        valid_date("opnBusDt").alias("business_date"),
        to_epoch_seconds("opnUTC").alias("opened"),
        to_epoch_seconds("clsdUTC").alias("closed"),
        *columns,
    )
    return checks_df.where("clsdFlag AND closed >= opened").drop("clsdFlag")


def _with_day_slices(df: DataFrame, seconds_column: str) -> DataFrame:
    """Slice rows that are unique per second by day, capping window partitions at 86,400 rows."""
    return df.withColumn(
        SLICE_COLUMN, F.expr(f"{seconds_column} div {SECONDS_PER_DAY}")
    )


def compute_peak_occupancy(versions_df: DataFrame) -> DataFrame:
    """Compute peak concurrent open checks and the earliest peak time per store and business date.

    A check that closes in the same second that another opens does not overlap it.
    """
    group_keys = ["locRef", "business_date"]
    events_df = (
        build_visits(versions_df)
        .where("business_date IS NOT NULL AND closed > opened")
        .selectExpr(*group_keys, "stack(2, opened, 1, closed, -1) AS (moment, step)")
    )
    deltas_df = summarize(
        events_df,
        [*group_keys, "moment"],
        step="sum(step)",
        opening="count_if(step > 0)",
    )
    running_sum_sql = f"sum(step) OVER (PARTITION BY {', '.join(group_keys)}, {SLICE_COLUMN} ORDER BY moment) AS rise"
    slices_df = summarize(
        _with_day_slices(deltas_df, "moment").selectExpr("*", running_sum_sql),
        [*group_keys, SLICE_COLUMN],
        opening="sum(opening)",
        step="sum(step)",
        rise="max(rise)",
        moment="max_by(moment, struct(rise, -moment))",
    )
    # A slice's peak is the number of checks open at its start plus its maximum running sum.
    open_at_start_sql = f"sum(step) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {SLICE_COLUMN}) - step"
    peaks_df = summarize(
        slices_df.selectExpr("*", f"{open_at_start_sql} + rise AS level"),
        group_keys,
        n_checks="sum(opening)",
        peak_open="max(level)",
        peak_at="max_by(moment, struct(level, -moment))",
    )
    return peaks_df.withColumn("peak_at", from_epoch_seconds(F.col("peak_at")))


def peak_open_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of open checks for each store and business date."""
    return compute_peak_occupancy(read_check_versions(spark, data_dir, *VISIT_FIELDS))


def compute_table_turnover(versions_df: DataFrame) -> DataFrame:
    """Compute each table's check count, days in use, exact median duration and occupied time."""
    table_keys = ["locRef", "tblNum"]
    visits_df = build_visits(versions_df, "tblNum").where("tblNum IS NOT NULL")

    # Unpivot dates, durations and start times into (kind, seconds) to process them in one pass.
    unpivoted_df = visits_df.selectExpr(
        *table_keys,
        f"""stack(3,
            'date', unix_date(business_date) * {SECONDS_PER_DAY}L, bigint(NULL),
            'length', closed - opened, bigint(NULL),
            'start', opened, closed
        ) AS (kind, seconds, closed)""",
    )
    counts_df = summarize(
        unpivoted_df,
        [*table_keys, "kind", "seconds"],
        n="count(*)",
        closed="max(closed)",
    )
    ranked_df = with_running_aggregates(
        _with_day_slices(counts_df, "seconds"),
        [*table_keys, "kind"],
        ["seconds"],
        shorter=RunningAggregate("sum", "n"),
        longer=RunningAggregate("sum", "n", "after"),
        taken_until=RunningAggregate("max", "closed"),
    )
    # The median averages the one or two durations with at most half of the visits on either side.
    is_median = "kind = 'length' AND abs(shorter - longer) <= n"
    non_overlapping_seconds = "greatest(closed - greatest(seconds, taken_until), 0)"
    return summarize(
        ranked_df,
        table_keys,
        n_checks="sum(n) FILTER (WHERE kind = 'date')",
        n_days="count(seconds) FILTER (WHERE kind = 'date')",
        median_seconds=f"avg(seconds) FILTER (WHERE {is_median})",
        occupied_seconds=f"sum({non_overlapping_seconds}) FILTER (WHERE kind = 'start')",
    )


def table_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how long each table is in use, counting overlapping time once."""
    return compute_table_turnover(
        read_check_versions(spark, data_dir, *VISIT_FIELDS, "tblNum")
    )


def find_open_checks(versions_df: DataFrame, as_of: Column) -> DataFrame:
    """Find checks whose current version is open, with their age in days on the `as_of` date."""
    checks_df = get_current_checks(
        versions_df,
        "locRef",
        "empNum",
        "clsdFlag",
        valid_date("opnBusDt").alias("business_date"),
        to_cents("balDueTtl").alias("balance_due"),
    )
    return checks_df.where("NOT clsdFlag").select(
        CHECK_ID,
        "locRef",
        "empNum",
        "business_date",
        F.datediff(as_of, "business_date").alias("days_open"),
        money("balance_due"),
    )


def open_check_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checks that are still open as of the latest batch, with their age and balance due."""
    fields = ("clsdFlag", "empNum", "opnBusDt", "balDueTtl")
    latest_date = max(
        map(batch_date, open_bronze(spark, data_dir).batch_keys()), default=None
    )
    return find_open_checks(
        read_check_versions(spark, data_dir, *fields), F.lit(latest_date).cast("date")
    )
