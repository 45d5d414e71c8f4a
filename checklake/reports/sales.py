"""Sales by store, day, hour, revenue centre and employee.

Every report deduplicates checks or lines to their current version and sums amounts in integer
cents. Store identifiers are not normalized, and null stores form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.clock import clock_time, valid_date
from checklake.functions.conversion import convert
from checklake.functions.fields import Field
from checklake.functions.lists import array_length
from checklake.functions.money import to_cents, money, sum_cents
from checklake.operators.aggregates import summarize
from checklake.operators.versions import CHECK_ID, get_current_checks, get_latest_rows
from checklake.schemas import BIGINT, DETAIL_LINES, GUEST_CHECKS
from checklake.sources.dataset import read_check_versions, read_silver
from checklake.sources.scratch import new_scratch_folder, write_table

STORE_DAY_KEYS = ["locRef", "business_date"]
SALES_FIELDS = ("clsdFlag", "opnBusDt", "chkTtl")


def get_closed_checks(versions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the checks whose current version is closed and has a valid `business_date`."""
    business_date = valid_date("opnBusDt").alias("business_date")
    current_checks = get_current_checks(
        versions, "locRef", "clsdFlag", business_date, *columns
    )
    return current_checks.where("clsdFlag AND business_date IS NOT NULL").drop(
        "clsdFlag"
    )


def sum_cents_per_store_day(versions: DataFrame) -> DataFrame:
    """Return `sales` in cents for each store and business date that has closed checks."""
    checks = get_closed_checks(versions, to_cents("chkTtl").alias("total"))
    return summarize(checks, STORE_DAY_KEYS, sales="sum(total)")


def aggregate_daily_store_sales(versions: DataFrame) -> DataFrame:
    """Aggregate checks, guests, lines, sales, discounts and tax by store and business date."""
    checks = get_closed_checks(
        versions,
        "gstCnt",
        array_length("detailLines").alias("lines"),
        to_cents("chkTtl").alias("total"),
        to_cents("dscTtl").alias("discount"),
        sum_cents("taxes", "taxCollTtl").alias("tax"),
    )
    daily_totals = summarize(
        checks,
        STORE_DAY_KEYS,
        n_checks="count(*)",
        n_guests="coalesce(sum(gstCnt), 0)",
        n_lines="sum(lines)",
        net_sales="sum(total)",
        discounts="sum(discount)",
        tax_collected="sum(tax)",
    )
    return daily_totals.select(
        *STORE_DAY_KEYS,
        "n_checks",
        "n_guests",
        "n_lines",
        *map(money, ("net_sales", "discounts", "tax_collected")),
        F.expr("net_sales / 100 / n_checks AS avg_check"),
    )


def daily_store_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the daily sales table, partitioned by business date."""
    fields = (
        *SALES_FIELDS,
        "gstCnt",
        "dscTtl",
        "taxes.taxCollTtl",
        "detailLines.lineNum",
    )
    daily_sales = aggregate_daily_store_sales(
        read_check_versions(spark, data_dir, *fields)
    )
    return write_table(
        daily_sales,
        location or new_scratch_folder(spark, "daily_sales"),
        "business_date",
    )


def compute_sales_trend(versions: DataFrame) -> DataFrame:
    """Return zero-filled daily sales per store, with rolling 7-day and month-to-date totals.

    The windows run over one row per store and day, so their size is bounded by the date range.
    """
    store_window = "PARTITION BY locRef ORDER BY business_date"
    month_window = (
        "PARTITION BY locRef, trunc(business_date, 'month') ORDER BY business_date"
    )
    gap_filled_sales = (
        sum_cents_per_store_day(versions)
        .selectExpr("*", f"lead(business_date) OVER ({store_window}) AS next_day")
        .selectExpr(
            "*",
            "explode(sequence(business_date, coalesce(next_day - 1, business_date))) AS day",
        )
        .selectExpr(
            "locRef",
            "day AS business_date",
            "if(day = business_date, sales, 0) AS sales",
        )
    )
    return gap_filled_sales.select(
        *STORE_DAY_KEYS,
        money("sales", "net_sales"),
        money(f"sum(sales) OVER ({store_window} ROWS 6 PRECEDING)", "sales_7d"),
        money(f"sales - lag(sales, 7) OVER ({store_window})", "week_change"),
        money(f"sum(sales) OVER ({month_window})", "month_to_date"),
    )


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's rolling 7-day sales and week-over-week change in daily sales."""
    return compute_sales_trend(read_check_versions(spark, data_dir, *SALES_FIELDS))


def aggregate_hourly_demand(versions: DataFrame) -> DataFrame:
    """Aggregate open and closed checks by store, local weekday (1 is Monday) and hour opened."""
    checks = get_current_checks(
        versions,
        "locRef",
        "gstCnt",
        clock_time("opnLcl").alias("opened"),
        to_cents("chkTtl").alias("total"),
    ).where("opened IS NOT NULL")
    hourly_totals = summarize(
        checks,
        ["locRef", F.expr("date(opened) AS day"), F.expr("hour(opened) AS hour")],
        n="count(*)",
        guests="sum(gstCnt)",
        total="sum(total)",
    )
    weekday_hour_totals = summarize(
        hourly_totals,
        ["locRef", F.expr("weekday(day) + 1 AS weekday"), "hour"],
        n_checks="sum(n)",
        n_days="count(*)",
        n_guests="coalesce(sum(guests), 0)",
        sales="sum(total)",
    )
    check_share = F.expr("n_checks / sum(n_checks) OVER (PARTITION BY locRef)")
    return weekday_hour_totals.withColumns(
        {"sales": money("sales"), "check_share": check_share}
    )


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's demand by weekday and hour, for staff planning."""
    return aggregate_hourly_demand(
        read_check_versions(spark, data_dir, "opnLcl", "gstCnt", "chkTtl")
    )


def build_sales_rollup(history: DataFrame) -> DataFrame:
    """Roll up closed checks by date, revenue centre and order type (level 0 to grand total, 3)."""
    required_columns = (
        "clsdFlag",
        "opnBusDt",
        "rvcNum",
        "otNum",
        "gstCnt",
        "chkTtl",
        "dscTtl",
    )
    group_keys = ["business_date", "rvcNum", "otNum"]
    checks = (
        get_latest_rows(history, CHECK_ID, "lastUpdatedUTC", required_columns)
        .withColumns(
            {
                "business_date": valid_date("opnBusDt"),
                "total": to_cents("chkTtl"),
                "discount": to_cents("dscTtl"),
                # May be a string after a schema migration; values such as "2+1" become null.
                "gstCnt": F.expr(
                    convert(Field.row(history.schema).child("gstCnt"), BIGINT).value
                ),
            }
        )
        .where("clsdFlag AND business_date IS NOT NULL")
    )
    base_totals = summarize(
        checks,
        group_keys,
        n="count(*)",
        guests="sum(gstCnt)",
        total="sum(total)",
        off="sum(discount)",
    )
    # Spark's rollup returns no rows for empty input. A zero-count row guarantees the grand total.
    placeholder_row = history.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS n"
    )
    rollup_totals = (
        base_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*group_keys)
        .agg(
            F.expr("bit_count(grouping_id()) AS level"),
            F.expr("sum(n) AS n_checks"),
            F.expr("coalesce(sum(guests), 0) AS n_guests"),
            money("coalesce(sum(total), 0)", "net_sales"),
            money("coalesce(sum(off), 0)", "discounts"),
        )
    )
    return rollup_totals.where(f"n_checks > 0 OR level = {len(group_keys)}").select(
        "level", *group_keys, "n_checks", "n_guests", "net_sales", "discounts"
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales from Silver with subtotals and a grand total."""
    return build_sales_rollup(read_silver(spark, data_dir, GUEST_CHECKS))


def aggregate_employee_sales(history: DataFrame) -> DataFrame:
    """Aggregate lines, days worked, sales and cancellations (negative quantities) by employee."""
    required_columns = ("busDt", "aggTtl", "aggQty", "chkEmpId")
    lines = get_latest_rows(
        history, "guestCheckLineItemId", "lastUpdateUTC", required_columns
    )
    daily_totals = summarize(
        lines.withColumn("total", to_cents("aggTtl")),
        ["chkEmpId", "busDt"],
        n="count(*)",
        cancelled="count_if(aggQty < 0)",
        lost="sum(if(aggQty < 0, total, 0))",
        total="sum(total)",
    )
    employee_totals = summarize(
        daily_totals.withColumn("day", valid_date("busDt")),
        ["chkEmpId"],
        n_lines="sum(n)",
        n_days="count(day)",
        n_cancelled="sum(cancelled)",
        cancelled_amount="sum(lost)",
        net_sales="sum(total)",
    )
    return employee_totals.withColumns(
        {
            "cancelled_amount": money("cancelled_amount"),
            "net_sales": money("net_sales"),
            "cancel_rate": F.expr("n_cancelled / n_lines"),
        }
    )


def employee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and cancellations per employee from Silver's `detail_lines` table."""
    return aggregate_employee_sales(read_silver(spark, data_dir, DETAIL_LINES))


def aggregate_monthly_store_taxes(versions: DataFrame) -> DataFrame:
    """Aggregate taxable sales and tax collected on closed checks by store, month, tax and rate."""
    group_keys = ["locRef", "month", "taxNum", "taxRate"]
    tax_entries = (
        get_closed_checks(versions, "taxes")
        .withColumn("tax", F.explode("taxes"))
        .where("tax IS NOT NULL")
        .select(
            CHECK_ID,
            "locRef",
            F.trunc("business_date", "month").alias("month"),
            "tax.taxNum",
            "tax.taxRate",
            to_cents("tax.txblSlsTtl").alias("taxable"),
            to_cents("tax.taxCollTtl").alias("collected"),
        )
    )
    # The rows are still partitioned by check, so counting distinct checks needs no extra shuffle.
    per_check = summarize(
        tax_entries, [CHECK_ID, *group_keys], base="sum(taxable)", tax="sum(collected)"
    )
    totals = summarize(
        per_check, group_keys, n_checks="count(*)", base="sum(base)", tax="sum(tax)"
    )
    return totals.select(
        *group_keys,
        "n_checks",
        money("base", "taxable_sales"),
        money("tax", "tax_collected"),
        money("base - tax", "sales_net_of_tax"),
    )


def tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals for each store's tax filing."""
    tax_fields = (
        "taxes.taxNum",
        "taxes.taxRate",
        "taxes.txblSlsTtl",
        "taxes.taxCollTtl",
    )
    versions = read_check_versions(spark, data_dir, "clsdFlag", "opnBusDt", *tax_fields)
    return aggregate_monthly_store_taxes(versions)
