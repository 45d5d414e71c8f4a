"""Reconciliation of check totals and taxes, using only the current version of each check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.lists import array_sum_sql
from checklake.functions.money import (
    to_cents,
    to_cents_sql,
    divide_rounded,
    money,
    sum_cents,
)
from checklake.operators.versions import CHECK_ID, get_current_checks
from checklake.sources.dataset import read_check_versions

TOLERANCE_CENTS = 1


def find_unbalanced_checks(versions_df: DataFrame) -> DataFrame:
    """Find checks whose total differs from lines plus discount, or payments plus balance due."""
    checks_df = get_current_checks(
        versions_df,
        "locRef",
        to_cents("chkTtl").alias("check_total"),
        (sum_cents("detailLines", "aggTtl") + to_cents("dscTtl")).alias(
            "expected_total"
        ),
        (to_cents("payTtl") + to_cents("balDueTtl")).alias("settled"),
    )
    line_gap = "check_total - expected_total"
    payment_gap = "check_total - settled"
    unbalanced_df = checks_df.where(
        f"greatest(abs({line_gap}), abs({payment_gap})) > {TOLERANCE_CENTS}"
    )
    return unbalanced_df.select(
        CHECK_ID,
        "locRef",
        money("check_total"),
        money("expected_total"),
        money(line_gap, "line_gap"),
        money(payment_gap, "payment_gap"),
    )


def check_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open and closed checks that fail reconciliation and need accounting review."""
    fields = ("chkTtl", "dscTtl", "payTtl", "balDueTtl", "detailLines.aggTtl")
    return find_unbalanced_checks(read_check_versions(spark, data_dir, *fields))


def find_unbalanced_taxes(versions_df: DataFrame) -> DataFrame:
    """Find tax entries that are inconsistent with their rate or with the lines they apply to.

    Prices include tax, so the expected amount is `taxable * rate / (100 + rate)`.
    """
    active_taxes = "item.menuItem.activeTaxes"
    trimmed_taxes = rf"regexp_replace({active_taxes}, r'^ +| +\z| *(,) *', '$1')"
    normalized_taxes = (
        f"if(contains({active_taxes}, ' '), {trimmed_taxes}, {active_taxes})"
    )
    is_active = f"find_in_set(string(tax.taxNum), {normalized_taxes}) > 0"
    line_base = array_sum_sql(
        "detailLines", f"if({is_active}, {to_cents_sql('item.aggTtl')}, 0)"
    )
    entry_sql = f"""struct(
        tax IS NOT NULL AS is_entry, tax.taxNum, tax.taxRate AS rate, {line_base} AS line_base,
        {to_cents_sql("tax.txblSlsTtl")} AS taxable, {to_cents_sql("tax.taxCollTtl")} AS collected
    )"""
    entries_df = (
        get_current_checks(
            versions_df, F.expr(f"transform(taxes, tax -> {entry_sql}) AS entries")
        )
        .selectExpr(CHECK_ID, "posexplode(entries) AS (index, entry)")
        .selectExpr(CHECK_ID, "index + 1 AS tax_pos", "entry.*")
        .where("is_entry")
    )
    # Decimal division is slow, so use it only where 64-bit integers would overflow.
    fits_in_long = F.expr("(abs(taxable) + 1d) * rate < 1e18")
    decimal_rate = "CAST(rate AS DECIMAL(19))"
    expected_tax = (
        F.when(F.expr("rate IS NULL OR rate < 0"), None)
        .when(fits_in_long, divide_rounded("taxable * rate", "100 + rate"))
        .otherwise(divide_rounded(f"taxable * {decimal_rate}", f"100 + {decimal_rate}"))
    )
    unbalanced_df = entries_df.withColumn("expected", expected_tax).where(
        f"(abs(expected - collected) <= {TOLERANCE_CENTS}) IS NOT TRUE "
        f"OR abs(line_base - taxable) > {TOLERANCE_CENTS}"
    )
    amounts = map(money, ("taxable", "line_base", "collected", "expected"))
    return unbalanced_df.select(CHECK_ID, "tax_pos", "taxNum", *amounts)


def tax_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tax entries that fail reconciliation and need accounting review."""
    tax_fields = (
        "taxes.taxNum",
        "taxes.taxRate",
        "taxes.txblSlsTtl",
        "taxes.taxCollTtl",
    )
    line_fields = ("detailLines.aggTtl", "detailLines.menuItem.activeTaxes")
    return find_unbalanced_taxes(
        read_check_versions(spark, data_dir, *tax_fields, *line_fields)
    )
