"""Menu reports: best sellers, price history and the item dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.clock import valid_date
from checklake.functions.money import to_cents, divide_rounded, is_finite, money
from checklake.operators.aggregates import summarize
from checklake.operators.versions import CHECK_ID, get_current_checks
from checklake.schemas import MENU_ITEMS
from checklake.sources.dataset import read_check_versions, read_silver
from checklake.sources.scratch import new_scratch_folder, write_table

NUM_BEST_SELLERS = 10

_LINE_FIELDS = (
    "detailLines.aggQty",
    "detailLines.aggTtl",
    "detailLines.menuItem.miNum",
)


def rank_best_sellers(
    versions: DataFrame, n_items: int = NUM_BEST_SELLERS
) -> DataFrame:
    """Return each store's top items by net sales on closed checks, excluding modifiers."""
    lines = (
        get_current_checks(versions, "locRef", "clsdFlag", "detailLines")
        .where("clsdFlag")
        .selectExpr(CHECK_ID, "locRef", "inline(detailLines)")
        .where("menuItem.miNum IS NOT NULL AND menuItem.modFlag IS NOT TRUE")
        .select(
            CHECK_ID,
            "locRef",
            "menuItem.miNum",
            "aggQty",
            to_cents("aggTtl").alias("total"),
        )
    )
    # The rows are still partitioned by check, so counting distinct checks needs no extra shuffle.
    per_check = summarize(
        lines, [CHECK_ID, "locRef", "miNum"], total="sum(total)", n="sum(aggQty)"
    )
    item_totals = summarize(
        per_check,
        ["locRef", "miNum"],
        net_sales="sum(total)",
        quantity="coalesce(sum(n), 0)",
        n_checks="count(*)",
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY locRef ORDER BY net_sales DESC, miNum)"
    )
    top_items = item_totals.withColumn("item_rank", rank).where(
        f"item_rank <= {n_items}"
    )
    return top_items.select(
        "locRef", "item_rank", "miNum", money("net_sales"), "quantity", "n_checks"
    )


def top_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items for each store."""
    fields = ("clsdFlag", *_LINE_FIELDS, "detailLines.menuItem.modFlag")
    return rank_best_sellers(read_check_versions(spark, data_dir, *fields))


def build_price_periods(versions: DataFrame) -> DataFrame:
    """Return the date ranges with a constant unit price, per item and price level.

    The daily price is the mode across lines, with ties going to the lowest price, so a single
    outlier does not start a new period. Days without sales do not end a period.
    """
    item_keys = ["miNum", "prcLvl"]
    lines = (
        get_current_checks(versions, "detailLines")
        .selectExpr("inline(detailLines)")
        .select(
            "menuItem.*", "busDt", "aggQty", "aggTtl", to_cents("aggTtl").alias("total")
        )
        .where("miNum IS NOT NULL AND prcLvl IS NOT NULL AND aggQty > 0")
        .where(is_finite("aggTtl"))
        .withColumn("price", divide_rounded("total", "aggQty"))
    )
    price_counts = summarize(lines, [*item_keys, "busDt", "price"], n="count(*)")
    daily_prices = summarize(
        price_counts.withColumn("day", valid_date("busDt")).where("day IS NOT NULL"),
        [*item_keys, "day"],
        price="min_by(price, struct(-n, price))",
    )
    item_window = "PARTITION BY miNum, prcLvl ORDER BY day"
    changes = daily_prices.selectExpr(
        "*", f"price IS DISTINCT FROM lag(price) OVER ({item_window}) AS changed"
    )
    periods = summarize(
        changes.selectExpr("*", f"count_if(changed) OVER ({item_window}) AS period"),
        [*item_keys, "period", "price"],
        first_day="min(day)",
        last_day="max(day)",
        n_days="count(*)",
    )
    return periods.select(
        *item_keys, "first_day", "last_day", money("price", "unit_price"), "n_days"
    )


def menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price history, derived from its order lines."""
    fields = (*_LINE_FIELDS, "detailLines.busDt", "detailLines.menuItem.prcLvl")
    return build_price_periods(read_check_versions(spark, data_dir, *fields))


def build_item_dimension(menu_items: DataFrame) -> DataFrame:
    """Return one row per item with its majority modifier flag, price level range and taxes."""
    tax_numbers_sql = r"""transform(
        filter(split(coalesce(activeTaxes, ''), ','), piece -> piece RLIKE r'^ *[0-9]{1,9} *\z'),
        piece -> int(trim(piece))
    )"""
    # An item has few distinct tax lists, so pre-aggregate to parse each list only once.
    item_taxes = summarize(
        menu_items.where("miNum IS NOT NULL"),
        ["miNum", "activeTaxes"],
        n="count(*)",
        votes="sum(if(modFlag, 1, -1)) FILTER (WHERE modFlag IS NOT NULL)",
        lowest="min(prcLvl)",
        highest="max(prcLvl)",
    ).selectExpr("*", f"posexplode_outer({tax_numbers_sql}) AS (index, tax)")
    first_tax_filter = "FILTER (WHERE coalesce(index, 0) = 0)"
    return summarize(
        item_taxes,
        ["miNum"],
        n_lines=f"sum(n) {first_tax_filter}",
        is_modifier=f"sum(votes) {first_tax_filter} > 0",
        min_price_level="min(lowest)",
        max_price_level="max(highest)",
        tax_nums="array_join(CAST(array_sort(collect_set(tax)) AS ARRAY<STRING>), ',')",
        n_untaxed="sum(if(tax IS NULL, n, 0))",
    )


def menu_item_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the item dimension, aggregated from Silver's line-level `menu_items` table."""
    items = build_item_dimension(read_silver(spark, data_dir, MENU_ITEMS))
    return write_table(items, location or new_scratch_folder(spark, "items"))
