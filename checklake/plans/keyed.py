"""Silver tables with parent keys, so that lines, items and taxes can be joined to their check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.lake import Lake
from checklake.plans.loading import backfill
from checklake.schemas import SILVER_TABLES, with_parent_keys
from checklake.sources.dataset import open_bronze

KEYED_TABLES = tuple(map(with_parent_keys, SILVER_TABLES))

_CHECK_JOIN_KEYS = ["doc_id", "check_pos"]
_LINE_JOIN_KEYS = [*_CHECK_JOIN_KEYS, "line_pos"]


def denormalize_lines(lake: Lake) -> DataFrame:
    """Join each detail line of a keyed lake to its menu item, its check and the check's tax count.

    The join keys are unique positions, so the joins cause neither skew nor row fan-out.
    """
    read_table = lake.silver.read
    checks_df = read_table("guest_checks").selectExpr(
        *_CHECK_JOIN_KEYS, "lastUpdatedUTC", "rvcNum AS check_rvcNum"
    )
    tax_counts_df = (
        read_table("taxes")
        .groupBy(*_CHECK_JOIN_KEYS)
        .agg(F.expr("count(*) AS n_taxes"))
    )
    items_df = read_table("menu_items").select(*_LINE_JOIN_KEYS, "miNum")
    lines_df = read_table("detail_lines").withColumnRenamed("rvcNum", "line_rvcNum")
    joined_df = (
        lines_df.join(items_df, _LINE_JOIN_KEYS)
        .join(checks_df, _CHECK_JOIN_KEYS)
        .join(tax_counts_df, _CHECK_JOIN_KEYS, "left")
    )
    return joined_df.selectExpr(
        *_LINE_JOIN_KEYS,
        "locRef",
        "ingestion_date",
        "guestCheckId",
        "lastUpdatedUTC",
        "check_rvcNum",
        "guestCheckLineItemId",
        "line_rvcNum",
        "aggQty",
        "aggTtl",
        "miNum",
        "coalesce(n_taxes, 0) AS n_check_taxes",
    )


def keyed_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty keyed lake from Bronze, and return its four tables denormalized."""
    bronze = open_bronze(spark, data_dir)
    lake = Lake.scratch(spark, partition=None, tables=KEYED_TABLES, bronze=bronze)
    backfill(lake)
    return denormalize_lines(lake)
