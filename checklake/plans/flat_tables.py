"""Flatten Bronze into individual tables without writing any output.

Duplicate documents and all versions of a check are kept, and values are unchanged. A batch with a
type mismatch in any of a table's columns is excluded from that table entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from checklake.plans.loading import get_valid_batch_rows
from checklake.schemas import (
    DETAIL_LINES,
    GUEST_CHECKS,
    MENU_ITEMS,
    MENU_ITEMS_WITH_LINE_KINDS,
    TAXES,
)
from checklake.session import run_concurrently, union_all
from checklake.sources.dataset import BRONZE, DRIFTED, read_bronze


def flatten_guest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per check, without its nested arrays."""
    return get_valid_batch_rows(read_bronze(spark, data_dir), GUEST_CHECKS)


def flatten_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tax entry of each check."""
    return get_valid_batch_rows(read_bronze(spark, data_dir), TAXES)


def flatten_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per detail line of each check, without its menu item."""
    return get_valid_batch_rows(read_bronze(spark, data_dir), DETAIL_LINES)


def flatten_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu item fields of each detail line, all null if the line has no item."""
    return get_valid_batch_rows(read_bronze(spark, data_dir), MENU_ITEMS)


def conform_drifted_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform checks from snapshots with schema drift to the declared schema."""
    return get_valid_batch_rows(read_bronze(spark, data_dir, DRIFTED), GUEST_CHECKS)


def menu_items_with_line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return menu items with newer lines' discount, service charge, tender and error fields."""
    return get_valid_batch_rows(
        read_bronze(spark, data_dir, DRIFTED), MENU_ITEMS_WITH_LINE_KINDS
    )


def conform_mixed_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the detail lines from before and after the schema change, tagged with `source`."""

    def read_detail_lines(source: str) -> DataFrame:
        lines_df = get_valid_batch_rows(
            read_bronze(spark, data_dir, source), DETAIL_LINES
        )
        return lines_df.selectExpr(f"'{source}' AS source", "*")

    return union_all(run_concurrently(spark, read_detail_lines, [BRONZE, DRIFTED]))
