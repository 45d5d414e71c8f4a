"""Compare each SQL-expressible job with its reference query on typical, edge-case and empty data."""

from __future__ import annotations

import pytest

from checklake.jobs import JOBS
from checklake.plans import expected as plans
from checklake.plans.steps import query_silver
from checklake.quality import expected as quality
from checklake.reports import expected as reports
from checklake.session import run_concurrently
from checklake.streaming import expected as streaming
from tests.compare import assert_matches_sql

EXPECTED_SQL = {
    "raw_large_file_landing": plans.CHECKS_FROM_CHAIN_FILES,
    "bronze_to_silver": plans.BATCH_LOAD_TOTALS,
    "silver_to_serving": plans.SERVING_COLUMNS,
    "silver_backfill": plans.ROWS_AFTER_BACKFILL,
    "serving_database_publish": plans.TAXES_AS_TEXT,
    "silver_catalog_setup": plans.CATALOG_COLUMNS,
    "serving_text_guest_checks": plans.GUEST_CHECKS_AS_TEXT,
    "json_lines_round_trip": plans.DOCUMENT_SIZES,
    "flatten_guest_checks": plans.FLAT_GUEST_CHECKS,
    "flatten_taxes": plans.FLAT_TAXES,
    "flatten_detail_lines": plans.FLAT_DETAIL_LINES,
    "flatten_menu_items": plans.FLAT_MENU_ITEMS,
    "conform_drifted_checks": plans.CONFORMED_DRIFTED_CHECKS,
    "conform_mixed_detail_lines": plans.LINES_FROM_BOTH_SCHEMAS,
    "menu_items_with_line_kinds": plans.ITEMS_WITH_LINE_KINDS,
    "quarantine_load": plans.QUARANTINED_ROWS,
    "keyed_silver_load": plans.LINES_WITH_PARENT_KEYS,
    "typed_guest_checks": plans.TYPED_GUEST_CHECKS,
    "typed_detail_lines": plans.TYPED_DETAIL_LINES,
    "guest_checks_upsert": plans.CHECKS_AFTER_UPSERT,
    "check_lines_merge": plans.CURRENT_LINES,
    "check_version_history": plans.VERSION_HISTORY,
    "silver_dedup_compaction": plans.ROWS_AFTER_COMPACTION,
    "serving_schema_migration": plans.SERVING_COLUMNS_AFTER_UPGRADE,
    "latest_snapshot": plans.LATEST_SNAPSHOT,
    "checks_as_stored": plans.STORED_DRIFTED_CHECKS,
    "checks_that_fit": plans.VALID_DRIFTED_CHECKS,
    "keyed_checks": plans.KEYED_CHECKS,
    "keyed_taxes": plans.KEYED_TAXES,
    "keyed_lines": plans.KEYED_LINES,
    "keyed_items": plans.KEYED_ITEMS,
    "loaded_guest_checks": plans.LOADED_GUEST_CHECKS,
    "loaded_taxes": plans.LOADED_TAXES,
    "loaded_detail_lines": plans.LOADED_DETAIL_LINES,
    "loaded_menu_items": plans.LOADED_MENU_ITEMS,
    "lines_history": plans.STORED_LINES,
    "items_as_text": plans.MENU_ITEMS_AS_TEXT,
    "served_lines": plans.DETAIL_LINES_AS_TEXT,
    "taxes_published_twice": plans.TAXES_AS_TEXT_TWICE,
    "raw_repeated_deliveries": quality.DUPLICATE_DELIVERIES,
    "batch_key_calendar": quality.BATCH_CALENDAR,
    "type_violation_report": quality.TYPE_VIOLATIONS,
    "late_arrival_report": quality.LATE_ARRIVALS,
    "store_delivery_gaps": quality.DELIVERY_GAPS,
    "silver_column_profile": quality.COLUMN_PROFILE,
    "clock_pair_audit": quality.TIMESTAMP_PAIRS,
    "check_total_reconciliation": quality.UNBALANCED_CHECKS,
    "tax_reconciliation": quality.UNBALANCED_TAXES,
    "daily_store_sales": reports.DAILY_STORE_SALES,
    "store_sales_trend": reports.SALES_TREND,
    "sales_rollup": reports.SALES_ROLLUP,
    "tax_summary": reports.TAX_SUMMARY,
    "hourly_demand": reports.HOURLY_DEMAND,
    "employee_sales": reports.EMPLOYEE_SALES,
    "top_menu_items": reports.BEST_SELLERS,
    "menu_price_history": reports.PRICE_PERIODS,
    "menu_item_dimension": reports.ITEM_DIMENSION,
    "item_pair_affinity": reports.PAIR_AFFINITY,
    "frequent_item_sets": reports.FREQUENT_ITEM_SETS,
    "open_check_aging": reports.OPEN_CHECKS,
    "table_turnover": reports.TABLE_TURNOVER,
    "peak_open_checks": reports.PEAK_OCCUPANCY,
    "sales_star_schema": reports.SALES_FACT,
    "daily_sales_restatement": reports.SALES_RESTATEMENTS,
    "stream_current_checks": streaming.CURRENT_CHECKS_SQL,
    "stream_hourly_sales": streaming.HOURLY_SALES_SQL,
    "stream_store_silence": streaming.STORE_SILENCES_SQL,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_sql(spark, typical_dir, awkward_dir, empty_dir, job):
    def assert_job_matches_sql(data_dir: str) -> None:
        assert_matches_sql(JOBS[job](spark, data_dir), EXPECTED_SQL[job], data_dir)

    run_concurrently(
        spark, assert_job_matches_sql, [typical_dir, awkward_dir, empty_dir]
    )


def test_silver_can_be_queried_through_temporary_views(spark, data_dir):
    assert_matches_sql(query_silver(spark, data_dir), plans.STORED_TAXES, data_dir)
