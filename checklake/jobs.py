"""Job registry, keyed by CLI name. Each job takes a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from checklake.models import anomalies, durations, forecast, segments
from checklake.plans import (
    compaction,
    deliveries,
    flat_tables,
    history,
    keyed,
    merging,
    migration,
    previews,
    quarantine,
    release,
    replay,
    restatement,
    schemaless,
    steps,
    typed,
)
from checklake.quality import batches, raw_files, reconciliation, silver
from checklake.reports import baskets, dining_room, estimates, menu, sales, star
from checklake.streaming import replay as streams

Job = Callable[[SparkSession, str], DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Reports": (
        sales.daily_store_sales,
        sales.store_sales_trend,
        sales.sales_rollup,
        sales.tax_summary,
        sales.hourly_demand,
        sales.employee_sales,
        menu.top_menu_items,
        menu.menu_price_history,
        menu.menu_item_dimension,
        baskets.item_pair_affinity,
        baskets.frequent_item_sets,
        dining_room.open_check_aging,
        dining_room.table_turnover,
        dining_room.peak_open_checks,
        estimates.approx_distinct_checks,
        estimates.approx_check_total_quantiles,
    ),
    "Models": (
        segments.store_segments,
        forecast.store_sales_forecast,
        durations.check_duration_model,
        anomalies.unusual_check_scores,
    ),
    "Audits": (
        raw_files.raw_file_validation,
        raw_files.json_schema_inference,
        raw_files.raw_schema_drift,
        raw_files.raw_repeated_deliveries,
        batches.batch_key_calendar,
        batches.type_violation_report,
        batches.late_arrival_report,
        batches.store_delivery_gaps,
        silver.silver_column_profile,
        silver.clock_pair_audit,
        reconciliation.check_total_reconciliation,
        reconciliation.tax_reconciliation,
        previews.layer_preview,
        previews.bronze_day_preview,
    ),
    "Tables": (
        flat_tables.flatten_guest_checks,
        flat_tables.flatten_taxes,
        flat_tables.flatten_detail_lines,
        flat_tables.flatten_menu_items,
        flat_tables.conform_drifted_checks,
        flat_tables.conform_mixed_detail_lines,
        flat_tables.menu_items_with_line_kinds,
        typed.typed_guest_checks,
        typed.typed_detail_lines,
        schemaless.shred_nested_lists,
        merging.guest_checks_upsert,
        merging.check_lines_merge,
        history.check_version_history,
        compaction.silver_dedup_compaction,
        restatement.daily_sales_restatement,
        star.sales_star_schema,
    ),
    "Replays": (
        replay.raw_to_bronze,
        replay.raw_large_file_landing,
        replay.bronze_to_silver,
        replay.silver_backfill,
        replay.silver_catalog_setup,
        replay.silver_to_serving,
        replay.serving_text_guest_checks,
        replay.serving_preview,
        replay.serving_database_publish,
        replay.raw_to_serving_menu_items,
        replay.daily_load_end_to_end,
        deliveries.daily_load_incremental,
        deliveries.same_day_second_delivery,
        replay.json_lines_round_trip,
        quarantine.quarantine_load,
        release.quarantine_release,
        migration.silver_schema_migration,
        migration.serving_schema_migration,
        keyed.keyed_silver_load,
        streams.stream_raw_ingest_once,
        streams.stream_current_checks,
        streams.stream_drop_resent_checks,
        streams.stream_hourly_sales,
        streams.stream_store_silence,
    ),
    "Steps": (
        steps.scan_json_documents,
        steps.consumed_files,
        steps.latest_snapshot,
        steps.store_freshness,
        steps.checks_as_stored,
        steps.checks_that_fit,
        steps.keyed_checks,
        steps.keyed_taxes,
        steps.keyed_lines,
        steps.keyed_items,
        steps.loaded_guest_checks,
        steps.loaded_taxes,
        steps.loaded_detail_lines,
        steps.loaded_menu_items,
        steps.lines_history,
        steps.items_as_text,
        steps.served_lines,
        steps.taxes_published_twice,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
