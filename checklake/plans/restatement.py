"""Incrementally refresh daily sales after each batch and log the resulting restatements.

Each check's contribution is stored, so a refresh never rereads earlier snapshots: a newer version
retracts the stored one, even if its store or day changed. The checks, sales and log tables are
committed atomically with the manifest of deliveries they include.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.batch_keys import batch_date
from checklake.functions.clock import valid_date
from checklake.functions.money import to_cents, money
from checklake.operators.aggregates import summarize
from checklake.operators.running import RunningAggregate
from checklake.operators.versions import (
    CHECK_ID,
    VERSION_ORDER,
    select_versions_with_id,
    newest,
    build_versions_table,
)
from checklake.session import persisted
from checklake.sources import files
from checklake.sources.bronze import Bronze, BronzeTable, Delivery
from checklake.sources.dataset import open_bronze
from checklake.sources.scratch import new_scratch_folder
from checklake.sources.versioned import RegionChange, KeyedTableSpec, VersionedStore

# Dates are epoch days and amounts are cents. `day` is null for checks excluded from sales.
CHECKS = KeyedTableSpec(
    "checks",
    "guestCheckId bigint, lastUpdatedUTC string, doc_id bigint, check_pos int, "
    "locRef string, day int, total bigint",
    CHECK_ID,
)
SALES = KeyedTableSpec(
    "sales", "locRef string, day int, n bigint, total bigint", "day", apart=True
)
RESTATEMENT_LOG = KeyedTableSpec(
    "log",
    "batch int, locRef string, day int, checks_before bigint, checks_after bigint, "
    "sales_before bigint, sales_after bigint",
    "batch",
)


def refresh_sales(
    store: VersionedStore,
    bronze: Bronze | BronzeTable,
    start_date: date = date.min,
    last: date = date.max,
) -> None:
    """Apply unprocessed deliveries for the batches from `start_date` to `last`, inclusive.

    Additional deliveries for a batch, and backfilled batches, are logged under the latest batch
    already applied, which keeps the log continuous. A rebuilt snapshot may have lost checks, so
    if `store` includes the old snapshot, `ValueError` is raised and a new store is required.
    """
    applied_deliveries, manifest_id = _read_applied_deliveries(store)
    batch_keys = [
        key for key in bronze.batch_keys() if start_date <= batch_date(key) <= last
    ]
    available_deliveries = set(bronze.deliveries(batch_keys))
    if rebuilt_keys := sorted(
        {key for key, _ in applied_deliveries - available_deliveries}.intersection(
            batch_keys
        )
    ):
        raise ValueError(
            f"The snapshots {rebuilt_keys} were made anew; refresh into a new store"
        )
    if not (new_deliveries := available_deliveries - applied_deliveries):
        return
    latest_batch_date = F.lit(
        batch_date(max(applied_deliveries)[0]) if applied_deliveries else None
    ).cast("date")
    versions_table = build_versions_table("clsdFlag", "opnBusDt", "chkTtl")
    versions_df = select_versions_with_id(
        bronze.delivered(new_deliveries).flatten(versions_table, on_misfit="null"),
        "locRef",
        F.when(F.col("clsdFlag"), F.unix_date(valid_date("opnBusDt"))).alias("day"),
        to_cents("chkTtl").alias("total"),
        F.unix_date(F.greatest("ingestion_date", latest_batch_date)).alias("batch"),
    )
    manifest_json = json.dumps(sorted(applied_deliveries | new_deliveries))
    files.create_text_file(
        store.spark, f"{store.location}/deliveries/{manifest_id}", manifest_json
    )
    checks_region = store.region(CHECKS, versions_df)
    candidates_df = store.read(checks_region).unionByName(
        versions_df, allowMissingColumns=True
    )
    with persisted(
        newest(candidates_df, [CHECK_ID, "batch"], VERSION_ORDER)
    ) as latest_per_batch_df:
        with persisted(_compute_batch_deltas(latest_per_batch_df)) as deltas_df:
            sales_region = store.region(SALES, deltas_df)
            log_region = store.region(RESTATEMENT_LOG, deltas_df)
            sales_and_deltas_df = store.read(sales_region).unionByName(
                deltas_df, allowMissingColumns=True
            )
            sales_df = summarize(
                sales_and_deltas_df, ["locRef", "day"], n="sum(n)", total="sum(total)"
            )
            store.commit(
                RegionChange(
                    checks_region,
                    newest(
                        latest_per_batch_df.drop("batch"), [CHECK_ID], VERSION_ORDER
                    ),
                ),
                RegionChange(sales_region, sales_df.where("n > 0")),
                RegionChange(
                    log_region,
                    _merge_log_entries(
                        store.read(log_region), _build_log_entries(sales_and_deltas_df)
                    ),
                ),
                trigger_id=manifest_id,
            )


def _read_applied_deliveries(store: VersionedStore) -> tuple[set[Delivery], int]:
    """Return the deliveries in the last committed manifest, and the next manifest ID."""
    n_manifests = len(files.list_names(store.spark, f"{store.location}/deliveries"))
    last_committed_id = max(filter(store.has_applied, range(n_manifests)), default=None)
    if last_committed_id is None:
        return set(), n_manifests
    manifest_json = files.read_text_file(
        store.spark, f"{store.location}/deliveries/{last_committed_id}"
    )
    return set(map(tuple, json.loads(manifest_json))), n_manifests


def _compute_batch_deltas(latest_per_batch_df: DataFrame) -> DataFrame:
    """Compute each batch's net change per store and day. Stored versions (null batch) sort first."""
    version_sql = f"struct({', '.join(VERSION_ORDER)}, locRef, day, total)"
    previous_version_sql = RunningAggregate("max", version_sql).over(
        version_sql, [CHECK_ID], ["batch"]
    )
    version_pairs_df = latest_per_batch_df.selectExpr(
        "batch", f"{version_sql} AS new", f"{previous_version_sql} AS old"
    )
    upserts_df = version_pairs_df.where(
        "batch IS NOT NULL AND (old IS NULL OR new > old)"
    )
    signed_changes_df = upserts_df.selectExpr(
        "batch",
        "stack(2, new.locRef, new.day, 1L, new.total, old.locRef, old.day, -1L, -old.total) "
        "AS (locRef, day, n, total)",
    ).where("day IS NOT NULL")
    deltas_df = summarize(
        signed_changes_df, ["batch", "locRef", "day"], n="sum(n)", total="sum(total)"
    )
    return deltas_df.where("n <> 0 OR total <> 0")


def _build_log_entries(sales_and_deltas_df: DataFrame) -> DataFrame:
    running_window = "OVER (PARTITION BY locRef, day ORDER BY batch)"
    return sales_and_deltas_df.selectExpr(
        "batch",
        "locRef",
        "day",
        f"sum(n) {running_window} - n AS checks_before",
        f"sum(n) {running_window} AS checks_after",
        f"sum(total) {running_window} - total AS sales_before",
        f"sum(total) {running_window} AS sales_after",
    ).where("batch IS NOT NULL")


def _merge_log_entries(log_df: DataFrame, new_entries_df: DataFrame) -> DataFrame:
    """Upsert log entries by batch, store and day, keeping existing rows' `*_before` values."""
    combined_df = log_df.withColumn("age", F.lit(0)).unionByName(
        new_entries_df.withColumn("age", F.lit(1))
    )
    aggregations = {
        f"{metric}_{suffix}": f"{agg_func}({metric}_{suffix}, age)"
        for metric in ("checks", "sales")
        for suffix, agg_func in (("before", "min_by"), ("after", "max_by"))
    }
    merged_df = summarize(combined_df, ["batch", "locRef", "day"], **aggregations)
    return merged_df.where(
        "checks_before <> checks_after OR sales_before <> sales_after"
    )


def read_log(store: VersionedStore) -> DataFrame:
    """Return the before and after totals for each store and day that each batch changed."""
    return store.read(RESTATEMENT_LOG).select(
        F.date_from_unix_date("batch").alias("ingestion_date"),
        "locRef",
        F.date_from_unix_date("day").alias("business_date"),
        "checks_before",
        "checks_after",
        money("sales_before"),
        money("sales_after"),
    )


def daily_sales_restatement(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh daily sales with the first half of the batches, then the rest, and return the log."""
    store = VersionedStore(spark, location or new_scratch_folder(spark, "daily_sales"))
    bronze = open_bronze(spark, data_dir)
    if batch_keys := bronze.batch_keys():
        refresh_sales(
            store, bronze, last=batch_date(batch_keys[(len(batch_keys) - 1) // 2])
        )
        refresh_sales(store, bronze)
    return read_log(store)
