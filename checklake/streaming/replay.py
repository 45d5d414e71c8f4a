"""Replay an export through the streaming jobs in arrival order, earliest days first.

The stream stops after each period and restarts from its checkpoint, as it would under a scheduler.
Output is written to the cluster's scratch directory; the export is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.lake import Lake
from checklake.quality.inventory import describe_documents
from checklake.sources.dataset import read_bronze, read_deliveries
from checklake.sources.documents import get_source_paths
from checklake.sources.raw import restore_raw_files, restored_file_id
from checklake.sources.scratch import new_scratch_folder
from checklake.streaming.ingest import watch_raw
from checklake.streaming.live_tables import (
    CurrentChecks,
    DistinctVersions,
    HourlySales,
    LiveTable,
    StoreInactivityAlerts,
)

REPLAY_PERIODS = 2


def replay_bronze(
    table_cls: type[LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Stream all Bronze documents into a new live table and return its contents."""
    scratch_dir = new_scratch_folder(spark, "live")
    table = table_cls(spark, f"{scratch_dir}/table")
    for period in read_bronze(spark, data_dir).split_by_date(REPLAY_PERIODS):
        documents_df = period.only(*get_source_paths(table.source))
        documents_df.write.mode("append").parquet(f"{scratch_dir}/feed")
        table.follow(f"{scratch_dir}/feed", documents_df.schema).awaitTermination()
    return table.read()


def stream_current_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each check, upserted as its versions arrive."""
    return replay_bronze(CurrentChecks, spark, data_dir)


def stream_drop_resent_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all check versions, deduplicating those the ERP resent."""
    return replay_bronze(DistinctVersions, spark, data_dir)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales per store, updated incrementally as checks close and are corrected."""
    return replay_bronze(HourlySales, spark, data_dir)


def stream_store_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store inactivity alerts that remain after all documents have arrived."""
    return replay_bronze(StoreInactivityAlerts, spark, data_dir)


def stream_raw_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged deliveries into Raw and summarize the documents ingested into Bronze."""
    lake = Lake.scratch(spark)
    deliveries_df = read_deliveries(spark, data_dir)
    first_arrival, last_arrival = deliveries_df.selectExpr(
        "min(arrived_at)", "max(arrived_at)"
    ).first()
    if first_arrival is not None:
        is_first_half = F.expr(
            f"arrived_at <= TIMESTAMP_NTZ '{first_arrival + (last_arrival - first_arrival) / 2}'"
        )
        for period_filter in (is_first_half, ~is_first_half):
            restore_raw_files(deliveries_df.where(period_filter), lake.raw)
            watch_raw(lake).awaitTermination()
    ingested_df = describe_documents(lake.bronze.documents(), "source_file", "doc_pos")
    return ingested_df.select(
        restored_file_id("source_file"),
        "doc_pos",
        "ingestion_date",
        "locRef",
        "curUTC",
        "n_checks",
    )
