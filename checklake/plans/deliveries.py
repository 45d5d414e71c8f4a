"""Replay an export one delivery at a time into a lake partitioned by delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.batch_keys import batch_key, to_batch_key, delivery_key
from checklake.lake import BY_DELIVERY, Lake
from checklake.operators.aggregates import summarize
from checklake.plans.replay import restore_daily_files, try_daily_load
from checklake.session import create_report_df, union_all
from checklake.sources.dataset import SECOND_FILES, read_deliveries
from checklake.sources.documents import filter_first_sections
from checklake.sources.ledger import REJECTED
from checklake.sources.raw import restore_raw_files

RUN_HOUR_UTC = 9


def describe_deliveries(lake: Lake) -> DataFrame:
    """Return each delivery's load status and its record counts in the ledger, Bronze and Silver."""
    lake.declare_silver()

    def get_status(key: str, landing_no: int) -> str:
        return (
            "stopped" if landing_no in lake.progress.marked(key, REJECTED) else "done"
        )

    landings = [receipt[:2] for receipt in lake.ledger.receipts()]
    statuses_df = create_report_df(
        lake.spark,
        [
            (delivery_key(*landing), *landing, get_status(*landing))
            for landing in landings
        ],
        f"{BY_DELIVERY} string, batch_key string, landing_no int, status string",
    )
    key_expr = f"concat(batch_key, '-', landing_no) AS {BY_DELIVERY}"
    documents_df = (
        lake.bronze.documents().only(()).withColumn("batch_key", to_batch_key())
    )
    record_dfs = [
        lake.ledger.read().selectExpr(
            key_expr, "'file' AS kind", "coalesce(n_docs, 0) = 0 AS marked"
        ),
        filter_first_sections(documents_df).selectExpr(key_expr, "'document' AS kind"),
        lake.silver.read("guest_checks").selectExpr(
            BY_DELIVERY,
            "'check' AS kind",
            "tblName IS NOT NULL AS marked",
            "guestCheckId",
        ),
        lake.silver.read("taxes").selectExpr(BY_DELIVERY, "'tax' AS kind"),
        lake.silver.read("detail_lines").selectExpr(BY_DELIVERY, "'line' AS kind"),
    ]
    counts_df = summarize(
        union_all(record_dfs, fill_missing=True),
        [BY_DELIVERY],
        n_files="count_if(kind = 'file')",
        n_unused="count_if(kind = 'file' AND marked)",
        n_docs="count_if(kind = 'document')",
        n_checks="count_if(kind = 'check')",
        n_taxes="count_if(kind = 'tax')",
        n_lines="count_if(kind = 'line')",
        n_labelled="count_if(kind = 'check' AND marked)",
        max_check_id="max(guestCheckId)",
    )
    return statuses_df.join(counts_df, BY_DELIVERY).drop(BY_DELIVERY)


def same_day_second_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's files, then the standby collector's into the same batch; report on both."""
    lake = Lake.scratch(spark, partition=BY_DELIVERY)
    primary_folders = restore_daily_files(
        read_deliveries(spark, data_dir), f"{lake.raw}/main"
    )
    for batch_date, folder in primary_folders.items():
        try_daily_load(lake, folder, batch_date)
    standby_df = read_deliveries(spark, data_dir, SECOND_FILES)
    for batch_date, folder in restore_daily_files(
        standby_df, f"{lake.raw}/standby"
    ).items():
        try_daily_load(lake, folder, batch_date)
    has_primary_delivery = F.col("batch_key").isin(
        list(map(batch_key, primary_folders))
    )
    return describe_deliveries(lake).select(
        "batch_key",
        F.when(has_primary_delivery, F.col("landing_no"))
        .otherwise(2)
        .alias("delivery"),
        *(
            "status",
            "n_docs",
            "n_checks",
            "n_taxes",
            "n_lines",
            "n_labelled",
            "max_check_id",
        ),
    )


def daily_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay file arrivals in Raw, running the daily job on the pending files at 09:00 UTC."""
    lake = Lake.scratch(spark, partition=BY_DELIVERY, trust_folder_times=True)
    next_run_date = F.expr(f"date(arrived_at + INTERVAL {24 - RUN_HOUR_UTC} HOURS)")
    deliveries_df = read_deliveries(spark, data_dir).withColumn("run", next_run_date)
    run_dates: list[date] = sorted(
        row.run for row in deliveries_df.select("run").distinct().collect()
    )
    for run_date in run_dates:
        restore_raw_files(deliveries_df.where(F.col("run") == run_date), lake.raw)
        try_daily_load(lake, None, run_date)
    columns = (
        "batch_key",
        "status",
        "n_files",
        "n_unused",
        "n_docs",
        "n_checks",
        "n_lines",
    )
    return describe_deliveries(lake).select(*columns)
