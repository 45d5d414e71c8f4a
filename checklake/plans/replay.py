"""Replay an export through the pipeline, using a scratch lake in the cluster's working directory.

A replay rebuilds the layers downstream of its starting layer and reports their contents. Use it
to test a schema or code change on real data; the export itself is never modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checklake.functions.batch_keys import batch_key
from checklake.functions.lists import array_sum
from checklake.lake import Lake
from checklake.operators.stamping import count_children, aggregate_per_document
from checklake.plans.daily import StageFailed, run_daily_load
from checklake.plans.landing import land_raw_files
from checklake.plans.loading import BatchRejected, backfill, load_batches
from checklake.plans.previews import preview_serving
from checklake.plans.publishing import (
    ServingTables,
    publish_history,
    publish_tables,
    read_serving,
)
from checklake.quality.inventory import (
    count_rows,
    describe_catalog,
    describe_checks,
    describe_documents,
    profile_text_table,
)
from checklake.schemas import (
    GUEST_CHECKS,
    MENU_ITEMS,
    SILVER_TABLES,
    TAXES,
    get_silver_table,
)
from checklake.session import create_report_df, run_concurrently, union_all
from checklake.sources import files
from checklake.sources.catalog import CatalogTables
from checklake.sources.dataset import (
    CHAIN_BLOCKS,
    open_bronze,
    read_bronze,
    read_deliveries,
    read_silver,
    resolve_stored_table,
    get_stored_tables,
)
from checklake.sources.jdbc import (
    DatabaseTables,
    embedded_database_url,
    get_serving_settings,
)
from checklake.sources.raw import (
    read_json_documents,
    restore_block_files,
    restore_raw_files,
    restored_file_id,
    write_json_lines,
)
from checklake.sources.scratch import new_scratch_folder


def restore_daily_files(deliveries_df: DataFrame, folder: str) -> dict[date, str]:
    """Restore logged deliveries as files and return each day's folder, oldest first."""
    restore_raw_files(deliveries_df, folder)
    return _list_daily_folders(deliveries_df.sparkSession, folder)


def _list_daily_folders(spark: SparkSession, folder: str) -> dict[date, str]:
    days = files.list_partition_values(spark, folder, "arrival_date")
    return {date.fromisoformat(day): f"{folder}/arrival_date={day}" for day in days}


def restore_raw(lake: Lake, data_dir: str) -> dict[date, str]:
    """Restore an export's deliveries to the Raw layer."""
    return restore_daily_files(read_deliveries(lake.spark, data_dir), lake.raw)


def land_deliveries(lake: Lake, data_dir: str) -> None:
    """Restore all logged deliveries and land them in Bronze."""
    _land_days(lake, restore_raw(lake, data_dir))


def _land_days(lake: Lake, folders_by_day: dict[date, str]) -> None:
    """Land all days concurrently, which is safe because each has its own folder and snapshot."""
    lake.declare_bronze()
    run_concurrently(
        lake.spark,
        lambda day: land_raw_files(lake, folders_by_day[day], day),
        folders_by_day,
    )


def try_daily_load(lake: Lake, folder: str | None, day: date) -> bool:
    """Run the daily job and return whether Silver accepted the batch. Re-raise other failures."""
    try:
        run_daily_load(lake, folder, day)
    except StageFailed as exc:
        if not isinstance(exc.__cause__, BatchRejected):
            raise
        return False
    return True


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries and summarize each resulting Bronze document."""
    lake = Lake.scratch(spark)
    land_deliveries(lake, data_dir)
    return describe_documents(lake.bronze.documents())


def raw_large_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the chain-wide files and summarize each resulting guest check in Bronze."""
    lake = Lake.scratch(spark)
    restore_block_files(read_deliveries(spark, data_dir, CHAIN_BLOCKS), lake.raw)
    _land_days(lake, _list_daily_folders(spark, lake.raw))
    checks_df = describe_checks(lake.bronze.documents())
    return checks_df.select(restored_file_id("source_file"), *checks_df.columns[1:])


def bronze_to_silver(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Load one or all batches into empty tables and report the row count and amount each added."""
    lake = Lake.scratch(spark, partition=None, bronze=open_bronze(spark, data_dir))
    report_rows = [
        (
            (
                result.batch_key,
                name,
                "loaded",
                result.n_rows.get(name, 0),
                result.amounts.get(name, 0.0),
            )
            if result.loaded
            else (result.batch_key, name, "rejected", 0, 0.0)
        )
        for result in load_batches(lake, [key] if key else lake.bronze.batch_keys())
        for name in (table.name for table in lake.tables)
    ]
    schema = "batch_key string, table_name string, status string, n_rows bigint, amount double"
    return create_report_df(spark, report_rows, schema)


def silver_backfill(
    spark: SparkSession, data_dir: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Backfill a date range into a copy of the Silver history and report row counts per table."""
    tables = get_stored_tables(spark, data_dir)
    bronze = open_bronze(spark, data_dir)
    lake = Lake.scratch(spark, partition=None, tables=tables, bronze=bronze)
    lake.declare()
    history_dfs = {
        table.name: read_silver(spark, data_dir, table) for table in lake.tables
    }
    run_concurrently(
        spark, lambda name: lake.silver.append(name, history_dfs[name]), history_dfs
    )
    counts_before = count_rows({name: lake.silver.read(name) for name in history_dfs})
    backfill(lake, first, last)

    def summarize_backfill(name: str) -> DataFrame:
        df = lake.silver.read(name)
        occurrences_df = df.groupBy(*df.columns).agg(F.expr("count(*) AS n"))
        return occurrences_df.selectExpr(
            f"'{name}' AS table_name",
            f"{counts_before[name]}L AS rows_before",
            f"coalesce(sum(n), 0) - {counts_before[name]} AS rows_added",
            "coalesce(sum(n), 0) AS rows_after",
            "count(*) AS distinct_rows",
        )

    return union_all(map(summarize_backfill, history_dfs))


def silver_catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register databases and tables over the existing Silver folders, as each new session does."""
    lake = Lake.scratch(
        spark, partition=None, tables=get_stored_tables(spark, data_dir)
    )
    folders = {
        table.name: resolve_stored_table(spark, data_dir, table)[1]
        for table in lake.tables
    }
    lake.declare(folders)
    # Registration must be idempotent: a second call should leave the catalog unchanged.
    lake.declare(folders)
    return describe_catalog(lake)


def published(spark: SparkSession, data_dir: str, *table_names: str) -> ServingTables:
    """Publish the named Silver tables to a new serving layer and return it."""
    serving = Lake.scratch(spark, partition=None).serving
    publish_tables(
        serving,
        {
            name: read_silver(spark, data_dir, get_silver_table(name))
            for name in table_names
        },
    )
    return serving


def silver_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four Silver tables and profile every column of the serving tables."""
    table_names = [table.name for table in SILVER_TABLES]
    serving = published(spark, data_dir, *table_names)
    return union_all(
        profile_text_table(name, read_serving(serving, name)) for name in table_names
    )


def serving_text_guest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the guest checks and return their serving table."""
    return read_serving(
        published(spark, data_dir, GUEST_CHECKS.name), GUEST_CHECKS.name
    )


def serving_preview(
    spark: SparkSession, data_dir: str, table: str = MENU_ITEMS.name
) -> DataFrame:
    """Publish a table and return ten rows of its serving table."""
    return preview_serving(published(spark, data_dir, table), table)


def open_serving_database(
    spark: SparkSession, url: str | None = None
) -> DatabaseTables:
    """Open the serving database at `url`, defaulting to `spark.checklake.serving.url`.

    In local mode, fall back to a new embedded database if neither is set.
    """
    options = get_serving_settings(spark)
    configured_url = options.pop("url", None)
    url = (
        url
        or configured_url
        or embedded_database_url(spark, new_scratch_folder(spark, "database"))
    )
    return DatabaseTables(spark, url, options)


def serving_database_publish(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = TAXES.name,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Publish a table to a relational database and read it back.

    The JDBC read is partitioned by index range, or by `predicates` such as physical row ID ranges.
    """
    database = open_serving_database(spark, url)
    publish_tables(
        database, {table: read_silver(spark, data_dir, get_silver_table(table))}
    )
    return database.read(table, predicates)


def raw_to_serving_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load all days, publish once, and return the menu items serving table."""
    lake = Lake.scratch(spark, partition=None)
    land_deliveries(lake, data_dir)
    backfill(lake)
    publish_history(lake)
    return read_serving(lake.serving, MENU_ITEMS.name)


def daily_load_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each daily load in order on unpartitioned tables, counting rows per layer after each."""
    lake = Lake.scratch(spark, partition=None)
    table_names = [table.name for table in lake.tables]

    def count_layer_rows(layer: CatalogTables) -> dict[str, int]:
        return count_rows(
            {name: layer.read_files(name, StructType()) for name in table_names}
        )

    report_rows = []
    for day, folder in restore_raw(lake, data_dir).items():
        status = "done" if try_daily_load(lake, folder, day) else "stopped"
        silver_counts, serving_counts = run_concurrently(
            spark, count_layer_rows, [lake.silver, lake.serving]
        )
        report_rows += [
            (batch_key(day), name, status, silver_counts[name], serving_counts[name])
            for name in table_names
        ]
    schema = (
        "batch_key string, table_name string, status string, "
        "silver_rows bigint, serving_rows bigint"
    )
    return create_report_df(spark, report_rows, schema)


def json_lines_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Bronze as JSON Lines, read it back with the same schema, and summarize the result."""
    documents_df = read_bronze(spark, data_dir).whole()
    folder = new_scratch_folder(spark, "json_lines")
    write_json_lines(documents_df, folder)
    restored_df = read_json_documents(
        spark, folder, documents_df.schema, multiline=False
    )
    max_line_ids_sql = "transform(guestChecks, check -> array_max(check.detailLines.guestCheckLineItemId))"
    return aggregate_per_document(
        restored_df,
        *("doc_id", "ingestion_date", "locRef", "curUTC"),
        n_checks=(F.sum, F.expr("bigint(array_size(guestChecks))")),
        n_lines=(F.sum, count_children(restored_df, "detailLines")),
        label_chars=(F.sum, array_sum("guestChecks", "length(item.tblName)")),
        max_line_id=(F.max, F.expr(f"array_max({max_line_ids_sql})")),
    )
