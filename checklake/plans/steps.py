"""Run individual steps of the daily job on a data directory to inspect their output.

Steps that write data use a new scratch lake in the cluster's working directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from checklake.functions.batch_keys import batch_date, batch_key, to_batch_key
from checklake.functions.text import cast_columns_to_string
from checklake.lake import Lake
from checklake.operators.aggregates import summarize
from checklake.plans.landing import land_raw_files
from checklake.plans.loading import inspect_batches
from checklake.plans.publishing import publish_tables, read_serving
from checklake.plans.replay import land_deliveries, published
from checklake.quality.inventory import describe_documents
from checklake.schemas import (
    CHECK_POS,
    CHECKS,
    DETAIL_LINES,
    DOC_ID,
    GUEST_CHECKS,
    INGESTION_DATE,
    MENU_ITEMS,
    SILVER_TABLES,
    STORE,
    TAXES,
    Table,
    TableColumn,
    with_parent_keys,
)
from checklake.sources.dataset import (
    DRIFTED,
    open_bronze,
    read_bronze,
    read_deliveries,
    read_silver,
)
from checklake.sources.documents import Documents
from checklake.sources.raw import restore_raw_files, restored_file_id
from checklake.sources.raw_documents import scan_documents
from checklake.sources.scratch import new_scratch_folder


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the raw files with an inferred schema and summarize documents without landing them."""
    folder = new_scratch_folder(spark, "raw")
    restore_raw_files(read_deliveries(spark, data_dir), folder)
    documents = Documents.of(scan_documents(spark, folder))
    return describe_documents(documents).drop("batch_key", "ingestion_date")


def consumed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file ledger after landing all days and rescanning all of Raw in today's run."""
    lake = Lake.scratch(spark)
    land_deliveries(lake, data_dir)
    land_raw_files(lake)
    return lake.ledger.read().select(
        restored_file_id("path"), "batch_key", "status", "n_docs"
    )


def latest_snapshot(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Summarize the documents in the batch identified by `key`, defaulting to the latest batch."""
    bronze = open_bronze(spark, data_dir)
    batch_keys = [key] if key else bronze.batch_keys()[-1:]
    return describe_documents(bronze.documents(batch_keys), "doc_id").drop("n_tipped")


def store_freshness(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compare each store's latest batch with today's to find stores that stopped sending data."""
    today = today or date.today()
    documents_df = read_bronze(spark, data_dir).flatten(
        Table("stores", (), (STORE, INGESTION_DATE))
    )
    return summarize(documents_df, ["locRef"], latest="max(ingestion_date)").select(
        "locRef",
        to_batch_key("latest").alias("latest_batch_key"),
        F.lit(batch_key(today)).alias("current_batch_key"),
        F.datediff(F.lit(today), "latest").alias("days_behind"),
    )


def checks_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all scalar fields of the drifted checks, declared or not, keeping stored types."""
    documents = read_bronze(spark, data_dir, DRIFTED)
    check_schema = documents.whole().schema[CHECKS.path].dataType.elementType
    scalar_columns = (
        TableColumn(field.name, field.dataType, f"{CHECKS.path}.{field.name}")
        for field in check_schema
        if not isinstance(field.dataType, (ArrayType, StructType))
    )
    return documents.flatten(
        Table("stored_checks", (CHECKS,), (DOC_ID, CHECK_POS, *scalar_columns))
    )


def checks_that_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drifted checks whose own fields all pass type validation, regardless of batch."""
    return read_bronze(spark, data_dir, DRIFTED).flatten(GUEST_CHECKS, on_misfit="skip")


def keyed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per check, with its document, position, store and batch."""
    return read_bronze(spark, data_dir).flatten(with_parent_keys(GUEST_CHECKS))


def keyed_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tax, with the keys of its parent check."""
    return read_bronze(spark, data_dir).flatten(with_parent_keys(TAXES))


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per detail line, with the keys of its parent check."""
    return read_bronze(spark, data_dir).flatten(with_parent_keys(DETAIL_LINES))


def keyed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detail line's menu item fields, with the keys of its parent line and check."""
    return read_bronze(spark, data_dir).flatten(with_parent_keys(MENU_ITEMS))


def _load_single_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Validate all four Silver tables, as in a full load, but write only `table`."""
    documents = read_bronze(spark, data_dir)
    rejected_batches = [
        result
        for result in inspect_batches(documents, SILVER_TABLES)
        if not result.loaded
    ]
    valid_documents = documents.without_batches(
        [batch_date(result.batch_key) for result in rejected_batches]
    )
    lake = Lake.scratch(spark, partition=None, tables=[table])
    lake.declare_silver()
    lake.silver.append(table.name, valid_documents.flatten(table))
    return lake.silver.read(table.name)


def loaded_guest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the Silver checks. A violation in any table rejects a batch."""
    return _load_single_table(spark, data_dir, GUEST_CHECKS)


def loaded_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the Silver taxes."""
    return _load_single_table(spark, data_dir, TAXES)


def loaded_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the Silver detail lines."""
    return _load_single_table(spark, data_dir, DETAIL_LINES)


def loaded_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the Silver menu items."""
    return _load_single_table(spark, data_dir, MENU_ITEMS)


def lines_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full Silver detail lines history by path."""
    return read_silver(spark, data_dir, DETAIL_LINES)


def query_silver(
    spark: SparkSession, data_dir: str, sql: str = "SELECT * FROM temp_taxes"
) -> DataFrame:
    """Run `sql` with each Silver table registered as a temporary view named `temp_<table>`."""
    for table in SILVER_TABLES:
        read_silver(spark, data_dir, table).createOrReplaceTempView(
            f"temp_{table.name}"
        )
    return spark.sql(sql)


def items_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver menu items with all columns cast to string, as they would be published."""
    return cast_columns_to_string(read_silver(spark, data_dir, MENU_ITEMS))


def served_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the detail lines and read their serving table by name."""
    return read_serving(
        published(spark, data_dir, DETAIL_LINES.name), DETAIL_LINES.name
    )


def taxes_published_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxes serving table after a second publish, which appends the history again."""
    serving = published(spark, data_dir, TAXES.name)
    publish_tables(serving, {TAXES.name: read_silver(spark, data_dir, TAXES)})
    return read_serving(serving, TAXES.name)
