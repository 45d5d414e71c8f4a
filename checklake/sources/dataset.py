"""Input readers for jobs that take a data directory.

The directory is either a lake root or a lake export with one Parquet table per layer:
`raw_files.parquet` (the delivery log, including file bodies), `raw_second_files.parquet` (the
standby collector's deliveries), `raw_chain_blocks.parquet` (chain-wide files, in text blocks),
`bronze_docs.parquet`, `bronze_drifted.parquet` (snapshots with schema drift from an ERP upgrade),
`quarantine_fixes.parquet` and `silver_<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from checklake.operators.versions import build_versions_table
from checklake.schemas import SILVER_TABLES, Table
from checklake.sources import files
from checklake.sources.bronze import Bronze, BronzeTable
from checklake.sources.documents import Documents
from checklake.sources.schema_history import SchemaHistory

BRONZE, DRIFTED = "bronze_docs", "bronze_drifted"
FILES = "raw_files"
SECOND_FILES = "raw_second_files"
CHAIN_BLOCKS = "raw_chain_blocks"


def read_deliveries(spark: SparkSession, data_dir: str, name: str = FILES) -> DataFrame:
    """Read the delivery log: `file_id`, `folder`, `file_name`, `arrived_at` (UTC) and `body`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def open_bronze(
    spark: SparkSession, data_dir: str, name: str = BRONZE
) -> Bronze | BronzeTable:
    """Open the Bronze snapshots for reading by batch key."""
    if name == BRONZE and files.exists(spark, f"{data_dir}/bronze"):
        return Bronze(spark, f"{data_dir}/bronze")
    return BronzeTable(spark, f"{data_dir}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str, name: str = BRONZE) -> Documents:
    """Return all documents in the Bronze layer."""
    return open_bronze(spark, data_dir, name).documents()


def resolve_stored_table(
    spark: SparkSession, data_dir: str, table: Table
) -> tuple[Table, str]:
    """Return a Silver table's definition and storage path as of the latest migration, if any."""
    if version := SchemaHistory(spark, data_dir).latest():
        table = next(
            (candidate for candidate in version.tables if candidate.name == table.name),
            table,
        )
        return table, f"{data_dir}/silver/{version.folders.get(table.name, table.name)}"
    export_path = f"{data_dir}/silver_{table.name}.parquet"
    return table, (
        export_path
        if files.exists(spark, export_path)
        else f"{data_dir}/silver/{table.name}"
    )


def get_stored_tables(spark: SparkSession, data_dir: str) -> list[Table]:
    """Return the four Silver tables with their current schemas."""
    return [resolve_stored_table(spark, data_dir, table)[0] for table in SILVER_TABLES]


def read_silver(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a Silver table's full history with its latest schema, bypassing the catalog."""
    table, folder = resolve_stored_table(spark, data_dir, table)
    return (
        spark.read.schema(table.schema).parquet(folder).selectExpr(*table.column_names)
    )


def read_check_versions(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return one row per occurrence of a check in Bronze, reading only the given fields.

    Values that do not match their field's type become null, as invalid dates do.
    """
    return read_bronze(spark, data_dir).flatten(
        build_versions_table(*fields), on_misfit="null"
    )
