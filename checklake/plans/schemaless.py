"""Load raw JSON into linked flat tables using schema inference, so new fields are never dropped."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.operators.json_documents import (
    disambiguate_names,
    parse_variant_documents,
)
from checklake.operators.json_shapes import discover_shape
from checklake.operators.shredding import ROOT_PATH, FlatTable, shred_documents
from checklake.session import persisted, run_concurrently, union_all
from checklake.sources.dataset import read_deliveries
from checklake.sources.scratch import new_scratch_folder, write_table


def write_flat_tables(files_df: DataFrame, location: str) -> list[FlatTable]:
    """Write one table per JSON array in the files, keyed by `file_id`; return the stored tables."""
    keyed_df = parse_variant_documents(files_df, "file_id").selectExpr(
        "concat_ws('/', file_id, doc_pos) AS row_key", "part", "document"
    )
    with persisted(keyed_df) as documents_df:
        tables = shred_documents(documents_df, discover_shape(documents_df))
        folders = disambiguate_names([_folder_name(table.path) for table in tables])

        def write_flat_table(index: int) -> FlatTable:
            stored_df = write_table(tables[index].rows, f"{location}/{folders[index]}")
            return tables[index]._replace(rows=stored_df)

        return run_concurrently(
            files_df.sparkSession, write_flat_table, range(len(tables))
        )


def _folder_name(path: str) -> str:
    return (
        "documents"
        if path == ROOT_PATH
        else "documents." + re.sub("[^A-Za-z0-9.]", "-", path)
    )


def shred_nested_lists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Shred all deliveries and count each table's rows and distinct parent rows."""
    location = location or new_scratch_folder(spark, "shredded")

    def summarize_table(table: FlatTable) -> DataFrame:
        return table.rows.agg(
            F.lit(table.path).alias("table_path"),
            F.lit(table.parent_path).cast("string").alias("parent_path"),
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"if({table.path == ROOT_PATH}, NULL, count_if(position = 1)) AS n_parents"
            ),
        )

    return union_all(
        map(
            summarize_table,
            write_flat_tables(read_deliveries(spark, data_dir), location),
        )
    )
