"""Read a folder of multi-line JSON files of any size into typed rows, without requiring a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checklake.operators.json_documents import explode_document_parts
from checklake.operators.json_shapes import discover_shape
from checklake.operators.lookup import join_file_listing
from checklake.operators.stamping import (
    FILE_KEY_COLUMNS,
    build_lossless_schema,
    assign_first_doc_ids,
    build_bronze_rows,
)
from checklake.sources.raw import list_raw_files
from checklake.sources.raw_ranges import parse_raw_files
from checklake.sources.scratch import materialize


def infer_document_schema(spark: SparkSession, folder: str) -> StructType:
    """Infer a schema that covers every document in the readable files under `folder`.

    Spark's multi-line reader infers the same schema, but assigns each task up to 128 MB of files
    or one entire larger file. This function distributes both small files and byte ranges of large
    files across all cores.
    """
    with parse_raw_files(list_raw_files(spark, folder)) as parsed:
        return discover_shape(explode_document_parts(parsed.pieces)).struct_type


def scan_documents(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the documents from the readable files under `folder` and materialize them as Bronze rows.

    Each document is assigned its file's arrival date. Passing `schema` skips schema inference but
    drops any fields it does not include.
    """
    with parse_raw_files(list_raw_files(spark, folder)) as parsed:
        n_files = parsed.files.count()
        if schema is None:
            schema = build_lossless_schema(
                discover_shape(explode_document_parts(parsed.pieces))
            )
        first_ids_df = assign_first_doc_ids(parsed.files, n_files, 0).select(
            *FILE_KEY_COLUMNS, "first_doc_id"
        )
        pieces_df = join_file_listing(parsed.pieces, first_ids_df, n_files)
        documents_df = build_bronze_rows(pieces_df, schema, 0, F.col("arrival_date"))
        return materialize(documents_df.drop("landing_no"), "documents")
