"""Streaming ingestion from Raw to Bronze and from Bronze to Silver."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, VariantType

from checklake.lake import BY_TRIGGER, Lake
from checklake.operators import json_documents
from checklake.operators.json_documents import EMPTY, READABLE
from checklake.operators.lookup import join_file_listing
from checklake.operators.stamping import (
    FILE_KEY_COLUMNS,
    assign_first_doc_ids,
    build_bronze_rows,
)
from checklake.plans.quarantine import load_with_quarantine
from checklake.schemas import DOCUMENT_SCHEMA, STRING, map_scalar_types
from checklake.session import persisted
from checklake.sources import files
from checklake.sources.documents import Documents
from checklake.sources.raw import (
    FILE_SCHEMA,
    SMALL_FILE_SETTINGS,
    RawFileListing,
    describe_files,
    empty_files,
)
from checklake.sources.raw_ranges import ParsedFiles, parse_raw_files
from checklake.streaming.triggers import file_stream_reader, start

# The declared field names and nesting, with numbers and booleans read as VARIANT to preserve their
# JSON type. A value like "n/a" then reaches the Silver quarantine instead of being parsed as null.
STREAM_DOCUMENT_SCHEMA = map_scalar_types(
    DOCUMENT_SCHEMA, lambda dtype: dtype if dtype == STRING else VariantType()
)

_REPORT_COLUMNS = ("path", "arrival_date", "n_bytes", "status")
_REPORT_SCHEMA = "path string, arrival_date date, n_bytes bigint, status string"


def watch_raw(
    lake: Lake,
    schema: StructType = STREAM_DOCUMENT_SCHEMA,
    every: str | None = None,
    archive: str | None = None,
) -> StreamingQuery:
    """Ingest each new file in `lake.raw` into the Bronze folder for its arrival date, exactly once.

    New files are detected by path, so file names must not be reused within a folder. Fields not
    declared in `schema` remain only in the raw file. Source files are left in place unless
    `archive` specifies a folder for Spark to move them to after ingestion.
    """
    lake.declare_bronze()
    reader = file_stream_reader(lake.spark, FILE_SCHEMA, SMALL_FILE_SETTINGS).format(
        "binaryFile"
    )
    if archive:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive)
    checkpoint_dir = f"{lake.root}/control/raw_stream"
    supports_range_reads = files.arrow_reaches(files.qualify_path(lake.spark, lake.raw))

    def process_batch(batch_df: DataFrame, trigger_id: int) -> None:
        # Spark records zero-byte files in the source log but produces no rows for them.
        source_log_df = batch_df.sparkSession.read.schema(
            "path string, batchId bigint"
        ).json(f"{checkpoint_dir}/sources/0/{{{trigger_id},{trigger_id}.compact}}")
        logged_paths_df = source_log_df.where(F.col("batchId") == trigger_id).select(
            "path"
        )
        with persisted(batch_df), parse_raw_files(
            RawFileListing.of(batch_df, supports_range_reads)
        ) as parsed:
            _write_micro_batch(lake, parsed, schema, trigger_id)
            empty_files_df = empty_files(logged_paths_df, batch_df).withColumn(
                "status", F.lit(EMPTY)
            )
            report_df = parsed.files.where(F.col("status") != READABLE).select(
                *_REPORT_COLUMNS
            )
            report_df = report_df.unionByName(
                empty_files_df.select(*_REPORT_COLUMNS)
            ).hint("rebalance")
            report_df.write.mode("overwrite").parquet(
                f"{_unreadable_reports_path(lake)}/{BY_TRIGGER}={trigger_id}"
            )

    # A micro-batch reads every column of its stream, so avoid loading a large file as a single value.
    stream_df = describe_files(reader.load(lake.raw))
    is_large = F.col("n_bytes") > json_documents.MAX_WHOLE_BYTES
    if supports_range_reads:
        stream_df = stream_df.where(~is_large).unionByName(
            stream_df.where(is_large).drop("body"), True
        )
    return start(stream_df, process_batch, checkpoint_dir, every)


def _write_micro_batch(
    lake: Lake, parsed: ParsedFiles, schema: StructType, trigger_id: int
) -> None:
    """Write a micro-batch to Bronze, continuing the document ids from the previous micro-batch."""
    counter_dir = f"{lake.root}/control/documents_numbered"
    previous_counter_path = f"{counter_dir}/{trigger_id - 1}"
    first_id = (
        int(files.read_text_file(lake.spark, previous_counter_path))
        if trigger_id
        else 0
    )
    n_files, n_documents = parsed.files.selectExpr(
        "count(*)", "coalesce(sum(n_docs), 0)"
    ).first()
    first_ids_df = assign_first_doc_ids(parsed.files, n_files, first_id).select(
        *FILE_KEY_COLUMNS, "first_doc_id"
    )
    splits_df = join_file_listing(parsed.pieces, first_ids_df, n_files)
    bronze_df = build_bronze_rows(
        splits_df, schema, trigger_id + 1, F.col("arrival_date")
    )
    lake.bronze.add_trigger(bronze_df, trigger_id)
    if not files.exists(lake.spark, f"{counter_dir}/{trigger_id}"):
        files.create_text_file(
            lake.spark, f"{counter_dir}/{trigger_id}", str(first_id + n_documents)
        )


def read_unreadable_files(lake: Lake) -> DataFrame:
    """Read the report of empty and malformed files found by `watch_raw`."""
    return lake.spark.read.schema(_REPORT_SCHEMA).parquet(
        _unreadable_reports_path(lake)
    )


def _unreadable_reports_path(lake: Lake) -> str:
    return f"{lake.root}/control/unreadable"


def watch_bronze(
    lake: Lake, schema: StructType | None = None, every: str | None = None
) -> StreamingQuery:
    """Load each new Bronze file into Silver and its quarantine, exactly once.

    All files must share `schema` (default: the latest snapshot's), as files from `watch_raw` do.

    Every table stores each micro-batch in its own partition. If a run fails between two
    tables, the retried micro-batch overwrites the output of the first attempt.

    Each table reads only its own fields from the micro-batch's files. Caching the documents for all
    tables would take many times the files' size, since Spark does not compress nested columns.
    """
    if lake.silver.partition != BY_TRIGGER:
        raise ValueError("A stream needs a lake whose tables are stored by trigger")

    def process_batch(batch_df: DataFrame, trigger_id: int) -> None:
        paths = [unquote(row.file_path) for row in batch_df.distinct().collect()]
        documents = Documents.in_files(batch_df.sparkSession, paths, schema)
        load_with_quarantine(lake, documents, str(trigger_id))

    if schema is None:
        batch_keys = lake.bronze.batch_keys()
        if not batch_keys:
            raise FileNotFoundError(
                "Bronze has no snapshot yet to take the schema from"
            )
        schema = lake.bronze.read(batch_keys[-1]).schema
    bronze_df = file_stream_reader(lake.spark, schema).parquet(lake.bronze.location)
    stream_df = bronze_df.select("_metadata.file_path")
    return start(stream_df, process_batch, f"{lake.root}/control/bronze_stream", every)
