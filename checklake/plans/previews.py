"""Preview sample rows from the Bronze, Silver and serving layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from checklake.functions.batch_keys import batch_key
from checklake.functions.conversion import convert
from checklake.functions.fields import Field, identifier
from checklake.functions.text import cast_columns_to_string
from checklake.plans.publishing import ServingTables, read_serving
from checklake.schemas import DOCUMENT_SCHEMA, SILVER_TABLES, STRING
from checklake.session import create_empty_df, create_report_df
from checklake.sources.bronze import Bronze, BronzeTable
from checklake.sources.dataset import BRONZE, open_bronze, read_silver
from checklake.sources.documents import filter_first_sections

LAYER_ROWS = 20
SERVING_ROWS = 10
BRONZE_CELL_WIDTH = 20


def preview_serving(
    serving: ServingTables, table: str, n_rows: int = SERVING_ROWS
) -> DataFrame:
    """Return up to `n_rows` rows of a serving table, in no particular order."""
    return read_serving(serving, table).limit(n_rows)


def preview_rows(
    df: DataFrame, n_rows: int = LAYER_ROWS, width: int | None = None
) -> list[Row]:
    """Return the first rows as strings, truncated to `width` if given. Scans only a few files."""
    string_df = cast_columns_to_string(df)
    if width:
        columns = map(identifier, df.columns)
        string_df = string_df.selectExpr(
            *(f"{_truncate_sql(column, width)} AS {column}" for column in columns)
        )
    return string_df.take(n_rows)


def preview_bronze(
    bronze: Bronze | BronzeTable, key: str, n_rows: int = LAYER_ROWS
) -> DataFrame:
    """Return a batch's first documents by `doc_id`, with their fields as truncated strings.

    Only that batch's snapshot is read, and only the selected documents are converted to strings.
    Raises `LookupError` if the batch has no snapshot.
    """
    if key not in bronze.batch_keys():
        raise LookupError(f"Bronze has no snapshot for batch {key}")
    documents = bronze.documents([key])
    id_rows = (
        filter_first_sections(documents.only(()))
        .select("doc_id")
        .orderBy("doc_id")
        .take(n_rows)
    )
    selected_df = documents.where(
        f"doc_id <= {id_rows[-1].doc_id}" if id_rows else "false"
    ).whole()
    root_field = Field.row(selected_df.schema)
    string_exprs = {
        name: convert(root_field.child(name), STRING).value
        for name in DOCUMENT_SCHEMA.names
    }
    return filter_first_sections(selected_df).selectExpr(
        "doc_id",
        f"'{key}' AS batch_key",
        "ingestion_date",
        *(
            f"{_truncate_sql(expr, BRONZE_CELL_WIDTH)} AS {name}"
            for name, expr in string_exprs.items()
        ),
    )


def bronze_day_preview(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return the first documents of batch `key` (default: the day with the most documents)."""
    bronze = open_bronze(spark, data_dir)
    if key is None:
        daily_counts = (
            filter_first_sections(bronze.documents().only(()))
            .groupBy("ingestion_date")
            .count()
        )
        largest_batch = daily_counts.orderBy(F.desc("count"), "ingestion_date").first()
        if largest_batch is None:
            document_columns = ", ".join(
                f"{name} string" for name in DOCUMENT_SCHEMA.names
            )
            schema = f"doc_id bigint, batch_key string, ingestion_date date, {document_columns}"
            return create_empty_df(spark, schema)
        key = batch_key(largest_batch.ingestion_date)
    return preview_bronze(bronze, key)


def _truncate_sql(expr: str, width: int) -> str:
    return f"if(length({expr}) > {width}, left({expr}, {width - 3}) || '...', {expr})"


def layer_preview(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return the first rows of a Bronze batch (default: the latest) and of each Silver table."""
    bronze = open_bronze(spark, data_dir)
    snapshot_df = bronze.documents([key] if key else bronze.batch_keys()[-1:]).whole()
    previews = {BRONZE: preview_rows(snapshot_df, width=BRONZE_CELL_WIDTH)}
    for table in SILVER_TABLES:
        previews[f"silver_{table.name}"] = preview_rows(
            read_silver(spark, data_dir, table)
        )
    cells = [
        (name, row_no, column, cell)
        for name, rows in previews.items()
        for row_no, row in enumerate(rows, start=1)
        for column, cell in row.asDict().items()
    ]
    schema = "table_name string, row_no int, column_name string, cell string"
    return create_report_df(spark, cells, schema)
