"""Lake inventory: document summaries, catalog metadata and table statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checklake.functions.batch_keys import to_batch_key
from checklake.functions.conversion import convert
from checklake.functions.fields import Field, identifier, literal
from checklake.functions.lists import array_length
from checklake.lake import QUARANTINE, Lake
from checklake.operators.aggregates import summarize
from checklake.operators.flatten import ExplodedDocuments
from checklake.operators.stamping import (
    count_checks,
    count_children,
    count_non_null,
    aggregate_per_document,
)
from checklake.schemas import (
    BIGINT,
    CHECK_LINES,
    CHECK_TAXES,
    CHECKS,
    DOUBLE,
    STORE,
    STRING,
    Table,
    TableColumn,
)
from checklake.session import create_report_df, union_all
from checklake.sources.catalog import get_database_session
from checklake.sources.documents import Documents

COLUMNS_PER_SCAN = 10


def describe_documents(documents: Documents, *extra_columns: str) -> DataFrame:
    """Return one row per document with `extra_columns`, batch, store, timestamp and record counts.

    `n_tipped` counts the checks with a tip, a field that is only retained in Bronze.
    """

    def build_summary(df: DataFrame) -> DataFrame:
        row = Field.row(df.schema)
        string_exprs = [
            f"{convert(row.child(n), STRING).value} AS {n}"
            for n in ("locRef", "curUTC")
        ]
        return aggregate_per_document(
            df,
            *extra_columns,
            to_batch_key().alias("batch_key"),
            "ingestion_date",
            *map(F.expr, string_exprs),
            n_checks=(F.sum, count_checks(df)),
            n_taxes=(F.sum, count_children(df, "taxes")),
            n_lines=(F.sum, count_children(df, "detailLines")),
            n_tipped=(F.sum, count_non_null(df, "tipTtl")),
        )

    paths = [*extra_columns, "locRef", "curUTC", "guestChecks.tipTtl"]
    return documents.derive(
        build_summary, paths, outlines=[CHECK_TAXES.path, CHECK_LINES.path]
    )


def describe_checks(documents: Documents) -> DataFrame:
    """Return one row per ingested check with its lineage, selected fields, and tax and line counts."""
    field_types = {
        "guestCheckId": BIGINT,
        "tblName": STRING,
        "chkTtl": DOUBLE,
        "tipTtl": DOUBLE,
    }
    columns = (
        TableColumn(name, dtype, f"{CHECKS.path}.{name}")
        for name, dtype in field_types.items()
    )
    table = Table(
        "checks", (CHECKS,), (STORE, TableColumn("curUTC", STRING, "curUTC"), *columns)
    )

    def build_summary(df: DataFrame) -> DataFrame:
        checks = ExplodedDocuments(df, table)
        return checks.rows.select(
            "source_file",
            "doc_pos",
            F.expr(f"{checks.locate(CHECKS.position).sql} AS {CHECKS.position}"),
            to_batch_key().alias("batch_key"),
            *(F.expr(f"{c.value} AS {name}") for name, c in checks.conversions.items()),
            array_length(checks.locate(CHECK_TAXES.path).as_list().sql).alias(
                "n_taxes"
            ),
            array_length(checks.locate(CHECK_LINES.path).as_list().sql).alias(
                "n_lines"
            ),
        )

    paths = ["source_file", "doc_pos", *(column.source for column in table.columns)]
    return documents.derive(
        build_summary, paths, outlines=[CHECK_TAXES.path, CHECK_LINES.path]
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in a single job."""
    tagged_df = union_all(
        df.selectExpr(f"{literal(name)} AS name") for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged_df.groupBy("name").count().collect())


def count_rows_per_batch(lake: Lake) -> DataFrame:
    """Count Silver rows per batch and table in a lake partitioned by batch."""
    lake.declare_silver()
    tagged_df = union_all(
        lake.silver.read(table.name).selectExpr(
            "batch_key", f"'{table.name}' AS table_name"
        )
        for table in lake.tables
    )
    return tagged_df.groupBy("batch_key", "table_name").agg(
        F.expr("count(*) AS n_rows")
    )


def count_rows_per_day(lake: Lake) -> DataFrame:
    """Count loaded and quarantined rows per Bronze ingestion date and table.

    The lake's tables must have an `ingestion_date` column.
    """
    lake.declare_silver()
    table_names = [table.name for table in lake.tables]
    dates_df = lake.bronze.documents().only(()).select("ingestion_date").distinct()
    expected_keys_df = dates_df.withColumn("table_name", F.explode(F.lit(table_names)))

    def read_tagged_rows(table: str, table_name_sql: str) -> DataFrame:
        return lake.silver.read(table).selectExpr(
            "ingestion_date",
            f"{table_name_sql} AS table_name",
            f"{table != QUARANTINE} AS fits",
        )

    quarantined_dfs = (
        [read_tagged_rows(QUARANTINE, "table_name")]
        if lake.silver.exists(QUARANTINE)
        else []
    )
    loaded_dfs = [read_tagged_rows(name, literal(name)) for name in table_names]
    return summarize(
        union_all([expected_keys_df, *quarantined_dfs, *loaded_dfs], fill_missing=True),
        ["ingestion_date", "table_name"],
        n_loaded="count_if(fits)",
        n_quarantined="count_if(NOT fits)",
    )


def compare_layers(lake: Lake) -> DataFrame:
    """Return each table's Silver and serving row counts and its number of days with Silver data.

    The lake must be partitioned by batch.
    """
    table_names = [table.name for table in lake.tables]
    count_dfs = [
        layer.count_by(name, "batch_key").selectExpr(
            "*",
            f"{literal(name)} AS table_name",
            f"{layer is lake.silver} AS in_silver",
        )
        for layer in (lake.silver, lake.serving)
        for name in table_names
    ]
    expected_keys_df = create_report_df(
        lake.spark, [(name,) for name in table_names], "table_name string"
    )
    # A union runs in its first DataFrame's session, which must be the one that reads row counts
    # from Parquet footers.
    return summarize(
        union_all([*count_dfs, expected_keys_df], fill_missing=True),
        ["table_name"],
        silver_rows="sum(if(in_silver, n_rows, 0))",
        serving_rows="sum(if(NOT in_silver, n_rows, 0))",
        n_days="count(batch_key) FILTER (WHERE in_silver AND n_rows > 0)",
    )


def describe_catalog(lake: Lake) -> DataFrame:
    """List every Silver column registered in the catalog, with its table's row count."""
    silver_session = get_database_session(lake.spark, lake.silver.database)
    tables = {table.name: silver_session.table(table.name) for table in lake.tables}
    n_rows = count_rows(tables)
    columns = [
        (
            name,
            column.name,
            position,
            column.dataType.simpleString(),
            column.nullable,
            n_rows[name],
        )
        for name, df in tables.items()
        for position, column in enumerate(df.schema, start=1)
    ]
    return create_report_df(
        lake.spark,
        columns,
        "table_name string, column_name string, position int, data_type string, "
        "nullable boolean, n_rows bigint",
    )


def profile_text_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile each column of a serving table: null count, total length, and min and max values."""
    stats_exprs = [f"""named_struct(
            'column_name', {literal(column)},
            'position', {position},
            'n_rows', count(*),
            'n_null', count(*) - count({identifier(column)}),
            'n_chars', coalesce(sum(length({identifier(column)})), 0),
            'min_text', min({identifier(column)}),
            'max_text', max({identifier(column)})
        )""" for position, column in enumerate(df.columns, start=1)]
    # Aggregating a few columns at a time is faster than one wide aggregate and reads no extra data.
    summary_dfs = (
        df.selectExpr(
            f"array({', '.join(stats_exprs[start : start + COLUMNS_PER_SCAN])}) AS totals"
        )
        for start in range(0, len(stats_exprs), COLUMNS_PER_SCAN)
    )
    return union_all(summary_dfs).selectExpr(
        f"{literal(table_name)} AS table_name", "inline(totals)"
    )


def summarize_duplicates(table_name: str, df: DataFrame) -> DataFrame:
    """Return a serving table's distinct row count and total text length per number of copies."""
    columns = list(map(identifier, df.columns))
    row_length_sql = " + ".join(f"coalesce(length({column}), 0)" for column in columns)
    copy_counts_df = summarize(df, columns, n_copies="count(*)")
    histogram_df = summarize(
        copy_counts_df,
        ["n_copies"],
        n_distinct="count(*)",
        n_chars=f"sum(n_copies * ({row_length_sql}))",
    )
    return histogram_df.selectExpr(f"{literal(table_name)} AS table_name", "*")
