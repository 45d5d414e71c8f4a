"""Data quality audits of the Silver tables as stored, without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StringType, StructField

from checklake.functions.clock import SECONDS_PER_HOUR, to_epoch_seconds
from checklake.functions.fields import identifier, literal
from checklake.operators.aggregates import summarize
from checklake.schemas import DETAIL_LINES, GUEST_CHECKS, SILVER_TABLES
from checklake.session import union_all
from checklake.sources.dataset import read_silver

# Real-world UTC offsets lie within these bounds and are multiples of 15 minutes.
WESTMOST = -12 * SECONDS_PER_HOUR
EASTMOST = 14 * SECONDS_PER_HOUR
ZONE_STEP = 15 * 60


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, blank string count and value range.

    The table is scanned once. Values are pre-aggregated by (column, value) before the shuffle, so
    a constant column adds almost no cost.
    """
    fields = df.schema.fields
    stack_args = ", ".join(
        f"{index}, {_typed_value_sql(field)}" for index, field in enumerate(fields)
    )
    unpivot_sql = (
        f"stack({len(fields)}, {stack_args}) AS (index, whole, fraction, text)"
    )
    # An all-null row with zero weight ensures every column is reported even for an empty table.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {identifier(f.name)}"
            for f in fields
        )
    )
    weighted_df = df.selectExpr(unpivot_sql, "1 AS n").union(
        placeholder_df.selectExpr(unpivot_sql, "0 AS n")
    )
    value_counts_df = summarize(
        weighted_df, ["index", "whole", "fraction", "text"], n="sum(n)"
    ).selectExpr(
        "*",
        "coalesce(whole, fraction) IS NULL AND text IS NULL AS is_null",
        "coalesce(double(whole), if(abs(fraction) < double('inf'), fraction, NULL)) AS number",
    )
    stats_df = summarize(
        value_counts_df,
        ["index"],
        n_rows="sum(n)",
        n_null="sum(if(is_null, n, 0))",
        n_distinct="count_if(NOT is_null)",
        n_blank="sum(if(trim(text) = '', n, 0))",
        max_length="max(length(text))",
        min_number="min(number)",
        max_number="max(number)",
    )

    def restrict_to_type(data_type: type, metric: str) -> str:
        type_flags = ", ".join(
            str(isinstance(field.dataType, data_type)) for field in fields
        )
        return f"if(array({type_flags})[index], {metric}, NULL) AS {metric}"

    return stats_df.selectExpr(
        f"array({', '.join(map(literal, df.columns))})[index] AS column_name",
        "n_rows",
        "n_null",
        "n_distinct",
        restrict_to_type(StringType, "n_blank"),
        "max_length",
        restrict_to_type(NumericType, "min_number"),
        restrict_to_type(NumericType, "max_number"),
    )


def _typed_value_sql(field: StructField) -> str:
    """Return bigint, double and string expressions; the one that compares exactly holds the value."""
    bigint_sql = "bigint(NULL)"
    double_sql = "double(NULL)"
    string_sql = "string(NULL)"
    if isinstance(field.dataType, StringType):
        string_sql = identifier(field.name)
    elif isinstance(field.dataType, FractionalType):
        double_sql = f"double({identifier(field.name)})"
    else:
        bigint_sql = f"bigint({identifier(field.name)})"
    return f"{bigint_sql}, {double_sql}, {string_sql}"


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all four Silver tables to detect unpopulated or incorrectly populated fields."""
    return union_all(
        profile_columns(read_silver(spark, data_dir, table)).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in SILVER_TABLES
    )


def audit_timestamp_pairs(df: DataFrame) -> DataFrame:
    """Count rows by status and UTC offset for each `<name>UTC` and `<name>Lcl` column pair."""
    pairs = [name.removesuffix("UTC") for name in df.columns if name.endswith("UTC")]
    stack_args = ", ".join(f"'{pair}', {pair}UTC, {pair}Lcl" for pair in pairs)
    timestamps_df = df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, utc, lcl)"
    )
    offsets_df = timestamps_df.select(
        "pair",
        F.expr("utc IS NULL AND lcl IS NULL AS absent"),
        (to_epoch_seconds("lcl") - to_epoch_seconds("utc")).alias("ahead"),
    )
    status_sql = f"""CASE
        WHEN absent THEN 'absent'
        WHEN ahead IS NULL THEN 'invalid'
        WHEN ahead % {ZONE_STEP} = 0 AND ahead BETWEEN {WESTMOST} AND {EASTMOST} THEN 'ok'
        ELSE 'implausible'
    END"""
    validated_df = offsets_df.withColumn("status", F.expr(status_sql)).withColumn(
        "offset_minutes", F.expr("if(status = 'ok', int(ahead div 60), NULL)")
    )
    return summarize(
        validated_df, ["pair", "status", "offset_minutes"], n_rows="count(*)"
    )


def clock_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit checks and detail lines for implausible UTC offsets and unparseable timestamps."""
    tables = (GUEST_CHECKS, DETAIL_LINES)
    return union_all(
        audit_timestamp_pairs(read_silver(spark, data_dir, table)) for table in tables
    )
