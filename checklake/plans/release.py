"""Release quarantined rows into Silver after clerks have corrected their values.

The quarantine table is never rewritten. Each day stores cumulative fixes for only the rows it
corrects and overwrites its own partitions, so interruptions and reruns never lose or duplicate rows.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from checklake.functions.conversion import Conversion, convert
from checklake.functions.fields import Field, identifier, literal
from checklake.lake import QUARANTINE, Lake
from checklake.plans.quarantine import validate_row_counts, load_with_quarantine
from checklake.schemas import DOC_ID, INT, SILVER_TABLES, STRING, Table, TableColumn
from checklake.session import run_concurrently, union_all
from checklake.sources.dataset import DRIFTED, read_bronze
from checklake.sources.scratch import materialize

log = logging.getLogger(__name__)

BY_STEP, LOAD = "step", "load"
CORRECTED = "quarantine_corrected"
CONSIDERED = "quarantine_fixes_considered"
ROW_KEY_COLUMNS = ["table_name", "doc_id", "check_pos", "child_pos"]

# Silver tables extended with each row's Bronze position, the key used to look up released rows.
TABLES_WITH_ROW_KEYS = tuple(
    table.with_columns(
        DOC_ID,
        *(TableColumn(level.position, INT, level.position) for level in table.levels),
    )
    for table in SILVER_TABLES
)


def read_pending_rows(lake: Lake) -> DataFrame:
    """Return the rows still in quarantine, with their original values and cumulative `fixes`."""
    quarantined_df = _read_step_partition(lake, QUARANTINE, LOAD)
    empty_fixes = F.expr("CAST(map() AS MAP<STRING, STRING>)")
    last_applied_day = lake.progress.finished(QUARANTINE, "released")
    if not last_applied_day:
        return quarantined_df.withColumn("fixes", empty_fixes)
    # An interrupted run may have written corrections; ignore them until its day is checkpointed.
    applied_df = lake.silver.read(CORRECTED).where(
        F.col(BY_STEP) <= str(date.fromordinal(last_applied_day))
    )
    latest_correction = F.max_by(F.struct("fixes", "is_bad"), BY_STEP).alias("latest")
    joined_df = quarantined_df.join(
        applied_df.groupBy(*ROW_KEY_COLUMNS).agg(latest_correction),
        ROW_KEY_COLUMNS,
        "left",
    )
    return joined_df.where("latest.is_bad IS NOT FALSE").select(
        *quarantined_df.columns, F.coalesce("latest.fixes", empty_fixes).alias("fixes")
    )


def find_late_fixes(lake: Lake, fixes_df: DataFrame) -> DataFrame:
    """Return fixes that arrived after their day was applied. They take effect only if resubmitted."""
    last_applied_day = lake.progress.finished(QUARANTINE, "released")
    if not last_applied_day:
        return fixes_df.where("false")
    past_fixes_df = fixes_df.where(
        F.col("fixed_on") <= date.fromordinal(last_applied_day)
    )
    processed_ids_df = lake.silver.read_files(
        CONSIDERED, fixes_df.select("fix_id").schema
    )
    return past_fixes_df.join(processed_ids_df, "fix_id", "anti")


def release_rows(lake: Lake, fixes_df: DataFrame) -> None:
    """Apply fixes one day at a time, in order, starting after the last applied day.

    A fix applies only to a value that failed type validation in a row still in quarantine. It
    replaces that value even if the new one is null or also invalid. Within a day, the highest
    `fix_id` takes precedence. After each day, rows with no remaining type violations move to
    Silver. Late fixes (see `find_late_fixes`) are logged as a warning.
    """
    last_applied_day = lake.progress.finished(QUARANTINE, "released")
    if last_applied_day and (n_late := find_late_fixes(lake, fixes_df).count()):
        log.warning(
            "%d fixes came after their day was applied, and do not count", n_late
        )
    for (day,) in sorted(fixes_df.select("fixed_on").distinct().collect()):
        if day.toordinal() > last_applied_day:
            _release_day(lake, fixes_df.where(F.col("fixed_on") == day), day)
    _validate_release_counts(lake)


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drifted snapshots, apply the fixes, and report the outcome of each invalid value."""
    lake = Lake.scratch(spark, partition=BY_STEP, tables=TABLES_WITH_ROW_KEYS)
    documents = read_bronze(spark, data_dir, DRIFTED)
    load_with_quarantine(lake, documents, LOAD)
    validate_row_counts(lake, documents, LOAD)
    release_rows(lake, spark.read.parquet(f"{data_dir}/quarantine_fixes.parquet"))

    def read_released_values(table: Table) -> DataFrame:
        numeric_columns = (c.name for c in table.columns if c.type != STRING)
        map_entries_sql = ", ".join(
            f"'{name}', CAST({identifier(name)} AS DOUBLE)" for name in numeric_columns
        )
        return _read_released_rows(lake, table).selectExpr(
            f"'{table.name}' AS table_name",
            "doc_id",
            "check_pos",
            f"{table.levels[1].position if table.levels[1:] else 0} AS child_pos",
            f"date({BY_STEP}) AS released_on",
            f"map({map_entries_sql}) AS loaded",
        )

    released_df = union_all(map(read_released_values, lake.tables))
    joined_df = _read_step_partition(lake, QUARANTINE, LOAD).join(
        released_df, ROW_KEY_COLUMNS, "left"
    )
    return joined_df.withColumn("column_name", F.explode("bad_columns")).selectExpr(
        *ROW_KEY_COLUMNS,
        "column_name",
        "released_on",
        "loaded[column_name] AS loaded_value",
    )


def _read_step_partition(lake: Lake, table_name: str, step: str) -> DataFrame:
    return lake.silver.read(table_name).where(F.col(BY_STEP) == step).drop(BY_STEP)


def _read_released_rows(lake: Lake, table: Table) -> DataFrame:
    return lake.silver.read(table.name).where(F.col(BY_STEP) != LOAD)


def _release_day(lake: Lake, fixes_df: DataFrame, day: date) -> None:
    column_names = sorted(
        {name for table in lake.tables for name in table.column_names}
    )
    latest_fixes_df = (
        fixes_df.where(F.col("column_name").isin(column_names))
        .groupBy(*ROW_KEY_COLUMNS, "column_name")
        .agg(F.max_by("new_value", "fix_id").alias("new_value"))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(column_name, new_value))) AS entered"
            )
        )
    )
    merged_fixes_sql = """map_concat(
        map_filter(fixes, (name, _) -> NOT map_contains_key(entered, name)),
        map_filter(entered, (name, _) -> array_contains(bad_columns, name))
    )"""
    violation_cases = " ".join(
        f"WHEN '{t.name}' THEN {_has_type_violation_sql(t)}" for t in lake.tables
    )
    corrected_df = (
        read_pending_rows(lake)
        .join(latest_fixes_df, ROW_KEY_COLUMNS)
        .withColumn("fixes", F.expr(merged_fixes_sql))
    )
    flagged_df = corrected_df.drop("entered").withColumn(
        "is_bad", F.expr(f"CASE table_name {violation_cases} END")
    )

    materialized_df = materialize(flagged_df, "release")
    outputs = {
        table.name: _build_typed_rows(materialized_df.where("NOT is_bad"), table)
        for table in lake.tables
    }
    outputs[CORRECTED] = materialized_df.select(*ROW_KEY_COLUMNS, "fixes", "is_bad")
    outputs[CONSIDERED] = fixes_df.select("fix_id")
    for name in (CORRECTED, CONSIDERED):
        lake.silver.create(name, outputs[name].schema)
    run_concurrently(
        lake.spark,
        lambda name: lake.silver.replace(name, outputs[name], str(day)),
        outputs,
    )
    lake.progress.mark(QUARANTINE, "released", day.toordinal())


def _convert_fix(column: TableColumn) -> Conversion:
    return convert(Field(f"fixes[{literal(column.name)}]", STRING), column.type)


def _has_type_violation_sql(table: Table) -> str:
    has_unfixed_sql = "size(fixes) < size(bad_columns)"
    return " OR ".join(
        [
            has_unfixed_sql,
            *filter(None, (_convert_fix(column).misfit for column in table.columns)),
        ]
    )


def _build_typed_rows(df: DataFrame, table: Table) -> DataFrame:
    """Build a table's typed rows from their fixes, using the original text for valid values."""

    def build_column_sql(column: TableColumn) -> str:
        name_literal = literal(column.name)
        source_sql = f"original[{literal(column.name)}]"
        if isinstance(column.type, IntegralType):
            source_sql = f"CAST({source_sql} AS DECIMAL(38, 0))"
        original_sql = f"CAST({source_sql} AS {column.type.simpleString()})"
        value_sql = f"if(map_contains_key(fixes, {name_literal}), {_convert_fix(column).value}, {original_sql})"
        return f"{value_sql} AS {identifier(column.name)}"

    table_df = df.where(F.col("table_name") == table.name)
    parsed_df = table_df.withColumn(
        "original", F.from_json("original_values", "map<string,string>")
    )
    return parsed_df.selectExpr(*map(build_column_sql, table.columns))


def _validate_release_counts(lake: Lake) -> None:
    """Raise unless each table's released and pending counts sum to its initial quarantine count."""
    signed_count_dfs = [
        _read_step_partition(lake, QUARANTINE, LOAD).selectExpr("table_name", "1 AS n"),
        read_pending_rows(lake).selectExpr("table_name", "-1 AS n"),
    ]
    for table in lake.tables:
        signed_count_dfs.append(
            _read_released_rows(lake, table).selectExpr(
                f"'{table.name}' AS table_name", "-1 AS n"
            )
        )
    count_diff_df = (
        union_all(signed_count_dfs).groupBy("table_name").agg(F.sum("n").alias("n"))
    )
    if mismatches := count_diff_df.where("n <> 0").collect():
        raise RuntimeError(
            f"Rows are neither loaded nor quarantined: {dict(mismatches)}"
        )
