"""SCD Type 2 history of checks: each version with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.lists import array_length
from checklake.operators.running import (
    SLICE_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from checklake.operators.versions import CHECK_ID, select_versions_with_id, newest
from checklake.sources.dataset import read_check_versions
from checklake.sources.scratch import new_scratch_folder, write_table


def build_version_history(versions_df: DataFrame) -> DataFrame:
    """Return one row per check and `lastUpdatedUTC`, valid until the next version.

    The current version has a null `valid_to`. A version that was sent several times takes its
    values from its last occurrence.
    """
    occurrences_df = select_versions_with_id(
        versions_df.where("lastUpdatedUTC IS NOT NULL"),
        "ingestion_date",
        "clsdFlag",
        "chkTtl",
        array_length("detailLines").alias("n_lines"),
    )
    deduplicated_df = newest(
        occurrences_df,
        [CHECK_ID, "lastUpdatedUTC"],
        ["doc_id", "check_pos"],
        n_sent="count(*)",
        first_ingested="min(ingestion_date)",
    )
    updated_date = F.expr("left(lastUpdatedUTC, length('yyyy-MM-dd'))")
    history_df = with_running_aggregates(
        deduplicated_df.withColumn(SLICE_COLUMN, updated_date),
        [CHECK_ID],
        ["lastUpdatedUTC"],
        n_earlier=RunningAggregate("sum", "1"),
        valid_to=RunningAggregate("min", "lastUpdatedUTC", "after"),
    )
    return history_df.selectExpr(
        CHECK_ID,
        "int(n_earlier + 1) AS version_no",
        "lastUpdatedUTC AS valid_from",
        "valid_to",
        "n_sent",
        "first_ingested",
        "clsdFlag",
        "chkTtl",
        "n_lines",
    )


def check_version_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the version history table for point-in-time queries on checks."""
    versions_df = read_check_versions(
        spark, data_dir, "clsdFlag", "chkTtl", "detailLines.lineNum"
    )
    return write_table(
        build_version_history(versions_df),
        location or new_scratch_folder(spark, "history"),
    )
