"""Deduplicate and compact Silver tables in which some days were loaded twice."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.clock import valid_date
from checklake.schemas import DETAIL_LINES, GUEST_CHECKS, Table
from checklake.session import run_concurrently, union_all
from checklake.sources.dataset import read_silver
from checklake.sources.scratch import new_scratch_folder, write_table


class CompactionTarget(NamedTuple):
    """A table with an ID column that distinguishes duplicates from coincidentally equal rows."""

    table: Table
    id_column: str
    date_column: str


COMPACTION_TARGETS = (
    CompactionTarget(GUEST_CHECKS, "guestCheckId", "opnBusDt"),
    CompactionTarget(DETAIL_LINES, "guestCheckLineItemId", "busDt"),
)


def deduplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Drop exact duplicates. Rows with a null ID are all kept, as they may be different sales."""
    distinct_df = df.where(f"{id_column} IS NOT NULL").distinct()
    return distinct_df.unionByName(df.where(f"{id_column} IS NULL"))


def compact_table(df: DataFrame, target: CompactionTarget, location: str) -> DataFrame:
    """Write deduplicated rows to a new folder, partitioned by business date; keep the old files."""
    deduplicated_df = deduplicate_rows(df, target.id_column)
    output_df = deduplicated_df.withColumn(
        "business_date", valid_date(target.date_column)
    )
    return write_table(output_df, location, partition_by="business_date")


def silver_dedup_compaction(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rewrite checks and lines under `location`, and return daily row counts before and after."""
    location = location or new_scratch_folder(spark, "compacted")

    def compact_and_count(target: CompactionTarget) -> DataFrame:
        original_df = read_silver(spark, data_dir, target.table)
        compacted_df = compact_table(
            original_df, target, f"{location}/{target.table.name}"
        )
        before_df = original_df.groupBy(
            valid_date(target.date_column).alias("business_date")
        ).agg(F.expr("count(*) AS rows_before"))
        after_df = compacted_df.groupBy("business_date").agg(
            F.expr("count(*) AS rows_after"),
            F.expr(f"count(DISTINCT {target.id_column}) AS n_ids"),
        )
        counts_df = before_df.unionByName(after_df, allowMissingColumns=True)
        return counts_df.withColumn("table_name", F.lit(target.table.name))

    return (
        union_all(run_concurrently(spark, compact_and_count, COMPACTION_TARGETS))
        .groupBy("table_name", "business_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows_before", "rows_after", "n_ids")
            )
        )
    )
