"""Sketch-based approximations of aggregates whose exact values would need a shuffle or a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.fields import prune_schema
from checklake.functions.money import is_finite
from checklake.operators.aggregates import summarize
from checklake.operators.versions import CHECK_ID, get_latest_rows
from checklake.schemas import (
    CHECKS,
    DOCUMENT_SCHEMA,
    GUEST_CHECKS,
    INGESTION_DATE,
    Table,
    TableColumn,
)
from checklake.sources.dataset import read_bronze, read_silver
from checklake.sources.documents import Documents
from checklake.sources.scratch import new_scratch_folder, write_table

# 2**14 registers give a standard error of 0.8% in 8 KB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_ID_SCHEMA = prune_schema(
    DOCUMENT_SCHEMA,
    [f"guestChecks.{CHECK_ID}", "guestChecks.detailLines.guestCheckLineItemId"],
)
_CHECK_LISTS = Table(
    "ids",
    (),
    (
        INGESTION_DATE,
        TableColumn("checks", _ID_SCHEMA[CHECKS.path].dataType, CHECKS.path),
    ),
)


def build_batch_sketches(documents: Documents) -> DataFrame:
    """Return each batch's version count and HyperLogLog sketches of its check IDs and line IDs."""
    lines_df = (
        documents.flatten(_CHECK_LISTS, on_misfit="null")
        .selectExpr(
            "ingestion_date", "posexplode_outer(checks) AS (check_index, version)"
        )
        .selectExpr(
            "ingestion_date",
            "check_index",
            f"version.{CHECK_ID}",
            "posexplode_outer(version.detailLines.guestCheckLineItemId) AS (line_index, line_id)",
        )
    )
    first_line_filter = "FILTER (WHERE coalesce(line_index, 0) = 0)"
    return summarize(
        lines_df,
        ["ingestion_date"],
        n_versions=f"count(check_index) {first_line_filter}",
        checks=f"hll_sketch_agg({CHECK_ID}, {HLL_PRECISION}) {first_line_filter}",
        lines=f"hll_sketch_agg(line_id, {HLL_PRECISION})",
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct checks and lines per day, per month and overall by merging the sketches."""
    aggregations = {
        "n_versions": "coalesce(sum(n_versions), 0)",
        "approx_checks": "coalesce(hll_sketch_estimate(hll_union_agg(checks)), 0)",
        "approx_lines": "coalesce(hll_sketch_estimate(hll_union_agg(lines)), 0)",
    }
    periods_df = sketches_df.selectExpr(
        "*",
        "stack(2, 'day', ingestion_date, 'month', trunc(ingestion_date, 'month')) "
        "AS (grain, period_start)",
    )
    overall_df = summarize(
        sketches_df, [], grain="'all'", period_start="date(NULL)", **aggregations
    )
    return summarize(periods_df, ["grain", "period_start"], **aggregations).unionByName(
        overall_df
    )


def approx_distinct_checks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store per-batch sketches and estimate distinct counts without double counting across batches."""
    sketches_df = build_batch_sketches(read_bronze(spark, data_dir))
    return estimate_distinct_counts(
        write_table(sketches_df, location or new_scratch_folder(spark, "sketches"))
    )


def estimate_total_quantiles(history_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of closed check totals, by order type and overall."""
    checks_df = get_latest_rows(
        history_df, CHECK_ID, "lastUpdatedUTC", ("clsdFlag", "chkTtl", "otNum")
    )
    totals_df = checks_df.where(F.col("clsdFlag") & is_finite("chkTtl")).select(
        "otNum", "chkTtl"
    )
    # Spark's rollup returns no rows for empty input. A null placeholder guarantees the overall row.
    placeholder_df = history_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "int(NULL) AS otNum"
    )
    quantiles_sql = (
        f"approx_percentile(chkTtl, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    rollup_df = (
        totals_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("otNum")
        .agg(
            F.expr("if(grouping_id() = 0, 'order_type', 'all') AS scope"),
            F.expr("count(chkTtl) AS n_checks"),
            F.expr(f"{quantiles_sql} AS q"),
        )
    )
    return rollup_df.where("n_checks > 0 OR scope = 'all'").selectExpr(
        "scope", "otNum", "n_checks", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def approx_check_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of check totals from Silver."""
    return estimate_total_quantiles(read_silver(spark, data_dir, GUEST_CHECKS))
