"""Bronze audits: batch coverage, late or missing data, and violations of the Silver schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.batch_keys import to_batch_key
from checklake.functions.clock import valid_date
from checklake.operators.aggregates import summarize
from checklake.operators.flatten import misfit_rows
from checklake.operators.versions import CHECK_ID
from checklake.schemas import INGESTION_DATE, SILVER_TABLES, STORE, Table
from checklake.session import union_all
from checklake.sources.dataset import BRONZE, DRIFTED, read_bronze, read_check_versions
from checklake.sources.documents import Documents


def batch_key_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date from the first batch to the last, with its batch key and snapshot counts."""
    documents_df = read_bronze(spark, data_dir).flatten(
        Table("stores", (), (INGESTION_DATE, STORE))
    )
    batch_counts_df = summarize(
        documents_df,
        ["ingestion_date"],
        n_docs="count(*)",
        n_stores="count(DISTINCT locRef)",
    )
    calendar_df = documents_df.selectExpr(
        "sequence(min(ingestion_date), max(ingestion_date)) AS days"
    ).selectExpr("explode(days) AS ingestion_date")
    return calendar_df.join(batch_counts_df, "ingestion_date", "left").select(
        F.col("ingestion_date").alias("batch_date"),
        to_batch_key().alias("batch_key"),
        F.expr("n_docs IS NOT NULL AS has_snapshot"),
        F.expr("coalesce(n_docs, 0) AS n_docs"),
        F.expr("coalesce(n_stores, 0) AS n_stores"),
    )


def find_type_violations(documents: Documents) -> DataFrame:
    """Count type violations and affected documents per batch, table and column."""
    invalid_rows_df = union_all(
        documents.for_table(t.without_text(), misfit_rows) for t in SILVER_TABLES
    )
    violations_df = invalid_rows_df.select(
        to_batch_key().alias("batch_key"),
        "table_name",
        F.explode("bad_columns").alias("column_name"),
        "doc_id",
    )
    return summarize(
        violations_df,
        ["batch_key", "table_name", "column_name"],
        n_bad="count(*)",
        n_docs="count(DISTINCT doc_id)",
        first_doc_id="min(doc_id)",
    )


def type_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the batches and columns that a load would reject, before and after schema drift."""
    return union_all(
        find_type_violations(read_bronze(spark, data_dir, source)).selectExpr(
            f"'{source}' AS source", "*"
        )
        for source in (BRONZE, DRIFTED)
    )


def find_late_arrivals(versions_df: DataFrame) -> DataFrame:
    """Compute arrival delay and version, check and store counts per batch and business date.

    `n_new` counts checks not seen in any earlier batch. Invalid business dates form a single group.
    """
    group_keys = ["ingestion_date", "business_date"]
    dated_df = versions_df.where(f"{CHECK_ID} IS NOT NULL").withColumn(
        "business_date", valid_date("opnBusDt")
    )
    # Pre-aggregate to one row per check and date pair, however many times the check was sent.
    checks_df = summarize(
        dated_df, [CHECK_ID, *group_keys], n_versions="count(*)"
    ).selectExpr(
        *group_keys,
        "n_versions",
        f"ingestion_date = min(ingestion_date) OVER (PARTITION BY {CHECK_ID}) AS is_new",
    )
    stores_df = dated_df.select(*group_keys, "locRef").distinct()
    totals_df = summarize(
        checks_df.unionByName(stores_df, allowMissingColumns=True),
        group_keys,
        n_versions="sum(n_versions)",
        n_checks="count(is_new)",
        n_new="count_if(is_new)",
        n_stores="count(locRef)",
    )
    days_late_sql = "datediff(ingestion_date, business_date) AS days_late"
    return totals_df.selectExpr(
        *group_keys, days_late_sql, "n_versions", "n_checks", "n_new", "n_stores"
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the business dates each batch affects, so their reports can be recomputed."""
    return find_late_arrivals(read_check_versions(spark, data_dir, "opnBusDt"))


def find_delivery_gaps(versions_df: DataFrame) -> DataFrame:
    """Find each store's date ranges with no checks, from its first day to the last of any store."""
    store_days_df = (
        versions_df.where("locRef IS NOT NULL")
        .select("locRef", "opnBusDt")
        .distinct()
        .select("locRef", valid_date("opnBusDt").alias("day"))
        .where("day IS NOT NULL")
    )
    last_day = store_days_df.agg(F.max("day")).scalar()
    candidate_gaps_df = store_days_df.selectExpr(
        "locRef", "day", "lead(day) OVER (PARTITION BY locRef ORDER BY day) AS resumed"
    ).withColumn("gap_end", F.coalesce(F.date_sub("resumed", 1), last_day))
    return candidate_gaps_df.where("gap_end > day").selectExpr(
        "locRef",
        "date_add(day, 1) AS gap_start",
        "gap_end",
        "datediff(gap_end, day) AS n_days",
        "resumed IS NULL AS is_ongoing",
    )


def store_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the business date ranges for which a store delivered no data."""
    return find_delivery_gaps(read_check_versions(spark, data_dir, "opnBusDt"))
