"""Gold star schema: a line-level sales fact with store, item, employee and date dimensions.

Surrogate keys are hashes of the natural keys, so the fact table is built without joins and keys
are stable across builds. Key 0 is the unknown member.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.clock import valid_date
from checklake.functions.money import to_cents, to_cents_sql, money
from checklake.operators.lookup import join_lookup_table
from checklake.operators.versions import CHECK_ID, get_current_checks
from checklake.session import persisted, run_concurrently, union_all
from checklake.sources.dataset import read_check_versions
from checklake.sources.scratch import new_scratch_folder, write_table

log = logging.getLogger(__name__)

DIMENSION_NATURAL_KEYS = {
    "store": "locRef",
    "item": "miNum",
    "employee": "chkEmpId",
    "date": "business_date",
}
CHECK_FIELDS = (
    "clsdFlag",
    "opnBusDt",
    "dscTtl",
    *(
        f"detailLines.{name}"
        for name in ("aggTtl", "aggQty", "chkEmpId", "menuItem.miNum")
    ),
)


class StarSchema(NamedTuple):
    """The written tables. `unallocated` holds the discounts of checks with no positive line."""

    fact: DataFrame
    dimensions: dict[str, DataFrame]
    unallocated: DataFrame


def allocate_discounts(checks: DataFrame) -> DataFrame:
    """Return one row per line with its `gross` and its share of the check's `discount`, in cents.

    Uses the largest remainder method so that shares sum exactly to the discount. Shares are
    proportional to the positive gross amounts and truncated toward zero. The lines with the
    largest remainders then get one leftover cent each, with ties going to the earlier line.
    """
    exploded = checks.selectExpr("*", "posexplode(detailLines) AS (index, line)").drop(
        "detailLines"
    )
    lines = exploded.where("line IS NOT NULL").withColumns(
        {"line_pos": F.expr("index + 1"), "gross": to_cents("line.aggTtl")}
    )
    check_window = f"PARTITION BY {CHECK_ID}"
    numerator = "CAST(abs(discount) AS DECIMAL(19, 0)) * CAST(greatest(gross, 0) AS DECIMAL(19, 0))"
    denominator = f"nullif(sum(CAST(greatest(gross, 0) AS DECIMAL(19, 0))) OVER ({check_window}), 0)"
    shares = lines.selectExpr(
        "*", f"{numerator} AS owed", f"{denominator} AS total"
    ).selectExpr("*", "owed div total AS share", "owed % total AS remainder")
    remainder_rank = (
        f"row_number() OVER ({check_window} ORDER BY remainder DESC, line_pos)"
    )
    leftover_cents = f"abs(discount) - sum(share) OVER ({check_window})"
    adjusted_share = f"coalesce(share + int({remainder_rank} <= {leftover_cents}), 0)"
    return shares.withColumn(
        "discount", F.expr(f"if(discount < 0, -1, 1) * {adjusted_share}")
    )


def build_star_schema(versions: DataFrame, location: str) -> StarSchema:
    """Write the star schema for the current version of each closed check and validate its keys."""
    columns = (
        valid_date("opnBusDt").alias("business_date"),
        to_cents("dscTtl").alias("discount"),
    )
    current_checks = get_current_checks(
        versions, "clsdFlag", "locRef", *columns, "detailLines"
    )
    with persisted(current_checks.where("clsdFlag")) as checks:
        lines = allocate_discounts(checks).selectExpr(
            "*", "line.menuItem.miNum", "line.chkEmpId", "line.aggQty"
        )
        fact = lines.select(
            CHECK_ID,
            "line_pos",
            *(F.expr(_key(name)) for name in DIMENSION_NATURAL_KEYS),
            "aggQty",
            money("gross"),
            money("discount"),
            money("gross + discount", "net"),
            "business_date",
        )
        has_positive_line = (
            f"exists(detailLines, line -> {to_cents_sql('line.aggTtl')} > 0)"
        )
        unallocated = checks.where(f"discount <> 0 AND {has_positive_line} IS NOT TRUE")

        def write_dimension(name: str) -> DataFrame:
            return write_table(_build_dimension(lines, name), f"{location}/dim_{name}")

        star = StarSchema(
            write_table(fact, f"{location}/fact_sales", partition_by="business_date"),
            dict(
                zip(
                    DIMENSION_NATURAL_KEYS,
                    run_concurrently(
                        fact.sparkSession, write_dimension, DIMENSION_NATURAL_KEYS
                    ),
                )
            ),
            write_table(
                unallocated.select(
                    CHECK_ID, "locRef", "business_date", money("discount")
                ),
                f"{location}/unallocated_discounts",
            ),
        )
    validate_foreign_keys(star)
    if n_unallocated := star.unallocated.count():
        log.warning("%d checks have a discount but no line to put it on", n_unallocated)
    return star


def validate_foreign_keys(star: StarSchema) -> None:
    """Raise unless every fact row matches exactly one row per dimension. Scans the fact once."""

    def unpivot_keys(
        df: DataFrame, names: Collection[str], row_weight: int
    ) -> DataFrame:
        stack_args = ", ".join(f"'{name}', {name}_key, {row_weight}" for name in names)
        return df.selectExpr(
            f"stack({len(names)}, {stack_args}) AS (dimension, key, n)"
        )

    dimension_keys = union_all(
        unpivot_keys(star.dimensions[name], [name], 1)
        for name in DIMENSION_NATURAL_KEYS
    )
    key_counts = unpivot_keys(star.fact, DIMENSION_NATURAL_KEYS, 0).union(
        dimension_keys
    )
    key_counts = key_counts.groupBy("dimension", "key").agg(F.sum("n").alias("n"))
    if violation := key_counts.where("n <> 1").first():
        raise RuntimeError(
            f"Key {violation.key} has {violation.n} rows in the {violation.dimension} dimension"
        )


def sales_star_schema(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the star schema from Bronze and return the fact table joined to its dimensions."""
    versions = read_check_versions(spark, data_dir, *CHECK_FIELDS)
    star = build_star_schema(versions, location or new_scratch_folder(spark, "gold"))
    joined = star.fact.drop("business_date")
    for name, natural_key in DIMENSION_NATURAL_KEYS.items():
        dimension = star.dimensions[name].select(f"{name}_key", natural_key)
        joined = join_lookup_table(joined, dimension, [f"{name}_key"], CHECK_ID)
    detail_columns = ("locRef", "business_date", "miNum", "chkEmpId", "aggQty")
    return joined.select(
        CHECK_ID, "line_pos", *detail_columns, "gross", "discount", "net"
    )


def _key(name: str) -> str:
    return f"if({DIMENSION_NATURAL_KEYS[name]} IS NULL, 0, xxhash64({DIMENSION_NATURAL_KEYS[name]})) AS {name}_key"


def _build_dimension(lines: DataFrame, name: str) -> DataFrame:
    natural_keys = lines.select(DIMENSION_NATURAL_KEYS[name])
    unknown_member = lines.sparkSession.range(1).select(
        F.lit(None).cast(natural_keys.schema[0].dataType)
    )
    dimension = (
        natural_keys.union(unknown_member).distinct().selectExpr(_key(name), "*")
    )
    if name != "date":
        return dimension
    return dimension.selectExpr(
        "*",
        "year(business_date) AS year",
        "month(business_date) AS month",
        "weekday(business_date) + 1 AS weekday",
    )
