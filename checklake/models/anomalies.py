"""Anomaly scores that help auditors find the outlier checks within each store.

Each signal is scored by its empirical upper-tail probability within the store, and the negative
log probabilities are summed (Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical
Cumulative Distribution Functions", 2022). The method is non-parametric, which suits signals that
are zero on most checks. A score of 3 corresponds to a probability of one in a thousand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.clock import valid_date
from checklake.functions.lists import array_sum
from checklake.functions.money import to_cents, to_cents_sql
from checklake.operators.aggregates import summarize
from checklake.operators.lookup import join_lookup_table
from checklake.operators.versions import CHECK_ID, get_current_checks
from checklake.sources.dataset import read_check_versions
from checklake.sources.scratch import materialize

# Signal name -> SQL expression for its magnitude, as a percentage of the check or a reprint count.
SIGNAL_EXPRESSIONS = {
    "discount": "100 * discount_share",
    "cancellations": "100 * cancelled_share",
    "reprints": "n_reprints",
    "payment": "100 * payment_gap_share",
}
# Magnitudes are binned on a log scale to keep each store's histogram small.
BINS_PER_DOUBLING = 2


def compute_check_signals(versions: DataFrame) -> DataFrame:
    """Compute the anomaly signals for the current version of each check.

    Discount, cancellations and payment gap are shares of the gross amount; reprints are a count.
    """
    line_cents = to_cents_sql("item.aggTtl")
    checks = get_current_checks(
        versions,
        "locRef",
        "empNum",
        valid_date("opnBusDt").alias("business_date"),
        F.expr("greatest(numChkPrntd - 1, 0) AS n_reprints"),
        array_sum("detailLines", f"greatest({line_cents}, 0)").alias("rung_up"),
        array_sum("detailLines", f"if(item.aggQty < 0, abs({line_cents}), 0)").alias(
            "cancelled"
        ),
        to_cents("chkTtl").alias("total"),
        to_cents("dscTtl").alias("discount"),
        (to_cents("payTtl") + to_cents("balDueTtl")).alias("settled"),
    )
    denominator = "greatest(rung_up, abs(total), 100)"
    return checks.selectExpr(
        CHECK_ID,
        "locRef",
        "empNum",
        "business_date",
        f"abs(discount) / {denominator} AS discount_share",
        f"cancelled / {denominator} AS cancelled_share",
        "n_reprints",
        f"abs(total - settled) / {denominator} AS payment_gap_share",
    )


def score_checks(signals: DataFrame) -> DataFrame:
    """Add an anomaly `score` (0 for a normal check) and its top contributing signal, `main_reason`."""
    binned_df = signals.selectExpr(
        "*",
        *(
            f"int({BINS_PER_DOUBLING} * log2(1 + {expr})) AS {name}"
            for name, expr in SIGNAL_EXPRESSIONS.items()
        ),
    )
    histogram = summarize(
        binned_df.unpivot("locRef", list(SIGNAL_EXPRESSIONS), "signal", "grade"),
        ["locRef", "signal", "grade"],
        n="count(*)",
    )
    window = "PARTITION BY locRef, signal"
    rarity_sql = (
        f"log10(sum(n) OVER ({window}) / sum(n) OVER ({window} ORDER BY grade DESC))"
    )
    rarity_map_template = "map_from_entries(collect_list(struct(grade, rarity)) FILTER (WHERE signal = '{}'))"
    store_rarities = summarize(
        histogram.selectExpr("*", f"{rarity_sql} AS rarity"),
        ["locRef"],
        **{
            f"{name}_rarities": rarity_map_template.format(name)
            for name in SIGNAL_EXPRESSIONS
        },
    )
    scored_df = join_lookup_table(
        binned_df, materialize(store_rarities, "rarities"), ["locRef"], CHECK_ID
    ).selectExpr(
        *signals.columns,
        *(f"{name}_rarities[{name}] AS {name}" for name in SIGNAL_EXPRESSIONS),
    )
    max_rarity = f"greatest({', '.join(SIGNAL_EXPRESSIONS)})"
    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in SIGNAL_EXPRESSIONS)
    return scored_df.selectExpr(
        *signals.columns,
        f"{' + '.join(SIGNAL_EXPRESSIONS)} AS score",
        f"CASE {max_rarity} WHEN 0 THEN NULL {reason_cases} END AS main_reason",
    )


def unusual_check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every check with its signals and anomaly score."""
    amount_fields = ("chkTtl", "dscTtl", "payTtl", "balDueTtl", "detailLines.aggTtl")
    fields = ("empNum", "opnBusDt", "numChkPrntd", "detailLines.aggQty", *amount_fields)
    signals = compute_check_signals(read_check_versions(spark, data_dir, *fields))
    return score_checks(materialize(signals, "signals"))
