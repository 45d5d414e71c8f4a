"""Market basket analysis of items that are ordered together.

A check's basket is the set of items on its current version that were ordered, not cancelled, and
are not modifiers. Empty baskets are excluded; very large ones, such as banquets, are not truncated.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.operators.aggregates import summarize
from checklake.operators.cooccurrence import count_cooccurrences
from checklake.operators.versions import CHECK_ID, get_current_checks
from checklake.session import create_empty_df
from checklake.sources.dataset import read_check_versions
from checklake.sources.scratch import materialize

MIN_BASKETS = 5
MIN_SUPPORT_DENOMINATOR = 1000

_ITEM_SET_SCHEMA = "item_set string, n_items int, n_baskets bigint, support double"


def build_baskets(versions_df: DataFrame) -> DataFrame:
    """Return each check's ID and its sorted, distinct `items`."""
    ordered_lines_sql = """filter(detailLines, line ->
        line.aggQty > 0 AND line.menuItem.modFlag IS NOT TRUE AND line.menuItem.miNum IS NOT NULL
    )"""
    items = F.expr(
        f"sort_array(array_distinct({ordered_lines_sql}.menuItem.miNum)) AS items"
    )
    return get_current_checks(versions_df, items).where("array_size(items) > 0")


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baskets of all checks, materialized because each analysis reads them repeatedly."""
    fields = ("aggQty", "menuItem.miNum", "menuItem.modFlag")
    versions_df = read_check_versions(
        spark, data_dir, *(f"detailLines.{name}" for name in fields)
    )
    return materialize(build_baskets(versions_df), "baskets")


def compute_pair_affinity(
    baskets_df: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute confidence and lift for item pairs that co-occur in at least `min_baskets` baskets."""
    basket_items_df = baskets_df.selectExpr(CHECK_ID, "explode(items) AS item")
    item_counts_df = materialize(
        summarize(basket_items_df, ["item"], n="count(*)"), "item_counts"
    )
    # Prune rare items: they cannot be in a frequent pair, and a basket full of them is expensive.
    rare_items_df = item_counts_df.where(f"n < {min_baskets}")
    pruned_baskets_df = baskets_df
    if not rare_items_df.isEmpty():
        frequent_items_df = basket_items_df.join(rare_items_df, "item", "anti")
        pruned_baskets_df = summarize(
            frequent_items_df, [CHECK_ID], items="sort_array(collect_list(item))"
        )
    pairs_df = (
        count_cooccurrences(pruned_baskets_df.where("array_size(items) > 1"))
        .where(f"n_both >= {min_baskets}")
        .join(item_counts_df.toDF("item_a", "n_a"), "item_a")
        .join(item_counts_df.toDF("item_b", "n_b"), "item_b")
    )
    return pairs_df.selectExpr(
        "item_a",
        "item_b",
        "n_both",
        "n_a",
        "n_b",
        "n_both / n_a AS confidence",
        f"double(n_both) * {baskets_df.count()} / (double(n_a) * n_b) AS lift",
    )


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pairs of items that guests order together."""
    return compute_pair_affinity(read_baskets(spark, data_dir))


def find_frequent_itemsets(
    baskets_df: DataFrame,
    min_baskets: int = MIN_BASKETS,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find all frequent itemsets with two or more items.

    An itemset is frequent if it appears in at least `min_baskets` baskets and has a support of at
    least `1 / support_denominator`. FP-growth finds itemsets of any size without candidate
    generation, and each task compresses its baskets into prefix trees before the shuffle.
    """
    spark = baskets_df.sparkSession
    n_baskets = baskets_df.count()
    min_count = max(min_baskets, math.ceil(n_baskets / support_denominator))
    if n_baskets < min_count:
        return create_empty_df(spark, _ITEM_SET_SCHEMA)
    # FPGrowth rounds minSupport up to a count; subtracting 0.5 guards against floating-point error.
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    itemsets_df = fp_growth.fit(baskets_df.select("items")).freqItemsets
    return itemsets_df.where("array_size(items) > 1").selectExpr(
        "array_join(CAST(sort_array(items) AS ARRAY<STRING>), ',') AS item_set",
        "array_size(items) AS n_items",
        "freq AS n_baskets",
        f"freq / {n_baskets} AS support",
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item combinations that are ordered often enough to be candidates for set menus."""
    return find_frequent_itemsets(read_baskets(spark, data_dir))
