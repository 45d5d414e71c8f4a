"""Helpers for joining and grouping on skewed keys."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid4().hex[:12]}"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key with a hash of `row_id`.

    Lookup rows are replicated only for the salts their key has in `df`, so rare keys add no overhead.
    `df` is read twice and should be materialized. Null keys never match.
    """
    salt_col = unused_name("salt")
    salted_df = df.withColumn(
        salt_col, _hash_bucket(row_id, F.lit(get_shuffle_partitions(df)))
    )
    salted_lookup_df = salted_df.select(key, salt_col).distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, salt_col], "left").drop(salt_col)


def split_groups(df: DataFrame, key: str, row_id: str, target_size: int) -> DataFrame:
    """Add `part` and `n_parts` columns that split each group into parts of up to about `target_size` rows.

    `row_id` must be unique within a group. `df` is read twice and should be materialized.
    """
    salt_col = unused_name("salt")
    n_salts = get_shuffle_partitions(df)
    large_groups = (
        df.groupBy(key)
        .agg(F.ceil(F.count("*") / target_size).cast("int").alias("n_parts"))
        .where("n_parts > 1")
        .withColumn(salt_col, F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    joined_df = (
        df.withColumn(salt_col, _hash_bucket(row_id, F.lit(n_salts)))
        .join(large_groups, [key, salt_col], "left")
        .withColumn("n_parts", F.coalesce("n_parts", F.lit(1)))
    )
    return joined_df.withColumn("part", _hash_bucket(row_id, F.col("n_parts"))).drop(
        salt_col
    )


def _hash_bucket(row_id: str, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(row_id), n_buckets).cast("int")
