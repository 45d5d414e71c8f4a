"""Join lookup tables to large DataFrames, broadcasting only when the row count is small enough."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 20_000
NUM_SALT_BUCKETS = 64
# Listings of up to this many paths (about 50 MB) are broadcast to avoid shuffling file bodies.
MAX_BROADCAST_FILES = 250_000


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a materialized `table` with one bounded-size row per key. The join is null-safe.

    A table of up to `max_broadcast_rows` rows is broadcast. A larger one uses a salted join: it is
    replicated for each salt, and `rows` are distributed across the salts by a hash of `row_id`.
    """
    join_keys = list(keys)
    if table.count() <= max_broadcast_rows:
        table = F.broadcast(table)
    else:
        rows = rows.withColumn(
            "salt", F.expr(f"int(pmod(xxhash64({row_id}), {NUM_SALT_BUCKETS}))")
        )
        table = table.withColumn(
            "salt", F.expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
        )
        join_keys.append("salt")
    table = table.withColumnsRenamed({key: f"_{key}" for key in join_keys})
    join_condition = F.expr(" AND ".join(f"{key} <=> _{key}" for key in join_keys))
    return rows.join(table, join_condition, "left").drop(
        "salt", *(f"_{key}" for key in join_keys)
    )


def join_file_listing(
    files: DataFrame, listing_df: DataFrame, listing_count: int
) -> DataFrame:
    """Inner-join files to a listing of `listing_count` rows on path and modification time."""
    can_broadcast = listing_count <= MAX_BROADCAST_FILES
    return files.join(
        F.broadcast(listing_df) if can_broadcast else listing_df,
        ["path", "modified_at"],
    )
