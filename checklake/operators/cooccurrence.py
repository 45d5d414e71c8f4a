"""Count item co-occurrences without exploding each basket into one row per pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ENTRIES = 1_000_000


def count_cooccurrences(
    baskets: DataFrame, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Count the baskets (`n_both`) that contain each pair `item_a` < `item_b`.

    The `items` column must hold sorted arrays of distinct integers. Each task multiplies a block of
    the sparse basket-by-item matrix by its transpose, one item at a time. It holds one block in
    memory and emits one partial count per co-occurring pair in that block, regardless of how many
    baskets contain the pair. Spark then sums the partial counts.
    """

    # The helpers are nested so they are pickled with the task and need no import on executors.
    def count_block_pairs(block: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        item_lists = pa.concat_arrays(block)
        items = item_lists.flatten().to_numpy()
        basket_sizes = item_lists.value_lengths().to_numpy()
        n_items_after = (
            np.repeat(np.cumsum(basket_sizes), basket_sizes) - np.arange(len(items)) - 1
        )
        order = np.argsort(items, kind="stable")
        unique_items, starts = np.unique(items[order], return_index=True)
        for item, positions in zip(
            unique_items, np.split(order, starts[1:]), strict=False
        ):
            n_pairs = n_items_after[positions]
            paired_idx = np.repeat(
                positions + 1 - (np.cumsum(n_pairs) - n_pairs), n_pairs
            ) + np.arange(n_pairs.sum())
            paired_items, counts = np.unique(items[paired_idx], return_counts=True)
            if len(paired_items):
                columns = [np.full(len(paired_items), item), paired_items, counts]
                yield pa.RecordBatch.from_arrays(
                    columns, ["item_a", "item_b", "n_both"]
                )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, n_entries = [], 0
        for batch in batches:
            block.append(batch.column(0))
            n_entries += len(batch.column(0).flatten())
            if n_entries >= block_entries:
                yield from count_block_pairs(block)
                block, n_entries = [], 0
        if block:
            yield from count_block_pairs(block)

    partial_counts = baskets.selectExpr("CAST(items AS ARRAY<BIGINT>)").mapInArrow(
        count_partition_pairs, "item_a bigint, item_b bigint, n_both bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("n_both").alias("n_both")
    )
