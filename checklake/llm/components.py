"""Connected components of a graph with 64-bit node ids, scaling to chains and stars of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checklake.llm.skew import salted_left_join
from checklake.sources.scratch import materialize
from checklake.workers import ship_library

EDGE_SCHEMA = "node long, root long"
# Each task holds its edges in memory, at about 100 bytes per edge during the merge.
LINKS_PER_TASK = 1_000_000


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each node to the smallest node in its component, omitting self-loops."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices[: len(src)], node_indices[len(src) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges between `node` and `root`.

    The smallest node has no row of its own. Each iteration partitions the edges by node, contracts
    them within each partition, and then applies pointer jumping (replacing each root with its own
    root), which halves chain lengths. Iterations are materialized, so losing an executor costs part
    of one iteration.
    """
    ship_library(edges_df.sparkSession)
    stars_df = edges_df = materialize(edges_df, "links")
    while True:
        partitioned_df = edges_df.repartition(
            stars_df.count() // LINKS_PER_TASK + 1, "node"
        )
        stars_df = materialize(
            partitioned_df.mapInArrow(_merge, EDGE_SCHEMA), "components"
        )
        if _has_converged(stars_df):
            return stars_df
        next_roots_df = (
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        )
        edges_df = salted_left_join(stars_df, next_roots_df, "root", "node").select(
            "node", F.coalesce("onward", "root").alias("root")
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        stars = contract_to_stars(edges["node"].to_numpy(), edges["root"].to_numpy())
        yield pa.record_batch(list(stars), ["node", "root"])


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints_df = stars_df.selectExpr("stack(2, node, 1, root, 0) AS (node, upward)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("upward").alias("upward"), F.count("*").alias("links")
    )
    return degrees_df.where("upward > 0 AND links > 1").isEmpty()
