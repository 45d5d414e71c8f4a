"""Vectorized construction and search of many Burkhard-Keller trees over 64-bit fingerprints.

A child is keyed by its Hamming distance to its parent, and every node in its subtree is at that
same distance from the parent. By the triangle inequality, a search within `radius` of a query that
is `d` bits from a node only needs to follow the edges from `d - radius` to `d + radius`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from checklake.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    iter_bounded_slices,
)

FINGERPRINT_BITS = 64
# Entry `d` is the bitmask of all edges with a distance of at most `d`.
EDGE_MASKS_BY_DISTANCE = np.array(
    [(1 << distance) - 1 for distance in range(FINGERPRINT_BITS + 1)], np.uint64
)
# Queries are batched so that their trees total this many nodes, which bounds the search frontier.
BLOCK_NODES = 1 << 20


class BKForest(NamedTuple):
    """BK-trees stored contiguously, each in breadth-first order with siblings sorted by distance.

    Bit `d - 1` of a node's `edges` is set if it has a child at distance `d`. No child pointers are
    needed, because a node's children are stored right after those of the preceding nodes.
    """

    nodes: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray, offsets: np.ndarray) -> BKForest:
        """Build one tree per non-empty segment of distinct values, level by level."""
        tree_ids = offsets_to_segment_ids(offsets)
        edges = np.zeros(len(values), np.uint64)
        levels = [offsets[:-1]]
        pending = np.delete(np.arange(len(values)), levels[0])
        parent_slots = tree_ids[pending]
        while len(pending):
            parents = levels[-1][parent_slots]
            distances = np.bitwise_count(values[pending] ^ values[parents]).astype(
                np.int64
            )
            _, first_indices, parent_slots = np.unique(
                parent_slots * (FINGERPRINT_BITS + 1) + distances,
                return_index=True,
                return_inverse=True,
            )
            edge_bits = np.uint64(1) << (distances[first_indices] - 1).astype(np.uint64)
            np.bitwise_or.at(edges, parents[first_indices], edge_bits)
            levels.append(pending[first_indices])
            pending = np.delete(pending, first_indices)
            parent_slots = np.delete(parent_slots, first_indices)
        order = np.concatenate(levels)
        order = order[np.argsort(tree_ids[order], kind="stable")]
        return cls(values[order], edges[order], offsets)

    def search(
        self, queries: np.ndarray, query_tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and node indices of matches within `radius` bits in each query's own tree."""
        tree_ids = offsets_to_segment_ids(self.bounds)
        # Every non-root node is some node's child, so the running count need not restart per tree.
        first_child = sizes_to_offsets(np.bitwise_count(self.edges))[:-1] + tree_ids + 1
        all_distances = np.arange(FINGERPRINT_BITS + 1)
        below_range_masks = EDGE_MASKS_BY_DISTANCE[
            np.maximum(all_distances - radius - 1, 0)
        ]
        in_range_masks = (
            EDGE_MASKS_BY_DISTANCE[np.minimum(all_distances + radius, FINGERPRINT_BITS)]
            & ~below_range_masks
        )
        for block in iter_bounded_slices(
            sizes_to_offsets(np.diff(self.bounds)[query_tree_ids]), BLOCK_NODES
        ):
            query_indices = np.arange(block.start, block.stop)
            node_indices = self.bounds[query_tree_ids[block]]
            matches = []
            while len(node_indices):
                distances = np.bitwise_count(
                    queries[query_indices] ^ self.nodes[node_indices]
                )
                is_match = distances <= radius
                matches.append((query_indices[is_match], node_indices[is_match]))
                edges = self.edges[node_indices]
                n_skipped = np.bitwise_count(edges & below_range_masks[distances])
                n_followed = np.bitwise_count(edges & in_range_masks[distances]).astype(
                    np.int64
                )
                query_indices = np.repeat(query_indices, n_followed)
                node_indices = ranges(first_child[node_indices] + n_skipped, n_followed)
            yield tuple(map(np.concatenate, zip(*matches, strict=True)))
