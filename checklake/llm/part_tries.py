"""A lexicographic trie over subvectors, used to find the nearest codebook entry for each.

Each node represents a prefix of components, with its squared distance to the corresponding prefix
of every entry. A child adds the squared difference for one more component, so subvectors with a
common prefix share computation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from checklake.llm import vectors

# Number of adjacent nodes traversed per batch, chosen so their distances fit in the CPU cache.
CURSOR_NODES = 256


class Trie(NamedTuple):
    """A trie stored level by level, as the last component and parent index of each node in order.

    `leaf_of` maps each input subvector to its leaf index.
    """

    components: list[np.ndarray]
    parents: list[np.ndarray]
    leaf_of: np.ndarray

    @classmethod
    def grow(cls, subvectors: np.ndarray) -> Trie:
        """Build a trie from lexicographically sorted rows. Duplicate rows share a leaf."""
        is_new_prefix = np.ones(subvectors.shape, bool)
        is_new_prefix[1:] = np.logical_or.accumulate(
            subvectors[1:] != subvectors[:-1], axis=1
        )
        components = []
        parents = []
        node_indices = np.zeros(len(subvectors), np.int64)
        for depth, is_new_node in enumerate(is_new_prefix.T):
            components.append(subvectors[is_new_node, depth])
            parents.append(node_indices[is_new_node])
            node_indices = np.cumsum(is_new_node) - 1
        return cls(components, parents, node_indices)

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each subvector's nearest codebook entry and its squared distance.

        Ties go to the lowest index.
        """
        max_magnitude = vectors.max_abs(codebook, *self.components)
        dtype = vectors.smallest_int_dtype(
            len(self.components) * (2 * max_magnitude) ** 2
        )
        n_leaves = len(self.components[-1])
        entry_indices = np.empty(n_leaves, np.int64)
        errors = np.empty(n_leaves, dtype)
        root_distances = np.zeros((1, len(codebook)), dtype)
        for leaves, distances in self._descend(
            codebook.T.astype(dtype, order="C"), 0, 0, root_distances
        ):
            entry_indices[leaves] = distances.argmin(axis=1)
            errors[leaves] = distances[np.arange(len(distances)), entry_indices[leaves]]
        return entry_indices[self.leaf_of], errors[self.leaf_of]

    def _descend(
        self,
        codebook_columns: np.ndarray,
        depth: int,
        first_parent: int,
        parent_distances: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Traverse depth-first from consecutive parent nodes, yielding leaf slices and distances."""
        parents = self.parents[depth]
        first, end = np.searchsorted(
            parents, [first_parent, first_parent + len(parent_distances)]
        )
        for start in range(first, end, CURSOR_NODES):
            nodes = slice(start, min(start + CURSOR_NODES, end))
            distances = (
                self.components[depth][nodes, None].astype(codebook_columns.dtype)
                - codebook_columns[depth]
            )
            distances *= distances
            distances += parent_distances[parents[nodes] - first_parent]
            if depth + 1 == len(self.parents):
                yield nodes, distances
            else:
                yield from self._descend(codebook_columns, depth + 1, start, distances)
