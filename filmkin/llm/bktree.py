"""A BK-tree over 64-bit values under Hamming distance (Burkhard and Keller, 1973)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Hamming distances range from 0 to 64 inclusive.
_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """Array-backed tree rooted at node 0, with ``slots[i] = parent * 65 + distance to parent``."""

    values: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> BKTree:
        """Build a tree by inserting distinct unsigned ``values`` in order, vectorized per level."""
        slots = np.full(len(values), -1)
        pending = np.arange(1, len(values))
        parents = np.zeros_like(pending)
        while len(pending):
            target_slots = parents * _NUM_DISTANCES + np.bitwise_count(
                values[pending] ^ values[parents]
            )
            unique_slots, first_indices, inverse = np.unique(
                target_slots, return_index=True, return_inverse=True
            )
            slots[pending[first_indices]] = unique_slots
            parents = np.delete(pending[first_indices][inverse], first_indices)
            pending = np.delete(pending, first_indices)
        return cls(values, slots)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs within Hamming distance ``radius`` as parallel arrays.

        By the triangle inequality, a query at distance ``d`` from a node only needs to follow that
        node's edges from ``d - radius`` to ``d + radius``.
        """
        children = np.zeros(len(self.values) * _NUM_DISTANCES, np.int32)
        children[self.slots[1:]] = np.arange(1, len(self.values))
        nodes = np.zeros(len(queries), np.int64)
        matches = [(queries[:0], queries[:0])]
        while len(queries):
            distances = np.bitwise_count(queries ^ self.values[nodes]).astype(np.int64)
            is_match = distances <= radius
            matches.append((queries[is_match], self.values[nodes[is_match]]))
            edges = distances[:, None] + np.arange(-radius, radius + 1)
            # Map out-of-range edges to distance 0, which never has a child.
            edges[(edges < 0) | (edges >= _NUM_DISTANCES)] = 0
            next_nodes = children[nodes[:, None] * _NUM_DISTANCES + edges]
            rows, columns = np.nonzero(next_nodes)
            queries = queries[rows]
            nodes = next_nodes[rows, columns].astype(np.int64)
        return tuple(map(np.concatenate, zip(*matches)))
