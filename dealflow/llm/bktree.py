"""A BK-tree (Burkhard and Keller, 1973) over the 64-bit fingerprints of one shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from dealflow.llm.arrays import expand_ranges

_NUM_DISTANCES = 65
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class BkTree:
    """A BK-tree stored in breadth-first order. Each child is keyed by its Hamming distance to its parent.

    ``edges[i]`` is ``parent * 65 + distance`` for node ``i + 1``. The array is sorted, so a node's children within a
    range of distances are contiguous.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> tuple[BkTree, np.ndarray]:
        """Build a tree level by level from a non-empty array. Also returns each node's index in that array."""
        order = np.zeros(1, np.int64)
        edges = np.zeros(0, np.int64)
        pending = np.arange(1, len(fingerprints))
        parents = np.zeros_like(pending)
        while len(pending):
            keys = parents * _NUM_DISTANCES + hamming(
                fingerprints[pending], fingerprints[order[parents]]
            )
            new_edges, inserted, children = np.unique(
                keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(order) + children, inserted)
            order = np.append(order, pending[inserted])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, inserted)
        return cls(fingerprints[order], edges), order

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query index, node index) pairs within Hamming distance ``radius``, in batches.

        By the triangle inequality, only edges within ``radius`` of the query's distance to a node can lead to a match.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_indices = np.arange(
                start, min(start + _QUERY_BATCH_SIZE, len(queries))
            )
            nodes = np.zeros_like(query_indices)
            while len(query_indices):
                distances = hamming(queries[query_indices], self.fingerprints[nodes])
                yield query_indices[distances <= radius], nodes[distances <= radius]
                low = self.edges.searchsorted(
                    nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
                )
                high = self.edges.searchsorted(
                    nodes * _NUM_DISTANCES
                    + np.minimum(distances + radius + 1, _NUM_DISTANCES)
                )
                frontier_indices, edge_indices = expand_ranges(low, high - low)
                query_indices = query_indices[frontier_indices]
                nodes = edge_indices + 1


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
