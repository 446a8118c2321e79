"""Connected components: local union-find within each task, followed by a distributed merge."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.salting import aggregate_groups, join_groups, materialize_salted
from dealflow.sources.scratch import materialize

_EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over the indices of ``ids``, with a vectorised union over arrays of pairs."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._ranks = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._ranks[left]
        right = self._ranks[right]
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def smallest_ids(self) -> np.ndarray:
        """Return the smallest id in each element's set. As edges, these give the same components as the input pairs."""
        return self._ids[self._roots[self._ranks]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component_id``, given edges (``node``, ``parent``) with ``parent < node``.

    The id is the component's smallest node, which has no output row of its own. Large-star and small-star steps
    alternate (Kiveris et al., 2014) until every component is a star. Edges from ``UnionFind`` are nearly stars already.
    All neighbour aggregations and joins are salted, so a node may have any degree. Each step is materialized.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_neighbour = F.col("least")
    directions = F.array(
        F.struct(node, parent), F.struct(parent.alias("node"), node.alias("parent"))
    )
    while True:
        symmetric_edges = materialize_salted(edges.select(F.inline(directions)))
        # The session's partition count is sized for the corpus. There are far fewer edges, so it would give tiny files.
        num_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            symmetric_edges.count() // _EDGES_PER_TASK,
        )
        neighbours = aggregate_groups(
            symmetric_edges, "node", least=F.min(parent), greatest=F.max(parent)
        )
        neighbour_bounds = materialize(neighbours.coalesce(num_partitions))
        # Check for convergence: a star's centre has only larger neighbours, and every other node has one neighbour.
        if neighbour_bounds.filter(
            (min_neighbour < node) & (min_neighbour < F.col("greatest"))
        ).isEmpty():
            return neighbour_bounds.filter(min_neighbour < node).select(
                node, min_neighbour.alias("component_id")
            )
        larger_neighbours = join_groups(
            symmetric_edges.filter(parent > node), neighbour_bounds, "node", "inner"
        )
        large_star = larger_neighbours.select(
            parent.alias("node"), F.least(node, min_neighbour).alias("parent")
        )
        edges = _small_star(large_star.coalesce(num_partitions)).coalesce(
            num_partitions
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    edges = materialize_salted(edges)
    with_min_parent = join_groups(
        edges, aggregate_groups(edges, "node", least=F.min("parent")), "node", "inner"
    )
    source_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min_parent.select(
        source_node.alias("node"), F.col("least").alias("parent")
    ).distinct()
