"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over one shard's unit vectors.

Searches and insertions are batched so that each step is a single vectorized operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_UPPER_BEAM = 4
_MAX_INSERT_BATCH_SIZE = 256


@dataclass(frozen=True)
class Hnsw:
    """HNSW graph whose ``layers`` each index a prefix of ``vectors``, from the sparsest to the full base layer.

    Each layer has an adjacency row per node: the neighbours selected at insertion, then its nearest reverse links.
    Forward links are never evicted, so a dense cluster that grows later cannot disconnect its earliest nodes from
    the rest of the graph.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> Hnsw:
        """Build an index from ``vectors``, which must be in random order because position determines node level."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 1:
            layer_sizes.append(max(1, layer_sizes[-1] // degree))
        graph = cls(vectors, [np.full((1, 2 * degree), NO_NODE, np.int32)])
        for size in reversed(layer_sizes[:-1]):
            n_inserted = len(graph.layers[-1])
            graph.layers.append(
                np.pad(
                    graph.layers[-1],
                    ((0, size - n_inserted), (0, 0)),
                    constant_values=NO_NODE,
                )
            )
            while n_inserted < size:
                end = min(
                    size, n_inserted + min(1 + n_inserted // 4, _MAX_INSERT_BATCH_SIZE)
                )
                graph._insert(
                    np.arange(n_inserted, end, dtype=np.int32), degree, beam_width
                )
                n_inserted = end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest neighbours and their similarities, nearest first."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:-1]:
            nodes, _ = self._search_layer(
                layer, queries, nodes, max(_UPPER_BEAM, beam_width // 8)
            )
        return self._search_layer(
            self.layers[-1], queries, nodes[:, :beam_width], beam_width
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        # A beam's minimum similarity never decreases, so evicted nodes cannot re-enter and no visited set is needed.
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        similarities = self._similarities(queries, nodes)
        unexpanded = nodes != NO_NODE
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbour_similarities = self._similarities(queries[active], neighbours)
            is_candidate = neighbour_similarities > similarities[active, -1:]
            rows, columns = np.nonzero(is_candidate)
            is_candidate[rows, columns] = (
                nodes[active[rows]] != neighbours[rows, columns, None]
            ).all(axis=1)
            changed = is_candidate.any(axis=1)
            rows = active[changed]
            similarities[rows], nodes[rows], unexpanded[rows] = _select_top_k(
                beam_width,
                np.hstack(
                    [
                        similarities[rows],
                        np.where(is_candidate, neighbour_similarities, -np.inf)[
                            changed
                        ],
                    ]
                ),
                np.hstack([nodes[rows], neighbours[changed]]),
                np.hstack([unexpanded[rows], is_candidate[changed]]),
            )
        return nodes, similarities

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, dot_products)

    def _insert(self, new_nodes: np.ndarray, degree: int, beam_width: int) -> None:
        """Insert ``new_nodes`` into the lowest layer. Earlier nodes in the batch are also neighbour candidates."""
        vectors = self.vectors[new_nodes]
        nodes, similarities = self.search(vectors, beam_width)
        is_earlier = new_nodes[None, :] < new_nodes[:, None]
        similarities, nodes = _select_top_k(
            beam_width,
            np.hstack(
                [similarities, np.where(is_earlier, vectors @ vectors.T, -np.inf)]
            ),
            np.hstack([nodes, np.where(is_earlier, new_nodes, NO_NODE)]),
        )
        neighbours = self._diverse(nodes, similarities, degree)
        self.layers[-1][new_nodes, :degree] = neighbours
        self._link_back(
            np.repeat(new_nodes, degree),
            neighbours.ravel(),
            self.layers[-1][:, degree:],
        )

    def _diverse(
        self, nodes: np.ndarray, similarities: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the new node than to any neighbour already selected."""
        candidates = self.vectors.take(nodes, axis=0)
        dominates = candidates @ candidates.swapaxes(1, 2) > similarities[:, None, :]
        is_pruned = nodes == NO_NODE
        for rank in range(nodes.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(is_pruned, axis=1, kind="stable")[:, :degree], axis=1
        )

    def _link_back(
        self, sources: np.ndarray, targets: np.ndarray, reverse_links: np.ndarray
    ) -> None:
        degree = reverse_links.shape[1]
        unique_targets = np.unique(targets)
        sources = np.concatenate([sources, reverse_links[unique_targets].ravel()])
        targets = np.concatenate([targets, np.repeat(unique_targets, degree)])
        is_valid = (sources != NO_NODE) & (targets != NO_NODE)
        sources = sources[is_valid]
        targets = targets[is_valid]
        order = np.lexsort(
            (
                -np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets]),
                targets,
            )
        )
        sources, targets = sources[order], targets[order]
        ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
        in_top_k = ranks < degree
        reverse_links[targets[in_top_k], ranks[in_top_k]] = sources[in_top_k]


def _select_top_k(
    k: int, similarities: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Select each row's top ``k`` columns by similarity from every array. Ties are broken by column order."""
    order = np.argsort(-similarities, axis=1, kind="stable")[:, :k]
    order += np.arange(len(order))[:, None] * similarities.shape[1]
    return [values.take(order) for values in (similarities, *arrays)]
