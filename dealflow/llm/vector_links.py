"""Find similar vector pairs (links) between two shards using HNSW search with validated recall."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from dealflow.llm.hnsw import Hnsw

Pairs = tuple[np.ndarray, np.ndarray]

_MAX_CELLS_PER_BATCH = 1 << 20
_QUERY_BATCH_SIZE = 512

# HNSW search uses float32. Candidates are selected with this tolerance below the threshold, then verified in float64.
_ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class LinkSettings:
    """Settings for HNSW index construction and search.

    ``degree`` and ``build_beam`` control graph construction. The search beam width starts at ``first_beam`` and doubles
    until recall reaches ``min_recall`` on both ``audit_queries`` real queries and as many synthetic near-threshold
    queries. If ``max_beam`` is not enough, the search falls back to an exact scan of the shard.
    """

    threshold: float = 0.95
    degree: int = 24
    build_beam: int = 48
    first_beam: int = 16
    max_beam: int = 512
    min_recall: float = 0.99
    audit_queries: int = 256

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 2 <= self.degree <= self.build_beam
            and self.first_beam >= 1
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 2 <= degree <= build_beam and first_beam >= 1"
            )


@dataclass(frozen=True)
class SearchResults:
    """Results of searching one shard's index. ``crowded`` flags the queries whose matches may be incomplete."""

    pairs: Pairs
    crowded: np.ndarray
    beam: int
    recall: float


@dataclass(frozen=True)
class Shard:
    """L2-normalized float64 ``vectors`` and their HNSW index."""

    vectors: np.ndarray
    graph: Hnsw
    settings: LinkSettings

    def search(self, queries: np.ndarray) -> SearchResults:
        """Search with the smallest beam width that meets the recall target, measured against brute force."""
        validation_sets = [
            (sample, self._count_links(sample))
            for sample in self._audit_samples(queries)
        ]
        beam_width = self.settings.first_beam
        while beam_width <= self.settings.max_beam:
            recall = min(
                self._recall(sample, expected, beam_width)
                for sample, expected in validation_sets
            )
            if recall >= self.settings.min_recall:
                return SearchResults(
                    *self._search_graph(queries, beam_width), beam_width, recall
                )
            beam_width *= 2
        empty_ids = np.zeros(0, np.int64)
        return SearchResults(
            (empty_ids, empty_ids), np.ones(len(queries), bool), len(self.vectors), 1.0
        )

    def scan(self, queries: np.ndarray) -> Iterator[Pairs]:
        """Yield all (query, vector) index pairs at or above the threshold by brute force, in bounded batches."""
        batch_size = max(1, _MAX_CELLS_PER_BATCH // len(self.vectors))
        for start in range(0, len(queries), batch_size):
            query_ids, vector_ids = np.nonzero(
                queries[start : start + batch_size] @ self.vectors.T
                >= self.settings.threshold
            )
            yield start + query_ids, vector_ids

    def _search_graph(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[Pairs, np.ndarray]:
        pair_batches = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            nodes, similarities = self.graph.search(
                batch.astype(np.float32), beam_width
            )
            query_ids, ranks = np.nonzero(
                similarities >= self.settings.threshold - _ROUNDING_MARGIN
            )
            vector_ids = nodes[query_ids, ranks].astype(np.int64)
            is_match = (
                np.einsum("ij,ij->i", batch[query_ids], self.vectors[vector_ids])
                >= self.settings.threshold
            )
            pair_batches.append((start + query_ids[is_match], vector_ids[is_match]))
        query_ids, vector_ids = map(np.concatenate, zip(*pair_batches))
        return (query_ids, vector_ids), 2 * np.bincount(
            query_ids, minlength=len(queries)
        ) > max(beam_width, 2)

    def _count_links(self, queries: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(query_ids, minlength=len(queries))
            for query_ids, _ in self.scan(queries)
        )

    def _recall(
        self, queries: np.ndarray, expected: np.ndarray, beam_width: int
    ) -> float:
        """Compute recall macro-averaged over queries, so that large clusters cannot mask missed pairs."""
        (query_ids, _), needs_scan = self._search_graph(queries, beam_width)
        retrieved = np.where(
            needs_scan, expected, np.bincount(query_ids, minlength=len(queries))
        )
        return (
            float(np.mean(retrieved[expected > 0] / expected[expected > 0]))
            if expected.any()
            else 1.0
        )

    def _audit_samples(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return samples of real and synthetic queries for recall validation.

        Few real queries have matches, so the synthetic ones are shard vectors rotated to just above the threshold.
        """
        rng = np.random.default_rng(0)
        sample_size = self.settings.audit_queries
        base_vectors = self.vectors[rng.integers(len(self.vectors), size=sample_size)]
        orthogonal = rng.normal(size=base_vectors.shape)
        orthogonal -= base_vectors * np.sum(
            orthogonal * base_vectors, axis=1, keepdims=True
        )
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        cosine = min(1.0, self.settings.threshold + _ROUNDING_MARGIN)
        return (
            queries[rng.permutation(len(queries))[:sample_size]],
            cosine * base_vectors + (1 - cosine**2) ** 0.5 * orthogonal,
        )


def distinct_links(
    left: Shard, right: Shard, forward: SearchResults, reverse: SearchResults
) -> Iterator[Pairs]:
    """Yield the deduplicated (``left`` index, ``right`` index) pairs from both search directions.

    ``forward`` holds the results of querying the right index with the left vectors, and ``reverse`` the opposite.
    Queries flagged ``crowded`` fall back to an exact scan, so the beam width never caps a vector's match count.
    """
    left_ids, right_ids = np.unique(
        np.hstack([forward.pairs, reverse.pairs[::-1]]), axis=1
    )
    no_scan_needed = ~forward.crowded[left_ids] & ~reverse.crowded[right_ids]
    yield left_ids[no_scan_needed], right_ids[no_scan_needed]
    scan_ids = np.flatnonzero(forward.crowded)
    for query_ids, right_ids in right.scan(left.vectors[scan_ids]):
        yield scan_ids[query_ids], right_ids
    scan_ids = np.flatnonzero(reverse.crowded)
    for query_ids, left_ids in left.scan(right.vectors[scan_ids]):
        unseen = ~forward.crowded[left_ids]
        yield left_ids[unseen], scan_ids[query_ids[unseen]]
