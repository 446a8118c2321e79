from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealflow.llm import embedding_dedup
from dealflow.llm.embedding_dedup import embedding_components
from dealflow.llm.hnsw import Hnsw
from dealflow.llm.stored_shards import can_open
from dealflow.llm.vector_links import LinkSettings, Shard
from tests.llm.corpus import components_of, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=-1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def build_shard(vectors, **settings):
    settings = LinkSettings(**settings)
    return Shard(
        vectors,
        Hnsw.build(vectors.astype(np.float32), settings.degree, settings.build_beam),
        settings,
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(900, 32)))
    chain = [base[0]]
    for _ in range(5):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    dense_cluster = rotate_vectors(np.tile(base[1], (450, 1)), 0.976, rng)
    above_threshold = rotate_vectors(base[2:40], 0.9500001, rng)
    below_threshold = rotate_vectors(base[40:80], 0.9499999, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                chain,
                dense_cluster,
                above_threshold,
                below_threshold,
                3 * base[2:5],
                base[[2] * 30],
            ]
        )
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = components_of(range(len(vectors)), np.argwhere(adjacency).tolist())
    result = embedding_components(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    ).toArrow()
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]
    assert_same_rows(result.select(RESULT_COLUMNS), expected)
    assert min(result["audited_recall"].to_pylist()) >= 0.99


@pytest.mark.parametrize("reachable", [True, False])
def test_graphs_are_shuffled_only_when_tasks_cannot_open_stored_shards(
    spark, monkeypatch, reachable
):
    rng = np.random.default_rng(3)
    search_dfs = []
    original_search = embedding_dedup._search_all_shards
    base = unit(rng.normal(size=(150, 16)))
    embeddings_df = create_embeddings_df(
        spark,
        enumerate(np.vstack([base, rotate_vectors(base[:60], 0.97, rng)]).tolist()),
    )

    def search_spy(*args):
        search_dfs.append(original_search(*args))
        return search_dfs[0]

    monkeypatch.setattr(embedding_dedup, "_search_all_shards", search_spy)
    if not reachable:
        monkeypatch.setattr(
            embedding_dedup, "can_open", lambda path: can_open(f"unknown{path}")
        )
    result_df = embedding_components(
        embeddings_df.withColumn("embedding", F.col("embedding").cast("array<float>")),
        min_shards=6,
    )
    expected = [
        (vec_id, int(vec_id % 150 < 60), vec_id % 150, vec_id < 150)
        for vec_id in range(210)
    ]
    assert_same_rows(result_df.select(RESULT_COLUMNS), expected)
    assert ("graph:binary" in get_physical_plan(search_dfs[0])) != reachable


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0]),
    ]
    result_df = embedding_components(
        with_conflicting_columns(
            create_embeddings_df(spark, [*rows, (None, [1.0, 1.0])])
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, None]]
    assert_same_rows(
        result_df.select(RESULT_COLUMNS),
        singletons + [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)],
    )


def test_beam_width_increases_until_recall_audit_passes():
    rng = np.random.default_rng(1)
    vectors = unit(rng.normal(size=(2_000, 48)))
    queries = rotate_vectors(vectors[:500], 0.951, rng)
    result = build_shard(vectors, degree=8, build_beam=16, first_beam=2).search(queries)
    assert 2 < result.beam <= 512 and not result.crowded.any()
    assert np.array_equal(*result.pairs) and len(result.pairs[0]) >= 0.97 * len(queries)


def test_falls_back_to_full_scan_when_every_recall_audit_fails():
    vectors = unit(np.random.default_rng(2).normal(size=(600, 48)))
    assert (
        build_shard(vectors, degree=2, build_beam=2, first_beam=1, max_beam=2)
        .search(vectors)
        .crowded.all()
    )
