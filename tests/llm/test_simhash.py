from __future__ import annotations

import re
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from dealflow.llm import simhash
from dealflow.llm.bktree import BkTree, hamming
from dealflow.llm.components import UnionFind, find_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components_of,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=2):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return components_of(fingerprints, edges)


def test_near_duplicates_match_brute_force(spark):
    texts = [
        generate_text(seed % 6, 400) + " " + generate_text(seed, seed % 5)
        for seed in range(90)
    ]
    texts += ["two Words", "TWO words", "É é"]
    fingerprints = {key: reference_fingerprint(text) for key, text in enumerate(texts)}
    expected = reference_components(fingerprints)
    assert any(
        fingerprints[key] != fingerprints[component_id]
        for key, component_id in expected.items()
    )
    result_df = simhash.simhash_components(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        result_df,
        [
            (key, to_signed_int64(fingerprints[key]), expected[key])
            for key in fingerprints
        ],
    )


@pytest.mark.parametrize("piece_bytes", [1, 9, 300])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, piece_bytes):
    monkeypatch.setattr(simhash, "_PIECE_BYTES", piece_bytes)
    texts = [
        generate_text(num_words, num_words).replace(" ", " \n" * (num_words % 7 + 1))
        + "  "
        for num_words in (0, 1, 2, 3, 4, 9, 500)
    ]
    fingerprints = simhash._compute_fingerprints(
        pa.array([text.encode() for text in texts]), shingle_words=3
    )
    assert fingerprints.to_pylist() == [
        to_signed_int64(reference_fingerprint(text)) for text in texts
    ]


def test_components_match_reference_with_skewed_buckets_and_no_broadcast(
    spark, monkeypatch
):
    rng = Random(1)
    free_bits = [bit for bit in range(64) if bit % 3]
    fingerprints = [
        sum(1 << bit for bit in free_bits if rng.random() < 0.5) for _ in range(150)
    ]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, _: text.cast("string").cast("long")
    )
    df = create_documents_df(
        spark,
        [(key, str(to_signed_int64(bits))) for key, bits in enumerate(fingerprints)],
    )
    result_df = simhash.simhash_components(df, shard_size=40, max_broadcast_bytes=0)
    assert dict(
        collect_sorted_rows(result_df, "doc_id", "component_id")
    ) == reference_components(dict(enumerate(fingerprints)))


def test_handles_edge_case_rows(spark):
    df = create_edge_case_documents_df(spark)
    expected = [
        (key, to_signed_int64(reference_fingerprint(text)), 1 if key in (2, 3) else key)
        for key, text, *_ in EDGE_CASE_TEXTS
    ]
    assert_same_rows(simhash.simhash_components(df), expected)
    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        {(key,) for key, *_ in EDGE_CASE_TEXTS if key not in (2, 3)},
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.unique(np.random.default_rng(0).integers(-2_000, 2_000, 700))
    tree, order = BkTree.build(fingerprints)
    parents, distances = np.divmod(tree.edges, 65)
    assert np.array_equal(
        hamming(tree.fingerprints[1:], tree.fingerprints[parents]), distances
    )
    matches = [
        pair
        for query_indices, nodes in tree.search(fingerprints, radius)
        for pair in zip(query_indices, order[nodes])
    ]
    assert sorted(matches) == list(
        zip(
            *np.nonzero(hamming(fingerprints[:, None], fingerprints[None, :]) <= radius)
        )
    )


def test_connected_components_of_chain_and_star_graphs(spark, either_plan):
    chain = Random(2).sample(range(-10, 14), 24)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(450, 550) if leaf != 500),
        (900, 901),
        (900, 901),
    ]
    expected = components_of({node for edge in edges for node in edge}, edges)
    edges_df = create_df(
        spark, "node bigint, parent bigint", [(max(edge), min(edge)) for edge in edges]
    )
    assert_same_rows(
        find_connected_components(edges_df),
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )

    ids = np.array(list(expected))
    union_find = UnionFind(ids)
    union_find.union(
        *np.array([[list(expected).index(node) for node in edge] for edge in edges]).T
    )
    assert dict(zip(ids, union_find.smallest_ids())) == expected


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    text = F.lit("one two three")
    assert (
        spark.range(1)
        .select(simhash.fingerprint(text.cast("binary")) == F.xxhash64(text))
        .first()[0]
    )
