"""Near-duplicate document detection with SimHash (Charikar, 2002), using exact search over sharded BK-trees."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.arrays import map_texts, split_text
from dealflow.llm.bktree import BkTree
from dealflow.llm.columns import text_bytes
from dealflow.llm.components import UnionFind, find_connected_components
from dealflow.operators.joins import enrich, anti_join, keep_members
from dealflow.operators.ranking import first_per_key
from dealflow.operators.rows import union_tables
from dealflow.operators.salting import aggregate_groups, join_groups, materialize_salted
from dealflow.session import shuffle_partitions
from dealflow.sources.scratch import materialize

HASH_SEED = 42
MAX_DISTANCE = 6

_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 16
_BYTES_PER_TREE_NODE = 24
_PIECE_BYTES = 1 << 20
_WHITESPACE = re.compile(rb"\s")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of UTF-8 bytes as a signed long: a strict bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. Every occurrence of a shingle is counted. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def simhash_components(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 4_096,
    max_broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Two documents share an edge if their fingerprints are within Hamming distance ``max_distance``. The search has no
    false negatives. Each BK-tree holds about ``shard_size`` fingerprints. The trees are broadcast if their total size
    fits in ``max_broadcast_bytes``; otherwise they are shuffled in a sort-merge join.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows that share a ``doc_id`` are treated as
    one document with the edges of all their texts. Rows with a null id have no edges and a null component. Very long
    texts are processed in 1 MiB chunks, which does not affect the fingerprint. Other columns are ignored, and empty
    input returns no rows.
    """
    if (
        not 0 <= max_distance <= MAX_DISTANCE
        or shingle_words < 1
        or shard_size < 2**max_distance
    ):
        raise ValueError(
            f"need max_distance in 0..{MAX_DISTANCE}, shingle_words >= 1, shard_size >= 2**max_distance"
        )
    doc_id = F.col("doc_id")
    fingerprints_df = materialize_salted(
        documents.select(
            doc_id.cast("long"),
            fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    with_id_df = fingerprints_df.filter(doc_id.isNotNull())
    distinct_df = materialize(
        aggregate_groups(
            with_id_df, "fingerprint", first=F.min(doc_id), last=F.max(doc_id)
        )
    )
    duplicates_df = join_groups(
        with_id_df, distinct_df.filter("first < last"), "fingerprint", "inner"
    ).filter("first < doc_id")
    near_edges_df = _find_near_duplicate_edges(
        distinct_df.select("fingerprint", "first"),
        max_distance,
        shard_size,
        max_broadcast_bytes,
    )
    edges_df = union_tables(
        duplicates_df.select(doc_id.alias("node"), F.col("first").alias("parent")),
        near_edges_df,
    )
    components_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "doc_id"
    )
    component_id = F.coalesce("component_id", doc_id).alias("component_id")
    return enrich(fingerprints_df, components_df, "doc_id").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``simhash_components`` cluster, preserving all columns.

    Ties on ``doc_id`` are broken by ascending text, nulls last. All rows with a null id are kept.
    """
    duplicates_df = simhash_components(documents, **options).filter(
        F.col("doc_id") != F.col("component_id")
    )
    with_id_df = documents.select("doc_id", F.struct("*").alias("row")).filter(
        F.col("doc_id").isNotNull()
    )
    first_per_id_df = first_per_key(
        with_id_df, ["doc_id"], [F.asc_nulls_last("row.text")]
    )
    deduplicated_df = anti_join(first_per_id_df, duplicates_df, "doc_id").select(
        "row.*"
    )
    return deduplicated_df.union(documents.filter(F.col("doc_id").isNull()))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.array([_majority_bits(text, shingle_words) for text in texts.to_pylist()])
    return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles one chunk at a time. Consecutive chunks overlap by up to ``size - 1`` words."""
    words, is_short = [], True
    for chunk in split_text(text, _WHITESPACE, _PIECE_BYTES):
        words = words[max(0, len(words) - size + 1) :] + chunk.lower().split()
        is_short &= len(words) < size
        yield map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
        )
    if is_short and words:
        yield iter([b" ".join(words)])


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    hashes = map(
        xxhash.xxh64_intdigest,
        chain.from_iterable(_iter_shingle_batches(text, shingle_words)),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles


def _find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, shard_size: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return (``node``, ``parent``) edges connecting the ``first`` ids of all fingerprints within ``radius`` bits."""
    bucketed_df = _assign_buckets(distinct_df, radius, shard_size)
    num_nodes = bucketed_df.count()
    shards_df = (
        bucketed_df.withColumn(
            "shard", F.pmod("bucket", F.lit(1 + num_nodes // shard_size))
        )
        .repartition(shuffle_partitions(distinct_df.sparkSession), "shard")
        .groupBy("shard")
        .agg(
            F.collect_list("fingerprint").alias("queries"),
            F.collect_list("first").alias("query_ids"),
        )
    )
    trees_df = materialize(
        shards_df.mapInArrow(
            _build_trees,
            "shard long, nodes array<long>, edges array<long>, ids array<long>",
        )
    )
    can_broadcast = num_nodes * _BYTES_PER_TREE_NODE <= max_broadcast_bytes
    joined_df = shards_df.join(
        trees_df.hint("broadcast" if can_broadcast else "merge"), "shard"
    )
    return materialize(
        joined_df.mapInArrow(
            partial(_search_trees, radius=radius), "node long, parent long"
        )
    )


def _assign_buckets(distinct_df: DataFrame, radius: int, max_size: int) -> DataFrame:
    """Assign each fingerprint to several buckets so that any two within ``radius`` bits share a ``bucket``.

    The bits are partitioned into ``radius + 1`` bands, so two such fingerprints must match on at least one band.
    Buckets larger than ``max_size`` are split the same way on their unmasked bits. This terminates because the number
    of unmasked bits bounds the number of distinct fingerprints in a bucket.
    """
    bucketed_dfs, pending_df, masks = (
        [],
        distinct_df.withColumn("mask", F.lit(0).cast("long")),
        [0],
    )
    while masks:
        refined_masks = F.create_map(
            *(
                item
                for mask in masks
                for item in (_long_literal(mask), _refine_masks(mask, radius + 1))
            )
        )
        df = pending_df.withColumn("mask", F.explode(refined_masks[F.col("mask")]))
        df = df.withColumn(
            "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        oversized_df = materialize(
            df.groupBy("mask", "bucket").count().filter(F.col("count") > max_size)
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        bucketed_dfs.append(anti_join(df, oversized_df, "bucket") if masks else df)
        if masks:
            pending_df = materialize(keep_members(df, oversized_df, "bucket"))
    return union_tables(*bucketed_dfs)


def _refine_masks(mask: int, num_bands: int) -> Column:
    unmasked_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    return F.array(
        *(
            _long_literal(mask | sum(unmasked_bits[band::num_bands]))
            for band in range(num_bands)
        )
    )


def _long_literal(bits: int) -> Column:
    """Return the low 64 bits of an integer as a signed long literal."""
    return F.lit((bits + (1 << 63)) % (1 << 64) - (1 << 63)).cast("long")


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, queries, ids in zip(
            batch["shard"].to_pylist(), batch["queries"], batch["query_ids"]
        ):
            fingerprints, first_indices = np.unique(
                queries.values.to_numpy(), return_index=True
            )
            tree, order = BkTree.build(fingerprints)
            node_ids = ids.values.to_numpy()[first_indices[order]]
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "nodes": [tree.fingerprints],
                    "edges": [tree.edges],
                    "ids": [node_ids],
                }
            )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(
            *batch.select(["queries", "query_ids", "nodes", "edges", "ids"]).columns
        ):
            queries, query_ids, nodes, edges, node_ids = (
                cell.values.to_numpy() for cell in row
            )
            ids = np.concatenate([query_ids, node_ids])
            union_find = UnionFind(ids)
            for query_indices, match_indices in BkTree(nodes, edges).search(
                queries, radius
            ):
                union_find.union(query_indices, len(queries) + match_indices)
            parents = union_find.smallest_ids()[len(queries) :]
            yield pa.record_batch(
                {
                    "node": node_ids[parents < node_ids],
                    "parent": parents[parents < node_ids],
                }
            )
