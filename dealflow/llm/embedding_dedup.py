"""Find near-duplicate embeddings by cosine similarity, querying one HNSW index per shard with every shard's vectors."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.columns import wide_hash
from dealflow.llm.components import UnionFind, find_connected_components
from dealflow.llm.stored_shards import StoredShard, can_open, read_cell
from dealflow.llm.vector_links import LinkSettings, distinct_links
from dealflow.operators.joins import enrich, join_required
from dealflow.operators.salting import aggregate_groups, join_groups, materialize_salted
from dealflow.sources.scratch import materialize

log = logging.getLogger(__name__)

_GRAPH_SCHEMA = "shard int, width int, graph binary"
_SEARCH_RESULT_SCHEMA = (
    "node long, parent long, n_links long, shard long, beam long, audited_recall double"
)

_MAX_SEARCH_TASKS = 200_000


def embedding_components(
    embeddings: DataFrame,
    settings: LinkSettings = LinkSettings(),
    *,
    shard_values: int = 4 << 20,
    min_shards: int = 4,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in double precision, is at least ``settings.threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component), ``kept`` (whether that is the row's own id), and
    the maximum ``beam`` and minimum ``audited_recall`` of its searches.

    Each shard holds about ``shard_values`` vector elements, and a task loads two shards. Every vector is queried
    against every shard, so the cost is O(rows * shards). Identical vectors are deduplicated before the search, and
    linked pairs are never shuffled. Each shard is written once to shared storage and read by the tasks that need it.

    Vectors that are null, empty, all zero or contain a null or non-finite element are never linked, nor are vectors
    of different dimensions. A row with a null id has no links, gets a null component and is kept. Duplicate rows are
    linked like any identical vectors. Other columns are ignored, and empty input returns no rows.
    """
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    keyed_vectors = vectors.withColumn(
        "key", F.when(_is_linkable(), F.struct(*wide_hash("vector")))
    )
    salted_rows = materialize_salted(
        keyed_vectors.select("vec_id", "key", F.array_size("vector").alias("width"))
    )
    distinct_vectors = materialize(
        aggregate_groups(
            salted_rows, "key", **_class_aggregates(), width=F.max("width")
        )
    )
    n_shards = max(
        min_shards,
        math.ceil(
            (distinct_vectors.agg(F.sum("width")).first()[0] or 0) / shard_values
        ),
    )
    search_results = materialize(
        _search_all_shards(
            _build_shard_indexes(keyed_vectors, n_shards, settings), n_shards, settings
        )
    )
    link_counts = search_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    audits = search_results.groupBy("shard").agg(
        F.max("beam").alias("beam"), F.min("audited_recall").alias("audited_recall")
    )
    components = find_connected_components(
        search_results.filter(F.col("parent") < F.col("node")).select("node", "parent")
    )
    vector_groups = enrich(
        distinct_vectors.withColumn("shard", _shard_id(n_shards)), audits, "shard"
    )
    vector_groups = enrich(
        enrich(vector_groups, link_counts, "node"), components, "node"
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    return join_groups(salted_rows.drop("width"), vector_groups, "key").select(
        "vec_id",
        F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        "beam",
        "audited_recall",
    )


def _is_linkable() -> Column:
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _class_aggregates() -> dict[str, Column]:
    """Return the aggregates for a group of identical vectors: its representative id and row count."""
    return {"node": F.min("vec_id"), "copies": F.count("*")}


def _shard_id(shards: int) -> Column:
    return F.pmod("key.hash_high", F.lit(shards)).cast("int")


def _build_shard_indexes(
    keyed_vectors: DataFrame, shards: int, settings: LinkSettings
) -> DataFrame:
    """Build and materialize one serialized HNSW ``graph`` per shard and vector dimension (``width``)."""
    aggregates = (expr.alias(name) for name, expr in _class_aggregates().items())
    distinct_vectors = (
        keyed_vectors.dropna(subset=["key"]).groupBy("key", "vector").agg(*aggregates)
    )
    shard_columns = {
        "shard": _shard_id(shards),
        "width": F.size("vector"),
        "key": F.col("key.hash_low"),
    }
    sharded_vectors = distinct_vectors.withColumns(shard_columns)

    def build_index(table):
        # Sorting by hash gives the random insertion order that determines the HNSW node levels.
        graph = StoredShard.build(table.sort_by("key"), settings).pack()
        return pa.table(
            {"shard": table["shard"][:1], "width": table["width"][:1], "graph": [graph]}
        )

    graphs = (
        sharded_vectors.repartitionById(shards, "shard")
        .groupBy("shard", "width")
        .applyInArrow(build_index, _GRAPH_SCHEMA)
    )
    return materialize(graphs)


def _search_all_shards(
    graphs: DataFrame, shards: int, settings: LinkSettings
) -> DataFrame:
    """Search every pair of shards, including self-pairs. Only graph locations are shuffled if workers can read them."""
    location = F.struct("_metadata.file_path", "_metadata.row_index")
    indexes = graphs.select("shard", "width", location.alias("graph"))
    is_readable = F.udf(can_open, "boolean", useArrow=False)("graph.file_path")
    if not all(row[0] for row in indexes.limit(1).select(is_readable).collect()):
        log.warning(
            "Python workers cannot open the shared folder, so every shard is shuffled to each of the others"
        )
        indexes = graphs
    exploded = indexes.withColumn(
        "other_shard", F.explode(F.sequence("shard", F.lit(shards - 1)))
    )
    shard_pairs = join_required(
        exploded,
        indexes.toDF("other_shard", "width", "other").hint("merge"),
        "other_shard",
        "width",
    )
    other_shard = F.col("other_shard").cast("long")
    n_tasks = min(shards * (shards + 1) // 2, _MAX_SEARCH_TASKS)
    partition_id = (
        (F.shiftright(other_shard * (other_shard + 1), 1) + F.col("shard")) % n_tasks
    ).cast("int")
    return shard_pairs.repartitionById(n_tasks, partition_id).mapInArrow(
        partial(_search_shard_pairs, settings=settings), _SEARCH_RESULT_SCHEMA
    )


def _search_shard_pairs(
    batches: Iterator[pa.RecordBatch], settings: LinkSettings
) -> Iterator[pa.RecordBatch]:
    def load_shard(graph: bytes | dict) -> StoredShard:
        return StoredShard.unpack(
            graph if isinstance(graph, bytes) else read_cell("graph", **graph)
        )

    for pair in (row for batch in batches for row in batch.to_pylist()):
        shard_ids = pair["shard"], pair["other_shard"]
        left = load_shard(pair["graph"])
        yield _cross_search_shards(
            left,
            left if shard_ids[0] == shard_ids[1] else load_shard(pair["other"]),
            shard_ids,
            settings,
        )


def _cross_search_shards(
    first: StoredShard,
    second: StoredShard,
    numbers: tuple[int, int],
    settings: LinkSettings,
) -> pa.RecordBatch:
    """Query each of two shards with the other's vectors.

    Returns a row per linked node with its link count and smallest connected id, plus a recall audit row per shard.
    """
    is_self_pair = first is second
    offset = 0 if first is second else len(first.nodes)
    ids = np.append(first.nodes[:offset], second.nodes)
    copies = np.append(first.copies[:offset], second.copies)
    n_links = np.zeros(len(ids), np.int64)
    union_find = UnionFind(ids)
    left = first.open(settings)
    right = left if is_self_pair else second.open(settings)
    forward = right.search(left.vectors)
    backward = forward if is_self_pair else left.search(right.vectors)
    for src, dst in distinct_links(left, right, forward, backward):
        src, dst = (
            (src[src < dst], dst[src < dst]) if is_self_pair else (src, offset + dst)
        )
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        union_find.union(src, dst)
    links = pa.table(
        {"node": ids, "parent": union_find.smallest_ids(), "n_links": n_links}
    ).filter(n_links > 0)
    audit = {
        "beam": max(forward.beam, backward.beam),
        "audited_recall": min(forward.recall, backward.recall),
    }
    audits = pa.Table.from_pylist(
        [{"shard": shard_id, **audit} for shard_id in numbers]
    )
    return (
        pa.concat_tables([links, audits], promote_options="default")
        .combine_chunks()
        .to_batches()[0]
    )
