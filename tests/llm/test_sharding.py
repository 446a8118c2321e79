from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from dealflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def reference_shards(rows, shards):
    sizes = [(key, len((text or "").encode()) + 1) for key, text, *_ in rows]
    total_size = sum(size for _, size in sizes)
    offset = 0
    row_counts = Counter()
    result = []
    for key, size in sorted(sizes, key=lambda row: (row[0] is not None, row[0])):
        shard = (2 * offset + size) * shards // (2 * total_size)
        result.append((key, size, shard, row_counts[shard]))
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1
    return result


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_shards_match_global_cumulative_sum_with_many_duplicate_rows(spark, shards):
    rng = Random(0)
    rows = [
        (key, "é" * rng.randint(0, 300)) for key in rng.sample(range(-500, 500), 400)
    ] + [(777, "copy")] * 200
    rng.shuffle(rows)
    with settings(spark, NO_COALESCE_CONF):
        result = collect_sorted_rows(
            assign_shards(create_documents_df(spark, rows, 8), shards),
            "doc_id",
            "size",
            "shard",
            "slot",
        )
    assert_same_rows(result, reference_shards(rows, shards))
    shard_sizes = [
        sum(size for _, size, shard, _ in result if shard == shard_id)
        for shard_id in range(shards)
    ]
    assert all(abs(size - sum(shard_sizes) / shards) <= 601 for size in shard_sizes)


def test_handles_edge_case_rows(spark):
    df = create_edge_case_documents_df(spark)
    result_df = assign_shards(df, 16)
    assert result_df.columns == df.columns
    assert_same_rows(
        result_df.select("doc_id", "size", "shard", "slot"),
        reference_shards(EDGE_CASE_TEXTS, 16),
    )


def test_write_shards_preserves_slot_order_and_does_not_overwrite(spark, tmp_path):
    df = create_documents_df(spark, [(key, f"text {99 - key}") for key in range(60)])
    path = tmp_path / "shards"
    assert_same_rows(
        write_shards(df, str(path), 4, order=["text"]).select(df.columns), df
    )
    ids_per_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(path.glob("shard=*/*.parquet"))
    ]
    assert sum(ids_per_file, []) == list(range(59, -1, -1))
    with pytest.raises(Exception, match="already exists"):
        write_shards(df, str(path), 4)
