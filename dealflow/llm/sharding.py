"""Split documents into contiguous shards of roughly equal byte size, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.columns import text_or_empty
from dealflow.operators.joins import broadcast_if_small
from dealflow.operators.rows import union_tables
from dealflow.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the per-partition row number in this many low bits, and the partition id above.
_ROW_BITS = 33


def assign_shards(
    documents: DataFrame, shards: int, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    A row's size is the UTF-8 byte length of its ``text`` plus 1. Rows are sorted by ``order``, the total size is split
    into ``shards`` equal byte ranges, and each row is assigned to the range containing its midpoint. A shard therefore
    deviates from its target size by at most the largest row size. ``slot`` is the row's 0-based index in its shard.

    The texts are shuffled once, into sorted range partitions. Offsets are derived from the totals of the preceding
    partitions, and only partitions that cross a shard boundary need a row-level running sum.

    Null texts have size 1 and null ids sort first. Ties in ``order`` are broken by a hash of the text, and duplicate
    rows each get their own slot. Some shards are empty if there are too few rows, and an empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("need at least one shard")
    rows = _sort_into_blocks(documents, order)
    spans = _compute_shard_spans(rows, _aggregate_block_totals(rows), shards)
    position = F.col("position")
    span = F.array_max(
        F.filter("spans", lambda candidate: candidate["first"] <= position)
    )
    rows_with_span = rows.join(broadcast_if_small(spans), "block").withColumn(
        "span", span
    )
    row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", F.col("span.shard"))
        .withField("slot", F.col("span.first_slot") + position - F.col("span.first"))
    )
    return rows_with_span.select(row.alias("row")).select("row.*")


def write_shards(
    documents: DataFrame, path: str, shards: int, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write the output of ``assign_shards`` to the new directory ``path``, partitioned by shard and sorted by slot.

    Returns a DataFrame that reads the written Parquet files.
    """
    assigned = assign_shards(documents, shards, order)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return documents.sparkSession.read.schema(assigned.schema).parquet(path)


def _sort_into_blocks(documents: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort and materialize the rows, adding their partition id as ``block`` and an increasing ``position``.

    Range boundaries are sampled, so materializing once ensures that all downstream steps see the same blocks.
    """
    # Break ties between duplicates by input partition id. Unlike a row number, it is stable across task retries.
    sort_key = F.struct(
        *(F.col(name).alias(f"by_{index}") for index, name in enumerate(order)),
        F.xxhash64(text_or_empty()),
    )
    rows = documents.select(
        sort_key.alias("key"),
        F.spark_partition_id().alias("origin"),
        F.struct("*").alias("row"),
    )
    ordered = rows.repartitionByRange("key", "origin").sortWithinPartitions(
        "key", "origin"
    )
    numbered = ordered.select(F.monotonically_increasing_id().alias("position"), "row")
    size = F.octet_length(text_or_empty("row.text")).cast("long") + 1
    blocks = numbered.withColumns(
        {"block": F.shiftright("position", _ROW_BITS), "size": size}
    )
    return materialize(blocks, compression="zstd")


def _aggregate_block_totals(rows: DataFrame) -> DataFrame:
    """Compute per-block totals and prefix sums. The global window is cheap, as there is one row per partition."""
    totals = rows.groupBy("block").agg(
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.min("position").alias("first"),
    )
    running_window = Window.orderBy("block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_offset = F.sum("bytes").over(running_window) - F.col("bytes")
    return materialize(
        totals.withColumns(
            {"before": start_offset, "total": F.sum("bytes").over(full_window)}
        )
    )


def _compute_shard_spans(rows: DataFrame, blocks: DataFrame, shards: int) -> DataFrame:
    """Return each block's ``spans``: the starting position and slot of every shard within that block."""

    def get_shard_id(doubled_offset: Column) -> Column:
        return F.call_function(
            "div", doubled_offset.cast("decimal(20)") * shards, 2 * F.col("total")
        ).cast("int")

    start_offset = F.col("before")
    blocks = blocks.withColumn("shard", get_shard_id(2 * start_offset))
    is_single_shard = F.col("shard") == get_shard_id(
        2 * (start_offset + F.col("bytes")) - 1
    )
    row_end_offset = start_offset + F.sum("size").over(
        Window.partitionBy("block").orderBy("position")
    )
    boundary_spans = (
        rows.join(
            broadcast_if_small(
                blocks.filter(~is_single_shard).select("block", "before", "total")
            ),
            "block",
        )
        .withColumn("shard", get_shard_id(2 * row_end_offset - F.col("size")))
        .groupBy("block", "shard")
        .agg(F.count("*").alias("rows"), F.min("position").alias("first"))
    )
    spans = union_tables(
        boundary_spans, blocks.filter(is_single_shard).select(*boundary_spans.columns)
    )
    first_slot = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("first")
    ) - F.col("rows")
    spans = spans.select(
        "block",
        F.struct("first", "shard", first_slot.alias("first_slot")).alias("span"),
    )
    return materialize(
        spans.groupBy("block").agg(F.collect_list("span").alias("spans"))
    )
