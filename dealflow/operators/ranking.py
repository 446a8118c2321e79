"""Rank rows within groups without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.operators.rows import count_copies, repeat_rows
from dealflow.operators.skew import has_hot_group, is_small
from dealflow.sources.scratch import materialize

_TOP_K_SALTS = 1024


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, then by the remaining columns. Nulls sort lowest.

    Comparing every column makes the result independent of row order. Using an aggregate means each task
    shuffles only one row per key.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreak_cols)).alias("_row")
    )
    return max_rows_df.select(*keys, "_row.*").select(*df.columns)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``place``.

    For small ``k``, Spark limits each task to ``k`` rows per group before the shuffle. Above the threshold
    for that optimization, a salted top-k pass reduces each group first.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(F.col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df, *group_by, F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_K_SALTS))
        )
    return take_top_k(df, *group_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Use this for mixed sort directions or nulls-last ordering."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def top_values(
    df: DataFrame, group_by: Sequence[str], column: str, k: int | None = None
) -> DataFrame:
    """Rank each group's non-null values in ``place`` by descending ``row_count``, keeping the top ``k`` if given."""
    counts_df = (
        df.dropna(subset=[column])
        .groupBy(*group_by, column)
        .agg(F.count("*").alias("row_count"))
    )
    order_by = [F.desc("row_count"), F.asc(column)]
    if k is None:
        rank = (F.col("preceding") + 1).cast("int")
        ranked_df = with_positions(counts_df, group_by, order_by, F.lit(1)).withColumn(
            "place", rank
        )
    else:
        ranked_df = top_per_group(counts_df, group_by, order_by, k)
    return ranked_df.select(*group_by, "place", column, "row_count")


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based ``ordinal`` within groups of any size. Rows tied on ``order_by`` must be exact duplicates."""
    expanded_df = repeat_rows(
        with_positions(count_copies(df), group_by, order_by, F.col("copies")), "copies"
    )
    return expanded_df.select(
        *df.columns, (F.col("preceding") + F.col("copy_no")).alias("ordinal")
    )


def with_positions(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add ``preceding`` (cumulative weight of earlier rows in the group) and ``group_weight`` (the group total).

    ``order_by`` must be unique within each group. Null is treated as a regular group key.
    """
    if not is_small(df):
        df = materialize(df)
        if has_hot_group(df, *group_by):
            return positions_in_blocks(
                _partition_by_range(df, group_by, order_by), group_by, order_by, weight
            )
    return df.withColumns(_position_columns(group_by, order_by, weight))


def positions_in_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Compute ``with_positions`` for input whose ``block`` column splits each group into small, ascending ranges.

    Rows are sorted only within their block. Each block's offset is computed from the block totals, which
    take just one row per group and block.
    """
    keyed_df = df.withColumn("_run", F.struct(*group_by, "block"))
    block_totals_df = keyed_df.groupBy(*group_by, "block").agg(
        F.sum(weight).alias("_weight")
    )
    block_positions = _position_columns(group_by, [F.col("block")], F.col("_weight"))
    offsets_df = block_totals_df.select(
        F.struct(*group_by, "block").alias("_run"),
        block_positions["preceding"].alias("_offset"),
        block_positions["group_weight"].alias("group_weight"),
    )
    local_positions_df = keyed_df.withColumn(
        "_within", _position_columns(["_run"], order_by, weight)["preceding"]
    )
    preceding = (F.col("_offset") + F.col("_within")).alias("preceding")
    return local_positions_df.join(offsets_df, "_run").select(
        *df.drop("block").columns, preceding, "group_weight"
    )


def _position_columns(
    group_by: Sequence[str], order_by: Sequence[Column], weight: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "preceding": F.sum(weight).over(running_window) - weight,
        "group_weight": F.sum(weight).over(full_window),
    }


def _partition_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give every consumer the same blocks.
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )
