"""Many-to-many joins, partitioned by output size rather than input size.

A key with two thousand rows on each side does not look skewed to Spark and is small enough to broadcast, yet it
produces four million rows in one task. These joins split such a key's pairs into a grid of tiles (fragment and
replicate). Each input row is assigned to one grid row or column and replicated along it, so every pair is produced
in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.joins import enrich, anti_join, join_required
from dealflow.operators.rows import union_tables, tag
from dealflow.operators.skew import group_limit
from dealflow.session import shuffle_partitions
from dealflow.sources.scratch import materialize, materialize_all

# Tiles are hash-partitioned, so each task needs several to balance the load.
_TILES_PER_TASK = 16

# Cap the task count at this multiple of the session's shuffle partitions. Beyond that, tasks get larger.
_MAX_TASKS_PER_PARTITION = 32


def attach_product(
    df: DataFrame,
    many: DataFrame,
    *on: str,
    crowded: bool,
    salt_nulls_by: str | None = None,
) -> DataFrame:
    """Left join two tables that may both have any number of rows per key. Null keys never match.

    Set ``crowded`` if a key may produce too many rows for one task. Those hot keys are then joined in tiles.
    """
    join = partial(enrich, salt_nulls_by=salt_nulls_by)
    return (
        _join_in_tiles(*_materialize_with_row_ids(df, many), on, join)
        if crowded
        else join(df, many, *on)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, *on: str, crowded: bool
) -> DataFrame:
    """Inner join variant of ``attach_product``."""
    return (
        _join_in_tiles(*_materialize_with_row_ids(left, right), on, join_required)
        if crowded
        else join_required(left, right, *on)
    )


def align_sources(
    left: DataFrame, right: DataFrame, *on: str, crowded: bool
) -> DataFrame:
    """Full outer join variant of ``attach_product``. Spark cannot split even one-sided skew for this join type."""
    if not crowded:
        return left.join(right, list(on), "full")
    left, right = _materialize_with_row_ids(left, right)
    return union_tables(
        _join_in_tiles(left, right, on, enrich),
        anti_join(right.drop("_row"), left, *on),
    )


def _materialize_with_row_ids(*sides: DataFrame) -> list[DataFrame]:
    """Add row ids that distinguish duplicate rows, and materialize them so retried tasks assign the same tiles."""
    return materialize_all(
        *(side.withColumn("_row", F.monotonically_increasing_id()) for side in sides)
    )


def _join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, ...],
    join: Callable[..., DataFrame],
) -> DataFrame:
    """Join hot keys in tiles and all other keys with ``join``, then union the results."""
    spark = left.sparkSession
    hot_keys = materialize(_find_hot_keys(left, right, on))
    pair_count = hot_keys.agg(F.sum("_pairs")).first()[0]
    sides = [side.drop("_row") for side in (left, right)]
    if pair_count is None:
        return join(*sides, *on)

    num_partitions = shuffle_partitions(spark)
    num_tasks = min(
        max(ceil(pair_count / group_limit(spark)), num_partitions),
        _MAX_TASKS_PER_PARTITION * num_partitions,
    )
    grids = _with_tile_grid(
        hot_keys, pair_count / (num_tasks * _TILES_PER_TASK)
    ).select(*on, "_lines", "_columns")
    tile_keys = [*on, "_line", "_column"]

    def replicate(side: DataFrame, hash_axis: str, copy_axis: str) -> DataFrame:
        rows = join_required(side, grids, *on).withColumn(
            hash_axis, F.pmod(F.xxhash64("_row"), F.col(f"{hash_axis}s"))
        )
        replicas = rows.withColumn(
            copy_axis, F.explode(F.sequence(F.lit(0), F.col(f"{copy_axis}s") - 1))
        )
        # The explicit partition count and merge hint stop Spark from coalescing or broadcasting inputs that look small.
        return (
            replicas.drop("_row", "_lines", "_columns")
            .repartition(num_tasks, *tile_keys)
            .hint("merge")
        )

    tiled = (
        replicate(left, "_line", "_column")
        .join(replicate(right, "_column", "_line"), tile_keys)
        .drop("_line", "_column")
    )
    return union_tables(
        join(*(anti_join(side, hot_keys, *on) for side in sides), *on), tiled
    )


def _find_hot_keys(left: DataFrame, right: DataFrame, on: tuple[str, ...]) -> DataFrame:
    """Return the keys of ``right`` whose output row count (``_pairs``) exceeds the group limit.

    For a key missing from ``left``, this is its row count in ``right``.
    """
    combined = union_tables(
        tag(left.select(*on), _is_left=True), tag(right.select(*on), _is_left=False)
    )
    is_left = F.col("_is_left")
    row_counts = (
        combined.dropna()
        .groupBy(*on)
        .agg(
            F.greatest(F.count_if(is_left), F.lit(1)).alias("_left"),
            F.count_if(~is_left).alias("_right"),
        )
    )
    pair_counts = row_counts.withColumn(
        "_pairs", F.col("_left").cast("double") * F.col("_right")
    )
    return pair_counts.filter(F.col("_pairs") > group_limit(left.sparkSession))


def _with_tile_grid(keys: DataFrame, pairs_per_tile: float) -> DataFrame:
    """Add each key's grid dimensions (``_lines``, ``_columns``), using near-square tiles to minimise replication."""
    num_tiles = F.ceil(F.col("_pairs") / pairs_per_tile)
    grid_rows = F.least(
        F.ceil(F.sqrt(num_tiles * F.col("_left") / F.col("_right"))),
        num_tiles,
        F.col("_left"),
    )
    return keys.withColumns(
        {
            "_lines": grid_rows,
            "_columns": F.least(F.ceil(num_tiles / grid_rows), F.col("_right")),
        }
    )
