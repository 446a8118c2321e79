"""Exact medians for groups of any size, and fallback estimates over a hierarchy of grouping levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.flags import any_null
from dealflow.operators.ranking import with_positions
from dealflow.operators.salting import aggregate_groups, join_groups, materialize_salted
from dealflow.operators.skew import is_small

Levels = Sequence[Sequence[str]]

# The relative rank error of an approximate median is at most 1 / APPROXIMATE_ACCURACY.
APPROXIMATE_ACCURACY = 10_000


def exact_medians(
    df: DataFrame, group_keys: Sequence[str], value_column: str, weight: Column
) -> DataFrame:
    """Compute each group's ``median`` and ``value_count`` from its distinct non-null values and their weights.

    For an even count the median is the mean of the middle two. Spark's built-in ``median`` holds a whole group
    in one task's memory; this finds the middle positions with a distributed sort instead.
    """
    ranked = with_positions(df, group_keys, [F.col(value_column)], weight)
    preceding_weight = F.col("preceding")
    total_weight = F.col("group_weight")
    middle = ranked.filter(
        (2 * preceding_weight <= total_weight)
        & (2 * (preceding_weight + weight) >= total_weight)
    )
    return middle.groupBy(*group_keys).agg(
        F.max(total_weight).alias("value_count"), F.avg(value_column).alias("median")
    )


def level_medians(
    df: DataFrame, value_column: str, levels: Levels, approximate: bool = False
) -> DataFrame:
    """Compute the median of the distinct values of every group at every level, in one pass over ``df``.

    Returns ``level`` (1-based), the levels' columns (null where a level does not use one), ``value_count``
    and ``median``. A row with a null in a level's columns is excluded from that level only.
    """
    group_keys = ["level", *level_columns(levels)]
    values = distinct_level_values(df, value_column, levels)
    if not approximate:
        return exact_medians(values, group_keys, value_column, F.lit(1))
    median = F.percentile_approx(value_column, 0.5, APPROXIMATE_ACCURACY)
    return values.groupBy(*group_keys).agg(
        F.count("*").alias("value_count"), median.alias("median")
    )


def distinct_level_values(
    df: DataFrame, value_column: str, levels: Levels
) -> DataFrame:
    """Return the distinct values in each ``level_medians`` group."""
    deduplicated = (
        df.select(*level_columns(levels), value_column)
        .dropna(subset=[value_column])
        .distinct()
    )
    return _explode_levels(deduplicated, levels, value_column).distinct()


def group_at_level(level: Column, levels: Levels) -> Column:
    """Build a row's ``level_medians`` group key for the given ``level`` number."""
    column_levels = {
        name: [n for n, keys in enumerate(levels, 1) if name in keys]
        for name in level_columns(levels)
    }
    keys = (
        F.when(level.isin(numbers), F.col(name)).alias(name)
        for name, numbers in column_levels.items()
    )
    return F.struct(level.alias("level"), *keys)


def with_fallback_median(
    df: DataFrame, medians: DataFrame, levels: Levels
) -> DataFrame:
    """Add ``median`` and ``level`` from the first level where the row's group has a median, or nulls if none does.

    ``medians`` is a materialized result of ``level_medians``. If it is small it is broadcast, and ``df`` is not
    shuffled. Otherwise the median is looked up once per distinct key combination and joined back in a single
    join, which is salted because the keys are low-cardinality and skewed.
    """
    if is_small(medians):
        return _join_medians_by_level(df, F.broadcast(medians), levels)
    salted = materialize_salted(
        df.withColumn("_keys", F.struct(*level_columns(levels)))
    )
    lookup = _join_medians_by_level(
        aggregate_groups(salted, "_keys").select("*", "_keys.*"), medians, levels
    )
    return join_groups(salted, lookup.drop(*level_columns(levels)), "_keys").select(
        *df.columns, "median", "level"
    )


def level_columns(levels: Levels) -> list[str]:
    """Return the distinct grouping columns across all levels, in order of first use."""
    return list(dict.fromkeys(column for level in levels for column in level))


def _join_medians_by_level(
    df: DataFrame, medians: DataFrame, levels: Levels
) -> DataFrame:
    joined = df
    median_columns = [f"_level_{number}" for number in range(1, len(levels) + 1)]
    for number, (level, name) in enumerate(zip(levels, median_columns), 1):
        lookup = medians.filter(F.col("level") == number)
        joined = joined.join(
            lookup.select(*level, F.struct("median", "level").alias(name)),
            list(level),
            "left",
        )
    return joined.withColumn("_first", F.coalesce(*median_columns)).select(
        *df.columns, "_first.*"
    )


def _explode_levels(
    df: DataFrame, levels: Levels, *passthrough_columns: str
) -> DataFrame:
    def build_group_key(number: int, level: Sequence[str]) -> Column:
        keys = [
            F.when(F.lit(name in level), F.col(name)).alias(name)
            for name in level_columns(levels)
        ]
        return F.when(~any_null(*level), F.struct(F.lit(number).alias("level"), *keys))

    group_keys = F.array(
        *(build_group_key(number, level) for number, level in enumerate(levels, 1))
    )
    return df.select(F.inline(group_keys), *passthrough_columns).filter(
        F.col("level").isNotNull()
    )
