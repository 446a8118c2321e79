"""Equi-joins that let adaptive query execution (AQE) split hot keys. Null keys never match.

Spark splits a skewed join partition only on the preserved side of a one-sided join or on either side
of an inner join, and only when both inputs come directly from a shuffle. These helpers keep joins eligible
for that optimisation. A side is broadcast only after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.keys import null_salt
from dealflow.operators.salting import aggregate_groups, join_groups, materialize_salted

MAX_BROADCAST_TEXT = 64 << 20


def broadcast_if_small(stored: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint to a materialized table if it passes ``is_broadcastable``. Otherwise it is shuffled."""
    return F.broadcast(stored) if is_broadcastable(stored, max_rows) else stored


def is_broadcastable(stored: DataFrame, max_rows: int) -> bool:
    """Return whether a materialized table is small enough to broadcast, regardless of its file count.

    The limits are ``max_rows`` rows and ``MAX_BROADCAST_TEXT`` bytes of string and binary data.
    """
    size_aggs = [
        F.sum(F.octet_length(f"`{name}`"))
        for name, dtype in stored.dtypes
        if dtype in ("string", "binary")
    ]
    row_count, *byte_sizes = stored.agg(F.count("*"), *size_aggs).first()
    return row_count <= max_rows and sum(filter(None, byte_sizes)) <= MAX_BROADCAST_TEXT


def enrich(
    df: DataFrame, lookup: DataFrame, *on: str, salt_nulls_by: str | None = None
) -> DataFrame:
    """Left join to a lookup table with few rows per key. ``df`` may be skewed.

    If the join key is often null, pass an evenly distributed column as ``salt_nulls_by``. Rows with null keys,
    which never match, are then spread across all tasks instead of going to one.
    """
    if salt_nulls_by is None:
        return df.join(_force_reshuffle(lookup, on), list(on), "left")
    salted = df.withColumn("_salt", null_salt(on, salt_nulls_by))
    return salted.join(
        lookup.withColumn("_salt", null_salt(on, on[0])), [*on, "_salt"], "left"
    ).drop("_salt")


def join_required(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Inner join. Either side may be skewed."""
    return _force_reshuffle(left, on).join(_force_reshuffle(right, on), list(on))


def keep_members(df: DataFrame, members: DataFrame, *on: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``members`` (left semi join)."""
    return df.join(_distinct_keys(members, on), list(on), "left_semi")


def anti_join(df: DataFrame, members: DataFrame, *on: str) -> DataFrame:
    """Return the rows of ``df`` whose key is null or absent from ``members``."""
    return df.join(_distinct_keys(members, on), list(on), "left_anti")


def flag_matches(df: DataFrame, members: DataFrame, *on: str, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's key occurs in ``members``."""
    joined = df.join(
        _distinct_keys(members, on).withColumn(name, F.lit(True)), list(on), "left"
    )
    return joined.withColumn(name, F.col(name).isNotNull())


def with_group_aggregates(
    df: DataFrame, key: str, hot: bool, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` computed per ``key`` to every row. Rows with a null key get nulls.

    A window needs only one shuffle but processes each group in a single task. Set ``hot`` for skewed keys to
    use partial aggregation and a salted join instead.
    """
    if hot:
        salted = materialize_salted(df)
        return join_groups(
            salted, aggregate_groups(salted, key, **aggregates), key
        ).select(*df.columns, *aggregates)
    window = Window.partitionBy(key)
    has_key = F.isnotnull(key)
    return df.withColumns(
        {name: F.when(has_key, expr.over(window)) for name, expr in aggregates.items()}
    )


def _distinct_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return _force_reshuffle(df.select(*keys).distinct(), keys)


def _force_reshuffle(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Drop rows with null keys, then wrap the keys in a no-op expression to force a shuffle.

    A side that was just aggregated by the join key would otherwise reuse its partitioning and skip the shuffle,
    which prevents Spark from splitting a hot key on the other side. The null filter comes first so that it can
    still be pushed down to the scan.
    """
    exprs = (
        f"greatest(`{name}`, `{name}`) AS `{name}`" if name in keys else f"`{name}`"
        for name in df.columns
    )
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys)).selectExpr(
        *exprs
    )
