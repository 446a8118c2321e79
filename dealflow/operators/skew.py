"""Detect data skew (groups too large for one task). These checks select a query plan and never affect results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from math import prod
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sources import files

GROUP_LIMIT_SETTING = "spark.dealflow.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

# Above this many files, reading Parquet footers sequentially is slower than running a Spark job.
_MAX_FOOTERS = 64

# Expected sample size for a group at the limit, giving a size estimate accurate to about 3%.
_SAMPLE_ROWS_AT_LIMIT = 1_000

# The largest groups of different tables rarely share a key, so their product may exceed the limit by this factor.
_PRODUCT_LIMIT_FACTOR = 10

# Up to this many matches per row, partitioning a join by its input adequately bounds each task's output.
_MAX_FAN_OUT = 32

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], bool]] = (
    WeakKeyDictionary()
)
_max_key_count_cache: WeakKeyDictionary[DataFrame, dict[str, int]] = WeakKeyDictionary()


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that an operator assigns to a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are known to contain at most ``group_limit`` rows in total."""
    spark, uris = df.sparkSession, df.inputFiles()
    if not 0 < len(uris) <= _MAX_FOOTERS or not all(
        uri.endswith(".parquet") for uri in uris
    ):
        return False
    limit = group_limit(spark)
    return all(
        total_rows <= limit
        for total_rows in accumulate(
            files.count_parquet_rows(spark, uri) for uri in uris
        )
    )


def has_hot_group(df: DataFrame, *keys: str) -> bool:
    """Return whether more than ``group_limit`` rows share the same ``keys``, including nulls.

    This scans the key columns once, so call it on a materialized table rather than on a join result.
    """
    return not is_small(df) and _max_group_size(df, keys, sampled=True).first()[
        0
    ] > group_limit(df.sparkSession)


def has_hot_key(df: DataFrame, *keys: str) -> bool:
    """Apply ``has_hot_group`` to join keys, ignoring rows with null keys because they never match.

    Several steps of a job check the same input table, so the result is cached for the lifetime of ``df``.
    """
    cache = _hot_key_cache.setdefault(df, {})
    if () not in cache:
        cache[()] = not is_small(df)
    if keys not in cache:
        cache[keys] = cache[()] and has_hot_group(df.dropna(subset=list(keys)), *keys)
    return cache[keys]


def has_hot_product(largest_df: DataFrame, *other_dfs: DataFrame) -> bool:
    """Return whether a many-to-many join is skewed, by a single hot key or by the product of its group sizes.

    Each input holds one table's join key columns. Only ``largest_df`` is sampled, because even a few rows in the
    other tables multiply its groups.
    """
    dfs = [
        _max_group_size(
            largest_df.dropna(), largest_df.columns, sampled=not is_small(largest_df)
        )
    ]
    hashed_dfs = (
        keys_df.dropna().select(F.xxhash64(*keys_df.columns).alias("key"))
        for keys_df in other_dfs
    )
    dfs += [_max_group_size(keys_df, ["key"], sampled=False) for keys_df in hashed_dfs]
    sizes = [size for (size,) in reduce(DataFrame.union, dfs).collect()]
    limit = group_limit(largest_df.sparkSession)
    return max(sizes) > limit or prod(sizes) > _PRODUCT_LIMIT_FACTOR * limit


def join_may_exceed_limit(*table_keys: tuple[DataFrame, str]) -> bool:
    """Return whether the product of the tables' largest group sizes exceeds ``group_limit``.

    Each argument pairs a materialized table with its join key. Small tables can also exceed the limit, so all
    tables are counted, in a single job. Counts are cached for the lifetime of each DataFrame.
    """
    return prod(_get_max_key_counts(table_keys)) > group_limit(
        table_keys[0][0].sparkSession
    )


def variants_may_exceed_limit(
    df: DataFrame,
    keys: Sequence[str],
    variant_cols: Sequence[str],
    *lookups: tuple[DataFrame, str],
) -> bool:
    """Return whether joining a group to its distinct ``variant_cols`` values and its matches in ``lookups`` may
    exceed ``group_limit``. A large group with a single variant does not fan out, even across repeated self-joins.
    """
    variant_counts_df = df.groupBy(
        F.xxhash64(*keys).alias("key"), F.xxhash64(*variant_cols)
    ).count()
    pair_counts_df = variant_counts_df.groupBy("key").agg(
        (F.sum("count").cast("double") * F.count("*")).alias("pairs")
    )
    max_pairs = pair_counts_df.agg(F.max("pairs")).first()[0] or 0
    return max_pairs * prod(_get_max_key_counts(lookups)) > group_limit(df.sparkSession)


def has_high_fan_out(lookup_df: DataFrame, key: str) -> bool:
    """Return whether a join to the materialized ``lookup_df`` can have high fan-out, regardless of the larger side."""
    return _get_max_key_counts([(lookup_df, key)])[0] > min(
        _MAX_FAN_OUT, group_limit(lookup_df.sparkSession)
    )


def _get_max_key_counts(table_keys: Sequence[tuple[DataFrame, str]]) -> list[int]:
    uncached = list(
        dict.fromkeys(
            p
            for p in table_keys
            if p[1] not in _max_key_count_cache.setdefault(p[0], {})
        )
    )
    if uncached:
        hashed_dfs = (
            df.filter(F.isnotnull(key)).select(
                F.lit(index).alias("place"), F.xxhash64(key).alias("key")
            )
            for index, (df, key) in enumerate(uncached)
        )
        key_counts_df = (
            reduce(DataFrame.union, hashed_dfs).groupBy("place", "key").count()
        )
        max_counts = dict(key_counts_df.groupBy("place").max("count").collect())
        for index, (df, key) in enumerate(uncached):
            _max_key_count_cache[df][key] = max_counts.get(index, 1)
    return [_max_key_count_cache[df][key] for df, key in table_keys]


def _max_group_size(df: DataFrame, keys: Sequence[str], sampled: bool) -> DataFrame:
    """Return a single-row DataFrame with the largest group size (at least 1)."""
    fraction = (
        min(1.0, _SAMPLE_ROWS_AT_LIMIT / group_limit(df.sparkSession))
        if sampled
        else 1.0
    )
    group_sizes_df = df.sample(fraction, seed=0).groupBy(*keys).count()
    return group_sizes_df.agg(F.greatest(F.max("count") / fraction, F.lit(1.0)))
