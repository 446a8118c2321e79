"""Join group aggregates back to their rows, using salting to handle groups of any size.

Each row gets a salt, and each group's aggregates are replicated only to the salts its rows use. A single-row
group is shuffled once while a very large one is spread across all tasks, so no hot key list is needed and the
approach does not depend on how well a key's rows compress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.operators.skew import group_limit
from dealflow.session import shuffle_partitions
from dealflow.sources.scratch import materialize

_MIN_SALTS = 256

# Consecutive rows share a salt, so each task emits only a few salts for a hot key.
_RUNS_PER_GROUP_LIMIT = 1_000


def materialize_salted(df: DataFrame) -> DataFrame:
    """Add a position-based ``_salt`` that spreads even identical rows, materialized to stay stable across retries."""
    spark = df.sparkSession
    run_length = F.lit(max(1, group_limit(spark) // _RUNS_PER_GROUP_LIMIT))
    row_id = F.monotonically_increasing_id()
    num_salts = F.lit(max(_MIN_SALTS, shuffle_partitions(spark)))
    return materialize(
        df.withColumn(
            "_salt",
            F.pmod(F.hash(F.call_function("div", row_id, run_length)), num_salts),
        )
    )


def aggregate_groups(salted_df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Group ``materialize_salted`` output by non-null ``key``, returning ``aggregates`` and each group's ``_salts``."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        salted_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*agg_exprs, F.collect_set("_salt").alias("_salts"))
    )


def join_groups(
    salted_df: DataFrame, aggregates_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``aggregate_groups`` output, optionally filtered or enriched, back to its salted input."""
    replicated_df = aggregates_df.withColumn("_salt", F.explode("_salts")).drop(
        "_salts"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
