"""Helpers to project, tag, union and repeat rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.operators.skew import group_limit
from dealflow.session import shuffle_partitions


def conform(df: DataFrame, *columns: str, **derived_cols: Column | str) -> DataFrame:
    """Project to a common schema: ``columns``, then each keyword's column or expression aliased to that keyword."""
    exprs = {
        name: F.col(expr) if isinstance(expr, str) else expr
        for name, expr in derived_cols.items()
    }
    return df.select(*columns, *(expr.alias(name) for name, expr in exprs.items()))


def tag(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Merge the columns of several summaries into one row. Each summary must have at most one row."""
    unioned_df = union_tables(*summary_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def filter_years(
    df: DataFrame, start_year: int, end_year: int | None = None
) -> DataFrame:
    """Keep rows with ``deal_year`` between ``start_year`` and ``end_year`` inclusive. Null years are dropped."""
    year = F.col("deal_year")
    return df.filter(
        year >= start_year if end_year is None else year.between(start_year, end_year)
    )


def explode_slices(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition in a single scan, with the condition's name in ``label_col``."""
    matched_labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.select(F.explode(matched_labels).alias(label_col), "*").filter(
        F.col(label_col).isNotNull()
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Nulls compare equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def repeat_rows(df: DataFrame, count_col: str, index_col: str = "copy_no") -> DataFrame:
    """Repeat each row ``count_col`` times, with a 1-based index in ``index_col``. Counts must be positive.

    Large counts are split into chunks and repartitioned first, so a heavily repeated row is not exploded
    by a single task.
    """
    chunk_size = group_limit(df.sparkSession)
    chunk_start = F.col("_first")
    chunks_df = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), F.col(count_col), F.lit(chunk_size)))
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + (chunk_size - 1), F.col(count_col))
    )
    # Chunks are tiny until exploded. An explicit partition count stops AQE from coalescing their partitions.
    num_tasks = shuffle_partitions(df.sparkSession)
    return (
        chunks_df.repartition(num_tasks, *chunks_df.columns)
        .withColumn(index_col, F.explode(indices))
        .drop("_first")
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as report headers, without starting a Python worker."""
    field_names = StructType.fromDDL(schema).names
    rows_json = json.dumps(
        [dict(zip(field_names, row, strict=True)) for row in rows], default=str
    )
    structs = F.from_json(
        F.lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(structs))
