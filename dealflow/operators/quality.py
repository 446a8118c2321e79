"""Table profiling and uniqueness checks. Strings are always compared exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.measures import distinct_sketch
from dealflow.operators.joins import anti_join
from dealflow.operators.rows import (
    conform,
    count_copies,
    create_literal_df,
    repeat_rows,
    union_tables,
    tag,
)
from dealflow.operators.salting import aggregate_groups, join_groups, materialize_salted
from dealflow.operators.sifting import bloom_prefilter
from dealflow.operators.skew import is_small
from dealflow.sources.scratch import materialize

_COLUMN_KEYS = ("table_name", "column_no")

# Maps each data type to its numeric value column and SQL conversion function. Other types are cast to string.
_NUMERIC_SLOTS = {
    "int": ("whole", "bigint"),
    "bigint": ("whole", "bigint"),
    "date": ("whole", "unix_date"),
    "timestamp": ("whole", "unix_micros"),
    "double": ("real", "double"),
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column in a single aggregation over all tables.

    Returns one row per column with ``table_name``, ``column_name``, ``column_no`` (1-based), ``row_count``,
    ``null_rows``, ``distinct_values`` and ``shared_rows`` (rows with a duplicated value, including null).
    """
    cells_df = union_tables(
        *(tag(_cells(df), table_name=name) for name, df in tables.items())
    )
    copies = F.col("copies")
    is_null = F.col("whole").isNull() & F.col("real").isNull() & F.col("text").isNull()
    stats_df = (
        count_copies(cells_df)
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(F.when(is_null, copies)).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            F.sum(F.when(copies > 1, copies)).alias("shared_rows"),
        )
    )
    table_columns_df = create_literal_df(
        cells_df.sparkSession,
        [(name, df.columns) for name, df in tables.items()],
        "table_name string, columns array<string>",
    )
    meta_df = table_columns_df.select(
        "table_name", F.posexplode("columns").alias("position", "column_name")
    )
    meta_df = conform(
        meta_df, "table_name", "column_name", column_no=F.col("position") + 1
    )
    return (
        meta_df.join(stats_df, list(_COLUMN_KEYS), "left")
        .fillna(0)
        .select(*meta_df.columns, *stats_df.columns[2:])
    )


def _cells(df: DataFrame) -> DataFrame:
    """Unpivot the table to one row per cell, storing each value in one of three columns based on its type."""

    def build_cell_expr(column_no: int, name: str, dtype: str) -> str:
        field, cast_fn = _NUMERIC_SLOTS.get(dtype, ("text", "string"))
        fields = {
            "whole": "bigint(NULL)",
            "real": "double(NULL)",
            "text": "string(NULL)",
        }
        fields[field] = f"{cast_fn}(`{name}`)"
        return f"struct({column_no} AS column_no, {', '.join(f'{expr} AS {field}' for field, expr in fields.items())})"

    cell_exprs = [
        build_cell_expr(column_no, *column)
        for column_no, column in enumerate(df.dtypes, 1)
    ]
    return df.selectExpr(f"inline(array({', '.join(cell_exprs)}))")


def approx_profile(df: DataFrame) -> DataFrame:
    """Return ``approx_distinct`` and exact ``row_count`` and ``null_rows`` per column. Only sketches are shuffled."""
    agg_exprs = [
        F.struct(
            F.count(name).alias("filled"), distinct_sketch(name).alias("sketch")
        ).alias(name)
        for name in df.columns
    ]
    return conform(
        df.agg(F.count("*").alias("_rows"), *agg_exprs).unpivot(
            "_rows", None, "column_name", "summary"
        ),
        "column_name",
        row_count="_rows",
        null_rows=F.col("_rows") - F.col("summary.filled"),
        approx_distinct=F.least(
            F.theta_sketch_estimate("summary.sketch"), "summary.filled"
        ),
    )


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate rows, all-null columns and candidate key uniqueness, with one row per table.

    The candidate key is the column with the highest cardinality (the leftmost on a tie). It is unique if its
    cardinality equals the distinct row count, so exact duplicate rows pass the check but a null key fails it.
    """
    cardinality = F.col("distinct_values")
    key_rank = F.struct(cardinality, -F.col("column_no"))
    key_stats_df = materialize(
        profile_columns(tables)
        .groupBy("table_name")
        .agg(
            F.max("row_count").alias("row_count"),
            F.array_sort(
                F.collect_list(F.when(cardinality == 0, F.col("column_name")))
            ).alias("empty_columns"),
            F.max_by(
                F.struct("column_name", cardinality, "shared_rows"), key_rank
            ).alias("key"),
        )
    )
    # Duplicate rows imply duplicate keys, so tables without duplicate keys can skip the full-row shuffle.
    duplicate_key_tables = [
        row.table_name for row in key_stats_df.filter("key.shared_rows > 0").collect()
    ]
    duplicate_count_dfs = [
        conform(
            key_stats_df.filter("key.shared_rows = 0"), "table_name", surplus=F.lit(0)
        )
    ]
    for name in duplicate_key_tables:
        count_df = _find_duplicates(tables[name]).agg(
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("surplus")
        )
        duplicate_count_dfs.append(tag(count_df, table_name=name))
    table_stats_df = key_stats_df.join(union_tables(*duplicate_count_dfs), "table_name")
    is_unique = F.col("key.distinct_values") == F.col("distinct_rows")
    return conform(
        table_stats_df.withColumn(
            "distinct_rows", F.col("row_count") - F.col("surplus")
        ),
        "table_name",
        "row_count",
        "distinct_rows",
        "empty_columns",
        surplus_rows=F.col("row_count") - F.col("distinct_rows"),
        likely_key="key.column_name",
        key_values="key.distinct_values",
        key_is_unique=is_unique,
        shared_key_rows=F.when(is_unique, 0).otherwise(F.col("key.shared_rows")),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return every occurrence of each duplicated row, with its ``copies`` count and a 1-based ``copy_no``."""
    return repeat_rows(_find_duplicates(df), "copies")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicated ``key``, treating nulls as equal.

    ``key_rows`` is the row count for the key and ``key_versions`` is its distinct row count.
    """
    salted_df = materialize_salted(
        count_copies(_find_duplicate_candidates(df, key)).withColumn(
            "_key", F.struct(key)
        )
    )
    key_counts_df = aggregate_groups(
        salted_df, "_key", key_rows=F.sum("copies"), key_versions=F.count("*")
    )
    duplicates_df = join_groups(
        salted_df, key_counts_df.filter(F.col("key_rows") > 1), "_key", "inner"
    )
    return repeat_rows(duplicates_df.drop("_key"), "copies").select(
        *df.columns, "key_rows", "key_versions"
    )


def _find_duplicates(df: DataFrame) -> DataFrame:
    return count_copies(_find_duplicate_candidates(df, *df.columns)).filter(
        F.col("copies") > 1
    )


def _find_duplicate_candidates(df: DataFrame, *columns: str) -> DataFrame:
    """Return all rows duplicated on ``columns``, possibly with false positives. Only hashes are shuffled."""
    if is_small(df):
        return df
    hashed_df = df.withColumn("_hash", F.xxhash64(*columns))
    dup_hashes_df = materialize(
        count_copies(hashed_df.select("_hash"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    return bloom_prefilter(hashed_df, dup_hashes_df, "_hash").drop("_hash")


def clashing_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``duplicate_keys``, or an empty DataFrame if all rows that share a key are exact duplicates."""
    duplicates_df = materialize(duplicate_keys(df, key))
    return (
        duplicates_df.limit(0)
        if duplicates_df.filter(F.col("key_versions") > 1).isEmpty()
        else duplicates_df
    )


def dangling_values(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """Return non-null ``column`` values missing from the single-column ``reference_df``, counted in ``copies``."""
    return anti_join(
        count_copies(df.select(column).dropna()), reference_df.toDF(column), column
    )
