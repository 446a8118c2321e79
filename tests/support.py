"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dealflow.operators.skew import GROUP_LIMIT_SETTING
from dealflow.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DEFAULT_UPDATED_AT = datetime(2021, 1, 1, tzinfo=UTC)

# Trigger skew handling on tiny inputs: small groups count as hot keys, and partitions are not coalesced.
FORCE_SKEW_HANDLING_CONF = {
    GROUP_LIMIT_SETTING: 4,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from mappings whose omitted columns are null."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        arrow_schema.names
    )
    assert not unknown_columns, f"columns {unknown_columns} are not in the schema"
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Collect rows, optionally selecting ``columns``, in a deterministic order that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names)
        )

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return (
            str(non_float_values),
            [float(f"{value:.7g}") for value in row if isinstance(value, float)],
            str(row),
        )

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)

    def values_match(x: object, y: object) -> bool:
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        return x == y

    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1])}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating paths or pushed filters."""
    with settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 5000}
    ), redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df)
