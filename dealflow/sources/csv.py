"""CSV readers and the dialect used by all exports: RFC 4180 in UTF-8, with a header in every shard."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from dealflow.sources import files
from dealflow.sources.csv_records import (
    END_OF_RECORD,
    assemble_records,
    ends_in_quoted_field,
)
from dealflow.sources.scratch import materialize

log = logging.getLogger(__name__)

# An explicit line separator stops the parser from auto-detecting one and rewriting carriage returns inside fields.
_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Splitting a file with multiline fields requires a shuffle, so keep each shard small enough for a single task.
ROWS_PER_SHARD = 500_000

# Files above this size may be split across tasks, unless their compression codec is not splittable.
LARGE_FILE_BYTES = 128 << 20
_UNSPLITTABLE_PATTERN = r"\.(gz|gzip|deflate|lz4|snappy|zst|zstd)$"
_MAX_FILES_TO_STAT = 64

# Approximate cost of assembling records from lines, as a multiple of the cost of a sequential read.
_SPLITTING_COST = 25

# Maximum fraction of a table to leave to a single task, regardless of the splitting cost.
_MAX_SHARE = 0.25

WRITE_OPTIONS = {**_DIALECT_OPTIONS, "maxRecordsPerFile": ROWS_PER_SHARD}
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # If unset, the parser defaults this to the NUL character and drops NULs from quoted text.
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a file, a directory of shards or a glob into a DataFrame with the given schema.

    Only empty fields are null; ``NA`` and ``null`` are read as text. A header or value that does not match the
    schema fails the read instead of producing nulls. Large files are split across tasks. Splitting a file with
    multiline fields is expensive, so it is done only if the file would otherwise cause a straggler task.
    """
    return _read(
        spark,
        path,
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        READ_OPTIONS,
    )


def import_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV written by an external tool and cast it to ``schema``.

    Columns are matched by name, or by their source name in ``headers``. They can be in any order, and extra
    columns are ignored. LF and CRLF are both accepted, integers may be written as ``3.0``, and ``NaN`` is null.
    Large files are split across tasks as in ``read_csv``.
    """
    options = {name: value for name, value in READ_OPTIONS.items() if name != "lineSep"}
    # Spark generates a name for an unnamed index column. Reset it to empty so every shard's header can be validated.
    source_columns = spark.read.options(**options).csv(path).columns
    names = [
        "" if name == f"_c{position}" else name
        for position, name in enumerate(source_columns)
    ]
    raw_df = _read(
        spark,
        path,
        StructType([StructField(name, StringType()) for name in names]),
        options,
    )

    def cast_field(field: StructField) -> Column:
        value = F.col(f"`{(headers or {}).get(field.name, field.name)}`")
        if isinstance(field.dataType, (IntegralType, DoubleType)):
            value = F.when(F.lower(value) != "nan", value)
        if isinstance(field.dataType, IntegralType):
            value = F.regexp_replace(value, r"\.0*$", "")
        return value.cast(field.dataType).alias(field.name)

    return raw_df.select(*map(cast_field, StructType.fromDDL(schema)))


def _read(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, object]
) -> DataFrame:
    """Read each small file in a single task and split large files into blocks. Both paths yield the same rows."""

    def scan(**overrides: object) -> DataFrame:
        return spark.read.schema(schema).options(**{**options, **overrides}).csv(path)

    unsplit_df = scan()
    uris = unsplit_df.inputFiles()
    if len(uris) <= _MAX_FILES_TO_STAT and all(
        files.get_file_size(spark, uri) <= LARGE_FILE_BYTES for uri in uris
    ):
        return unsplit_df
    is_large = _is_file_larger_than(LARGE_FILE_BYTES)
    # Spark's native splitting requires one record per line, and it skips whitespace-only lines.
    needs_assembly = ends_in_quoted_field(F.col("value")) | F.col("value").rlike(
        r"\A[\x00-\x20]++\z"
    )
    if (
        spark.read.text(path, lineSep=options.get("lineSep"))
        .filter(is_large & needs_assembly)
        .isEmpty()
    ):
        split_df = scan(multiLine=False).filter(is_large)
    else:
        is_large = _is_file_larger_than(
            max(LARGE_FILE_BYTES, _get_straggler_threshold_bytes(unsplit_df))
        )
        lines_df = spark.read.text(path, lineSep="\n").filter(is_large)
        if lines_df.isEmpty():
            return unsplit_df
        records_df = assemble_records(lines_df, "lineSep" not in options)
        if records_df is None:
            log.warning(
                "%s cannot be parsed record by record, so each of its files is read by a single task",
                path,
            )
            return unsplit_df
        split_df = _parse_records(records_df, schema, options)
    return unsplit_df.filter(~is_large).union(split_df)


def _is_file_larger_than(size: float) -> Column:
    """Match splittable files over ``size`` bytes. Spark prunes by file metadata, so scans open only matching files."""
    return (F.col("_metadata.file_size") > size) & ~F.col("_metadata.file_name").rlike(
        _UNSPLITTABLE_PATTERN
    )


def _get_straggler_threshold_bytes(scan_df: DataFrame) -> float:
    """Return the file size that would cause a straggler task. Many equal-sized shards already parallelize well."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return files.get_scan_size_bytes(scan_df) * min(_MAX_SHARE, _SPLITTING_COST / cores)


def _parse_records(
    records_df: DataFrame, schema: StructType, options: Mapping[str, object]
) -> DataFrame:
    """Parse and materialize raw CSV records, validating each header against the column names of ``schema``."""
    settings = {
        name: str(value)
        for name, value in options.items()
        if name not in ("header", "lineSep", "multiLine")
    }
    # Without an explicit terminator, a record ending in an unmatched quote is parsed differently than in a file.
    record = F.concat("record", F.lit(END_OF_RECORD))

    def parse_fields(types: list[str]) -> Column:
        return F.from_csv(
            record,
            ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(types)),
            settings,
        )

    header = parse_fields(["string"] * len(schema))
    header_names = F.array(
        *(F.lower(F.coalesce(header[f"c{i}"], F.lit(""))) for i in range(len(schema)))
    )
    error_message = F.concat(
        F.lit(f"expected the CSV columns {schema.names}, found "), "record"
    )
    header_check = F.assert_true(
        header_names == F.lit([name.lower() for name in schema.names]), error_message
    )
    data_df = records_df.filter(
        F.when(F.col("is_header"), header_check.isNotNull()).otherwise(True)
    )
    values = parse_fields([field.dataType.simpleString() for field in schema])
    return materialize(data_df.select(F.inline(F.array(values)))).toDF(*schema.names)
