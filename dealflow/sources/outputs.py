"""The output directory for a job's named datasets."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from dealflow.session import run_concurrently
from dealflow.sources import csv, files
from dealflow.sources.scratch import generate_unique_path

log = logging.getLogger(__name__)

_VALID_NAME_PATTERN = re.compile(r"\w[\w.=-]*")
_FORMATS = (".parquet", ".csv", ".json")
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.(crc|twin)|\w+=.*"
)

# Always overwrite the entire dataset and write a _SUCCESS marker, regardless of the session's defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


class OutputDirectory:
    """Writes each output to its own dataset at ``<root>/<name>.<format>``.

    Writing to an existing name overwrites only that dataset. The root is never overwritten, and neither is a
    dataset path containing anything other than previous output. A failed write has already deleted the previous
    data, so outputs with downstream consumers are written within a ``publication``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Use ``root`` as the output path, defaulting to a new directory under ``spark.checkpoint.dir``."""
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else generate_unique_path(spark, "output")
        )
        if not root:
            log.info("writing results to %s", self.root)

    def path(self, name: str) -> str:
        """Return the path for ``name``, which is validated to prevent path traversal."""
        return f"{self.root}/{_validate_name(name)}"

    def subfolder(self, name: str) -> OutputDirectory:
        return OutputDirectory(self.spark, self.path(name))

    def holds(self, dataset: str) -> bool:
        """Return whether ``dataset``, named with its extension, exists in this directory."""
        return files.exists(self.spark, self.path(dataset))

    def is_complete(self, name: str) -> bool:
        """Return whether the Parquet table ``name`` has a ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path(name)}.parquet/_SUCCESS")

    def mark(self, name: str) -> None:
        """Create the marker file ``name``. It is empty, so it cannot be partially written."""
        files.write_text(self.spark, self.path(name), "")

    def refuse_foreign(self, name: str) -> None:
        """Raise ``FileExistsError`` unless ``name`` is absent, a previous output, or a directory of only those."""
        path = self.path(name)
        entries = files.list_names(self.spark, path)
        if name.endswith(_FORMATS):
            unexpected = [
                entry for entry in entries if not _SPARK_OUTPUT_PATTERN.fullmatch(entry)
            ]
        else:
            unexpected = [
                entry
                for entry in entries
                if not files.is_directory(self.spark, f"{path}/{entry}")
            ]
        if unexpected:
            raise FileExistsError(
                f"{path} holds {unexpected[0]!r}, which is not part of an earlier result"
            )
        for entry in () if name.endswith(_FORMATS) else entries:
            self.subfolder(name).refuse_foreign(entry)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a previously stored Parquet table. Passing ``schema`` skips schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(f"{name}.parquet"))

    def store(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as Parquet and return the stored rows."""
        path = self._claim(f"{name}.parquet")
        _create_overwrite_writer(df).partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def export_csv(self, name: str, df: DataFrame, *, gzip: bool = False) -> str:
        """Write ``df`` as CSV shards with headers, optionally gzipped, and return the dataset path."""
        path = self._claim(f"{name}.csv")
        _create_overwrite_writer(df).options(
            **csv.WRITE_OPTIONS, **(csv.GZIP_OPTIONS if gzip else {})
        ).csv(path)
        return path

    def export_json(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as JSON Lines shards and return the dataset path."""
        path = self._claim(f"{name}.json")
        _create_overwrite_writer(df).json(path)
        return path

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet for downstream jobs and as CSV for users, and return the stored rows."""
        stored_df = self.store(name, df)
        self.export_csv(name, stored_df)
        return stored_df

    def store_tables(
        self, name: str, df: DataFrame, partition_col: str, tables: Sequence[str]
    ) -> DataFrame:
        """Write multiple tables in one pass as ``<partition_col>=<table>`` partitions and return the stored rows.

        ``partition_col`` identifies each row's table. Any table in ``tables`` with no rows is written as an empty
        partition, so readers can distinguish it from a table that was never produced.
        """
        path = self._claim(f"{name}.parquet")
        partition_dirs = [
            _validate_name(f"{partition_col}={table}") for table in tables
        ]
        _create_overwrite_writer(df).partitionBy(partition_col).parquet(path)
        written = files.list_names(self.spark, path)
        empty_df = df.drop(partition_col).limit(0)
        missing = [dir_name for dir_name in partition_dirs if dir_name not in written]
        run_concurrently(
            self.spark,
            [
                partial(empty_df.write.parquet, f"{path}/{dir_name}")
                for dir_name in missing
            ],
        )
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def _claim(self, dataset: str) -> str:
        self.refuse_foreign(dataset)
        return self.path(dataset)


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain dataset name")
    return name


def _create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(**_WRITE_OPTIONS)
