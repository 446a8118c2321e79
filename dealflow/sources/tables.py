"""Read the input tables of a study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.session import apply_job_settings
from dealflow.sources import files
from dealflow.sources.csv import import_csv
from dealflow.sources.schemas import RAW_SCHEMAS, SCHEMAS


class Tables:
    """Reads tables from a delivery or snapshot directory, preferring ``<name>.parquet`` over ``<name>.csv``.

    Either may be a file or a directory.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_job_settings(spark)
        self.spark = spark
        self.folder = str(folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table with its declared schema. Files are listed once, so all job steps see the same files."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def raw(self) -> dict[str, DataFrame]:
        """Return the vendor tables and the manually maintained crosswalk and labels, keyed by table name."""
        return {name: self[name] for name in RAW_SCHEMAS}

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy of this reader with the given tables overridden, for what-if analysis."""
        reader = Tables(self.spark, self.folder)
        reader._opened = self._opened | overrides
        return reader

    def _open(self, name: str) -> DataFrame:
        parquet_path = f"{self.folder}/{name}.parquet"
        csv_path = f"{self.folder}/{name}.csv"
        if not files.exists(self.spark, parquet_path) and files.exists(
            self.spark, csv_path
        ):
            return import_csv(self.spark, csv_path, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(parquet_path)
