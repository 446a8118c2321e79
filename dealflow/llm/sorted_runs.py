"""An index of previously seen line hashes, stored as LSM-style levels of sorted, bucketed Parquet runs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.rows import union_tables
from dealflow.session import apply_job_settings, shuffle_partitions
from dealflow.sources import files

HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_SCHEMA = "hash_high long, hash_low long, owner long"

# Lets Spark use the sort order of single-file buckets, so sort-merge joins do not re-sort the runs.
_SORTED_SCAN_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SortedRuns:
    """A tiered hash index. Each batch (numbered from 0) adds a level-0 run, and every ``fanout`` runs on a level are
    compacted into one on the next, so a batch joins against O(log n) runs. Bucketing avoids shuffling those runs.

    The batch number alone determines which runs precede it, and a run is visible only once fully written. Batches are
    therefore idempotent and can be replayed after a crash or in another session. Runs superseded by compaction remain
    in ``folder``; they are only needed to replay their batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("compaction needs a fanout of at least 2")
        apply_job_settings(spark, _SORTED_SCAN_SETTINGS)
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))
        self.fanout = fanout
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self.buckets = buckets or min(shuffle_partitions(spark), max_buckets)

    def add(self, batch_id: int, hashes_df: DataFrame) -> DataFrame:
        """Store and return the hashes not seen in any earlier batch, each with its minimum ``owner``."""
        if (existing_df := self._open(0, batch_id)) is not None:
            return existing_df
        # This side is shuffled anyway; matching the bucket count explicitly stops Spark from shuffling the runs.
        new_df = self._in_buckets(
            hashes_df.groupBy(*HASH_COLUMNS).agg(F.min("owner").alias("owner"))
        )
        for level, index in self.runs_before(batch_id):
            new_df = new_df.join(
                self._compacted(level, index).hint("merge"), HASH_COLUMNS, "left_anti"
            )
        return self._write(0, batch_id, new_df)

    def runs_before(self, batch_id: int) -> list[tuple[int, int]]:
        """Return the (level, index) of the runs covering earlier batches, from ``batch_id`` in base ``fanout``."""
        runs, level = [], 0
        while batch_id:
            runs += [
                (level, index)
                for index in range(batch_id - batch_id % self.fanout, batch_id)
            ]
            batch_id, level = batch_id // self.fanout, level + 1
        return runs

    def _compacted(self, level: int, index: int) -> DataFrame:
        if (existing_df := self._open(level, index)) is not None:
            return existing_df
        if level == 0:
            raise ValueError(f"batch {index} has not been added to {self.folder}")
        child_runs = (
            self._compacted(level - 1, index * self.fanout + offset)
            for offset in range(self.fanout)
        )
        return self._write(level, index, self._in_buckets(union_tables(*child_runs)))

    def _in_buckets(self, hashes_df: DataFrame) -> DataFrame:
        return hashes_df.repartition(self.buckets, *HASH_COLUMNS)

    def _write(self, level: int, index: int, hashes_df: DataFrame) -> DataFrame:
        table = _generate_table_name()
        writer = (
            hashes_df.write.format("parquet")
            .bucketBy(self.buckets, *HASH_COLUMNS)
            .sortBy(*HASH_COLUMNS)
        )
        path = f"{self._attempts(level, index)}/{self.buckets}-{uuid4().hex}"
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).saveAsTable(table, path=path)
        self.spark.sql(f"DROP TABLE {table}")
        return self._open(level, index)

    def _open(self, level: int, index: int) -> DataFrame | None:
        """Read a committed run, if any. Bucketing needs a catalog table, so one exists until the scan is planned."""
        run_dir = self._attempts(level, index)
        for attempt in files.list_names(self.spark, run_dir):
            if files.exists(self.spark, f"{run_dir}/{attempt}/_SUCCESS"):
                table = _generate_table_name()
                keys = ", ".join(HASH_COLUMNS)
                buckets = int(attempt.partition("-")[0])
                location = f"{run_dir}/{attempt}".replace("\\", "\\\\").replace(
                    "'", "\\'"
                )
                self.spark.sql(
                    f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                    f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{location}'"
                )
                try:
                    return self.spark.table(table)
                finally:
                    self.spark.sql(f"DROP TABLE {table}")
        return None

    def _attempts(self, level: int, index: int) -> str:
        return f"{self.folder}/level-{level}/run-{index}"


def _generate_table_name() -> str:
    return f"line_run_{uuid4().hex}"
