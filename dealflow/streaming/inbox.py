"""Read delivered files as a stream, and run streaming queries over all available data."""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dealflow.operators.rows import repeat_rows, union_tables, tag
from dealflow.sources import files
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.schemas import SCHEMAS
from dealflow.sources.scratch import materialize, scratch_scope
from dealflow.sources.tables import Tables

DEFAULT_BATCHES = 3
SHARD_ROWS = 250_000


def read_inbox(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def backfill(
    tables: Tables, table: str, out: OutputDirectory, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream a stored table in roughly ``batches`` micro-batches. A resumed stream reads only newly added rows.

    A Parquet directory is streamed in place and must be append-only. Any other table is copied to an inbox in
    ``out`` and may be replaced by a later delivery, provided it still contains every row already ingested.
    """
    spark = tables.spark
    source_dir = f"{tables.folder}/{table}.parquet"
    path_glob = source_dir
    if not files.is_directory(spark, source_dir):
        inbox = out.subfolder("inbox").subfolder(table)
        _append_new_rows(tables, table, inbox, batches)
        source_dir = inbox.root
        path_glob = f"{inbox.root}/delivery-*.parquet"
    return read_inbox(
        spark, path_glob, table, max(1, files.count_files(spark, source_dir) // batches)
    )


@scratch_scope()
def _append_new_rows(
    tables: Tables, table: str, inbox: OutputDirectory, batches: int
) -> None:
    """Write the rows not yet in the inbox as its next delivery, including new duplicates of existing rows."""
    df = tables[table]
    deliveries = [
        inbox.read(name)
        for name in takewhile(inbox.is_complete, map("delivery-{}".format, count()))
    ]
    if deliveries:
        signed_rows = union_tables(
            tag(df, change=1), *(tag(delivery, change=-1) for delivery in deliveries)
        )
        changes = materialize(
            signed_rows.groupBy(*df.columns)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        if not changes.filter("change < 0").isEmpty():
            raise ValueError(
                f"{table} has lost rows that the stream has taken in; start again with a new out_dir"
            )
        if changes.isEmpty():
            return
        df = repeat_rows(changes, "change").select(*df.columns)
    inbox.store(
        f"delivery-{len(deliveries)}",
        df.repartition(max(batches, df.count() // SHARD_ROWS)),
    )


def create_checkpointed_writer(
    stream_df: DataFrame, folder: OutputDirectory
) -> DataStreamWriter:
    """Return a writer for ``stream_df`` with its checkpoint location under ``folder``."""
    return stream_df.writeStream.option("checkpointLocation", folder.path("progress"))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches and block until the query terminates."""
    writer.trigger(availableNow=True).start().awaitTermination()
