"""Materialize intermediate DataFrames to shared storage, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dealflow.session import run_concurrently
from dealflow.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[files.TemporaryDirectory]] = ContextVar("scratch_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealflow-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a path in the shared directory that is unique across runs and jobs."""
    return f"{get_shared_dir(spark)}/dealflow-{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit, rather than at application shutdown.

    Results needed after the block must be written elsewhere. Jobs that write their output use this as a decorator.
    """
    scratch_dirs: list[files.TemporaryDirectory] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing ``scratch_scope`` exits, or else at shutdown."""
    scratch_dir = files.TemporaryDirectory(
        spark, generate_unique_path(spark, "scratch")
    )
    _scope.get([]).append(scratch_dir)
    return scratch_dir.path


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, allows column pruning for each consumer, and
    gives the optimizer accurate size statistics for choosing join strategies.
    """
    scratch_dir = create_scratch_dir(df.sparkSession)
    df.write.mode("append").options(**write_options).parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
