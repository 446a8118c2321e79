"""Spark session configuration for the jobs, and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property, wraps
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

JOB_SETTINGS = {
    # By default, AQE does not split a skewed partition if the next operator could reuse the join's partitioning.
    # One investor or round can account for a third of a table, so splitting is worth the extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so a skewed partition's size in bytes understates its processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid sorting when every partition of the lookup side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

DISK_SETTINGS = {
    # Without this, shuffle files of completed steps stay on disk until garbage collection triggers their cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # These tables consist mostly of hexadecimal identifiers, which Snappy compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A full study generates far more classes than the codegen cache's default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for the jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("dealflow").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def apply_job_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> None:
    """Apply ``settings`` as defaults, without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous = {
        key: old
        for key, value in settings.items()
        if (old := spark.conf.get(key, None)) != value
    }
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, old in previous.items():
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)


def sparing_disk(job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a multi-step job to run with ``DISK_SETTINGS``. It must materialize anything it returns or reuses."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> T:
        with overridden(spark, DISK_SETTINGS):
            return job(spark, *args, **kwargs)

    return wrapper


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small ones can use the cores that a large one leaves idle.

    Results are returned in the order of ``actions``. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance.__dict__.setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
