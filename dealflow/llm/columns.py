"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def wide_hash(value: Column | str) -> tuple[Column, Column]:
    """Return a 128-bit hash as ``hash_high`` and ``hash_low``. 64 bits would collide within a few billion values."""
    return F.xxhash64(F.lit(1), value).alias("hash_high"), F.xxhash64(
        F.lit(2), value
    ).alias("hash_low")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as text, modulo ``num_folds``, is ``fold``. Null ids match every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )
