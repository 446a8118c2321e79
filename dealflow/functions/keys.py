"""Deterministic keys and identifiers derived from other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.flags import any_null

MISSING = "NULL"


def composite_key(*parts: Column | str, separator: str = ":") -> Column:
    """Concatenate ``parts`` into a string key. Null parts are replaced with ``MISSING``, so the key is never null."""
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    return F.concat_ws(
        separator,
        *(F.coalesce(part.cast("string"), F.lit(MISSING)) for part in columns),
    )


def placeholder_id(group_column: str, ordinal_column: str) -> Column:
    """Build a placeholder identifier for the n-th unidentified member of a group."""
    return composite_key(F.lit(MISSING), group_column, ordinal_column)


def null_salt(join_keys: Sequence[str], hash_column: str) -> Column:
    """Return a join salt to avoid null-key skew: a hash of ``hash_column`` if any join key is null, otherwise 0."""
    return F.when(any_null(*join_keys), F.hash(hash_column)).otherwise(0)
