"""Non-null indicator expressions. Flags are 0 or 1 so they can be used as multipliers in reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(*columns: str) -> Column:
    """Return whether any of ``columns`` is null, or false if no columns are given."""
    return reduce(or_, map(F.isnull, columns), F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def flag_in(column: str, values: Iterable[object]) -> Column:
    """Return 1 if ``column`` is in ``values``, and 0 for any other value or null."""
    return flag(F.col(column).isin(*values))


def flag_missing(column: str) -> Column:
    """Return 1 if ``column`` is null, and 0 otherwise."""
    return flag(F.col(column).isNull())
