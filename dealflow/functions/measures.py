"""Aggregate and arithmetic expressions that follow the reports' null-handling conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOLLARS_PER_MILLION = 1_000_000

# Retain 2**14 hashes: counts are exact up to that cardinality, with a standard error of 0.8% above it.
SKETCH_BITS = 14


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def exact_sum(amount: str) -> Column:
    """Compute ``total`` with decimal arithmetic so the result is independent of row order."""
    return total(F.col(amount).cast("decimal(38, 15)")).cast("double")


def count_distinct_if(condition: Column, column: str) -> Column:
    """Count the distinct non-null values of ``column`` in rows that match ``condition``."""
    return F.count_distinct(F.when(condition, F.col(column)))


def to_millions(
    amount: Column | str, units_per_million: int = DOLLARS_PER_MILLION
) -> Column:
    """Convert an amount from source units to millions."""
    return (F.col(amount) if isinstance(amount, str) else amount) / units_per_million


def round_to_dollar(millions: Column | str) -> Column:
    """Round an amount in millions to the nearest dollar so floating-point error does not affect comparisons."""
    return F.round(millions, 6)


def amount_difference(left: str, right: str) -> Column:
    """Return ``left`` minus ``right`` in millions, rounded to the nearest dollar. Nulls are treated as 0."""
    return round_to_dollar(F.coalesce(left, F.lit(0.0)) - F.coalesce(right, F.lit(0.0)))


def bucket_difference(difference: Column, tolerance: float) -> Column:
    """Classify the absolute difference as ``equal`` (zero), ``small`` (at most ``tolerance``) or ``large``."""
    return (
        F.when(difference == 0, "equal")
        .when(F.abs(difference) <= tolerance, "small")
        .otherwise("large")
    )


def distinct_sketch(column: str) -> Column:
    """Build a mergeable sketch of the distinct non-null values in a column of any type.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of values, not on
    row order, duplicates or partitioning.
    """
    return F.theta_sketch_agg(
        F.expr(f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"), SKETCH_BITS
    )


def estimate_distinct_count(sketch: str) -> Column:
    """Merge a group of ``distinct_sketch`` results and estimate the distinct count."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, SKETCH_BITS))
