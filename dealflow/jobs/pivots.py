"""Ad-hoc pivot tables over the published deal table, for questions the standard reports do not cover.

``factors`` are the row dimensions and can be any columns. ``columns`` are the pivot columns, so they must be
low-cardinality dimensions such as region, stage, country or year, not identifiers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.measures import total
from dealflow.operators.pivots import pivot_table
from dealflow.sources.tables import Tables

YEARS = ("deal_year",)


def pivot_disclosed_money(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[str] = ("investor_country",),
    columns: Sequence[str] = YEARS,
) -> DataFrame:
    """Pivot total disclosed value in millions, by investor country and year by default."""
    return pivot_table(
        Tables(spark, data_dir)["masked_deals"],
        factors,
        columns,
        total("disclosed_value"),
    )


def pivot_mean_share(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[str] = ("stage",),
    columns: Sequence[str] = YEARS,
) -> DataFrame:
    """Pivot the mean disclosed share per investor, by stage and year by default."""
    return pivot_table(
        Tables(spark, data_dir)["masked_deals"],
        factors,
        columns,
        F.avg("disclosed_value"),
    )


def pivot_deal_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[str] = ("target_country",),
    columns: Sequence[str] = YEARS,
) -> DataFrame:
    """Pivot distinct deal counts, by target country and year by default."""
    return pivot_table(
        Tables(spark, data_dir)["masked_deals"],
        factors,
        columns,
        F.count_distinct("deal_id"),
    )


def pivot_estimated_money(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[str] = ("target_region", "application_code"),
    columns: Sequence[str] = ("deal_kind", "focus_flag"),
) -> DataFrame:
    """Pivot total estimated value in millions, by region and application against deal kind and focus flag by default."""
    return pivot_table(
        Tables(spark, data_dir)["masked_deals"],
        factors,
        columns,
        total("estimated_value"),
    )
