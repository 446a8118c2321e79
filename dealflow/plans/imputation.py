"""Median imputation of undisclosed amounts from the most similar deals.

Medians are computed over distinct amounts, so a common amount shared by many rounds counts only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.operators.medians import (
    Levels,
    level_columns,
    level_medians,
    distinct_level_values,
    with_fallback_median,
)
from dealflow.operators.rows import conform
from dealflow.plans.attribution import normalize_deals
from dealflow.plans.deals import venture_stage_rounds
from dealflow.sources.scratch import materialize


def _prefix_levels(column: str, config: StudyConfig) -> Levels:
    return [(column, *level) for level in config.imputation_levels]


def deal_levels(config: StudyConfig) -> Levels:
    """Return the grouping levels for imputation, finest first. Rounds and acquisitions never share a group."""
    return _prefix_levels("deal_kind", config)


def deal_amounts(
    rounds: DataFrame, acquisitions: DataFrame, config: StudyConfig
) -> DataFrame:
    """Return the distinct ``round_total`` values used to compute each of the ``deal_medians``."""
    return distinct_level_values(
        normalize_deals(rounds, acquisitions, config),
        "round_total",
        deal_levels(config),
    )


def deal_medians(
    rounds: DataFrame, acquisitions: DataFrame, config: StudyConfig
) -> DataFrame:
    """Compute the median ``round_total`` per imputation group, separately for rounds and acquisitions."""
    deals = normalize_deals(rounds, acquisitions, config)
    return level_medians(
        deals, "round_total", deal_levels(config), config.approximate_medians
    )


def impute(deals: DataFrame, medians: DataFrame, config: StudyConfig) -> DataFrame:
    """Add ``estimated_value`` and ``imputation_level`` to attributed deals.

    Disclosed values are kept, at level 0. Missing values are filled with the investor's share of the median
    at the finest level that has one, and stay null if no level does.
    """
    disclosed = F.col("disclosed_value")
    return conform(
        with_fallback_median(deals, medians, deal_levels(config)),
        *deals.columns,
        estimated_value=F.coalesce(
            disclosed, F.col("median") / F.col("investor_count")
        ),
        imputation_level=F.when(disclosed.isNotNull(), 0).otherwise(F.col("level")),
    )


def round_size_medians(
    funding_rounds: DataFrame, config: StudyConfig, approximate: bool = False
) -> DataFrame:
    """Compute the median equity round size in USD per level across all companies, using each round's country."""
    rounds = venture_stage_rounds(funding_rounds, config).withColumnRenamed(
        "country_code", "target_country"
    )
    medians = level_medians(
        rounds, "raised_amount_usd", config.imputation_levels, approximate
    )
    return medians.withColumnsRenamed(
        {
            "level": "group_level",
            "target_country": "country_code",
            "value_count": "distinct_amounts",
            "median": "median_usd",
        }
    )


def backtest(funding_rounds: DataFrame, config: StudyConfig) -> DataFrame:
    """Run two-fold cross-validation on disclosed amounts and summarize the errors by imputation level.

    Folds are assigned by the last hex digit of ``round_uuid``, so all versions of a round share a fold.
    """
    disclosed = conform(
        funding_rounds.filter(F.col("raised_amount_usd") > 0),
        "round_uuid",
        "investment_type",
        deal_year=F.year("announced_on"),
        target_country="country_code",
        amount="raised_amount_usd",
        fold=F.substring("round_uuid", -1, 1).isin(*"01234567"),
    )
    levels = _prefix_levels("fold", config)
    out_of_fold_medians = materialize(
        level_medians(disclosed.withColumn("fold", ~F.col("fold")), "amount", levels)
    )
    holdout_rounds = disclosed.select(
        "round_uuid", "amount", *level_columns(levels)
    ).distinct()
    predictions = with_fallback_median(
        holdout_rounds, out_of_fold_medians, levels
    ).dropna(subset=["median"])
    return predictions.groupBy(F.col("level").alias("imputation_level")).agg(
        F.count("*").alias("cases"),
        F.sum("amount").alias("actual_usd"),
        F.sum("median").alias("estimated_usd"),
        F.avg(F.abs(F.ln(F.col("median") / F.col("amount")))).alias("mean_log_error"),
    )
