"""Normalize deals to a common schema and unit, and attribute them to countries, owners and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.config import ACQUISITION, VENTURE, StudyConfig
from dealflow.functions.flags import flag_in
from dealflow.functions.geography import (
    investor_region,
    resolve_target_country,
    recode,
    target_region,
)
from dealflow.functions.measures import to_millions
from dealflow.operators.joins import with_group_aggregates
from dealflow.operators.rows import union_tables, tag

ATTRIBUTED_COLUMNS = (
    "deal_kind",
    "deal_uuid",
    "deal_year",
    "investment_type",
    "org_uuid",
    "org_name",
    "profile_url",
    "company_id",
    "province",
    "target_country",
    "target_region",
    "investor_uuid",
    "investor_name",
    "investor_country",
    "investor_province",
    "investor_region",
    "focus_flag",
    "round_total",
    "investor_count",
    "disclosed_value",
)


def normalize_deals(
    venture_df: DataFrame, acquisitions_df: DataFrame, config: StudyConfig
) -> DataFrame:
    """Union source A's rounds and acquisitions with a common ``deal_uuid``, ``round_total`` and ``target_country``.

    No investor columns are required, so ``venture_df`` may contain rounds not yet split by investor.
    """
    deals_df = union_tables(
        tag(venture_df, deal_kind=VENTURE), tag(acquisitions_df, deal_kind=ACQUISITION)
    )
    return deals_df.withColumns(
        {
            "deal_uuid": F.coalesce("round_uuid", "acquisition_uuid"),
            "round_total": to_millions(
                F.coalesce("raised_amount_usd", "price_usd"), config.a_units_per_million
            ),
            "target_country": resolve_target_country(config),
        }
    )


def attribute_to_owners(investors_df: DataFrame) -> DataFrame:
    """Replace the investor's name and country with its direct parent's, each where non-null. The ID is unchanged."""
    return investors_df.withColumns(
        {
            f"investor_{field}": F.coalesce(f"parent_{field}", f"investor_{field}")
            for field in ("name", "country")
        }
    )


def attribute_deals(
    venture_df: DataFrame, acquisitions_df: DataFrame, config: StudyConfig, skewed: bool
) -> DataFrame:
    """Return source A's deals in millions, attributed to each investor's direct parent where it has one.

    Any investor from a focus country sets ``focus_flag`` on all rows of the round, so flagged amounts include
    co-investors' shares. ``skewed`` indicates whether any round is too large for a single task.
    """
    venture_df = attribute_to_owners(venture_df)
    acquisitions_df = attribute_to_owners(acquisitions_df)
    focus_flag = flag_in("investor_country", config.focus_countries)
    rounds_df = with_group_aggregates(
        venture_df, "round_uuid", skewed, focus_flag=F.max(focus_flag)
    )
    deals_df = normalize_deals(
        rounds_df, acquisitions_df.withColumn("focus_flag", focus_flag), config
    ).withColumns(
        {
            "investor_count": F.coalesce("investor_count", F.lit(1)),
            "disclosed_value": to_millions(
                F.coalesce("share_usd", "price_usd"), config.a_units_per_million
            ),
        }
    )
    return with_regions(deals_df, config).select(*ATTRIBUTED_COLUMNS)


def attribute_deals_b(venture_b_df: DataFrame, config: StudyConfig) -> DataFrame:
    """Add countries and regions to source B's rounds, which have no ownership data or focus flag."""
    country_exprs = {
        "target_country": recode("nation_code", config.b_country_codes),
        "investor_country": recode("firm_nation", config.b_country_codes),
    }
    return with_regions(venture_b_df.withColumns(country_exprs), config)


def with_regions(deals_df: DataFrame, config: StudyConfig) -> DataFrame:
    """Add ``target_region`` and ``investor_region`` to deals whose countries are already resolved."""
    return deals_df.withColumns(
        {
            "target_region": target_region("target_country", config),
            "investor_region": investor_region("investor_country", config),
        }
    )
