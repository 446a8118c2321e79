"""The deal fact table used by all reports, and the columns to mask for publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.config import ACQUISITION, StudyConfig
from dealflow.functions.keys import composite_key
from dealflow.operators.joins import join_required, keep_members
from dealflow.operators.rows import filter_years
from dealflow.operators.sifting import bloom_prefilter

# Columns in a domain share a token mapping, so a company gets the same token as a target and as an investor.
MASK_DOMAINS = {
    "url": ("company_url",),
    "id": ("target_id", "investor_id"),
    "name": ("target_name", "investor_name"),
    "deal": ("deal_id",),
}

# Masked columns grouped by entity: target, then investor.
MASK_ENTITIES = (
    ("company_url", "target_id", "target_name"),
    ("investor_id", "investor_name"),
)


def deal_id() -> Column:
    """Build the deal ID: the UUID for a round, or a composite key of target and year for an acquisition."""
    is_acquisition = F.col("deal_kind") == ACQUISITION
    return F.when(is_acquisition, composite_key("org_uuid", "deal_year")).otherwise(
        F.col("deal_uuid")
    )


def filter_in_scope(
    deals: DataFrame, universe: DataFrame, config: StudyConfig
) -> DataFrame:
    """Filter deals to the reporting years and the companies in the materialized ``universe``."""
    period_deals = filter_years(
        deals, config.first_report_year, config.last_report_year
    )
    return keep_members(
        bloom_prefilter(period_deals, universe, "profile_url"), universe, "profile_url"
    )


def with_application_codes(deals: DataFrame, universe: DataFrame) -> DataFrame:
    """Add ``application_code``, repeating each deal row for each of its company's codes."""
    return join_required(
        deals, universe.select("profile_url", "application_code"), "profile_url"
    )


def build_fact(imputed_deals: DataFrame, universe: DataFrame) -> DataFrame:
    """Build the fact table from in-scope imputed deals, with one row per deal, investor and application code.

    A company's rows repeat for each of its codes, so totals across codes can double count. Its acquisitions
    within one year share a ``deal_id``: they count as one deal, but all their amounts are summed.
    """
    is_acquisition = F.col("deal_kind") == ACQUISITION
    return with_application_codes(imputed_deals, universe).select(
        deal_id().alias("deal_id"),
        "deal_year",
        "deal_kind",
        F.col("investment_type").alias("stage"),
        F.col("profile_url").alias("company_url"),
        F.col("org_uuid").alias("target_id"),
        F.col("org_name").alias("target_name"),
        "target_country",
        F.col("province").alias("target_province"),
        "target_region",
        F.col("investor_uuid").alias("investor_id"),
        "investor_name",
        "investor_country",
        "investor_province",
        "investor_region",
        "disclosed_value",
        "estimated_value",
        F.when(is_acquisition, F.col("disclosed_value")).alias("target_valuation"),
        "focus_flag",
        "application_code",
    )
