"""Venture round and acquisition extracts for each source, with one row per deal and investor."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.functions.keys import composite_key, placeholder_id
from dealflow.operators.joins import enrich
from dealflow.operators.products import attach_product, join_many_to_many
from dealflow.operators.ranking import number_rows
from dealflow.operators.rows import conform, union_tables
from dealflow.operators.skew import (
    has_high_fan_out,
    has_hot_product,
    variants_may_exceed_limit,
)
from dealflow.plans.companies import is_private, exclude_ever_listed
from dealflow.plans.linking import valid_links
from dealflow.plans.parties import PartyLookups
from dealflow.session import run_concurrently
from dealflow.sources.tables import Tables

_OWNER_AND_LINK_COLUMNS = (
    "parent_name",
    "parent_country",
    "company_id",
    "registry_id",
    "b_country",
)

VENTURE_DEAL_A_COLUMNS = (
    "investment_uid",
    "round_uuid",
    "investor_uuid",
    "deal_year",
    "announced_on",
    "investment_type",
    "org_uuid",
    "org_name",
    "country_code",
    "province",
    "profile_url",
    "raised_amount_usd",
    "post_money_valuation_usd",
    "investor_count",
    "share_usd",
    "investor_name",
    "investor_country",
    "investor_province",
    *_OWNER_AND_LINK_COLUMNS,
)

ACQUISITION_A_COLUMNS = (
    "acquisition_uuid",
    "deal_year",
    "acquired_on",
    "price_usd",
    "org_uuid",
    "org_name",
    "country_code",
    "province",
    "profile_url",
    "org_status",
    "investor_uuid",
    "investor_name",
    "investor_country",
    "investor_province",
    *_OWNER_AND_LINK_COLUMNS,
)


def since_year(date_column: str, year: int) -> Column:
    """Match dates in or after ``year``. Compares the date, not its year, to allow Parquet predicate pushdown."""
    return F.col(date_column) >= F.make_date(F.lit(year), F.lit(1), F.lit(1))


def venture_stage_rounds(funding_rounds: DataFrame, config: StudyConfig) -> DataFrame:
    """Return all versions of equity rounds, adding ``deal_year`` and dropping ``updated_at``."""
    rounds = funding_rounds.filter(
        F.col("investment_type").isin(*config.venture_stages)
    )
    return rounds.drop("updated_at").withColumn("deal_year", F.year("announced_on"))


def venture_rounds(
    tables: Tables, config: StudyConfig, parties: PartyLookups | None = None
) -> DataFrame:
    """Return source A's equity rounds of never-listed companies, one row per record and link to source B."""
    rounds = exclude_ever_listed(
        venture_stage_rounds(tables["funding_rounds"], config), tables["ipos"]
    )
    return (parties or PartyLookups(tables)).with_target(rounds)


def investor_counts(investments: DataFrame) -> DataFrame:
    """Count the rows per round as ``investor_count``, including duplicates and investors without an ID."""
    return (
        investments.dropna(subset=["round_uuid"])
        .groupBy("round_uuid")
        .agg(F.count("*").alias("investor_count"))
    )


def has_hot_round(tables: Tables) -> bool:
    """Check whether any round's investors, versions or links, or their product, may be too many for one task."""
    join_keys = {
        "investments": "round_uuid",
        "funding_rounds": "round_uuid",
        "crosswalk": "profile_url",
    }
    return has_hot_product(
        *(tables[name].select(key) for name, key in join_keys.items())
    )


def split_equally(
    rounds: DataFrame, investments: DataFrame, parties: PartyLookups, is_skewed: bool
) -> DataFrame:
    """Split the amount raised in each distinct row of ``rounds`` equally among its investors.

    Duplicate investor rows count toward the divisor but are returned once, so shares can sum to less than the
    round total. Investors without an ID are treated as distinct and get placeholder IDs in name order. A round
    without investors gets one placeholder investor. ``is_skewed`` changes the join strategy, not the result.
    """
    entries = investments.select("round_uuid", "investor_uuid", "investor_name").dropna(
        subset=["round_uuid"]
    )
    join_investors = _join_investors_skewed if is_skewed else _join_investors_by_round
    return (
        join_investors(rounds, entries, parties.investors)
        .fillna({"ordinal": 1, "investor_count": 1})
        .withColumn(
            "investor_uuid",
            F.coalesce("investor_uuid", placeholder_id("round_uuid", "ordinal")),
        )
        .withColumn("investment_uid", composite_key("round_uuid", "investor_uuid"))
        .withColumn("share_usd", F.col("raised_amount_usd") / F.col("investor_count"))
        .select(*VENTURE_DEAL_A_COLUMNS)
    )


def _join_investors_by_round(
    rounds: DataFrame, entries: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join investors to unskewed rounds, reusing one shuffle and sort to count, number, deduplicate and join."""
    round_window = Window.partitionBy("round_uuid").orderBy(
        F.asc_nulls_first("investor_uuid"), F.asc_nulls_last("investor_name")
    )
    unbounded_window = round_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    investor = F.struct("investor_uuid", "investor_name")
    investors = enrich(entries, profiles, "investor_uuid").withColumns(
        {
            "investor_count": F.count("*").over(unbounded_window),
            "ordinal": F.row_number().over(round_window),
            "is_new": F.isnull("investor_uuid")
            | ~investor.eqNullSafe(F.lag(investor).over(round_window)),
        }
    )
    return (
        rounds.repartition("round_uuid")
        .distinct()
        .join(investors.filter("is_new"), "round_uuid", "left")
    )


def _join_investors_skewed(
    rounds: DataFrame, entries: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join investors to rounds of any size, handling skew with partially aggregated counts and a tiled join."""
    identified = enrich(
        entries.dropna(subset=["investor_uuid"]).distinct(), profiles, "investor_uuid"
    )
    unidentified = number_rows(
        entries.filter(F.isnull("investor_uuid")),
        ["round_uuid"],
        [F.asc_nulls_last("investor_name")],
    )
    rounds_with_counts = enrich(
        rounds.distinct(), investor_counts(entries), "round_uuid"
    )
    return attach_product(
        rounds_with_counts,
        union_tables(identified, unidentified),
        "round_uuid",
        crowded=True,
    )


def venture_deals_a(
    tables: Tables, config: StudyConfig, parties: PartyLookups | None = None
) -> DataFrame:
    """Return source A's equity rounds for all years, split among their investors."""
    parties = parties or PartyLookups(tables)
    return split_equally(
        venture_rounds(tables, config, parties),
        tables["investments"],
        parties,
        has_hot_round(tables),
    )


def acquisitions_a(
    tables: Tables, config: StudyConfig, parties: PartyLookups | None = None
) -> DataFrame:
    """Return source A's acquisitions of never-listed companies, one row per version and link to source B."""
    parties = parties or PartyLookups(tables)
    acquisitions, investors = run_concurrently(
        tables.spark,
        [partial(whole_purchases, tables, config, parties), lambda: parties.investors],
    )
    parents = investors.select("investor_uuid", "parent_name", "parent_country")
    enriched = enrich(
        acquisitions, parents.dropna("all", subset=parents.columns[1:]), "investor_uuid"
    )
    return enriched.select(*ACQUISITION_A_COLUMNS)


def whole_purchases(
    tables: Tables, config: StudyConfig, parties: PartyLookups
) -> DataFrame:
    """Return the rows of ``acquisitions_a`` without the acquirer's parent columns."""
    acquisitions = conform(
        tables["acquisitions"].filter(
            since_year("acquired_on", config.first_deal_year)
        ),
        "acquisition_uuid",
        "acquired_on",
        "price_usd",
        deal_year=F.year("acquired_on"),
        org_uuid="acquiree_uuid",
        org_name="acquiree_name",
        country_code="acquiree_country_code",
        province="acquiree_province",
        investor_uuid="acquirer_uuid",
        investor_name="acquirer_name",
        investor_country="acquirer_country_code",
        investor_province="acquirer_province",
    )
    return parties.with_target(
        exclude_ever_listed(acquisitions.distinct(), tables["ipos"])
    )


def venture_deals_b(tables: Tables, config: StudyConfig) -> DataFrame:
    """Return source B's rounds, split among their firms, in thousands of dollars.

    If a round's rows conflict on target, year or total, each variant is joined to all of the round's firms.
    Rounds of companies not known to be private are kept, with null company columns.
    """
    details = tables["b_round_details"]
    round_key = ["deal_no", "round_num"]
    firm_columns = ["firm_id", "firm_name", "firm_nation"]
    round_variants = (
        details.filter(F.col("disb_year") >= config.first_deal_year)
        .groupBy(
            *round_key,
            F.col("disb_year").alias("deal_year"),
            "round_total",
            F.col("company_id").alias("target"),
        )
        .agg((F.col("round_total") / F.count("*")).alias("firm_share"))
    )
    company_columns = ["company_id", "registry_id", "company_name", "nation_code"]
    private_companies = conform(
        tables["b_companies"].filter(is_private()),
        *company_columns,
        target="company_id",
    )
    urls = valid_links(tables["crosswalk"], "company_id", "profile_url")
    is_skewed = has_high_fan_out(tables["crosswalk"], "company_id")
    targets = attach_product(private_companies, urls, "company_id", crowded=is_skewed)
    rounds = (
        attach_product(round_variants, targets, "target", crowded=is_skewed)
        .drop("target")
        .distinct()
    )
    variant_columns = ["disb_year", "round_total", "company_id"]
    links = (tables["crosswalk"], "company_id")
    has_variant_skew = variants_may_exceed_limit(
        details, round_key, variant_columns, links
    )
    firms = details.select(*round_key, *firm_columns).distinct()
    return join_many_to_many(
        rounds, firms, *round_key, crowded=has_variant_skew
    ).select(
        composite_key(*round_key, "firm_id", separator="_").alias("deal_key"),
        *round_key,
        "deal_year",
        "round_total",
        "firm_share",
        *firm_columns,
        *company_columns,
        "profile_url",
    )


def acquisitions_b(tables: Tables, config: StudyConfig) -> DataFrame:
    """Return source B's completed acquisitions of non-public targets, once per company matched on ``registry_id``."""
    completed = tables["b_mergers"].filter(
        (F.col("deal_status") == "Completed")
        & (F.col("tpublic") != "Public")
        & since_year("dateann", config.first_deal_year)
    )
    deals = completed.select(
        "master_deal_no",
        F.year("dateann").alias("deal_year"),
        "deal_value",
        "apublic",
        "tpublic",
        "tup",
        F.col("target_registry_id").alias("registry_id"),
    ).distinct()
    registry = tables["b_companies"].select("registry_id", "company_id")
    is_skewed = has_high_fan_out(tables["b_companies"], "registry_id")
    return join_many_to_many(deals, registry, "registry_id", crowded=is_skewed).select(
        *deals.columns, "company_id"
    )
