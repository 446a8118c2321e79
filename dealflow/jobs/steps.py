"""Jobs that expose intermediate pipeline steps, for tracing why a company was included or how a figure was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.functions.flags import flag_in
from dealflow.functions.geography import investor_region
from dealflow.functions.text import register_topic_function
from dealflow.operators.joins import enrich
from dealflow.operators.ranking import top_values
from dealflow.operators.rows import conform, union_tables, tag
from dealflow.plans import (
    attribution,
    companies,
    deals,
    exits,
    linking,
    reconciliation,
    reports,
    supplements,
)
from dealflow.plans.parties import investor_profiles
from dealflow.plans.study import Study
from dealflow.sources.tables import Tables


def topic_matches(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag whether each record in either source is on topic, or return null if it has no description.

    The predicate stays registered in the session as the SQL function ``is_on_topic(description)``.
    """
    tables = Tables(spark, data_dir)
    register_topic_function(spark, "is_on_topic", config.topic_patterns)
    a_records = conform(
        companies.with_description_a(tables["organizations"]),
        "description",
        record_id="org_uuid",
    )
    b_records = conform(
        companies.with_description_b(tables["b_companies"]),
        description="b_description",
        record_id=F.col("company_id").cast("string"),
    )
    records = union_tables(
        tag(a_records, source_name="A"), tag(b_records, source_name="B")
    )
    return records.selectExpr(
        "source_name", "record_id", "is_on_topic(description) AS on_topic"
    )


def eligible_topic_companies(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source A's topic companies with their eligibility columns, before link and code joins fan them out."""
    tables = Tables(spark, data_dir)
    eligible = companies.filter_eligible_topic_companies(
        tables["organizations"], tables["ipos"], config
    )
    return eligible.select(
        "org_uuid",
        "org_name",
        "profile_url",
        "country_code",
        "org_status",
        "last_funding_on",
    )


def usable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct links with both a URL and a company, used to look up a source A deal's source B country."""
    return linking.company_links(Tables(spark, data_dir)["crosswalk"])


def resolved_b_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source A URL and key for every source B company, on topic or not."""
    tables = Tables(spark, data_dir)
    identifiers = tables["b_companies"].select("company_id", "registry_id")
    return linking.resolve_ids(
        identifiers, tables["crosswalk"], tables["organizations"]
    )


def company_labels(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per source A company and application code, flagging security-related codes."""
    tables = Tables(spark, data_dir)
    labelled = companies.attach_labels(
        tables["organizations"].filter(companies.is_company()), tables["applications"]
    )
    security_flag = flag_in("application_code", config.security_codes)
    return conform(
        labelled,
        "org_uuid",
        "org_name",
        "application_code",
        security_flag=security_flag,
    )


def companies_only_in_a(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the profile URLs that are on topic in source A only."""
    a_urls, b_urls = _get_topic_urls(Tables(spark, data_dir), config)
    return a_urls.subtract(b_urls)


def companies_in_both(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the profile URLs that are on topic in both sources."""
    a_urls, b_urls = _get_topic_urls(Tables(spark, data_dir), config)
    return a_urls.intersect(b_urls)


def _get_topic_urls(tables: Tables, config: StudyConfig) -> list[DataFrame]:
    topic_dfs = companies.topic_companies_a(
        tables, config
    ), companies.topic_companies_b(tables, config)
    return [df.select("profile_url").dropna().distinct() for df in topic_dfs]


def investor_owners(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each investor ID and name variant with the name, country and region its investments are attributed to."""
    tables = Tables(spark, data_dir)
    name_variants = (
        tables["investments"]
        .select("investor_uuid", "investor_name")
        .dropna(subset=["investor_uuid"])
    )
    investors = enrich(
        name_variants.distinct(),
        investor_profiles(tables["organizations"]),
        "investor_uuid",
    )
    return conform(
        attribution.attribute_to_owners(
            investors.withColumn("recorded_name", F.col("investor_name"))
        ),
        "investor_uuid",
        "recorded_name",
        "investor_name",
        "investor_country",
        investor_region=investor_region("investor_country", config),
    )


def investors_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the investor rows per round, including duplicates. Each round's amount is divided by this count."""
    return deals.investor_counts(Tables(spark, data_dir)["investments"])


def whole_deals(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source A's distinct rounds and acquisitions with their resolved country and unsplit amount in millions."""
    tables = Tables(spark, data_dir)
    rounds = deals.venture_rounds(tables, config)
    acquisitions = deals.acquisitions_a(tables, config)
    columns = [
        "deal_kind",
        "deal_uuid",
        "deal_year",
        "investment_type",
        "org_uuid",
        "target_country",
        "round_total",
    ]
    return (
        attribution.normalize_deals(rounds, acquisitions, config)
        .select(*columns)
        .distinct()
    )


def independent_rounds(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source A's distinct equity rounds, excluding those after the company was first acquired."""
    tables = Tables(spark, data_dir)
    rounds = exits.censor_after_first_acquisition(
        deals.venture_rounds(tables, config), deals.acquisitions_a(tables, config)
    )
    return rounds.select(
        "round_uuid", "org_uuid", "deal_year", "investment_type", "raised_amount_usd"
    ).distinct()


def imputation_medians(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the medians used for imputation, in millions, with their sample sizes."""
    return Study.from_tables(spark, data_dir, config).medians


def company_year_gaps(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every reconciled company-year with the discrepancy between vendors, for drilling into the summary."""
    return reconciliation.with_gaps(
        Study.from_tables(spark, data_dir, config).reconciled_totals(), config
    )


def large_investments(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows of the published deal table that feed the large-investment reports."""
    return Tables(spark, data_dir)["masked_deals"].filter(reports.is_large(config))


def company_flags(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the home companies that feed the exposure reports, with their amounts and investor-type flags."""
    return supplements.company_flags(Tables(spark, data_dir)["masked_deals"], config)


def region_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ``target`` and ``investor`` regions of the published deal table by descending row count."""
    regions = conform(
        Tables(spark, data_dir)["masked_deals"],
        target="target_region",
        investor="investor_region",
    )
    return top_values(
        regions.unpivot([], None, "side", "region"), ["side"], "region"
    ).orderBy("side", "place")
