"""Jobs that transform vendor records into deals and build the fact table used by all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.plans import audit, deals, exits, imputation, intervals
from dealflow.plans.study import Study
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import scratch_scope
from dealflow.sources.tables import Tables


def venture_deals_a(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source A equity rounds of companies that never went public, split equally among investors.

    The vendor records only round totals, so equal shares are used to attribute funding to investor countries.
    All years and topics are kept because they feed the imputation medians. Amounts are in dollars.
    """
    return deals.venture_deals_a(Tables(spark, data_dir), config)


def acquisitions_a(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source A acquisitions of companies that never went public.

    Rows are enriched with the acquirer's parent and the source B country. An acquisition is both a deal and the
    cutoff for counting the target's funding rounds. Amounts are in dollars.
    """
    return deals.acquisitions_a(Tables(spark, data_dir), config)


def venture_deals_b(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source B rounds split equally among investor firms, with the private target's attributes and URL.

    These are used to cross-check source A and are excluded from the fact table. Amounts are in thousands of dollars.
    """
    return deals.venture_deals_b(Tables(spark, data_dir), config)


def acquisitions_b(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source B's completed acquisitions of non-public companies found in its registry.

    These are used to cross-check source A and as the cutoff for source B rounds. Amounts are in thousands of dollars.
    """
    return deals.acquisitions_b(Tables(spark, data_dir), config)


def attributed_deals(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source A rounds and acquisitions in a common schema, attributed to countries, parents and regions.

    Source B's country overrides the target country, and a fund's investments are attributed to its direct parent's
    country. Amounts are in millions of dollars.
    """
    return Study.from_tables(spark, data_dir, config).attributed_deals()


def imputed_deals(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each attributed deal with its disclosed or imputed value and its imputation level.

    Many deals have no disclosed amount, so disclosed totals alone understate the market. Level 0 marks a disclosed
    value, and higher levels fall back to progressively coarser groups of deals.
    """
    return (
        Study.from_tables(spark, data_dir, config)
        .imputed_deals()
        .select(
            "deal_kind",
            "deal_uuid",
            "investor_uuid",
            "deal_year",
            "target_country",
            "investment_type",
            "round_total",
            "investor_count",
            "disclosed_value",
            "estimated_value",
            "imputation_level",
        )
    )


@scratch_scope()
def investment_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the fact table of investments in private topic companies by deal, investor and application code.

    All reports are computed from this table. It covers the reporting years and excludes post-acquisition rounds.
    Amounts are in millions of dollars per investor.
    """
    return OutputDirectory(spark, out_dir).store(
        "investment_fact", Study.from_tables(spark, data_dir, config).fact()
    )


def censored_deals_b(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source B rounds, cut off at each company's latest acquisition, with regions assigned."""
    tables = Tables(spark, data_dir)
    return exits.censored_deals_b(
        deals.venture_deals_b(tables, config),
        deals.acquisitions_b(tables, config),
        config,
    )


def stage_audit(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the rows that each stage of the study loads, imputes, drops or leaves without a location."""
    study = Study.from_tables(spark, data_dir, config)
    return study.stage_audit(study.fact())


def top_target_countries(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the ``k`` most frequent target countries per source, as a sanity check on country normalization."""
    return Study.from_tables(spark, data_dir, config).top_target_countries(k)


def share_conservation_audit(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find rounds whose shares do not sum to the total, due to duplicate investors, revisions or multiple links."""
    return audit.find_share_mismatches(
        deals.venture_deals_a(Tables(spark, data_dir), config)
    )


def rounds_by_listing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pre-IPO and post-IPO date filters to funding rounds instead of dropping listed companies."""
    tables = Tables(spark, data_dir)
    return exits.rounds_by_listing_date(tables["funding_rounds"], tables["ipos"])


def first_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's earliest acquisition, which is the cutoff for counting its funding."""
    return exits.first_acquisitions(Tables(spark, data_dir)["acquisitions"])


def funding_before_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's acquisition price with its prior funding, and report post-acquisition rounds."""
    tables = Tables(spark, data_dir)
    return exits.funding_before_exit(tables["funding_rounds"], tables["acquisitions"])


def round_size_medians(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the exact median equity round size at each imputation level."""
    return imputation.round_size_medians(
        Tables(spark, data_dir)["funding_rounds"], config
    )


def approx_group_medians(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Approximate ``round_size_medians`` with quantile sketches to avoid sorting the amounts."""
    return imputation.round_size_medians(
        Tables(spark, data_dir)["funding_rounds"], config, approximate=True
    )


def imputation_backtest(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure the error and bias of median imputation by imputing disclosed amounts from other rounds."""
    return imputation.backtest(Tables(spark, data_dir)["funding_rounds"], config)


@scratch_scope()
def estimate_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trials: int = intervals.TRIALS,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish a 90% interval for each estimated total and the probability that its region ranks first.

    The study's totals treat imputed medians as exact amounts. This job resamples each undisclosed amount ``trials``
    times from similar disclosed deals to show which findings are robust to imputation uncertainty.
    """
    interval_estimates = Study.from_tables(spark, data_dir, config).estimate_intervals(
        trials
    )
    return OutputDirectory(spark, out_dir).publish(
        "estimate_intervals", interval_estimates
    )
