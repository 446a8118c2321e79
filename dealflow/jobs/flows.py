"""Jobs that analyze investment flows between regions, parent organizations, investors and companies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.plans import flows, impact, investors
from dealflow.plans.study import Study
from dealflow.session import run_concurrently
from dealflow.sources.tables import Tables


def topic_investment(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the study's main result from the raw tables: deal counts and amounts by target region and year."""
    return flows.regional_totals(Study.from_tables(spark, data_dir, config).fact())


def topic_venture_flows(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate disclosed venture funding of private topic companies by region and year, using only source A."""
    tables = Tables(spark, data_dir)
    return flows.topic_venture_flows(
        tables["organizations"], tables["ipos"], tables["funding_rounds"], config
    )


def focus_own_share(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare focus investors' own contributions with the total value of the deals they participated in."""
    return flows.focus_investor_share(Tables(spark, data_dir)["masked_deals"], config)


def cross_border_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the investment flow matrix from investor region to target region, per year and across all years."""
    return flows.cross_border_flows(Tables(spark, data_dir)["masked_deals"])


def flow_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute investment over time by region and application field."""
    return flows.flow_growth(Tables(spark, data_dir)["masked_deals"])


def top_investors(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` investors by amount invested in each target region."""
    return flows.top_investors(Tables(spark, data_dir)["masked_deals"], k)


def top_companies(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` companies by funding per region and year, with their share of the group total."""
    return flows.top_companies(Tables(spark, data_dir)["masked_deals"], k)


def approx_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of deals, companies and investors by region and year, with subtotals."""
    return flows.approx_market_counts(Tables(spark, data_dir)["masked_deals"])


def co_investor_pairs(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find investor pairs that repeatedly fund the same rounds, flagging pairs that span the home and focus regions."""
    tables = Tables(spark, data_dir)
    return investors.co_investor_pairs(
        tables["investments"], tables["organizations"], config
    )


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each organization's ultimate parent. The study itself resolves only the direct parent."""
    return investors.ultimate_parents(Tables(spark, data_dir)["organizations"])


def ultimate_owner_flows(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure how funding shifts between regions when attributed to the investor, its parent or its ultimate parent."""
    tables = Tables(spark, data_dir)
    return investors.ultimate_owner_flows(
        tables["organizations"], tables["funding_rounds"], tables["investments"], config
    )


def unduplicated_totals(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the study's headline totals with totals of deals deduplicated across codes, links and versions."""
    build_deduplicated_deals = partial(
        impact.single_deals, Tables(spark, data_dir), config
    )
    return impact.totals_side_by_side(
        *run_concurrently(
            spark,
            [build_deduplicated_deals, Study.from_tables(spark, data_dir, config).fact],
        )
    )
