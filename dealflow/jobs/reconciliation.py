"""Jobs that reconcile the two vendors' data and validate the crosswalk between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.jobs import publishing
from dealflow.plans import linking, reconciliation
from dealflow.plans.round_pairs import pair_rounds
from dealflow.plans.study import Study
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import materialize, scratch_scope
from dealflow.sources.tables import Tables


@scratch_scope()
def overlap_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish deals from both sources for source B's topic companies, normalized to a common unit and schema.

    All amounts in the study come from source A. These rows are used to validate them against a second
    vendor.
    """
    return OutputDirectory(spark, out_dir).publish(
        "overlap_deals", Study.from_tables(spark, data_dir, config).overlap()
    )


@scratch_scope()
def overlap_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish each vendor's funding totals, company counts and round counts for the same companies, by region and year."""
    overlap = Study.from_tables(spark, data_dir, config).overlap()
    return publishing.publish_overlap_reports(OutputDirectory(spark, out_dir), overlap)


def overlap_coverage(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the vendor comparison's coverage: its companies, and its rows by target region and by investor region."""
    return reconciliation.overlap_coverage(
        Study.from_tables(spark, data_dir, config).compared_rows()
    )


@scratch_scope()
def reconciled_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish each company's annual funding totals from source A and source B side by side.

    The sources have no common join key for rounds, so company-year is the finest grain at which they can be
    compared without heuristic matching.
    """
    return OutputDirectory(spark, out_dir).publish(
        "reconciled_totals", _load_reconciled_totals(spark, data_dir, config)
    )


def match_summary(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the company-years and companies in source A that have a match in source B."""
    return reconciliation.match_summary(
        _load_reconciled_totals(spark, data_dir, config)
    )


def discrepancy_summary(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the size and direction of discrepancies between the vendors' annual company totals."""
    return reconciliation.discrepancy_summary(
        materialize(_load_reconciled_totals(spark, data_dir, config)), config
    )


@scratch_scope()
def cross_source_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish one-to-one matches between the two vendors' venture rounds, matching the closest amounts first.

    Rounds found only in source B are missing from the study, and a match may fill in an undisclosed amount.
    """
    return OutputDirectory(spark, out_dir).publish(
        "cross_source_rounds", pair_rounds(Tables(spark, data_dir), config)
    )


def _load_reconciled_totals(
    spark: SparkSession, data_dir: str, config: StudyConfig
) -> DataFrame:
    return Study.from_tables(spark, data_dir, config).reconciled_totals()


def enrich_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add source A's key to each manual crosswalk link and classify it as incomplete, stale, ambiguous or ok."""
    tables = Tables(spark, data_dir)
    return linking.grade_links(tables["crosswalk"], tables["organizations"])


def country_disagreements(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report how often overriding source A's country with source B's changes a company's region."""
    tables = Tables(spark, data_dir)
    return linking.country_disagreements(
        tables["organizations"], tables["b_companies"], tables["crosswalk"], config
    )


def website_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing crosswalk links where a website hostname matches exactly one record in each source."""
    tables = Tables(spark, data_dir)
    return linking.website_candidates(
        tables["organizations"], tables["b_companies"], tables["crosswalk"]
    )


def crosswalk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked identifiers into connected components to find clusters that cause deals to be double-counted."""
    return linking.identifier_clusters(Tables(spark, data_dir)["crosswalk"])
