"""Jobs that produce the study's report tables from the published deal table, ``masked_deals``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.jobs import publishing
from dealflow.plans import reports, supplements
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import Tables


def _read_masked_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["masked_deals"]


def _publish_set(
    fact: DataFrame,
    report_set: reports.ReportSet,
    out_dir: str | None,
    config: StudyConfig,
) -> DataFrame:
    cells = reports.run_reports(fact, [report_set], config)
    return publishing.publish_report_set(
        OutputDirectory(fact.sparkSession, out_dir), cells, report_set
    )


def main_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the 14 headline tables of total amount, deal count and mean investor share by target region and year."""
    return _publish_set(
        _read_masked_deals(spark, data_dir), reports.MAIN, out_dir, config
    )


def large_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the 14 headline tables for large investments only.

    A few very large deals can drive a region's total. These tables show their contribution, counting an investor's
    share as large when it is disclosed and above ``config.large_deal_millions``.
    """
    return _publish_set(
        _read_masked_deals(spark, data_dir), reports.LARGE, out_dir, config
    )


def application_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the 12 tables of total amount and deal count by application area and by security relevance."""
    return _publish_set(
        _read_masked_deals(spark, data_dir), reports.APPLICATION, out_dir, config
    )


def report_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish all 40 tables with their sheets, and return the manifest of published outputs.

    A failed rerun leaves the existing tables and their manifest unchanged.
    """
    out = OutputDirectory(spark, out_dir)
    publishing.publish_all_reports(out, _read_masked_deals(spark, data_dir), config)
    return out.read(publishing.MANIFEST)


def identical_reports(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Warn about differently named tables with identical contents, a common sign of an incorrect report definition."""
    cells = reports.run_reports(
        _read_masked_deals(spark, data_dir), reports.REPORT_SETS, config
    )
    pairs = materialize(reports.find_identical_reports(cells, reports.REPORT_SETS))
    publishing.warn_of_identical(pairs)
    return pairs


def wide_year_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the headline measures for print as a single CSV file with one column per year and rows sorted by label."""
    out = OutputDirectory(spark, out_dir)
    report = out.store(
        "wide_year_report",
        reports.wide_year_report(_read_masked_deals(spark, data_dir), config),
    )
    out.export_csv(
        "wide_year_report", report.coalesce(1).sortWithinPartitions("line_no")
    )
    return report


def deal_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    slices: Mapping[str, Mapping[str, object]] = supplements.DEAL_SLICES,
) -> DataFrame:
    """Publish named drill-downs of the deal table, each defined by filters on column values."""
    return publishing.publish_slices(
        OutputDirectory(spark, out_dir), _read_masked_deals(spark, data_dir), slices
    )


def round_value_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each venture round's distinct per-investor amounts for spot checks."""
    return OutputDirectory(spark, out_dir).publish(
        "round_value_export",
        supplements.round_values(_read_masked_deals(spark, data_dir)),
    )


def average_deal_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean disclosed deal total by target region, deal kind and year.

    The headline tables report the mean per-investor share instead, which is smaller.
    """
    return supplements.average_deal_size(_read_masked_deals(spark, data_dir))


def undisclosed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of deals without a disclosed amount by target region, deal kind and year.

    Where the share is high, the estimated totals rely mostly on imputation.
    """
    return supplements.undisclosed_share(_read_masked_deals(spark, data_dir))


def disclosure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows and deals and those with a missing amount, by deal kind and overall."""
    return supplements.disclosure_coverage(_read_masked_deals(spark, data_dir))


def mean_imputed_value(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the mean imputed amount for undisclosed deals in the home and focus regions, by deal kind.

    This is a sanity check on the size of the imputed amounts.
    """
    return supplements.mean_imputed_value(_read_masked_deals(spark, data_dir), config)


def stage_flows(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the home market's venture deals by stage and year, split by focus and by unknown investors."""
    return supplements.stage_flows(_read_masked_deals(spark, data_dir), config)


def country_flows(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate deal counts and amounts for the next-largest target countries, by deal kind and year.

    The headline tables group these countries as the rest of the world.
    """
    return supplements.country_flows(_read_masked_deals(spark, data_dir), config)


def company_exposure(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count home companies that had a focus investor, an investor of unknown country, both or neither.

    Investors of unknown country might be focus investors too, so the counts give lower and upper bounds on the true
    exposure.
    """
    return supplements.company_exposure(_read_masked_deals(spark, data_dir), config)


def exposure_crosstab(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the home companies' disclosed amounts by their exposure to focus and unknown investors."""
    crosstab = supplements.exposure_crosstab(
        _read_masked_deals(spark, data_dir), config
    )
    return OutputDirectory(spark, out_dir).publish("exposure_crosstab", crosstab)


def participation_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish home company and deal counts by deal kind, focus flag and whether the investor's country is known."""
    return publishing.publish_participation(
        OutputDirectory(spark, out_dir), _read_masked_deals(spark, data_dir), config
    )


def market_reach(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the home market's deals and companies, and the companies with focus or unknown investors."""
    return supplements.market_reach(_read_masked_deals(spark, data_dir), config)
