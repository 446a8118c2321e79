"""Jobs that identify topic companies and evaluate search quality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import CANDIDATE_KEYWORDS, DEFAULT_CONFIG, StudyConfig
from dealflow.jobs import publishing
from dealflow.plans import audit, companies
from dealflow.plans.study import Study
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import scratch_scope
from dealflow.sources.tables import Tables


def topic_companies_a(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return source A topic companies that were funded or acquired and never went public.

    This is one of the two lists that define the company universe. Companies are enriched with source B attributes
    and application codes, with one row per company, source B identifier pair and application code. The topic is
    defined by ``config.topic_patterns``.
    """
    return companies.topic_companies_a(Tables(spark, data_dir), config)


def topic_companies_b(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return private source B topic companies, enriched with source A identifiers and application codes.

    This list adds companies whose source A description does not match the topic. Deals are joined on the source A
    URL, so a company without one appears here but not in the fact table.
    """
    return companies.topic_companies_b(Tables(spark, data_dir), config)


def matched_companies(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge both sources' topic companies into a master list, filling missing values from the other source.

    Unlike the per-source lists, this includes companies that went public. Source reconciliation uses it to
    look up the target of a source B acquisition.
    """
    return companies.matched_companies(Tables(spark, data_dir), config)


@scratch_scope()
def company_universe(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the company URLs and application codes that the study covers."""
    universe = companies.company_universe(
        *_get_topic_companies_by_source(Tables(spark, data_dir), config)
    )
    return OutputDirectory(spark, out_dir).store("company_universe", universe)


@scratch_scope()
def label_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export descriptions of fact table companies that have no application code, for analysts to label.

    These companies are excluded from all reports by application area until they are labelled.
    """
    backlog = Study.from_tables(spark, data_dir, config).label_backlog()
    return publishing.publish_backlog(OutputDirectory(spark, out_dir), backlog)


def company_provenance(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the study's companies by source list, including how many are funded, acquired or unlabelled.

    This shows each source's contribution and how many of the companies have at least one deal.
    """
    return Study.from_tables(spark, data_dir, config).company_provenance()


def expert_list_recall(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the topic search's recall against each expert list, counting matches in either source.

    Low recall means the keywords miss companies that experts consider on topic.
    """
    tables = Tables(spark, data_dir)
    return audit.expert_list_recall(
        tables["expert_lists"],
        companies.company_universe(*_get_topic_companies_by_source(tables, config)),
    )


def link_coverage(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each source's topic companies and how many are not linked to the other source.

    An unlinked source B company has no deals in the study, and an unlinked source A company cannot have its
    country corrected.
    """
    return audit.link_coverage(
        *_get_topic_companies_by_source(Tables(spark, data_dir), config)
    )


def keyword_yield(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Mapping[str, str] = CANDIDATE_KEYWORDS,
) -> DataFrame:
    """Measure each keyword's contribution to the company search. ``keywords`` maps names to regex patterns."""
    tables = Tables(spark, data_dir)
    return companies.keyword_yield(
        tables["organizations"], tables["expert_lists"], keywords
    )


def _get_topic_companies_by_source(
    tables: Tables, config: StudyConfig
) -> tuple[DataFrame, DataFrame]:
    return companies.topic_companies_a(tables, config), companies.topic_companies_b(
        tables, config
    )
