"""Jobs that tokenize identifiers so that external users can reproduce the reports without licensed data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.jobs import releases
from dealflow.operators.masking import extract_domain_values
from dealflow.operators.rows import union_tables
from dealflow.operators.salting import materialize_salted
from dealflow.plans.disclosure import reidentification_risk
from dealflow.plans.study import Study
from dealflow.session import run_concurrently
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.publication import publication, recover
from dealflow.sources.scratch import scratch_scope
from dealflow.sources.tables import Tables

# The columns of each raw table, grouped by token domain.
RAW_DOMAINS = {
    "organizations": {"url": ["profile_url"], "id": ["org_uuid"]},
    "funding_rounds": {"id": ["org_uuid"], "round": ["round_uuid"]},
    "investments": {"id": ["investor_uuid"], "round": ["round_uuid"]},
}


@scratch_scope()
def masked_fact_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the fact table with tokenized companies, investors and deals, storing the token dictionaries separately.

    Both are replaced in a single commit, so an interrupted run never leaves a release with mismatched dictionaries.
    """
    fact = materialize_salted(Study.from_tables(spark, data_dir, config).fact())
    return releases.publish_release(OutputDirectory(spark, out_dir), fact, config)


def restored_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Detokenize the current release with its saved dictionaries, to trace reader questions to the original deals.

    Only the published files are read. If ``out_dir`` has no release yet, one is first built from ``data_dir``.
    """
    out = OutputDirectory(spark, out_dir)
    recover(out)
    if not out.holds(releases.RELEASE):
        masked_fact_export(spark, data_dir, out_dir=out.root, config=config)
    return releases.read_release(out).restored()


@scratch_scope()
def publish_edition(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the run date's edition of the masked fact table and reports, and return all tokens assigned so far.

    Company, investor and deal tokens are stable across editions, so that readers can compare editions.
    """
    editions = releases.Editions(OutputDirectory(spark, out_dir))
    editions.publish(
        materialize_salted(Study.from_tables(spark, data_dir, config).fact()), config
    )
    return editions.register()


def masked_release_risk(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Before publishing, find companies that source A's subscribers could re-identify by year, location and amount."""
    # Keep amounts in dollars so that rounding during division cannot make distinct amounts equal.
    study = Study.from_tables(spark, data_dir, replace(config, a_units_per_million=1))
    return reidentification_risk(
        *run_concurrently(spark, [study.reported_rows, study.attributed_deals])
    )


def mask_dictionaries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Assign tokens to all of source A's URLs, organizations and rounds, so that exports can share one mapping."""
    tables = Tables(spark, data_dir)
    out = OutputDirectory(spark, out_dir)
    releases.check_no_partial_overwrite(out, releases.RELEASE)
    domain_values = union_tables(
        *(
            extract_domain_values(tables[name], domains)
            for name, domains in RAW_DOMAINS.items()
        )
    )
    tokens = releases.store_tokens(domain_values, config)
    with publication(out) as draft:
        releases.export_dictionaries(
            draft.subfolder(releases.DICTIONARIES),
            tokens,
            set().union(*RAW_DOMAINS.values()),
        )
    return tokens
