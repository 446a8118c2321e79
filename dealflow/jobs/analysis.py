"""End-to-end pipelines: run the full study from raw tables, or replicate it from the masked release."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.jobs import publishing, releases
from dealflow.jobs.archive import Archive
from dealflow.jobs.quality import check_and_set_aside
from dealflow.plans import audit, reconciliation
from dealflow.plans.extracts import StoredExtracts
from dealflow.plans.study import Study
from dealflow.session import apply_job_settings, run_concurrently, sparing_disk
from dealflow.sources import schemas
from dealflow.sources.csv import import_csv, read_csv
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.publication import publication, recover
from dealflow.sources.scratch import materialize, scratch_scope
from dealflow.sources.tables import Tables


@sparing_disk
@scratch_scope()
def full_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    refresh_raw: bool = True,
    refresh_extracts: bool = True,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the full study, publish all outputs, and return the cells of the 40 report tables.

    Existing outputs are replaced in a single commit, so a failed run leaves the last complete study intact.

    Args:
        refresh_raw: Take a new snapshot of the tables in ``data_dir`` instead of reusing the latest raw snapshot.
        refresh_extracts: Recompute the extracts from the latest raw snapshot instead of reusing the stored
            ones. Stored extracts are rejected if they were built for a different topic or different funding
            stages. Required data missing from ``out_dir`` is created regardless of either flag.
    """
    tables = Tables(spark, data_dir)
    out = OutputDirectory(spark, out_dir)
    archive = Archive(out, config)
    validation_tasks = []
    if not archive.extracts.dates():
        refresh_extracts = True
    if refresh_raw or (refresh_extracts and not archive.raw.dates()):
        archive.freeze(tables)
    if refresh_extracts:
        extracts = archive.extract(
            archive.frozen(config.run_date if refresh_raw else None)
        )
        validation_tasks.append(partial(check_and_set_aside, extracts, archive.debug))
    else:
        extracts = archive.latest_extracts()

    study = Study(spark, StoredExtracts(extracts), config)
    with publication(out, last=[releases.RELEASE]) as staging:
        run_concurrently(
            spark,
            [
                partial(_write_study_outputs, study, staging),
                partial(
                    _write_source_comparison, study, staging.subfolder("reconciliation")
                ),
                partial(_write_company_reports, study, tables["expert_lists"], staging),
                *validation_tasks,
            ],
        )
    return publishing.read_reports(out.subfolder("reports"))


def recover_outputs(out: OutputDirectory) -> None:
    """Finalize an interrupted run's committed outputs and repair ``latest`` for consumers that read files by path."""
    recover(out)
    archive = Archive(out, DEFAULT_CONFIG)
    archive.raw.repair_latest()
    archive.extracts.repair_latest()


def _write_study_outputs(study: Study, out: OutputDirectory) -> None:
    fact = out.subfolder("study").store("investment_fact", study.fact())
    run_concurrently(
        study.spark,
        [
            partial(_write_reports, fact, out, study.config),
            partial(out.subfolder("study").export_csv, "investment_fact", fact),
            partial(releases.write_release, out, fact, study.config),
            lambda: out.subfolder("audit").publish(
                "stage_audit", study.stage_audit(fact)
            ),
        ],
    )


def _write_reports(fact: DataFrame, out: OutputDirectory, config: StudyConfig) -> None:
    run_concurrently(
        out.spark,
        [
            partial(publishing.write_reports, out.subfolder("reports"), fact, config),
            partial(
                publishing.publish_supplements,
                out.subfolder("supplements"),
                fact,
                config,
            ),
        ],
    )


def _write_source_comparison(study: Study, out: OutputDirectory) -> None:
    comparison = materialize(
        study.compared_rows().select(
            *reconciliation.OVERLAP_COLUMNS, "investor_region", "copies"
        )
    )
    overlap = out.publish("overlap_deals", reconciliation.overlap_deals(comparison))
    reconciled = out.publish(
        "reconciled_totals", reconciliation.reconcile_totals(overlap)
    )
    run_concurrently(
        study.spark,
        [
            partial(publishing.publish_overlap_reports, out, overlap),
            lambda: out.publish(
                "overlap_coverage", reconciliation.overlap_coverage(comparison)
            ),
            lambda: out.publish(
                "match_summary", reconciliation.match_summary(reconciled)
            ),
            lambda: out.publish(
                "discrepancy_summary",
                reconciliation.discrepancy_summary(reconciled, study.config),
            ),
        ],
    )


def _write_company_reports(
    study: Study, expert_lists: DataFrame, out: OutputDirectory
) -> None:
    study_out = out.subfolder("study")
    audit_out = out.subfolder("audit")
    run_concurrently(
        study.spark,
        [
            lambda: study_out.publish("company_universe", study.universe),
            lambda: publishing.publish_backlog(study_out, study.label_backlog()),
            lambda: audit_out.publish(
                "expert_list_recall",
                audit.expert_list_recall(expert_lists, study.universe),
            ),
            lambda: audit_out.publish(
                "link_coverage", audit.link_coverage(*study.topic_lists)
            ),
            lambda: audit_out.publish("company_provenance", study.company_provenance()),
            lambda: audit_out.publish(
                "top_target_countries", study.top_target_countries()
            ),
        ],
    )


@scratch_scope()
def replicate_from_csv(
    spark: SparkSession,
    masked_csv: str,
    *,
    out_dir: str | None = None,
    headers: Mapping[str, str] | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rebuild and publish all reports using only the masked CSV release, and return the cells of the 40 tables.

    For a CSV written by another tool, ``headers`` maps this library's column names to the file's headers.
    """
    apply_job_settings(spark)
    csv_reader = read_csv if headers is None else partial(import_csv, headers=headers)
    fact = materialize(csv_reader(spark, masked_csv, schemas.MASKED_DEALS))
    out = OutputDirectory(spark, out_dir)
    with publication(out, last=["reports"]) as staging:
        _write_reports(fact, staging, config)
    return publishing.read_reports(out.subfolder("reports"))


def replicate_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export ``masked_deals`` as CSV, then rebuild the reports from the export as a downstream consumer would."""
    out = OutputDirectory(spark, out_dir)
    releases.check_no_partial_overwrite(out, releases.DICTIONARIES)
    with publication(out) as staging:
        staging.subfolder(releases.RELEASE).export_csv(
            "masked_deals", Tables(spark, data_dir)["masked_deals"]
        )
    csv_path = out.subfolder(releases.RELEASE).path("masked_deals.csv")
    return replicate_from_csv(spark, csv_path, out_dir=out.root, config=config)
