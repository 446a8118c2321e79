"""Output directory layout for each result type, shared by standalone and combined jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.config import StudyConfig
from dealflow.operators.rows import union_tables, tag
from dealflow.plans import reconciliation, reports, supplements
from dealflow.plans.reports import ReportSet
from dealflow.session import run_concurrently
from dealflow.sources.inventory import DamagedOutput
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.publication import publication, recover
from dealflow.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

MANIFEST = "report_manifest"

_CELLS_SCHEMA = """
    report_name string, target_region string, focus_flag int, deal_kind string, application_code int,
    security_flag int, deal_year int, cell_value double
"""


class Sheet(NamedTuple):
    """Spec for a sheet: one ``measure`` of ``table`` by two ``labels`` and year, filtered by SQL predicate ``where``."""

    table: str
    labels: tuple[str, str]
    measure: str
    where: str = "true"


_BY_KIND = ("target_region", "deal_kind")
_BY_SOURCE = ("target_region", "source_name")
_BY_STAGE = ("stage", "flag_value")
_BY_COUNTRY = ("target_country", "deal_kind")
_FOCUS = "flag_name = 'focus'"
_UNKNOWN = "flag_name = 'unknown_investor'"

# Appendix sheets, keyed by the published names that readers know.
APPENDIX = {
    "Average_deal_value": Sheet("average_deal_size", _BY_KIND, "average_size"),
    "Share_of_missing_values": Sheet(
        "undisclosed_share", _BY_KIND, "undisclosed_ratio"
    ),
    "Total_missing_value_count": Sheet(
        "undisclosed_share", _BY_KIND, "undisclosed_deals"
    ),
    "over_tot": Sheet("overlap_reports", _BY_SOURCE, "disclosed_sum"),
    "over_ct": Sheet("overlap_reports", _BY_SOURCE, "companies"),
    "over_ct_geo": Sheet("overlap_reports", _BY_SOURCE, "rounds"),
    "Count_CH_to_US": Sheet("stage_flows", _BY_STAGE, "deals", _FOCUS),
    "MedVal_CH_to_US": Sheet("stage_flows", _BY_STAGE, "estimated_sum", _FOCUS),
    "DiscVal_CH_to_US": Sheet("stage_flows", _BY_STAGE, "disclosed_sum", _FOCUS),
    "Count_UKN_to_US": Sheet("stage_flows", _BY_STAGE, "deals", _UNKNOWN),
    "MedVal_UKN_to_US": Sheet("stage_flows", _BY_STAGE, "estimated_sum", _UNKNOWN),
    "DiscVal_UKN_to_US": Sheet("stage_flows", _BY_STAGE, "disclosed_sum", _UNKNOWN),
    "Others_Count": Sheet("country_flows", _BY_COUNTRY, "deals"),
    "Others_Med": Sheet("country_flows", _BY_COUNTRY, "estimated_sum"),
    "Others_Val": Sheet("country_flows", _BY_COUNTRY, "disclosed_sum"),
}


def publish_report_set(
    out: OutputDirectory, cells: DataFrame, report_set: ReportSet
) -> DataFrame:
    """Overwrite the set's tables in a single commit, each under its report name, and return the stored cells."""
    recover(out)
    if out.holds(f"{MANIFEST}.parquet"):
        raise FileExistsError(
            f"the manifest in {out.root} would no longer describe its tables; choose another folder"
        )
    with publication(out) as draft:
        schema = _store_report_set(draft, cells, report_set).schema
    return out.read(f"{report_set.name}_reports", schema).select(*schema.names)


def publish_all_reports(
    out: OutputDirectory, fact: DataFrame, config: StudyConfig
) -> DataFrame:
    """Overwrite all report sets, their sheets and the manifest in a single commit, and return the stored cells.

    The manifest is removed first and published last, so if it exists, it always matches the tables in its directory.
    """
    with publication(out, last=[f"{MANIFEST}.csv", f"{MANIFEST}.parquet"]) as draft:
        write_reports(draft, fact, config)
    return read_reports(out)


@scratch_scope()
def write_reports(draft: OutputDirectory, fact: DataFrame, config: StudyConfig) -> None:
    """Write each report set and its sheet, warn about identical reports, then build the manifest from the output."""
    report_sets = reports.REPORT_SETS
    cells = materialize(reports.run_reports(fact, report_sets, config))

    def write_report_set(report_set: ReportSet) -> None:
        stored_df = _store_report_set(draft, cells, report_set)
        export_sheet(
            draft, f"{report_set.name}_reports", stored_df, "deal_year", "cell_value"
        )

    write_tasks = [partial(write_report_set, report_set) for report_set in report_sets]
    run_concurrently(
        draft.spark,
        [
            *write_tasks,
            lambda: warn_of_identical(
                reports.find_identical_reports(cells, report_sets)
            ),
        ],
    )
    draft.publish(
        MANIFEST, reports.build_manifest(_read_stored_cells(draft), report_sets)
    )


def read_reports(out: OutputDirectory) -> DataFrame:
    """Read the cells of the 40 report tables in ``out``, first recovering any publication interrupted after commit.

    Raises ``DamagedOutput`` if a table's cell count does not match the manifest.
    """
    recover(out)
    if not out.is_complete(MANIFEST):
        raise FileNotFoundError(f"{out.root} holds no complete set of reports")
    cells = _read_stored_cells(out)
    key_cols = ("report_set", "report_name")
    count_deltas = union_tables(
        out.read(MANIFEST).select(*key_cols, "cells"),
        tag(cells.select(*key_cols), cells=-1),
    )
    if (
        mismatches := count_deltas.groupBy(*key_cols)
        .agg(F.sum("cells").alias("lost"))
        .filter("lost != 0")
        .collect()
    ):
        names = ", ".join(
            sorted(f"{row.report_set}/{row.report_name}" for row in mismatches)
        )
        raise DamagedOutput(f"the manifest in {out.root} no longer describes {names}")
    return cells


def _store_report_set(
    out: OutputDirectory, cells: DataFrame, report_set: ReportSet
) -> DataFrame:
    report_set_cells = cells.filter(F.col("report_set") == report_set.name).select(
        "report_name", "target_region", *report_set.factors, "deal_year", "cell_value"
    )
    report_names = [report.name for report in report_set.reports]
    return out.store_tables(
        f"{report_set.name}_reports", report_set_cells, "report_name", report_names
    )


def _read_stored_cells(out: OutputDirectory) -> DataFrame:
    dfs = (
        tag(
            out.read(f"{report_set.name}_reports", _CELLS_SCHEMA),
            report_set=report_set.name,
        )
        for report_set in reports.REPORT_SETS
    )
    return union_tables(*dfs).select(
        "report_set", *StructType.fromDDL(_CELLS_SCHEMA).names
    )


def warn_of_identical(pairs: DataFrame) -> None:
    """Log a warning for each pair of identical reports. There are at most a few pairs per report set to collect."""
    for report_set, first_report, second_report in sorted(pairs.collect()):
        log.warning(
            "%s reports %s and %s have the same contents",
            report_set,
            first_report,
            second_report,
        )


def export_sheet(
    out: OutputDirectory, name: str, cells: DataFrame, pivot_col: str, value: str
) -> str:
    """Pivot a report on ``pivot_col`` and export it as a single sorted CSV file."""
    group_cols = cells.drop(pivot_col, value).columns
    pivoted_df = cells.groupBy(*group_cols).pivot(pivot_col).agg(F.first(value))
    return out.export_csv(
        name, pivoted_df.coalesce(1).sortWithinPartitions(*group_cols)
    )


def export_appendix(
    out: OutputDirectory, tables: Mapping[str, DataFrame]
) -> dict[str, str]:
    """Export the ``APPENDIX`` sheets backed by the given stored tables to ``sheets``, and return their paths by name."""

    def export_appendix_sheet(name: str, sheet: Sheet) -> str:
        cells = (
            tables[sheet.table]
            .filter(sheet.where)
            .select(*sheet.labels, "deal_year", sheet.measure)
        )
        return export_sheet(
            out.subfolder("sheets"), name, cells, "deal_year", sheet.measure
        )

    sheets = {name: sheet for name, sheet in APPENDIX.items() if sheet.table in tables}
    return dict(
        zip(
            sheets,
            run_concurrently(
                out.spark,
                [partial(export_appendix_sheet, *item) for item in sheets.items()],
            ),
        )
    )


def publish_by_measure(
    out: OutputDirectory, name: str, cells: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Store a report, and export each of its ``measures`` as the CSV table ``<name>_<measure>``."""
    stored_df = out.store(name, cells)
    dimension_cols = stored_df.drop(*measures).columns
    run_concurrently(
        out.spark,
        [
            partial(out.export_csv, f"{name}_{m}", stored_df.select(*dimension_cols, m))
            for m in measures
        ],
    )
    return stored_df


def publish_overlap_reports(out: OutputDirectory, overlap: DataFrame) -> DataFrame:
    """Publish the source comparison, with one table and one sheet per measure."""
    cells = reconciliation.overlap_reports(overlap)
    stored_df = publish_by_measure(
        out, "overlap_reports", cells, ["disclosed_sum", "companies", "rounds"]
    )
    export_appendix(out, {"overlap_reports": stored_df})
    return stored_df


def publish_participation(
    out: OutputDirectory, fact: DataFrame, config: StudyConfig
) -> DataFrame:
    """Publish the participation counts, with one table for companies and one for deals."""
    cells = supplements.participation_counts(fact, config)
    return publish_by_measure(
        out, "participation_counts", cells, ["companies", "deals"]
    )


def publish_slices(
    out: OutputDirectory, fact: DataFrame, slices: Mapping[str, Mapping[str, object]]
) -> DataFrame:
    """Store each deal slice under its name, export it to the ``slices`` directory, and return all stored rows."""
    stored_df = out.store_tables(
        "deal_slices", supplements.deal_slices(fact, slices), "slice_name", list(slices)
    )
    slice_dfs = {
        name: stored_df.filter(F.col("slice_name") == name).drop("slice_name")
        for name in slices
    }
    run_concurrently(
        out.spark,
        [
            partial(out.subfolder("slices").export_csv, *item)
            for item in slice_dfs.items()
        ],
    )
    return stored_df


def publish_supplements(
    out: OutputDirectory, fact: DataFrame, config: StudyConfig
) -> None:
    """Publish the deal slices and all supplementary tables derived from the fact table."""
    plans = {
        "average_deal_size": supplements.average_deal_size,
        "undisclosed_share": supplements.undisclosed_share,
        "disclosure_coverage": supplements.disclosure_coverage,
        "round_value_export": supplements.round_values,
        "mean_imputed_value": partial(supplements.mean_imputed_value, config=config),
        "stage_flows": partial(supplements.stage_flows, config=config),
        "country_flows": partial(supplements.country_flows, config=config),
        "company_exposure": partial(supplements.company_exposure, config=config),
        "exposure_crosstab": partial(supplements.exposure_crosstab, config=config),
        "market_reach": partial(supplements.market_reach, config=config),
    }

    def publish_table(name: str) -> None:
        export_appendix(out, {name: out.publish(name, plans[name](fact))})

    run_concurrently(
        out.spark,
        [
            partial(publish_slices, out, fact, supplements.DEAL_SLICES),
            partial(publish_participation, out, fact, config),
            *(partial(publish_table, name) for name in plans),
        ],
    )


def publish_backlog(out: OutputDirectory, backlog: DataFrame) -> DataFrame:
    """Store the label backlog, and export a CSV for analysts if it has rows or an earlier CSV must be overwritten."""
    stored_df = out.store("label_backlog", backlog)
    if out.holds("label_backlog.csv") or not stored_df.isEmpty():
        out.export_csv("label_backlog", stored_df)
    return stored_df
