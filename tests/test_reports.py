from __future__ import annotations

import csv
from dataclasses import replace

import pytest

from dealflow import DEFAULT_CONFIG
from dealflow.jobs import reports as jobs
from dealflow.plans.flows import focus_investor_share
from dealflow.plans.reports import (
    KIND,
    LARGE,
    SECURITY,
    Measure,
    Report,
    ReportSet,
    find_identical_reports,
    run_reports,
)
from dealflow.plans.supplements import DEAL_SLICES, market_reach
from dealflow.sources.schemas import MASKED_DEALS
from tests.support import assert_same_rows, create_df

DEAL = {
    "deal_id": 1,
    "deal_year": 2016,
    "deal_kind": "VC",
    "target_region": "USA",
    "focus_flag": 0,
}


def test_large_deal_threshold_applies_to_investor_share_not_round_total(spark):
    fact_df = create_df(spark, MASKED_DEALS, [{**DEAL, "disclosed_value": 100.0}] * 3)
    assert run_reports(fact_df, [LARGE], DEFAULT_CONFIG).isEmpty()


def test_regions_and_their_roles_are_configurable(spark):
    regions = {"Europe": ("FRA", "DEU"), "Gulf": ("ARE",)}
    config = replace(
        DEFAULT_CONFIG, regions=regions, home_region="Europe", focus_region="Gulf"
    )
    deal = {
        **DEAL,
        "target_region": "Europe",
        "company_url": 1,
        "focus_flag": 1,
        "estimated_value": 2.0,
    }
    fact_df = create_df(
        spark,
        MASKED_DEALS,
        [{**deal, "investor_country": country} for country in ("ARE", "CHN")],
    )
    assert_same_rows(market_reach(fact_df, config), [(1, 1, 1, 0)])
    assert_same_rows(
        focus_investor_share(fact_df, config),
        [("Europe", 2016, 4.0, 4.0, 2.0, 1, 1.0, 0.5)],
    )


def test_supports_custom_report_definitions(spark):
    rows = [{**DEAL, "application_code": code} for code in (1, 3, None)] + [
        {**DEAL, "deal_id": 2, "deal_year": 2017}
    ]
    report_sets = [
        ReportSet(
            "own", (Report("deals_by_security", Measure.DEALS, (SECURITY, KIND)),)
        )
    ]
    cells_df = run_reports(
        create_df(spark, MASKED_DEALS, rows), report_sets, DEFAULT_CONFIG
    )
    expected = [(1, 2016, 1.0), (1, 2017, 0.0), (0, 2016, 1.0), (0, 2017, 1.0)]
    assert_same_rows(
        cells_df.select("security_flag", "deal_year", "cell_value"), expected
    )
    assert find_identical_reports(cells_df, report_sets).isEmpty()


@pytest.mark.parametrize("definition", [("median", ()), (Measure.DEALS, ("colour",))])
def test_rejects_unknown_measures_and_dimensions(definition):
    with pytest.raises(ValueError):
        Report("odd", *definition)


def test_find_identical_reports_tolerates_rounding_but_not_missing_cells_or_null_mismatches(
    spark,
):
    values_by_report = {
        "a": [1e9, None],
        "b": [1e9 + 0.5, None],
        "further_off": [1e9 + 5, None],
        "zero_for_null": [1e9, 0.0],
        "shorter": [1e9],
        "empty_1": [],
        "empty_2": [],
    }
    rows = [
        ("s", name, year, value)
        for name, values in values_by_report.items()
        for year, value in enumerate(values)
    ]
    cells_df = create_df(
        spark,
        "report_set string, report_name string, deal_year int, cell_value double",
        rows,
    )
    report_set = ReportSet(
        "s", tuple(Report(name, Measure.DEALS) for name in values_by_report)
    )
    assert_same_rows(
        find_identical_reports(cells_df, [report_set]),
        [("s", "a", "b"), ("s", "empty_1", "empty_2")],
    )


def test_wide_report_is_single_file_sorted_by_line_number(spark, untidy_dir, tmp_path):
    row_count = jobs.wide_year_report(spark, untidy_dir, out_dir=str(tmp_path)).count()
    (shard,) = (tmp_path / "wide_year_report.csv").glob("part-*")
    line_numbers = [
        int(row["line_no"]) for row in csv.DictReader(shard.read_text().splitlines())
    ]
    assert line_numbers == list(range(1, row_count + 1))


def test_publishes_all_slices_including_empty_ones(spark, deliver, tmp_path):
    slices_df = jobs.deal_slices(
        spark,
        deliver(masked_deals=[{**DEAL, "deal_kind": "MA"}]),
        out_dir=str(tmp_path),
    )
    assert [row.slice_name for row in slices_df.collect()] == ["US_all_MAs"]
    partitions = {
        path.name for path in (tmp_path / "deal_slices.parquet").glob("slice_name=*")
    }
    assert partitions == {f"slice_name={name}" for name in DEAL_SLICES}
