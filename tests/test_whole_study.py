"""End-to-end tests for the full analysis, including side outputs, reruns and replication."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dealflow import DEFAULT_CONFIG, cli
from dealflow.catalog import all_jobs
from dealflow.crosscheck import build_sql_query
from dealflow.jobs.analysis import full_analysis
from dealflow.jobs.publishing import APPENDIX
from dealflow.plans.extracts import EXTRACT_PLANS
from dealflow.plans.supplements import DEAL_SLICES
from tests.support import assert_matches_sql, assert_same_rows, run_sql

SIDE_OUTPUTS = {
    "extracts/2021-07-01/v1": list(EXTRACT_PLANS),
    "study": ["company_universe", "investment_fact", "label_backlog"],
    "reconciliation": ["overlap_deals", "overlap_reports", "overlap_coverage"]
    + ["reconciled_totals", "match_summary", "discrepancy_summary"],
    "audit": [
        "expert_list_recall",
        "link_coverage",
        "company_provenance",
        "stage_audit",
        "top_target_countries",
    ],
}

SUPPLEMENTS = [
    "average_deal_size",
    "company_exposure",
    "country_flows",
    "disclosure_coverage",
    "exposure_crosstab",
    "market_reach",
    "mean_imputed_value",
    "participation_counts",
    "stage_flows",
    "undisclosed_share",
]


@pytest.fixture(scope="module")
def published(spark, untidy_dir, tmp_path_factory) -> Path:
    out_dir = tmp_path_factory.mktemp("published")
    assert_matches_sql(
        full_analysis(spark, untidy_dir, out_dir=str(out_dir)),
        build_sql_query("full_analysis"),
        untidy_dir,
    )
    return out_dir


@pytest.mark.parametrize(
    "folder, name",
    [(folder, name) for folder in SIDE_OUTPUTS for name in SIDE_OUTPUTS[folder]],
)
def test_side_outputs_match_sql(published, untidy_dir, folder, name):
    assert_matches_sql(
        pq.read_table(published / folder / f"{name}.parquet"),
        build_sql_query(name),
        untidy_dir,
    )


@pytest.mark.parametrize("name", SUPPLEMENTS)
def test_supplements_are_derived_from_investment_fact(published, untidy_dir, name):
    sql = f"WITH masked_deals AS ({build_sql_query('investment_fact')}) SELECT * FROM ({build_sql_query(name)})"
    assert_matches_sql(
        pq.read_table(published / "supplements" / f"{name}.parquet"), sql, untidy_dir
    )


def test_rerun_from_stored_extracts_does_not_require_raw_data(
    spark, published, untidy_dir, deliver
):
    expert_lists_dir = deliver(
        expert_lists=run_sql("FROM expert_lists", untidy_dir).to_pylist()
    )
    result_df = full_analysis(
        spark,
        expert_lists_dir,
        out_dir=str(published),
        refresh_raw=False,
        refresh_extracts=False,
    )
    assert_matches_sql(result_df, build_sql_query("full_analysis"), untidy_dir)
    fact_table = pq.read_table(published / "study" / "investment_fact.parquet")
    assert_matches_sql(fact_table, build_sql_query("investment_fact"), untidy_dir)


def test_exports_sheets_slices_debug_output_and_latest_extracts_as_csv(published):
    def list_csv_names(pattern):
        return {path.stem for path in published.glob(f"{pattern}.csv")}

    assert list_csv_names("*/sheets/*") == set(APPENDIX) and list_csv_names(
        "supplements/slices/*"
    ) == set(DEAL_SLICES)
    assert list_csv_names("extracts/latest/*") == set(
        EXTRACT_PLANS
    ) and "venture_deals_a_shared_key_rows" in list_csv_names("debug/*/*")


def test_rejects_stored_extracts_with_different_topic_config(
    spark, published, untidy_dir
):
    drone_config = replace(DEFAULT_CONFIG, topic_patterns=("drone",))
    with pytest.raises(ValueError, match="other settings"):
        full_analysis(
            spark,
            untidy_dir,
            out_dir=str(published),
            refresh_raw=False,
            refresh_extracts=False,
            config=drone_config,
        )


@pytest.mark.parametrize(
    "command", [["study"], ["run", "masked_fact_export"], ["run", "mask_dictionaries"]]
)
def test_cli_requires_secret_for_masking(command, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main([*command, str(tmp_path), "--out-dir", str(tmp_path)])
    assert "--mask-secret-file" in capsys.readouterr().err


def test_replicate_reproduces_reports_from_masked_release(published, tmp_path):
    cli.main(
        [
            "replicate",
            str(published / "release" / "masked_deals.csv"),
            "--out-dir",
            str(tmp_path),
        ]
    )
    reports = [f"reports/{name}_reports" for name in ("main", "large", "application")]
    for dataset in reports + [f"supplements/{name}" for name in SUPPLEMENTS]:
        assert_same_rows(
            *(
                pq.read_table(root / f"{dataset}.parquet")
                for root in (tmp_path, published)
            )
        )


@pytest.mark.usefixtures("spark")
def test_replicate_rebuilds_reports_from_pandas_csv(untidy_dir, tmp_path):
    deals_pdf = pq.read_table(Path(untidy_dir, "masked_deals.parquet")).to_pandas()
    deals_pdf[sorted(deals_pdf)].rename(columns={"deal_year": "year"}).to_csv(
        tmp_path / "deals.csv"
    )
    cli.main(
        [
            "replicate",
            str(tmp_path / "deals.csv"),
            "--out-dir",
            str(tmp_path),
            "--header",
            "deal_year",
            "year",
        ]
    )
    expected = run_sql(build_sql_query("application_reports"), untidy_dir)
    actual = pq.read_table(tmp_path / "reports" / "application_reports.parquet")
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.usefixtures("spark")
def test_cli_writes_single_job_output(untidy_dir, tmp_path):
    cli.main(["run", "market_reach", untidy_dir, "--out-dir", str(tmp_path)])
    assert_matches_sql(
        pq.read_table(tmp_path / "market_reach.parquet"),
        build_sql_query("market_reach"),
        untidy_dir,
    )


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(all_jobs())
