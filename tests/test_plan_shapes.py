"""Test physical plan properties that cannot be verified from results on small tables."""

from __future__ import annotations

import re

import pytest

from dealflow import DEFAULT_CONFIG
from dealflow.jobs import deals, flows, reports
from dealflow.operators import pivots
from dealflow.plans.extracts import EXTRACT_PLANS
from dealflow.plans.reports import LARGE, REPORT_SETS, run_reports
from dealflow.sources.tables import Tables
from tests.support import FORCE_SKEW_HANDLING_CONF, get_physical_plan, settings


@pytest.mark.parametrize("name", EXTRACT_PLANS)
def test_extracts_avoid_forced_broadcast_cross_join_python_udf_and_single_partition(
    spark, sample_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(
            EXTRACT_PLANS[name](Tables(spark, sample_dir), DEFAULT_CONFIG)
        )
    assert not re.search("Broadcast|CartesianProduct|EvalPython|SinglePartition", plan)


def test_all_reports_share_one_column_pruned_scan(spark, sample_dir):
    plan = get_physical_plan(
        run_reports(
            Tables(spark, sample_dir)["masked_deals"], REPORT_SETS, DEFAULT_CONFIG
        )
    )
    assert (
        plan.count("FileScan") == 1 and "investor_id" not in plan and "Join" not in plan
    )


def test_investments_table_is_scanned_once(spark, sample_dir):
    assert (
        get_physical_plan(deals.venture_deals_a(spark, sample_dir)).count(
            "investments.parquet"
        )
        == 1
    )


def test_skewed_round_is_never_a_single_window_partition(spark, untidy_dir):
    with settings(spark, FORCE_SKEW_HANDLING_CONF):
        plan = get_physical_plan(deals.venture_deals_a(spark, untidy_dir))
    assert all(
        "block" in line or "_run" in line
        for line in plan.splitlines()
        if "Window" in line
    )


def test_filters_are_pushed_down_to_scans(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(pivots, "materialize", lambda df: df)
    large_deals_report_df = run_reports(
        Tables(spark, sample_dir)["masked_deals"], [LARGE], DEFAULT_CONFIG
    )
    assert "GreaterThan(disclosed_value,100.0)" in get_physical_plan(
        large_deals_report_df
    )
    assert "EqualTo(target_region,USA)" in get_physical_plan(
        reports.market_reach(spark, sample_dir)
    )
    assert "PushedFilters: [IsNotNull(org_uuid)]" in get_physical_plan(
        deals.venture_deals_a(spark, sample_dir)
    )
    assert "GreaterThanOrEqual(acquired_on,2013-01-01)" in get_physical_plan(
        deals.acquisitions_a(spark, sample_dir)
    )
    assert "LessThan(announced_on,2020-01-01)" in get_physical_plan(
        flows.topic_venture_flows(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job", [flows.top_investors, flows.top_companies, deals.first_acquisitions]
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(
    spark, sample_dir, job
):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(job(spark, sample_dir))
    )
