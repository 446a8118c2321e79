"""Verify that every job with an equivalent SQL query returns exactly the same result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from dealflow.catalog import all_jobs
from dealflow.crosscheck import has_sql_query, build_sql_query
from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    assert_matches_sql,
    run_sql,
    settings,
)

# full_analysis is covered by its own test module.
JOBS = {
    name: job
    for name, job in all_jobs().items()
    if has_sql_query(name) and name != "full_analysis"
}

# The jobs behind the published findings are also run on the sample dataset.
CORE_JOBS = [
    "investment_fact",
    "main_reports",
    "reconciled_totals",
    "topic_venture_flows",
    "venture_deals_a",
]

# Together these jobs cover every skew-handling plan for groups too large for one task.
JOBS_WITH_SKEW_HANDLING = [
    "attributed_deals",
    "co_investor_pairs",
    "discrepancy_summary",
    "duplicate_rows",
    "enrich_crosswalk",
    "investment_fact",
    "label_backlog",
    "matched_companies",
    "resolved_b_companies",
    "restored_deals",
    "round_size_medians",
    "stream_round_shares",
    "topic_companies_a",
    "topic_companies_b",
    "venture_deals_a",
    "venture_deals_b",
]


def run_selected_jobs(request, spark, data_dir):
    """Concurrently run the jobs of all selected tests that use the fixture, since a single job leaves cores idle."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def untidy_results(request, spark, untidy_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        return run_selected_jobs(request, spark, untidy_dir)


@pytest.fixture(scope="module")
def spread_results(request, spark, untidy_dir):
    with settings(spark, FORCE_SKEW_HANDLING_CONF):
        return run_selected_jobs(request, spark, untidy_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", CORE_JOBS)
def test_matches_sql_on_sample_data(sample_results, sample_dir, name):
    assert_matches_sql(sample_results[name].result(), build_sql_query(name), sample_dir)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_untidy_data_in_another_time_zone(
    untidy_results, untidy_dir, name
):
    assert_matches_sql(untidy_results[name].result(), build_sql_query(name), untidy_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SKEW_HANDLING)
def test_matches_sql_with_skew_handling(spread_results, untidy_dir, name):
    assert_matches_sql(spread_results[name].result(), build_sql_query(name), untidy_dir)


def test_untidy_data_covers_every_imputation_level(untidy_dir):
    levels = run_sql(build_sql_query("imputed_deals"), untidy_dir)[
        "imputation_level"
    ].to_pylist()
    assert set(levels) == {0, 1, 2, 3, 4, 5, None}


def test_unknown_query_name_raises_key_error():
    with pytest.raises(KeyError):
        build_sql_query("organizations")
