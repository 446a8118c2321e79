"""Test the approximate jobs against exact counts and ranks."""

from __future__ import annotations

import pytest

from dealflow.crosscheck import build_sql_query
from dealflow.jobs.deals import approx_group_medians
from dealflow.jobs.flows import approx_market_counts
from dealflow.jobs.quality import approx_column_profile
from dealflow.plans import flows
from tests.support import collect_sorted_rows, run_sql

EXACT_MARKET_COUNTS_SQL = """
    SELECT target_region, deal_year, count(*) AS n, count(DISTINCT deal_id) AS deals,
        count(DISTINCT company_url) AS companies, count(DISTINCT investor_id) AS investors
    FROM masked_deals GROUP BY CUBE (target_region, deal_year)
"""


@pytest.fixture(params=["sample_dir", "untidy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, truth):
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_approx_column_profile_is_within_tolerance(spark, data_dir):
    exact = run_sql(build_sql_query("profile_columns"), data_dir).to_pylist()
    estimated = {
        (row.table_name, row.column_name): row
        for row in approx_column_profile(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for expected in exact:
        row = estimated[expected["table_name"], expected["column_name"]]
        assert (row.row_count, row.null_rows) == (
            expected["row_count"],
            expected["null_rows"],
        )
        assert is_close(row.approx_distinct, expected["distinct_values"])
        assert (row.approx_distinct == 0) == expected["all_null"]
        assert row.approx_distinct <= row.row_count - row.null_rows


def test_approx_market_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(run_sql(EXACT_MARKET_COUNTS_SQL, data_dir))
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_market_counts(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(all(map(is_close, estimated[key], exact[key])) for key in exact)


def test_large_distinct_counts_are_accurate_and_invariant_to_duplicates_and_partitioning(
    spark,
):
    id_exprs = ["id AS deal_id", "id div 6 AS company_url", "-id AS investor_id"]
    deals_df = spark.range(300_000).selectExpr(
        "'USA' AS target_region", "id % 3 AS deal_year", *id_exprs
    )
    baseline = collect_sorted_rows(
        flows.approx_market_counts(deals_df.coalesce(1)).drop("row_count")
    )
    assert baseline == collect_sorted_rows(
        flows.approx_market_counts(deals_df.union(deals_df).repartition(7)).drop(
            "row_count"
        )
    )
    (grand_totals,) = [row[2:] for row in baseline if row[:2] == (None, None)]
    assert all(map(is_close, grand_totals, (300_000, 50_000, 300_000)))


def test_approx_median_rank_error_is_at_most_one_percent(spark, data_dir):
    group_columns = "group_level, deal_year, country_code, investment_type"
    amounts_sql = f"SELECT {group_columns}, list(raised_amount_usd) FROM ({build_sql_query('level_amounts')}) GROUP BY ALL"
    amounts_by_group = {
        row[:4]: row[4] for row in collect_sorted_rows(run_sql(amounts_sql, data_dir))
    }
    medians = collect_sorted_rows(approx_group_medians(spark, data_dir))
    assert len(medians) == len(amounts_by_group)
    for *group, count, median in medians:
        values = amounts_by_group[tuple(group)]
        assert count == len(values)
        assert (
            max(
                sum(value < median for value in values),
                sum(value > median for value in values),
            )
            <= 0.51 * count
        )
