"""Test the intervals for estimated totals against a much larger Monte Carlo simulation in NumPy."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from dealflow.crosscheck import build_sql_query
from dealflow.jobs.deals import estimate_intervals
from dealflow.plans import intervals
from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    assert_same_rows,
    create_df,
    get_physical_plan,
    run_sql,
    settings,
)

NUM_SIMULATIONS = 40_000


def simulate_totals(data_dir):
    """Return each group's disclosed, estimated and expected sums, and its simulated total for every trial."""
    rng = np.random.default_rng(0)
    samples_by_deal = {}
    sums = defaultdict(lambda: np.zeros(3))
    totals = defaultdict(lambda: np.zeros(NUM_SIMULATIONS))
    for row in run_sql(build_sql_query("possible_amounts"), data_dir).to_pylist():
        value = mean = row["disclosed_value"] or 0
        if row["amounts"]:
            deal_key = row["deal_kind"], row["deal_uuid"], row["median_group"]
            if deal_key not in samples_by_deal:
                samples_by_deal[deal_key] = rng.choice(row["amounts"], NUM_SIMULATIONS)
            value = samples_by_deal[deal_key] / row["investor_count"]
            mean = np.mean(row["amounts"]) / row["investor_count"]
        for group_key in product(
            [row["target_region"]], [row["deal_kind"], None], [row["deal_year"], None]
        ):
            sums[group_key] += (
                row["disclosed_value"] or 0,
                row["estimated_value"] or 0,
                mean,
            )
            totals[group_key] += value
    return sums, totals


@pytest.mark.parametrize("tables", ["untidy_dir", "sample_dir"])
def test_intervals_and_lead_probabilities_match_simulation(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    sums, totals = simulate_totals(data_dir)
    rows = estimate_intervals(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(*group_key, *values.tolist()) for group_key, values in sums.items()],
    )
    assert any(0.1 < row.lead_probability < 0.9 for row in rows)
    for row in rows:
        region_totals = totals[row[:3]]
        for actual, quantiles in (
            (row.low_sum, [0.025, 0.075]),
            (row.high_sum, [0.925, 0.975]),
        ):
            lower, upper = np.quantile(region_totals, quantiles)
            assert lower - 1e-6 <= actual <= upper + 1e-6
        other_region_totals = [
            total
            for key, total in totals.items()
            if key[1:] == row[1:3] and key[0] != row[0]
        ]
        is_leader = (
            region_totals > np.max(other_region_totals, axis=0, initial=-np.inf) + 1e-9
        )
        assert row.lead_probability == pytest.approx(is_leader.mean(), abs=0.04)
        if row.expected_sum == row.disclosed_sum:
            assert len(set(row[3:8])) == 1


def test_sampling_is_independent_of_partitioning_and_query_plan(spark, untidy_dir):
    baseline = estimate_intervals(spark, untidy_dir, trials=50).collect()
    with settings(
        spark, {**FORCE_SKEW_HANDLING_CONF, "spark.sql.shuffle.partitions": 3}
    ):
        assert_same_rows(estimate_intervals(spark, untidy_dir, trials=50), baseline)


def test_empty_input_returns_no_intervals(spark, empty_dir):
    assert estimate_intervals(spark, empty_dir).collect() == []


def test_samples_are_aggregated_per_page_before_any_join(spark, monkeypatch):
    uncertain_deals_df = create_df(
        spark,
        "target_region string, deal_kind string, deal_year int, deal_uuid string, weight double, "
        "group string, first_slot bigint, slots bigint",
        [
            (
                "USA",
                "VC",
                2019,
                f"d{n}",
                1 / (n + 1),
                *(("a", 0, 3) if n < 2 else ("b", 3, 10)),
            )
            for n in range(12)
        ],
    )
    amount_rows = [
        ("a" if slot < 3 else "b", float(slot * slot), slot) for slot in range(13)
    ]
    amounts_df = create_df(
        spark, "group string, amount double, slot bigint", amount_rows
    )
    plan = get_physical_plan(
        intervals._simulate_totals(uncertain_deals_df, amounts_df, 20)
    )
    assert plan.rindex("Generate") < plan.index("Join")

    monkeypatch.setattr(intervals, "_PAGE_AMOUNTS", 4)
    monkeypatch.setattr(intervals, "_BUNDLE_DEALS", 3)
    samples_df = uncertain_deals_df.selectExpr(
        "*", "explode(sequence(1, 20)) AS trial"
    ).selectExpr(
        "trial",
        "weight",
        "first_slot + pmod(xxhash64(xxhash64(deal_uuid, group), trial), slots) AS slot",
    )
    expected_df = (
        samples_df.join(amounts_df, "slot")
        .selectExpr("trial", "weight * amount AS drawn")
        .groupBy("trial")
        .sum("drawn")
    )
    totals_df = intervals._simulate_totals(uncertain_deals_df, amounts_df, 20).dropna()
    assert_same_rows(totals_df.select("trial", "drawn"), expected_df)
