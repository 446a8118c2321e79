from __future__ import annotations

from collections import Counter
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from dealflow.operators.medians import exact_medians, level_medians
from dealflow.operators.ranking import (
    greatest_per_key,
    number_rows,
    top_per_group,
    top_values,
)
from dealflow.operators.rows import repeat_rows
from dealflow.operators.skew import GROUP_LIMIT_SETTING
from tests.support import assert_same_rows, get_final_plan, create_df, settings


@pytest.mark.usefixtures("either_plan")
def test_weighted_medians_match_medians_of_expanded_values(spark):
    rng = Random(3)
    sizes = {"one": 1, "two": 2, "odd": 301, "even": 300, None: 40}
    groups = {
        name: [float(rng.randint(-60, 60)) for _ in range(size)]
        for name, size in sizes.items()
    }
    groups |= {"lopsided": [0.0] * 50 + [1.0, 9.0], "halved": [1.0] * 7 + [4.0] * 7}
    rows = [
        (name, value, count)
        for name, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = exact_medians(
        create_df(spark, "g string, v double, copies bigint", rows),
        ["g"],
        "v",
        F.col("copies"),
    )
    assert_same_rows(
        medians_df,
        [(name, len(values), median(values)) for name, values in groups.items()],
    )


def test_level_medians_deduplicate_amounts_and_skip_null_keys_per_level(spark):
    rows = [
        (2016, "USA", 1.0),
        (2016, "USA", 1.0),
        (2016, "USA", 4.0),
        (2016, None, 9.0),
        (2017, "USA", None),
    ]
    amounts_df = create_df(spark, "year int, country string, v double", rows)
    medians_df = level_medians(amounts_df, "v", [("year", "country"), ("year",)])
    assert_same_rows(medians_df, [(1, 2016, "USA", 2, 2.5), (2, 2016, None, 3, 4.0)])


@pytest.mark.usefixtures("either_plan")
def test_duplicate_rows_get_consecutive_row_numbers(spark):
    names = {
        "big": [*sorted(f"n{number % 17}" for number in range(60)), *[None] * 25],
        "small": ["a"],
    }
    df = create_df(
        spark,
        "g string, name string",
        [(g, name) for g in names for name in reversed(names[g])],
    )
    expected = [
        (g, name, row_number)
        for g in names
        for row_number, name in enumerate(names[g], 1)
    ]
    assert_same_rows(number_rows(df, ["g"], [F.asc_nulls_last("name")]), expected)


def test_repeat_rows_splits_large_repeat_count_across_tasks(spark):
    with settings(spark, {GROUP_LIMIT_SETTING: 4}):
        repeated_df = repeat_rows(create_df(spark, "times bigint", [(101,)]), "times")
        rows = repeated_df.select(
            "copy_no", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.copy_no for row in rows) == list(range(1, 102))
    assert len({row.task for row in rows}) > 1


def test_greatest_per_key_breaks_ties_on_all_columns_with_nulls_lowest(spark):
    rows = [
        ("a", "z", 1),
        ("a", None, 2),
        ("b", None, 1),
        ("b", "x", 1),
        ("c", "y", None),
    ]
    greatest_df = greatest_per_key(
        create_df(spark, "key string, other string, version int", rows),
        ["key"],
        ["version"],
    )
    assert_same_rows(greatest_df, [("a", None, 2), ("b", "x", 1), ("c", "y", None)])


@pytest.mark.parametrize("k", [3, 1500])
def test_returns_top_k_rows_per_group(spark, k):
    top_df = top_per_group(
        spark.range(4000).selectExpr("id % 2 AS g", "id"), ["g"], [F.desc("id")], k
    )
    assert_same_rows(
        top_df,
        [(g, 4000 + g - 2 * rank, rank) for g in (0, 1) for rank in range(1, k + 1)],
    )


def test_small_top_k_limit_is_applied_before_shuffle(spark):
    plan = get_final_plan(
        top_per_group(
            spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], [F.desc("id")], 3
        )
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_top_values_skip_null_and_break_ties_by_value(spark):
    df = create_df(
        spark,
        "g int, v string",
        [(1, value) for value in ["b", "a", "c", "c", None, None, None]],
    )
    expected = [(1, 1, "c", 2), (1, 2, "a", 1), (1, 3, "b", 1)]
    assert_same_rows(top_values(df, ["g"], "v"), expected)
    assert_same_rows(top_values(df, ["g"], "v", k=2), expected[:2])
