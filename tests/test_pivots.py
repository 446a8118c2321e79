from __future__ import annotations

from pyspark.sql import functions as F

from dealflow.functions.measures import total
from dealflow.operators.pivots import pivot_table, tabulate, pivot_wider
from tests.support import assert_same_rows, create_df, get_physical_plan, settings

SCHEMA = "region string, source int, year int, value double"
FACTORS = ["region", "source"]
YEARS = {year: f"y{year}" for year in (2013, 2014, 2015)}


def tabulate_rows(spark, rows):
    measures = {
        "sum": total("value"),
        "mean": F.avg("value"),
        "count": F.count_distinct("value"),
    }
    return tabulate(create_df(spark, SCHEMA, rows), FACTORS, "year", **measures)


def test_each_observed_group_includes_every_observed_year(spark):
    rows = [
        ("CHN", 1, 2013, 10.0),
        ("CHN", 2, 2013, 20.0),
        ("CHN", 2, 2014, 20.0),
        ("CHN", 2, 2014, 30.0),
        ("USA", 3, 2015, 30.0),
        ("USA", 4, 2015, 40.0),
    ]
    expected = {
        "sum": [
            ("CHN", 1, 10, 0, 0),
            ("CHN", 2, 20, 50, 0),
            ("USA", 3, 0, 0, 30),
            ("USA", 4, 0, 0, 40),
        ],
        "mean": [
            ("CHN", 1, 10, 0, 0),
            ("CHN", 2, 20, 25, 0),
            ("USA", 3, 0, 0, 30),
            ("USA", 4, 0, 0, 40),
        ],
        "count": [
            ("CHN", 1, 1, 0, 0),
            ("CHN", 2, 1, 2, 0),
            ("USA", 3, 0, 0, 1),
            ("USA", 4, 0, 0, 1),
        ],
    }
    for measure, expected_rows in expected.items():
        assert_same_rows(
            pivot_wider(tabulate_rows(spark, rows), FACTORS, "year", measure, YEARS),
            expected_rows,
        )


def test_handles_null_keys_null_values_and_duplicates(spark):
    rows = [
        ("USA", 1, 2013, None),
        *[("USA", 1, 2014, value) for value in (1.0, 1.0, 4.0)],
        (None, 1, 2015, 7.0),
        ("ROW", 1, None, 7.0),
    ]
    cells_df = tabulate_rows(spark, rows)
    assert_same_rows(
        cells_df, [("USA", 1, 2013, 0.0, None, 0), ("USA", 1, 2014, 6.0, 2.0, 2)]
    )
    assert_same_rows(
        pivot_wider(cells_df, FACTORS, "year", "mean", YEARS),
        [("USA", 1, None, 2.0, 0.0)],
    )


def test_multi_column_pivot_zero_fills_only_last_level(spark):
    rows = [("CHN", 1, 2013, 10.0), ("USA", 1, 2014, 20.0), ("USA", 2, 2013, 30.0)]
    pivot_df = pivot_table(
        create_df(spark, SCHEMA, rows), ["region"], ["source", "year"], total("value")
    )
    assert pivot_df.columns == ["region", "1_2013", "1_2014", "2_2013", "2_2014"]
    assert pivot_df.collect() == [("CHN", 10, 0, None, None), ("USA", 0, 20, 30, 0)]


def test_empty_input_returns_no_cells(spark):
    assert tabulate_rows(spark, []).isEmpty()


def test_pivot_by_company_distributes_cells_across_partitions(spark):
    deals_df = spark.range(6_000).selectExpr(
        "id % 3000 AS company_url", "int(2015 + id % 7) AS deal_year", "1d AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        cells_df = tabulate(
            deals_df, ["company_url"], "deal_year", value=total("value")
        )
        partition_stats = (
            cells_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("value"))
            .collect()
        )
    assert [sum(row[column] for row in partition_stats) for column in (1, 2)] == [
        3_000 * 7,
        6_000,
    ]
    assert max(row[1] for row in partition_stats) < 3_000 * 7 / 6
    assert not any(
        "collect_list" in line and "keys=[]" in line
        for line in get_physical_plan(cells_df).splitlines()
    )
