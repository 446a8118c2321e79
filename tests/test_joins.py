from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealflow.operators import joins, products
from dealflow.operators.skew import GROUP_LIMIT_SETTING, has_hot_group, has_hot_key
from dealflow.session import apply_job_settings
from tests.support import assert_same_rows, get_final_plan, create_df, settings

LEFT_ROWS = [("x", 1), ("y", 2), (None, 3)]
RIGHT_ROWS = [*(("x", number) for number in range(6)), ("z", 8), (None, 9)]
MATCHED_ROWS = [("x", 1, number) for number in range(6)]
LEFT_ONLY_ROWS = [("y", 2, None), (None, 3, None)]
RIGHT_ONLY_ROWS = [("z", None, 8), (None, None, 9)]


@pytest.fixture
def sides(spark):
    return create_df(spark, "key string, a int", LEFT_ROWS), create_df(
        spark, "key string, b int", RIGHT_ROWS
    )


def test_null_keys_never_match_in_semi_anti_or_flag_joins(sides):
    assert_same_rows(joins.keep_members(*sides, "key"), LEFT_ROWS[:1])
    assert_same_rows(joins.anti_join(*sides, "key"), LEFT_ROWS[1:])
    assert_same_rows(
        joins.flag_matches(*sides, "key", name="found"),
        [(*row, row[0] == "x") for row in LEFT_ROWS],
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("crowded", [False, True])
def test_inner_left_and_full_joins_keep_expected_rows(sides, crowded):
    assert_same_rows(
        products.join_many_to_many(*sides, "key", crowded=crowded), MATCHED_ROWS
    )
    assert_same_rows(
        products.attach_product(*sides, "key", crowded=crowded),
        MATCHED_ROWS + LEFT_ONLY_ROWS,
    )
    assert_same_rows(
        products.align_sources(*sides, "key", crowded=crowded),
        MATCHED_ROWS + LEFT_ONLY_ROWS + RIGHT_ONLY_ROWS,
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one key, with session size thresholds scaled down to match."""
    apply_job_settings(spark)
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        GROUP_LIMIT_SETTING: 5_000,
    }
    with settings(spark, skew_conf):
        yield spark.range(30_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
        )


def count_by_key(df):
    return df.groupBy("key").count()


SKEWED_JOINS = {
    "enrich": lambda df: joins.enrich(df, count_by_key(df), "key"),
    "enrich_then_distinct": lambda df: joins.enrich(
        df, count_by_key(df), "key"
    ).distinct(),
    "join_required": lambda df: joins.join_required(count_by_key(df), df, "key"),
    "keep_members": lambda df: joins.keep_members(df, df, "key"),
}


@pytest.mark.parametrize("join", SKEWED_JOINS)
def test_aqe_splits_hot_key_across_tasks(skewed, join):
    assert "skew=true" in get_final_plan(SKEWED_JOINS[join](skewed))


@pytest.mark.parametrize("join", [products.attach_product, products.align_sources])
def test_distributes_hot_key_on_join_side_aqe_cannot_split(skewed, join):
    rows = (
        join(count_by_key(skewed), skewed, "key", crowded=True)
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert (
        len(rows) == 30_000
        and max(
            Counter(partition_id for key, partition_id in rows if key == 0).values()
        )
        < 1_000
    )


def test_group_aggregates_distribute_hot_group_without_aqe(spark, skewed):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": "20k",
    }
    with settings(spark, {**no_aqe_conf, GROUP_LIMIT_SETTING: 500}):
        counts_df = joins.with_group_aggregates(skewed, "key", hot=True, n=F.count("*"))
        rows = counts_df.select(
            "key", "n", F.spark_partition_id().alias("task")
        ).collect()
    assert len(rows) == 30_000 and all(
        row.n == (10_000 if row.key == 0 else 1) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 3_000


def test_salted_null_keys_span_all_partitions_and_stay_unmatched(spark, skewed):
    null_keys_df = skewed.selectExpr("nullif(key, 0) AS key", "text")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = joins.enrich(
            null_keys_df, count_by_key(null_keys_df), "key", salt_nulls_by="text"
        )
        rows = joined_df.select(
            "key", F.col("count").alias("uses"), F.spark_partition_id().alias("task")
        ).collect()
    assert len(rows) == 30_000 and all(
        row.uses == (None if row.key is None else 1) for row in rows
    )
    assert len({row.task for row in rows if row.key is None}) == 24


def test_detects_hot_groups(skewed):
    assert has_hot_group(skewed, "key") and not has_hot_group(skewed, "text")
    null_keys_df = skewed.selectExpr("nullif(key, 0) AS key")
    assert has_hot_group(null_keys_df, "key") and not has_hot_key(null_keys_df, "key")
