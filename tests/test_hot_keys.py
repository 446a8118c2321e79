"""Test skew handling: with a third of the rows on one key, partitions must stay balanced even without AQE."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealflow.operators import joins, masking, quality, salting
from dealflow.operators.skew import GROUP_LIMIT_SETTING, has_hot_key
from dealflow.plans import investors
from dealflow.plans.deals import has_hot_round
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import Tables
from tests.support import (
    DEFAULT_UPDATED_AT,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
)

NUM_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 20,
        GROUP_LIMIT_SETTING: 100,
    }
    with settings(spark, conf):
        yield spark.range(NUM_ROWS, numPartitions=4).selectExpr(
            "string(if(id % 3 = 0, 0, 1 + id div 4)) AS hot", "id"
        )


@pytest.fixture
def largest_task(monkeypatch):
    """Return a function giving the largest partition's row share across salted joins so far and any extra DataFrames."""
    joined_dfs = []

    def record_join(*args):
        joined_dfs.append(salting.join_groups(*args))
        return joined_dfs[-1]

    for module in (masking, quality, investors):
        monkeypatch.setattr(module, "join_groups", record_join)
    return lambda *extra_dfs: max(map(largest_share, [*joined_dfs, *extra_dfs]))


def largest_share(df):
    return (
        max(
            Counter(
                df.withColumn("task", F.spark_partition_id())
                .toArrow()["task"]
                .to_pylist()
            ).values()
        )
        / NUM_ROWS
    )


def test_masking_salts_hot_investor_and_shuffles_deals_three_times(
    skewed, largest_task
):
    deals_df = skewed.selectExpr(
        "hot AS investor",
        "nullif(hot, '0') AS name",
        "string(id % 700) AS target",
        "hot AS deal",
        "id AS payload",
    )
    domains = {"id": ["target", "investor"], "name": ["name"], "deal": ["deal"]}
    tokens_df = materialize(
        masking.build_tokens(masking.extract_domain_values(deals_df, domains), "")
    )
    masked_df = masking.mask_ids(deals_df, domains, tokens_df, [["investor", "name"]])
    assert largest_task() < 0.1
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(_identity#\d+, _salt",
                get_physical_plan(masked_df),
            )
        )
        == 2 * 3
    )

    token_lookup = {
        (row.domain_name, row.original): row.token for row in tokens_df.collect()
    }
    expected = [
        (*map(token_lookup.get, zip(["id", "name", "id", "deal"], row)), row.payload)
        for row in deals_df.collect()
    ]
    assert_same_rows(masked_df, expected)


@pytest.mark.parametrize("versions", [1, NUM_ROWS])
def test_duplicate_keys_distributes_hot_key_across_partitions(
    skewed, largest_task, versions
):
    duplicates_df = quality.duplicate_keys(
        skewed.withColumn("id", F.col("id") % versions), "hot"
    )
    assert largest_task(duplicates_df) < 0.1
    counts_df = (
        duplicates_df.filter("hot = '0'").groupBy("key_rows", "key_versions").count()
    )
    assert_same_rows(
        counts_df, [(NUM_ROWS // 3, min(versions, NUM_ROWS // 3), NUM_ROWS // 3)]
    )


def test_investor_aggregation_distributes_hot_round_across_partitions(
    spark, skewed, largest_task
):
    investments_df = skewed.selectExpr(
        "hot AS round_uuid", "string(id) AS investor_uuid"
    )
    rounds_df = investments_df.select(
        "round_uuid", F.lit(8_000.0).alias("raised_amount_usd")
    )
    investor_totals_df = investors._aggregate_by_investor(rounds_df, investments_df)
    assert largest_task() < 0.1
    assert_same_rows(investor_totals_df.filter("investor_uuid = '3'"), [("3", 1, 2.0)])


@pytest.mark.parametrize("hot", [False, True])
def test_null_key_rows_are_preserved_with_null_aggregates(spark, hot):
    input_df = create_df(
        spark, "key string, flag int", [("a", 0), ("a", 1), (None, 1), (None, 0)]
    )
    flagged_df = joins.with_group_aggregates(
        input_df, "key", hot, any_flag=F.max("flag")
    )
    assert_same_rows(
        flagged_df, [("a", 0, 1), ("a", 1, 1), (None, 1, None), (None, 0, None)]
    )


def test_detects_hot_key_in_highly_compressible_data(spark):
    assert has_hot_key(
        materialize(
            spark.range(1_000_000, numPartitions=1).select(F.lit("r").alias("key"))
        ),
        "key",
    )


def test_detects_hot_round_from_join_fanout(spark, deliver):
    def is_hot(num_versions):
        row = {"round_uuid": "r", "updated_at": DEFAULT_UPDATED_AT}
        crosswalk_rows = [("url", None, company_id) for company_id in range(300)]
        data_dir = deliver(
            investments=[row] * 300,
            funding_rounds=[row] * num_versions,
            crosswalk=crosswalk_rows,
        )
        return has_hot_round(Tables(spark, data_dir))

    assert is_hot(300) and not is_hot(1)
