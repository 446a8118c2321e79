"""Join keys that are skewed on both sides are distributed across tasks by output row count."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from dealflow import DEFAULT_CONFIG
from dealflow.crosscheck import build_sql_query
from dealflow.jobs import companies, deals, reconciliation, steps
from dealflow.operators import joins
from dealflow.operators.products import align_sources, attach_product, join_many_to_many
from dealflow.operators.skew import (
    GROUP_LIMIT_SETTING,
    has_high_fan_out,
    join_may_exceed_limit,
    variants_may_exceed_limit,
)
from dealflow.plans.deals import venture_rounds
from dealflow.plans.reconciliation import reconcile_totals
from dealflow.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
)

LINKING_JOBS = [
    reconciliation.enrich_crosswalk,
    steps.resolved_b_companies,
    companies.topic_companies_a,
    companies.topic_companies_b,
    companies.matched_companies,
]


def make_organization(org_number, url):
    text_fields = {
        "short_description": "machine learning",
        "long_description": "tools",
        "primary_role": "company",
    }
    return {
        "org_uuid": f"o{org_number}",
        "profile_url": url,
        "org_status": "acquired",
        "total_funding_usd": 1.0,
        **text_fields,
    }


def make_company(company_id, registry_id):
    text_fields = {
        "busdesc_short": "machine learning",
        "business_desc": "tools",
        "pubstatus": "V",
    }
    return {"company_id": company_id, "registry_id": registry_id, **text_fields}


def assert_evenly_partitioned(df, expected_count, *key):
    """Assert that ``df`` has ``expected_count`` rows with unique keys and each partition holds under 10% of them."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count == df.select(*key).distinct().count()
    assert max(partition_sizes) < expected_count / 10


def test_tiled_joins_emit_each_pair_once_and_keep_unmatched_rows(spark):
    # (left, right) row counts for each join key.
    row_counts = {
        "square": (30, 30),
        "tall": (90, 1),
        "wide": (1, 90),
        "small": (2, 3),
        "l": (70, 0),
        "r": (0, 70),
    }
    row_counts[None] = (20, 20)
    left, right = (
        [
            (key, n % 7)
            for key, counts in row_counts.items()
            for n in range(counts[side])
        ]
        for side in (0, 1)
    )
    matches = {
        key: [b for right_key, b in right if right_key == key is not None] or [None]
        for key in row_counts
    }
    input_dfs = create_df(spark, "key string, a int", left), create_df(
        spark, "key string, b int", right
    )
    with settings(spark, {GROUP_LIMIT_SETTING: 50}):
        joined_df = attach_product(*input_dfs, "key", crowded=True, salt_nulls_by="a")
        left_join_rows = [(key, a, b) for key, a in left for b in matches[key]]
        assert_same_rows(joined_df, left_join_rows)
        assert_same_rows(
            join_many_to_many(*input_dfs, "key", crowded=True),
            [row for row in left_join_rows if row[2] is not None],
        )
        right_only_rows = [(key, None, b) for key, b in right if key in ("r", None)]
        assert_same_rows(
            align_sources(*input_dfs, "key", crowded=True),
            left_join_rows + right_only_rows,
        )


def test_fan_out_detection_flags_small_tables_and_ignores_null_keys(spark):
    df = spark.range(400).selectExpr("id", "1 AS same", "nullif(1, 1) AS missing")
    assert join_may_exceed_limit((df, "same"), (df, "same"))
    assert not join_may_exceed_limit((df, "same"), (df, "id"), (df, "missing"))
    assert (
        has_high_fan_out(df, "same")
        and not has_high_fan_out(df, "id")
        and not has_high_fan_out(df, "missing")
    )


@pytest.mark.parametrize("job", LINKING_JOBS[:4])
def test_linking_jobs_partition_skewed_url_evenly(spark, deliver, job):
    ids = range(2_000)
    data_dir = deliver(
        organizations=[make_organization(n, "shared") for n in ids],
        b_companies=[make_company(n, n) for n in ids],
        crosswalk=[("shared", n, n) for n in ids],
    )
    pair_id = F.col("company_id") * len(ids) + F.substring("org_uuid", 2, 9).cast(
        "long"
    )
    pairs_df = job(spark, data_dir).select(
        F.spark_partition_id().alias("task"), pair_id.alias("pair")
    )
    task_stats_df = pairs_df.groupBy("task").agg(
        F.count("*"), F.sum("pair"), F.sum(F.col("pair") * F.col("pair") % 1_009)
    )
    _, row_counts, id_sums, checksums = zip(*task_stats_df.collect())
    expected = range(len(ids) ** 2)
    assert (sum(row_counts), sum(id_sums), sum(checksums)) == (
        len(expected),
        sum(expected),
        sum(n * n % 1_009 for n in expected),
    )
    assert max(row_counts) < len(expected) / 10


def test_matched_companies_partitions_skewed_url_evenly(spark, deliver):
    ids = range(50)
    data_dir = deliver(
        organizations=[make_organization(n, "shared") for n in ids],
        b_companies=[make_company(n, n) for n in ids],
        crosswalk=[("shared", n, n) for n in ids],
    )
    # The job materializes the join output. Read one file per task to expose the original partitioning.
    with settings(
        spark, {GROUP_LIMIT_SETTING: 4_000, "spark.sql.files.openCostInBytes": "1g"}
    ):
        assert_evenly_partitioned(
            companies.matched_companies(spark, data_dir),
            50**3,
            "org_uuid",
            "a_company_id",
            "b_company_id",
        )


def test_skewed_join_of_rounds_and_crosswalk_is_evenly_partitioned(spark, deliver):
    data_dir = deliver(
        organizations=[make_organization(0, "shared")],
        funding_rounds=[
            {"round_uuid": f"r{n}", "org_uuid": "o0", "investment_type": "seed"}
            for n in range(400)
        ],
        crosswalk=[("shared", n, n) for n in range(400)],
    )
    with settings(spark, {GROUP_LIMIT_SETTING: 5_000}):
        assert_evenly_partitioned(
            venture_rounds(Tables(spark, data_dir), DEFAULT_CONFIG),
            400**2,
            "round_uuid",
            "company_id",
        )


def test_skewed_join_of_round_versions_and_investors_is_evenly_partitioned(
    spark, deliver
):
    base_round = {"round_uuid": "r", "org_uuid": "o0", "investment_type": "seed"}
    data_dir = deliver(
        funding_rounds=[
            {**base_round, "raised_amount_usd": 400.0 * n} for n in range(400)
        ],
        investments=[
            {"round_uuid": "r", "investor_uuid": f"i{n}" if n % 4 else None}
            for n in range(400)
        ],
    )
    with settings(spark, {GROUP_LIMIT_SETTING: 5_000}):
        shares_df = deals.venture_deals_a(spark, data_dir)
        assert_evenly_partitioned(
            shares_df, 400**2, "raised_amount_usd", "investor_uuid"
        )
        assert shares_df.agg(F.sum("share_usd")).first()[0] == 400 * sum(range(400))


def test_skewed_join_of_round_variants_and_firms_is_evenly_partitioned(spark, deliver):
    data_dir = deliver(
        b_round_details=[
            (7, 1, 1, n, "Fund", "US", 2018, 1_000.0 + n) for n in range(400)
        ]
    )
    with settings(spark, {GROUP_LIMIT_SETTING: 5_000}):
        assert_evenly_partitioned(
            deals.venture_deals_b(spark, data_dir), 400**2, "round_total", "firm_id"
        )


def test_group_fan_out_depends_only_on_its_own_variants_and_links(spark):
    df = spark.range(400).selectExpr("id", "1 AS same")
    assert variants_may_exceed_limit(
        df, ["same"], ["id"]
    ) and variants_may_exceed_limit(df, ["same"], ["same"], (df, "same"))
    assert not variants_may_exceed_limit(
        df, ["same"], ["same"]
    ) and not variants_may_exceed_limit(df, ["id"], ["id"])
    assert not variants_may_exceed_limit(df.limit(0), ["same"], ["id"])


def test_skewed_join_of_acquisitions_and_companies_is_evenly_partitioned(
    spark, deliver
):
    acquisition = {
        "target_registry_id": 7,
        "dateann": date(2018, 1, 1),
        "deal_status": "Completed",
        "tpublic": "Private",
    }
    data_dir = deliver(
        b_mergers=[{"master_deal_no": n, **acquisition} for n in range(400)],
        b_companies=[make_company(n, 7) for n in range(400)],
    )
    with settings(spark, {GROUP_LIMIT_SETTING: 5_000}):
        assert_evenly_partitioned(
            deals.acquisitions_b(spark, data_dir),
            400**2,
            "master_deal_no",
            "company_id",
        )


def test_reconcile_totals_partitions_skewed_url_evenly(spark):
    overlap_df = create_df(
        spark,
        "source_name string, profile_url string, deal_year int, company_id bigint, round_total double",
        [(source, "shared", 2018, n, 1.5) for source in "AB" for n in range(400)],
    )
    with settings(spark, {GROUP_LIMIT_SETTING: 5_000}):
        assert_evenly_partitioned(
            reconcile_totals(overlap_df), 400**2, "a_company_id", "b_company_id"
        )


def test_duplicate_crosswalk_rows_are_evenly_partitioned(spark, deliver):
    organizations = [make_organization(n, "shared") for n in range(3)]
    job = reconciliation.enrich_crosswalk
    with settings(spark, {GROUP_LIMIT_SETTING: 1_000}):
        enriched_df = job(
            spark,
            deliver(organizations=organizations, crosswalk=[("shared", 1, 1)] * 12_000),
        )
        partition_sizes = [
            size
            for _, size in enriched_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 36_000 and max(partition_sizes) < 3_600


@pytest.mark.parametrize("limit", [150, 10**12])
def test_linking_jobs_match_sql_with_and_without_skew_handling(spark, deliver, limit):
    rng = Random(0)
    urls = ["a"] * 6 + ["b", "b", "c", "d", "e", None]
    registry_ids = [1, 1, 1, 2, 2, 3, 4, 5, 6, None, None]
    data_dir = deliver(
        organizations=[make_organization(n, rng.choice(urls)) for n in range(40)],
        b_companies=[
            make_company(n, rng.choice([*registry_ids, 7])) for n in range(60)
        ],
        crosswalk=[
            (
                rng.choice([*urls, "gone", "lost"]),
                rng.choice(registry_ids),
                rng.choice([None, *range(40)]),
            )
            for _ in range(70)
        ],
    )
    with settings(spark, {GROUP_LIMIT_SETTING: limit}), ThreadPoolExecutor(
        len(LINKING_JOBS)
    ) as pool:
        results = list(
            pool.map(lambda job: job(spark, data_dir).toArrow(), LINKING_JOBS)
        )
    for job, result in zip(LINKING_JOBS, results):
        assert_matches_sql(result, build_sql_query(job.__name__), data_dir)


def test_small_table_over_text_size_limit_is_not_broadcast(spark, monkeypatch):
    def is_broadcast(text_length):
        lookup_df = joins.broadcast_if_small(
            spark.range(3).withColumn("text", F.repeat(F.lit("x"), text_length))
        )
        return "Broadcast" in get_physical_plan(spark.range(9).join(lookup_df, "id"))

    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert is_broadcast(33) and not is_broadcast(34)
