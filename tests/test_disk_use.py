"""Test that long jobs limit disk usage through shuffle cleanup, compression of large tables and row prefiltering."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path

import pytest

from dealflow import DEFAULT_CONFIG
from dealflow.jobs import handouts
from dealflow.operators import quality, sifting
from dealflow.operators.skew import GROUP_LIMIT_SETTING
from dealflow.plans import extracts, fact
from dealflow.session import DISK_SETTINGS, sparing_disk
from dealflow.sources.csv import read_csv
from dealflow.sources.scratch import materialize
from dealflow.sources.snapshots import SnapshotStore
from dealflow.sources.tables import Tables
from tests.support import DEFAULT_UPDATED_AT, assert_same_rows, create_df, settings


def test_snapshot_gzips_only_large_tables(spark, out):
    large_df = spark.range(100_000).selectExpr(
        "id", "concat(sha2(string(id), 256), ',\\n') AS text"
    )
    store = SnapshotStore(out)
    store.write(
        date(2021, 7, 1), {"large": large_df, "small": spark.range(3)}, with_csv=True
    )
    for export_dir in (store.folder(), store.latest_exports):
        shards = list(Path(export_dir.path("large.csv")).glob("part-*"))
        assert shards and all(
            gzip.decompress(shard.read_bytes()).startswith(b"id,text\n")
            for shard in shards
        )
        assert {
            shard.suffix for shard in Path(export_dir.path("small.csv")).glob("part-*")
        } == {".csv"}
    assert_same_rows(
        read_csv(spark, store.latest_exports.path("large.csv"), large_df.schema),
        large_df,
    )


def test_full_row_comparison_is_limited_to_duplicate_candidates(spark, monkeypatch):
    extra_rows = [(5.0, "5"), (7.0, "other"), (None, None), (None, None), (-0.0, "0")]
    input_df = create_df(
        spark,
        "key double, text string",
        [(float(n), str(n)) for n in range(5_000)] + extra_rows,
    )
    compared_dfs = []
    original_count_copies = quality.count_copies
    monkeypatch.setattr(
        quality,
        "count_copies",
        lambda df: compared_dfs.append(df) or original_count_copies(df),
    )
    assert quality.duplicate_keys(input_df, "key").count() == 8
    assert quality.duplicate_rows(input_df).count() == 6
    assert quality.check_tables({"table": input_df}).first().surplus_rows == 3
    candidate_counts = [
        df.count() for df in compared_dfs if df.columns == input_df.columns
    ]
    assert len(candidate_counts) == 3 and max(candidate_counts) < 250


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sifting, "_MAX_WORDS", 2)
    candidates_df = sifting.bloom_prefilter(
        spark.range(3_000), materialize(spark.range(0, 3_000, 30)), "id"
    )
    assert candidates_df.filter("id % 30 = 0").count() == 100


def test_job_restores_session_config(spark):
    def get_disk_conf(session):
        return {key: session.conf.get(key, None) for key in DISK_SETTINGS}

    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        original_conf = get_disk_conf(spark)
        assert sparing_disk(get_disk_conf)(spark) == DISK_SETTINGS
        assert get_disk_conf(spark) == original_conf


def test_out_of_scope_deals_are_filtered_before_join(spark, monkeypatch):
    deals_df = spark.range(20_000).selectExpr(
        "string(id) AS profile_url", "2018 AS deal_year"
    )
    universe_df = materialize(
        spark.range(0, 20_000, 100).selectExpr("string(id) AS profile_url")
    )
    join_inputs = []
    original_keep_members = fact.keep_members
    monkeypatch.setattr(
        fact,
        "keep_members",
        lambda df, *args: join_inputs.append(df) or original_keep_members(df, *args),
    )
    assert_same_rows(
        fact.filter_in_scope(deals_df, universe_df, DEFAULT_CONFIG).select(
            "profile_url"
        ),
        universe_df,
    )
    assert join_inputs[0].count() < 1_000


def test_analyst_exports_use_zstd_for_intermediate_tables(
    spark, empty_dir, monkeypatch
):
    def materialize_and_abort(tables, config):
        raise InterruptedError(materialize(spark.range(1)).inputFiles()[0])

    monkeypatch.setattr(handouts, "plan_extracts", materialize_and_abort)
    with pytest.raises(InterruptedError, match=r"\.zstd\.parquet$"):
        handouts.analyst_csv_exports(spark, empty_dir)


def test_investments_in_unrelated_rounds_are_filtered_before_join(
    spark, deliver, monkeypatch
):
    data_dir = deliver(
        funding_rounds=[
            {
                "round_uuid": "7",
                "investment_type": "seed",
                "updated_at": DEFAULT_UPDATED_AT,
            }
        ],
        investments=[
            (str(n), f"investor-{n}", None, DEFAULT_UPDATED_AT) for n in range(2_000)
        ],
    )
    join_inputs = []
    original_keep_members = extracts.keep_members
    monkeypatch.setattr(
        extracts,
        "keep_members",
        lambda df, *args: join_inputs.append(df) or original_keep_members(df, *args),
    )
    with settings(spark, {GROUP_LIMIT_SETTING: 1_000}):
        computed_extracts = extracts.ComputedExtracts(
            Tables(spark, data_dir), DEFAULT_CONFIG
        )
        assert_same_rows(
            computed_extracts.split(computed_extracts.venture_rounds).select(
                "investor_uuid"
            ),
            [("investor-7",)],
        )
    assert join_inputs[0].count() < 100
