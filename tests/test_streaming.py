"""Restart tests for the streaming jobs: each run processes the available data and stops, and the next run resumes."""

from __future__ import annotations

from datetime import UTC, date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dealflow import DEFAULT_CONFIG
from dealflow.crosscheck import build_sql_query
from dealflow.operators.skew import GROUP_LIMIT_SETTING
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.schemas import SCHEMAS
from dealflow.streaming import jobs
from dealflow.streaming.totals import FundingTotals
from tests.support import (
    DEFAULT_UPDATED_AT,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tests.untidy import generate_dirty_tables

MAY, JUNE = date(2016, 5, 1), date(2016, 6, 1)


class InboxHarness:
    """Writes Parquet files to an inbox directory and runs jobs on it, reusing the same output directory."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.numbers = count()

    def send(self, **tables):
        for name, rows in tables.items():
            table_dir = self.root / "inbox" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(SCHEMAS[name], rows),
                table_dir / f"{next(self.numbers)}.parquet",
            )

    def run(self, job):
        return job(self.spark, str(self.root / "inbox"), out_dir=str(self.root / "out"))


@pytest.fixture
def vendor(spark, tmp_path):
    return InboxHarness(spark, tmp_path)


def make_round_version(key, updated_year, amount, announced_on=MAY, country="USA"):
    return {
        "round_uuid": key,
        "updated_at": datetime(updated_year, 1, 1, tzinfo=UTC),
        "raised_amount_usd": amount,
        "announced_on": announced_on,
        "country_code": country,
    }


def crash_before_commit(harness, job, table, monkeypatch):
    """Run the job and make it fail after it writes a micro-batch to ``table`` but before Spark commits the batch."""
    original_store = OutputDirectory.store

    def store_then_fail(output_dir, *args):
        result = original_store(output_dir, *args)
        if output_dir.root.endswith(f"/{table}"):
            raise RuntimeError("stopped")
        return result

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(OutputDirectory, "store", store_then_fail)
        harness.run(job)


def test_funding_totals_apply_updates_after_crash_recovery(vendor, monkeypatch):
    job = jobs.stream_funding_totals
    vendor.send(
        funding_rounds=[
            make_round_version("a", 2017, 1e15),
            make_round_version("b", 2019, 0.1),
            make_round_version("c", 2017, 5.0, JUNE),
        ]
    )
    assert collect_sorted_rows(vendor.run(job), "deal_month", "rounds") == [
        (MAY, 2),
        (JUNE, 1),
    ]

    regrouped_version = make_round_version("a", 2018, None, JUNE, "HKG")
    stale_version = make_round_version("b", 2016, 7e6)
    undated_version = make_round_version("c", 2018, 5.0, None)
    vendor.send(funding_rounds=[regrouped_version, stale_version, undated_version])
    for table in ("rounds", "totals"):
        crash_before_commit(vendor, job, table, monkeypatch)
    assert collect_sorted_rows(vendor.run(job)) == [
        (MAY, "USA", 1, 0, 0.1 / 1e6),
        (JUNE, "China", 1, 1, 0.0),
    ]


def test_round_shares_update_regardless_of_arrival_order(vendor, monkeypatch):
    def make_investments(*pairs):
        return [(key, investor, None, DEFAULT_UPDATED_AT) for key, investor in pairs]

    job = jobs.stream_round_shares
    vendor.send(
        funding_rounds=[
            make_round_version("a", 2017, 90.0),
            make_round_version("c", 2017, 5.0),
        ],
        investments=make_investments(("b", "x")),
    )
    assert_same_rows(vendor.run(job), [("a", None, 1, 1, 90.0), ("c", None, 1, 1, 5.0)])

    vendor.send(
        funding_rounds=[
            make_round_version("a", 2018, 60.0),
            make_round_version("b", 2010, 8.0),
        ],
        investments=make_investments(
            ("a", "x"),
            ("a", "y"),
            ("b", "x"),
            ("b", None),
            ("b", None),
            (None, "x"),
            ("z", "x"),
        ),
    )
    crash_before_commit(vendor, job, "events", monkeypatch)
    assert_same_rows(
        vendor.run(job),
        [
            ("a", "x", 1, 2, 30.0),
            ("a", "y", 1, 2, 30.0),
            ("b", "x", 2, 4, 4.0),
            ("b", None, 2, 4, 4.0),
        ]
        + [("c", None, 1, 1, 5.0)],
    )


def test_acquisition_price_update_does_not_duplicate_alert(vendor):
    deal = {
        "acquisition_uuid": "p",
        "acquiree_country_code": "USA",
        "acquirer_uuid": "child",
        "updated_at": DEFAULT_UPDATED_AT,
    }
    vendor.send(
        organizations=[
            {"org_uuid": "child", "parent_uuid": "owner"},
            {"org_uuid": "owner", "country_code": "CHN"},
        ],
        acquisitions=[deal],
    )
    vendor.run(jobs.stream_focus_acquisitions)
    direct_deal = {
        **deal,
        "acquisition_uuid": "q",
        "acquirer_uuid": None,
        "acquirer_country_code": "HKG",
    }
    vendor.send(acquisitions=[{**deal, "price_usd": 1.0}, direct_deal])
    alerts = collect_sorted_rows(
        vendor.run(jobs.stream_focus_acquisitions),
        "acquisition_uuid",
        "buyer_country",
        "through_parent",
    )
    assert alerts == [("p", "CHN", True), ("q", "HKG", False)]


def test_topic_companies_are_deduplicated_across_runs(vendor):
    def make_company(key):
        descriptions = {
            "short_description": "Computer",
            "long_description": "Vision and machine learning",
        }
        return {
            "org_uuid": key,
            "primary_role": "company",
            "org_status": "acquired",
            **descriptions,
        }

    vendor.send(
        organizations=map(make_company, "ab"),
        ipos=[(None, None)],
        applications=[("a", None), ("b", 4)],
    )
    vendor.run(jobs.stream_topic_companies)
    vendor.send(organizations=map(make_company, "ac"))
    queue = collect_sorted_rows(
        vendor.run(jobs.stream_topic_companies), "org_uuid", "matched_text"
    )
    assert queue == [("a", "Computer Vision"), ("c", "Computer Vision")]


STREAMED_TABLES = {
    "stream_funding_totals": ["funding_rounds"],
    "stream_round_shares": ["funding_rounds", "investments"],
    "stream_topic_companies": ["organizations"],
    "stream_focus_acquisitions": ["acquisitions"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_resumed_stream_ingests_rows_added_to_single_file_source(spark, tmp_path, name):
    full_tables = generate_dirty_tables(seed=1)
    for tables in (
        full_tables
        | {table: full_tables[table][::2] for table in STREAMED_TABLES[name]},
        full_tables,
    ):
        data_dir = write_tables(tmp_path / "delivery", **tables)
        result_df = getattr(jobs, name)(
            spark, data_dir, out_dir=str(tmp_path / "out"), batches=1
        )
    assert_matches_sql(result_df, build_sql_query(name), data_dir)


def test_csv_source_accepts_added_or_unchanged_rows_but_rejects_deletions(
    spark, tmp_path
):
    def run_with_rounds(*keys):
        rounds = create_arrow_table(
            SCHEMAS["funding_rounds"],
            [make_round_version(key, 2017, 1e6) for key in keys],
        )
        rounds.to_pandas().to_csv(tmp_path / "funding_rounds.csv", index=False)
        return collect_sorted_rows(
            jobs.stream_funding_totals(
                spark, str(tmp_path), out_dir=str(tmp_path / "out"), batches=1
            )
        )

    assert run_with_rounds("a") == [(MAY, "USA", 1, 0, 1.0)]
    assert (
        run_with_rounds("c", "a", "b")
        == run_with_rounds("a", "b", "c")
        == [(MAY, "USA", 3, 0, 3.0)]
    )
    with pytest.raises(ValueError, match="lost rows"):
        run_with_rounds("a", "b", "d")


def test_small_batch_reads_only_matching_history_bucket(spark, out, monkeypatch):
    def make_batch(*versions):
        return create_df(spark, totals.rounds.schema, versions)

    totals = FundingTotals(out, DEFAULT_CONFIG)
    lookup_dfs = []
    original_adjustments = totals._adjustments
    monkeypatch.setattr(
        totals,
        "_adjustments",
        lambda existing_df, new_df: lookup_dfs.append(existing_df)
        or original_adjustments(existing_df, new_df),
    )
    with settings(spark, {GROUP_LIMIT_SETTING: 100}):
        totals.take_in(
            make_batch(
                *(make_round_version(str(key), 2017, 1e6) for key in range(1_500))
            ),
            0,
        )
        totals.take_in(make_batch(make_round_version("7", 2018, 3e6, JUNE)), 1)
    history_files = set(totals.rounds.rows(before=1).inputFiles())
    assert (
        len(history_files) == 16
        and len(history_files & set(lookup_dfs[-1].inputFiles())) == 1
    )
    assert_same_rows(
        totals.read(), [(MAY, "USA", 1_499, 0, 1_499.0), (JUNE, "USA", 1, 0, 3.0)]
    )
