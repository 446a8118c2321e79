"""Job tests on synthetic datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from dealflow.jobs import companies, deals, flows, masking, reconciliation
from tests.support import DEFAULT_UPDATED_AT, assert_same_rows, write_tables
from tests.test_method import company, make_funding_round, make_acquisition

OLD_TIMESTAMP = datetime(2017, 1, 1, tzinfo=UTC)


def test_link_candidates_require_unique_host_in_both_sources(spark, deliver):
    a_websites = {
        "a": " HTTPS://www.Own.example:80/x",
        "b": "host.example/b",
        "c": "host.example/c",
        "d": "linked.example",
    }
    b_websites = ["own.example?ref=1", "host.example", "linked.example", None]
    data_dir = deliver(
        organizations=[
            company(key, homepage_url=site) for key, site in a_websites.items()
        ],
        b_companies=[
            {"company_id": key, "company_name": f"B{key}", "website": site}
            for key, site in enumerate(b_websites)
        ],
        crosswalk=[("url/d", None, 2), (None, 7, 0)],
    )
    assert_same_rows(
        reconciliation.website_link_candidates(spark, data_dir),
        [(0, "B0", "a", "A", "url/a", "own.example")],
    )


@pytest.fixture(scope="module")
def two_vendors(tmp_path_factory):
    """Write a dataset with company a in both sources, b only in source A, and company 2 only in source B."""
    common_fields = {
        "pubstatus": "V",
        "busdesc_short": "computer vision",
        "business_desc": "",
    }
    return write_tables(
        tmp_path_factory.mktemp("two_vendors"),
        organizations=[company(key, total_funding_usd=1.0) for key in "ab"],
        funding_rounds=[
            make_funding_round("r", "a", 6),
            make_funding_round("old", "a", 9, year=2012),
            make_funding_round("s", "b", 5),
        ],
        investments=[("r", None, "Ann", DEFAULT_UPDATED_AT)] * 2
        + [("r", None, "Bo", DEFAULT_UPDATED_AT)],
        b_companies=[
            {
                "company_id": 1,
                "registry_id": 10,
                "company_name": "A Ltd",
                "nation_code": "CH",
                **common_fields,
            },
            {
                "company_id": 2,
                "company_name": "Other",
                "nation_code": "FR",
                **common_fields,
            },
        ],
        b_round_details=[
            (7, 1, 1, 50, "Fund", "US", 2016, 4000.0),
            (7, 1, 1, None, None, None, 2016, 4000.0),
        ]
        + [
            (8, 1, 99, 50, "Fund", "US", 2014, None),
            (9, 1, 1, 50, "Fund", "US", 2012, 1.0),
        ],
        b_mergers=[
            (30, 10, date(2018, 1, 1), 9000.0, "Completed", "Public", "Private", None)
        ],
        crosswalk=[("url/a", 10, 1)],
    )


def test_matched_companies_joins_sources_on_url(spark, two_vendors):
    matched_df = companies.matched_companies(spark, two_vendors)
    assert_same_rows(
        matched_df.select(
            "org_uuid",
            "a_company_id",
            "in_a",
            "b_url",
            "b_company_id",
            "in_b",
            "company_name",
        ),
        [("a", 1, 1, "url/a", 1, 1, "A Ltd"), ("b", None, 1, None, None, None, None)]
        + [(None, None, None, None, 2, 1, "Other")],
    )


def test_source_b_round_amounts_are_split_among_firms(spark, two_vendors):
    assert_same_rows(
        deals.venture_deals_b(spark, two_vendors).select(
            "deal_key", "firm_share", "company_id", "profile_url"
        ),
        [
            ("7_1_50", 2000.0, 1, "url/a"),
            ("7_1_NULL", 2000.0, 1, "url/a"),
            ("8_1_50", None, None, None),
        ],
    )


def test_overlap_deals_are_deduplicated_and_coverage_counts_duplicates(
    spark, two_vendors
):
    overlap_df = reconciliation.overlap_deals(spark, two_vendors)
    assert_same_rows(
        overlap_df.select(
            "source_name",
            "round_key",
            "target_region",
            "investor_name",
            "disclosed_value",
        ),
        [
            ("A", "r", "China", "Ann", 2.0),
            ("A", "r", "China", "Bo", 2.0),
            ("B", "30", "China", None, 9.0),
        ]
        + [
            ("B", "1:2016:4000000", "China", "Fund", 2.0),
            ("B", "1:2016:4000000", "China", None, 2.0),
        ],
    )
    assert_same_rows(
        reconciliation.overlap_coverage(spark, two_vendors),
        [
            ("all", "ALL", 1, 6, 3, 3, 1),
            ("target", "China", 1, 6, 3, 3, 1),
            ("investor", "Unknown", 1, 3, 3, 0, 1),
        ],
    )


def test_reconciled_totals_do_not_require_investments_table(
    spark, two_vendors, tmp_path
):
    for table_path in Path(two_vendors).iterdir():
        if table_path.stem != "investments":
            (tmp_path / table_path.name).write_bytes(table_path.read_bytes())
    totals_df = reconciliation.reconciled_totals(spark, str(tmp_path))
    assert_same_rows(
        totals_df,
        [("url/a", 2016, 1, 1, 6.0, 4.0), ("url/a", 2018, None, 1, None, 9.0)],
    )


def test_flows_are_attributed_to_ultimate_owner_region(spark, deliver):
    org_hierarchy = [
        ("fund", "USA", "holding"),
        ("holding", None, "top"),
        ("top", "CHN", None),
        ("loop", "FRA", "loop"),
    ]
    data_dir = deliver(
        organizations=[
            dict(zip(["org_uuid", "country_code", "parent_uuid"], row))
            for row in org_hierarchy
        ],
        funding_rounds=[
            make_funding_round("r", "a", 4),
            make_funding_round("r", "a", 8),
        ],
        investments=[
            (key, investor, None, DEFAULT_UPDATED_AT)
            for key, investor in zip("rrrrx", ["fund", "fund", "loop", None, "top"])
        ],
    )
    assert_same_rows(
        flows.ultimate_owner_flows(spark, data_dir),
        [
            ("USA", "USA", "China", 2, 1, 4.0),
            ("ROW", "ROW", "ROW", 1, 1, 2.0),
            (*["Unknown"] * 3, 1, 0, 2.0),
        ],
    )


def test_flow_growth_requires_previous_calendar_year(spark, deliver):
    rows = [
        ("USA", 1, 2015, 2.0),
        ("USA", 1, 2016, 6.0),
        ("China", 1, 2016, 2.0),
        ("USA", 1, 2018, None),
    ]
    columns = ["target_region", "application_code", "deal_year", "estimated_value"]
    assert_same_rows(
        flows.flow_growth(
            spark, deliver(masked_deals=[dict(zip(columns, row)) for row in rows])
        ),
        [
            ("USA", 1, 2015, 2.0, None, 2.0, 1.0),
            ("USA", 1, 2016, 6.0, 3.0, 8.0, 0.75),
            ("USA", 1, 2018, 0.0, None, 8.0, None),
            ("China", 1, 2015, 0.0, None, 0.0, 0.0),
            ("China", 1, 2016, 2.0, None, 2.0, 0.25),
            ("China", 1, 2018, 0.0, None, 2.0, None),
        ],
    )


def test_versions_and_join_fanout_inflate_study_totals_but_not_unduplicated_totals(
    spark, deliver
):
    data_dir = deliver(
        organizations=[company("a")],
        funding_rounds=[
            make_funding_round("r", "a", 9) | {"updated_at": OLD_TIMESTAMP},
            make_funding_round("r", "a", 4),
            make_funding_round("s", "a", None),
        ],
        investments=[("s", investor, None, DEFAULT_UPDATED_AT) for investor in "xy"],
        acquisitions=[
            make_acquisition("p", "a", "x", 10, 2018),
            make_acquisition("p", "a", "x", 12, 2018),
            make_acquisition("q", "a", "y", 1, 2018),
        ],
        crosswalk=[("url/a", None, 1), ("url/a", None, 2)],
        applications=[("a", 1), ("a", 2)],
    )
    assert_same_rows(
        flows.unduplicated_totals(spark, data_dir),
        [
            ("USA", "VC", 0, 2016, 2, 4.0, 8.0, 2, 52.0, 78.0),
            ("Unknown", "MA", 0, 2018, 1, 13.0, 13.0, 1, 92.0, 92.0),
        ],
    )


def test_unique_amount_reidentifies_masked_company(spark, deliver):
    rounds = [
        make_funding_round("r", "a", 5),
        make_funding_round("s", "a", 7),
        make_funding_round("t", "off_topic", 5),
        make_funding_round("u", "other", None),
    ]
    data_dir = deliver(organizations=[company("a")], funding_rounds=rounds)
    assert_same_rows(masking.masked_release_risk(spark, data_dir), [("a", 2, 3, 1, 1)])
