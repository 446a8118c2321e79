"""Test the study's business rules on cases small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from dealflow import DEFAULT_CONFIG
from dealflow.jobs import companies, deals
from dealflow.plans import exits, reconciliation
from dealflow.plans.imputation import deal_medians
from tests.support import (
    DEFAULT_UPDATED_AT,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    write_tables,
)


def company(key, **changes):
    return {
        "org_uuid": key,
        "org_name": key.title(),
        "profile_url": f"url/{key}",
        "short_description": "machine learning",
        "long_description": "",
        "primary_role": "company",
        "last_funding_on": date(2016, 1, 1),
        **changes,
    }


def make_funding_round(
    key, target_id, amount_millions, year=2016, country="USA", stage="seed"
):
    return {
        "round_uuid": key,
        "org_uuid": target_id,
        "country_code": country,
        "investment_type": stage,
        "announced_on": date(year, 6, 1),
        "raised_amount_usd": amount_millions and amount_millions * 1e6,
        "updated_at": DEFAULT_UPDATED_AT,
    }


def make_acquisition(key, target_id, acquirer_id, price_millions, year):
    return {
        "acquisition_uuid": key,
        "acquiree_uuid": target_id,
        "acquirer_uuid": acquirer_id,
        "price_usd": price_millions * 1e6,
        "acquired_on": date(year, 1, 1),
        "updated_at": DEFAULT_UPDATED_AT,
    }


@pytest.fixture(scope="module")
def fact(spark, tmp_path_factory):
    """Build the fact table with one company per rule and return a function that selects columns for a company."""
    investors = {
        "three": [("x", "X"), ("y", "Y"), ("z", "Z")],
        "repeated": [("x", "X"), ("x", "X"), ("y", "Y")],
        "unnamed": [(None, None), (None, "B"), (None, "A"), (None, "A"), ("x", "X")],
        "owned": [("x", "X"), ("child", "Child")],
    }
    funded_ids = ["alone", "listed", "labelled", "moved", *investors]
    data_dir = write_tables(
        tmp_path_factory.mktemp("rules"),
        organizations=[
            *map(company, [*funded_ids, "bought", "buyer"]),
            {"org_uuid": "x", "country_code": "USA"},
            {"org_uuid": "child", "country_code": "USA", "parent_uuid": "parent"},
            {
                "org_uuid": "parent",
                "org_name": "Parent",
                "country_code": "HKG",
                "parent_uuid": "top",
            },
            {"org_uuid": "top", "org_name": "Top", "country_code": "FRA"},
        ],
        ipos=[("listed", date(2020, 1, 1)), (None, None)],
        funding_rounds=[make_funding_round(key, key, 90) for key in funded_ids]
        + [
            make_funding_round(f"in-{year}", "bought", 1, year)
            for year in range(2014, 2020)
        ],
        investments=[
            (key, *investor, DEFAULT_UPDATED_AT)
            for key in investors
            for investor in investors[key]
        ],
        acquisitions=[
            make_acquisition("ancient", "bought", "x", 1, 2012),
            make_acquisition("first", "bought", "x", 10, 2016),
            make_acquisition("second", "bought", "y", 20, 2016),
            make_acquisition("third", "bought", "x", 30, 2018),
            make_acquisition("of-a-stranger", "no-profile", "buyer", 40, 2016),
        ],
        b_companies=[{"company_id": 1, "nation_code": "CH"}],
        crosswalk=[("url/moved", None, 1)],
        applications=[("labelled", 2), ("labelled", 3), ("labelled", 3)],
    )
    rows = deals.investment_fact(spark, data_dir).collect()
    return lambda key, *columns: collect_sorted_rows(
        tuple(row[column] for column in columns)
        for row in rows
        if row.company_url == f"url/{key}"
    )


def test_round_amount_is_split_equally_among_investors(fact):
    assert fact("three", "investor_id", "disclosed_value") == [
        ("x", 30),
        ("y", 30),
        ("z", 30),
    ]


def test_round_without_investors_is_fully_attributed_to_placeholder(fact):
    assert fact("alone", "investor_id", "investor_region", "disclosed_value") == [
        ("NULL:alone:1", "Unknown", 90)
    ]


def test_duplicate_investor_counts_in_divisor_but_is_deduplicated(fact):
    assert fact("repeated", "investor_id", "disclosed_value") == [("x", 30), ("y", 30)]


def test_investors_without_ids_are_numbered_in_name_order(fact):
    placeholders = [
        (f"NULL:unnamed:{number}", name)
        for number, name in enumerate(["A", "A", "B", None], 1)
    ]
    assert fact("unnamed", "investor_id", "investor_name") == [
        *placeholders,
        ("x", "X"),
    ]


def test_attributes_investment_to_direct_parent_and_flags_entire_round(fact):
    rows = fact(
        "owned", "investor_id", "investor_name", "investor_country", "focus_flag"
    )
    assert rows == [("child", "Parent", "HKG", 1), ("x", "X", "USA", 1)]
    assert set(fact("three", "focus_flag")) == {(0,)}


def test_excludes_companies_with_any_ipo(fact):
    assert fact("listed", "deal_id") == []


def test_emits_one_row_per_application_code(fact):
    assert fact("labelled", "application_code", "disclosed_value") == [(2, 90), (3, 90)]


def test_source_b_takes_precedence_for_target_country(fact):
    assert fact("moved", "target_country", "target_region") == [("CHN", "China")]


def test_rounds_end_at_first_acquisition_and_same_year_acquisitions_share_id(fact):
    acquisitions = [("bought:2016", 10), ("bought:2016", 20), ("bought:2018", 30)]
    assert fact("bought", "deal_id", "target_valuation") == [
        *acquisitions,
        ("in-2015", None),
        ("in-2016", None),
    ]


def test_target_does_not_inherit_acquirer_profile(fact):
    assert fact("buyer", "deal_id") == []


def test_source_b_keeps_rounds_before_last_acquisition(spark):
    schema = "registry_id int, deal_year int"
    rounds_df = create_df(
        spark, schema, [(1, year) for year in range(2015, 2020)] + [(None, 2019)]
    )
    acquisitions_df = create_df(spark, schema, [(1, 2016), (1, 2018), (None, 2013)])
    assert_same_rows(
        exits.censor_from_last_acquisition(rounds_df, acquisitions_df),
        [(1, 2015), (1, 2016), (1, 2017), (None, 2019)],
    )


def test_imputation_falls_back_through_each_level(spark, deliver):
    disclosed = [
        (2, 2016, "USA", "seed"),
        (10, 2016, "USA", "angel"),
        (6, 2016, "FRA", "seed"),
    ]
    disclosed += [(40, 2016, "DEU", "series_a")] * 3
    estimates = {
        (2016, "USA", "seed"): (1, 2.0),
        (2016, "USA", "series_b"): (2, 6.0),
        (2016, "JPN", "seed"): (3, 4.0),
        (2017, "USA", "angel"): (4, 10.0),
        (2016, "JPN", "series_b"): (5, 8.0),
        (2017, "JPN", "series_b"): (None, None),
    }
    rounds = [
        make_funding_round(f"r{n}", None, *args)
        for n, args in enumerate(disclosed + [(None, *key) for key in estimates])
    ]
    data_dir = deliver(
        funding_rounds=[*rounds, make_funding_round("shared", None, None, 2016, "FRA")],
        investments=[
            ("shared", investor, None, DEFAULT_UPDATED_AT) for investor in "xy"
        ],
        acquisitions=[make_acquisition("unrelated", None, None, 1000, 2017)],
    )
    imputed_df = deals.imputed_deals(spark, data_dir).filter("disclosed_value IS NULL")
    assert_same_rows(
        imputed_df.select(
            "deal_year",
            "target_country",
            "investment_type",
            "imputation_level",
            "estimated_value",
        ),
        [(*key, *estimate) for key, estimate in estimates.items()]
        + [(2016, "FRA", "seed", 1, 3.0)] * 2,
    )


@pytest.mark.parametrize(
    ("approximate", "allowed"), [(False, {3.0}), (True, {2.0, 4.0})]
)
def test_exact_median_interpolates_and_approximate_median_picks_a_middle_value(
    spark, approximate, allowed
):
    deal_schema = "deal_year int, country_code string, b_country string"
    rounds_df = create_df(
        spark,
        f"round_uuid string, investment_type string, raised_amount_usd double, {deal_schema}",
        [],
    )
    acquisition_rows = [
        ("p", price_millions * 1e6, 2016, "USA", None)
        for price_millions in (1, 2, 4, 9)
    ]
    acquisitions_df = create_df(
        spark,
        f"acquisition_uuid string, price_usd double, {deal_schema}",
        acquisition_rows,
    )
    medians = deal_medians(
        rounds_df,
        acquisitions_df,
        replace(DEFAULT_CONFIG, approximate_medians=approximate),
    ).collect()
    assert (
        sorted(row.level for row in medians) == [2, 5]
        and {row["median"] for row in medians} <= allowed
    )


def test_topic_is_configurable_and_join_key_precedence_differs_by_column(
    spark, deliver
):
    b_company = {
        "registry_id": 7,
        "pubstatus": "V",
        "busdesc_short": "Quantum",
        "business_desc": "sensors",
    }
    data_dir = deliver(
        organizations=[company("by-registry"), company("by-company")],
        b_companies=[
            {"company_id": 1, **b_company},
            {"company_id": 2, **b_company, "pubstatus": None},
        ],
        crosswalk=[("url/by-registry", 7, None), ("url/by-company", None, 1)],
    )
    config = replace(DEFAULT_CONFIG, topic_patterns=("quantum sens",))
    companies_df = companies.topic_companies_b(spark, data_dir, config=config)
    assert collect_sorted_rows(
        companies_df, "company_id", "profile_url", "org_uuid"
    ) == [(1, "url/by-company", "by-registry")]


def test_yearly_totals_deduplicate_amounts(spark):
    rows = [("A", "u", 2016, 1, amount) for amount in (1.0, 1.0, 4.0, None)]
    rows += [
        ("B", "u", 2016, 1, None),
        ("B", "u", 2017, 1, 0.0),
        ("B", None, 2016, 1, 9.0),
    ]
    schema = "source_name string, profile_url string, deal_year int, company_id bigint, round_total double"
    assert_same_rows(
        reconciliation.reconcile_totals(create_df(spark, schema, rows)),
        [("u", 2016, 1, 1, 5.0, 0.0)],
    )


def test_higher_source_counts_include_only_matched_rows(spark):
    totals_df = create_df(
        spark,
        "a_total double, b_total double",
        [(5, 5), (5.5, 5), (9, 5), (2, 7), (3, None)],
    )
    assert_same_rows(
        reconciliation.discrepancy_summary(totals_df, DEFAULT_CONFIG),
        [(0.5, 0.5, 1, 1, 3, 1, 1)],
    )
