"""Test one-to-one matching of synthetic funding rounds against a brute-force greedy reference."""

from __future__ import annotations

from itertools import product
from math import ceil, inf, nan
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealflow.jobs.reconciliation import cross_source_rounds
from dealflow.operators import matching
from dealflow.operators.markets import match_market, match_amount_range
from dealflow.operators.matching import match_closest
from dealflow.operators.skew import GROUP_LIMIT_SETTING, group_limit
from tests.support import create_arrow_table, assert_same_rows, create_df, settings
from tests.test_method import company, make_funding_round

ROW_SCHEMA = "is_left boolean, id int, owner string, period int, amount double"
LINK_SCHEMA = "left_owner string, right_owner string"


def match_pairs_greedily(rows, links, tolerance):
    left_rows, right_rows = (
        [row[1:] for row in rows if row[0] == is_left and None not in row[2:4]]
        for is_left in (True, False)
    )
    candidates = [
        (float("inf") if None in (x, y) else abs(x - y), left_id, right_id)
        for (left_id, left_owner, left_period, x), (
            right_id,
            right_owner,
            right_period,
            y,
        ) in product(left_rows, right_rows)
        if (left_owner, right_owner) in links
        and left_period == right_period
        and (None in (x, y) or abs(x - y) <= tolerance)
    ]
    pairs = {}
    for _, left_id, right_id in sorted(candidates):
        if left_id not in pairs and right_id not in pairs.values():
            pairs[left_id] = right_id
    return pairs.items()


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per matching pass over the markets that are too large for a single task."""
    calls, original_settle = [], matching._settle
    monkeypatch.setattr(
        matching, "_settle", lambda *args: calls.append(args) or original_settle(*args)
    )
    return calls


@pytest.mark.parametrize("limit", [100_000, 12])
def test_agrees_with_greedy_reference_on_many_to_many_links_ties_and_nulls(
    spark, passes, limit
):
    rng = Random(0)
    owners = [*"abcdef", None]
    amounts = [None, None, *map(float, range(9))]
    rows = [
        (
            rng.random() < 0.5,
            key,
            rng.choice(owners),
            rng.choice([None, *range(30)]),
            rng.choice(amounts),
        )
        for key in range(1_000)
    ]
    links = [*map(tuple, "aa aa bb bc cc dc dd ee".split()), (None, "f"), ("f", None)]
    with settings(spark, {GROUP_LIMIT_SETTING: limit}):
        pairs_df = match_closest(
            create_df(spark, ROW_SCHEMA, rows), create_df(spark, LINK_SCHEMA, links), 2
        )
    assert_same_rows(pairs_df, match_pairs_greedily(rows, links, 2))
    assert bool(passes) == (limit < len(rows))


@given(
    st.lists(
        st.tuples(
            st.booleans(),
            st.sampled_from("abc"),
            st.sampled_from([*map(float, range(7)), inf, nan]),
        )
    ),
    st.sets(st.tuples(st.sampled_from("abc"), st.sampled_from("abc"))),
)
def test_match_market_agrees_with_greedy_reference(records, links):
    rows = [
        (is_left, key, owner, 0, amount)
        for key, (is_left, owner, amount) in enumerate(records)
    ]
    linked_rows = [
        (*row, row[1], link[row[0]])
        for row, link in product(rows[::-1], links)
        if link[not row[0]] == row[2]
    ]
    pairs = match_market(
        create_arrow_table(f"{ROW_SCHEMA}, rank int, partner string", linked_rows), 2
    )
    assert sorted(zip(*pairs.to_pydict().values())) == sorted(
        match_pairs_greedily(rows, links, 2)
    )


def test_amount_range_matches_are_subset_of_full_market_matches():
    rng = Random(2)
    links = [*map(tuple, "aa ab bb".split())]
    match_count = 0
    schema = (
        f"{ROW_SCHEMA}, rank int, partner string, is_lowest boolean, is_highest boolean"
    )
    for _ in range(500):
        rows = [
            (rng.random() < 0.5, key, rng.choice("ab"), 0, float(rng.randrange(25)))
            for key in range(30)
        ]
        rows.sort(key=lambda row: row[-1])
        start, end = sorted(rng.sample(range(len(rows) + 1), 2))
        linked_rows = [
            (*row, row[1], link[row[0]], row == rows[0], row == rows[-1])
            for row, link in product(rows[start:end], links)
            if link[not row[0]] == row[2]
        ]
        pairs = set(
            zip(
                *match_amount_range(create_arrow_table(schema, linked_rows), 3)
                .to_pydict()
                .values()
            )
        )
        expected = set(match_pairs_greedily(rows, links, 3))
        assert pairs == expected if end - start == len(rows) else pairs <= expected
        match_count += len(pairs)
    assert match_count > 500


@pytest.mark.parametrize(
    "amount_of", [float, lambda key: -key * (1 + key / 1e4)], ids=["by id", "by gap"]
)
def test_dependency_chain_resolves_one_amount_range_per_pass(spark, passes, amount_of):
    def build_chain(size):
        return [(key % 2 == 0, key, "a", 1, amount_of(key)) for key in range(size)]

    links = [("a", "a")]
    assert list(match_pairs_greedily(build_chain(100), links, 9)) == [
        (key, key + 1) for key in range(0, 100, 2)
    ]
    with settings(spark, {GROUP_LIMIT_SETTING: 4_000}):
        pairs_df = match_closest(
            create_df(spark, ROW_SCHEMA, build_chain(10_000)),
            create_df(spark, LINK_SCHEMA, links),
            9,
        )
    assert_same_rows(pairs_df, [(key, key + 1) for key in range(0, 10_000, 2)])
    assert 0 < len(passes) <= ceil(10_000 / 4_000)


def test_alternating_ties_below_group_limit_need_no_passes(spark, passes):
    rng, links = Random(1), [("a", "a")]
    rows = [
        (rng.random() < 0.4, key, "a", 1, rng.choice([None, 5.0, rng.random() * 9]))
        for key in range(900)
    ]
    pairs_df = match_closest(
        create_df(spark, ROW_SCHEMA, rows), create_df(spark, LINK_SCHEMA, links), 1
    )
    assert_same_rows(pairs_df, match_pairs_greedily(rows, links, 1))
    assert not passes


@pytest.mark.parametrize(("lefts", "rights"), [("a", "x"), ("ab", "xyz")])
def test_alternating_ties_above_group_limit_need_one_pass(spark, passes, lefts, rights):
    def build_market(size):
        left_rows = [
            (True, key, lefts[key % len(lefts)], 1, 5.0) for key in range(size)
        ]
        return left_rows + [
            (False, size + key, rights[key % len(rights)], 1, 4.0 + key % 2 * 2)
            for key in range(size)
        ]

    links = list(product(lefts, rights))
    assert list(match_pairs_greedily(build_market(100), links, 1)) == [
        (key, 100 + key) for key in range(100)
    ]
    with settings(spark, {GROUP_LIMIT_SETTING: 10}):
        pairs_df = match_closest(
            create_df(spark, ROW_SCHEMA, build_market(10_000)),
            create_df(spark, LINK_SCHEMA, links),
            1,
        )
    assert_same_rows(pairs_df, [(key, 10_000 + key) for key in range(10_000)])
    assert len(passes) == 1


@pytest.mark.usefixtures("either_plan")
def test_owner_with_duplicate_amounts_needs_one_pass_only_above_group_limit(
    spark, passes
):
    rows = [
        (key % 2 == 0, key, "a", 1, 5.0 if key < 4_000 else key // 2 / 1e3)
        for key in range(6_000)
    ]
    pairs_df = match_closest(
        create_df(spark, ROW_SCHEMA, rows),
        create_df(spark, LINK_SCHEMA, [("a", "a")]),
        9,
    )
    assert_same_rows(pairs_df, [(key, key + 1) for key in range(0, 6_000, 2)])
    assert len(passes) == (1 if len(rows) > group_limit(spark) else 0)


def test_each_round_from_either_source_appears_once(spark, deliver):
    data_dir = deliver(
        organizations=[company("a"), company("b")],
        funding_rounds=[
            *(
                make_funding_round(key, "a", amount_millions)
                for key, amount_millions in [
                    ("r", 1),
                    ("r", 4.25),
                    ("s", 4),
                    ("t", None),
                ]
            ),
            make_funding_round("unlinked", "b", 4),
            make_funding_round("early", "a", 4, year=2012),
            make_funding_round("grant", "a", 9, stage="grant"),
        ],
        b_round_details=[
            (7, 1, 1, 50, "Fund", "US", 2016, 3000.0),
            (7, 1, None, 51, "Bank", "US", 2015, 4000.0004),
            (7, 2, 1, 50, "Fund", "US", 2016, 9000.0),
            (7, 3, 1, 50, "Fund", "US", 2017, None),
        ],
        crosswalk=[("url/a", None, 1), ("url/a", 10, 1)],
    )
    assert_same_rows(
        cross_source_rounds(spark, data_dir),
        [
            ("both", 2016, "s", "a", 4e6, 7, 1, 1, 4e6),
            ("both", 2016, "t", "a", None, 7, 2, 1, 9e6),
            ("a_only", 2016, "r", "a", 4.25e6, None, None, None, None),
            ("a_only", 2016, "unlinked", "b", 4e6, None, None, None, None),
            ("b_only", 2017, None, None, None, 7, 3, 1, None),
        ],
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert cross_source_rounds(spark, empty_dir).isEmpty()
