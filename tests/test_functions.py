from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dealflow import DEFAULT_CONFIG
from dealflow.functions.flags import flag_in, flag_missing
from dealflow.functions.geography import (
    investor_region,
    resolve_target_country,
    target_region,
)
from dealflow.functions.keys import composite_key
from dealflow.functions.measures import amount_difference, bucket_difference
from dealflow.functions.text import (
    first_topic_match,
    full_description,
    matches_topic,
    register_topic_function,
    web_host,
)
from tests.support import assert_same_rows, create_df


def assert_expression_results(spark, schema, cases, *expressions):
    """Check ``expressions`` against ``cases``, each listing input values followed by one result per expression."""
    input_df = create_df(spark, schema, [case[: -len(expressions)] for case in cases])
    result_columns = [
        expression.alias(f"result_{index}")
        for index, expression in enumerate(expressions)
    ]
    assert_same_rows(input_df.select("*", *result_columns), cases)


def test_maps_countries_to_regions(spark):
    cases = [
        (None, None, "Unknown", "Unknown"),
        ("FRA", None, "ROW", "Unknown"),
        (None, "FRA", "Unknown", "ROW"),
        ("FRA", "FRA", "ROW", "ROW"),
        ("USA", "USA", "USA", "USA"),
        ("CHN", "HKG", "China", "China"),
        ("HKG", "CHN", "China", "China"),
        ("UN", "UN", "Unknown", "ROW"),
        ("usa", "", "ROW", "ROW"),
    ]
    region_exprs = investor_region("investor", DEFAULT_CONFIG), target_region(
        "target", DEFAULT_CONFIG
    )
    assert_expression_results(
        spark, "investor string, target string", cases, *region_exprs
    )


def test_target_country_prefers_source_b_and_maps_only_its_codes(spark):
    cases = [
        ("CH", "CHE", "CHN"),
        ("FR", "USA", "FR"),
        (None, "CH", "CH"),
        (None, None, None),
    ]
    assert_expression_results(
        spark,
        "b_country string, country_code string",
        cases,
        resolve_target_country(DEFAULT_CONFIG),
    )


def test_topic_matches_anywhere_in_concatenated_descriptions(spark):
    cases = [
        ("Machine-Learning", "", True, "Machine-Learning"),
        ("a machine", "learning tools", True, "machine learning"),
        (
            "",
            "x" * 60_000 + "COMPUTER\n–vision, machine learning",
            True,
            "COMPUTER\n–vision",
        ),
        ("machine_learning", "computer repair", False, None),
        ("machine learning", None, None, None),
    ]
    text = full_description("brief", "details")
    patterns = DEFAULT_CONFIG.topic_patterns
    match_exprs = matches_topic(text, patterns), first_topic_match(text, patterns)
    assert_expression_results(
        spark, "brief string, details string", cases, *match_exprs
    )


def test_topic_sql_function_preserves_quotes_and_backslashes(spark):
    register_topic_function(spark, "about_travel", [r"pilot's\s+seat", r"\bEV\b"])
    cases = [
        ("PILOT'S  seat", True),
        ("an ev maker", True),
        ("every", False),
        (None, None),
    ]
    assert_expression_results(spark, "text string", cases, F.expr("about_travel(text)"))
    with pytest.raises(ValueError):
        register_topic_function(spark, "no such name", ["x"])


def test_web_host(spark):
    cases = [
        (" HTTPS://WWW.Acme.example:8080/a ", "acme.example"),
        ("acme.example?ref=http://other.example", "acme.example"),
        ("www.www.acme.example#top", "www.acme.example"),
        ("http://Ärger.example", "Ärger.example"),
        ("ftp://acme.example", "ftp"),
        ("http://www.", None),
        (None, None),
    ]
    assert_expression_results(spark, "url string", cases, web_host("url"))


def test_flags_and_keys_are_never_null(spark):
    cases = [(3, 12, 1, 0, "3:12"), (31, 2, 0, 0, "31:2"), (None, 2, 0, 1, "NULL:2")]
    assert_expression_results(
        spark,
        "code int, n int",
        cases,
        flag_in("code", [1, 3]),
        flag_missing("code"),
        composite_key("code", "n"),
    )


def test_amount_differences_ignore_floating_point_error(spark):
    cases = [
        (0.1 + 0.2, 0.3, 0.0, "equal"),
        (1.1, 0.6, 0.5, "small"),
        (None, 0.500001, -0.500001, "large"),
    ]
    assert_expression_results(
        spark,
        "a double, b double",
        cases,
        amount_difference("a", "b"),
        bucket_difference(amount_difference("a", "b"), 0.5),
    )


@pytest.mark.parametrize(
    "change",
    [{"topic_patterns": ()}, {"focus_region": "Mars"}, {"first_report_year": 2030}],
)
def test_rejects_invalid_config(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_CONFIG, **change)
