"""Tests for fill-in-the-middle examples against a pure-Python reference implementation."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from dealflow.llm.infilling import (
    CHARACTERS,
    LINES,
    InfillRule,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan

REFERENCE_UNIT_SPLITTERS = {
    InfillRule()
    .unit: re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    .findall,
    LINES: re.compile(r"[^\n]*\n|[^\n]+").findall,
    CHARACTERS: list,
}

# Synthetic fragments covering line terminators, partial markers and regex replacement metacharacters.
FRAGMENTS = [
    "a",
    "bc",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\v",
    "\x85",
    " ",
    " ",
    "🚀",
    "<",
    "P>",
    "$1",
    "\\",
]


def reference_infill_example(key, text, rule):
    text = text or ""
    units = REFERENCE_UNIT_SPLITTERS[rule.unit](text)
    digest = sha256(f"{rule.seed}:{key}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        key is None
        or not text
        or any(marker in text for marker in rule.markers)
        or draws[2] % 100 >= rule.percent
    ):
        return key, len(units), "plain", None, None, text
    lower, upper = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:lower])
    middle = "".join(units[lower:upper])
    suffix = "".join(units[upper:])
    parts = [
        marker + part for marker, part in zip(rule.markers, (prefix, suffix, middle))
    ]
    if draws[3] % 100 < rule.suffix_first_percent:
        return (
            key,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            parts[1] + parts[0] + parts[2],
        )
    return key, len(units), "psm", len(prefix), len(middle), "".join(parts)


def assert_infill_round_trip(df, texts, rule):
    examples_df = fill_in_middle(df, rule).withColumn(
        "restored", restore_text(F.col("output"), F.col("form"), rule)
    )
    assert_same_rows(
        examples_df,
        [
            (*reference_infill_example(key, text, rule), text or "")
            for key, text, *_ in texts
        ],
    )


@pytest.mark.parametrize(
    "rule",
    [
        InfillRule(),
        InfillRule(LINES, percent=100, suffix_first_percent=50, seed=7),
        InfillRule(CHARACTERS, percent=100, markers=("[$1]", "{\\}", "7|mid)")),
    ],
)
def test_examples_match_reference_and_round_trip(spark, rule):
    rng = Random(0)
    texts = [
        (key, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))))
        for key in range(-50, 1500)
    ]
    assert_infill_round_trip(create_documents_df(spark, texts), texts, rule)


def test_handles_edge_case_rows(spark):
    assert_infill_round_trip(
        create_edge_case_documents_df(spark), EDGE_CASE_TEXTS, InfillRule(percent=100)
    )
    assert fill_in_middle(create_documents_df(spark, [])).collect() == []


def test_long_texts_avoid_stack_overflow_and_regex_backtracking(spark):
    texts = [
        (1, generate_text(1, 2_000) * 400),
        (2, "x" + " " * 3_000_000),
        (3, "🚀" * 1_000_000),
    ]
    assert_infill_round_trip(
        create_documents_df(spark, texts), texts, InfillRule(percent=100)
    )


def test_plan_evaluates_regexes_once_without_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        fill_in_middle(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (plan.count("regexp_replace"), plan.count("regexp_extract_all")) == (1, 1)
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "markers",
    [("<a>", "<a>", "<b>"), ("aa", "b", "c"), ("<p", "p>", "<m>"), ("", "b", "c")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillRule(markers=markers)
