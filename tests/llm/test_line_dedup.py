from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from dealflow.llm.line_dedup import dedup_lines, dedup_new_batch
from dealflow.llm.sorted_runs import SortedRuns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import assert_same_rows, get_final_plan

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_dedup(rows):
    """Deduplicate lines across documents in pure Python. Earlier rows take precedence."""
    first_doc_by_line, result = {}, []
    for key, text, *_ in rows:
        lines = (text or "").split("\n")
        normalized_lines = [
            re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))
            for line in lines
        ]
        retained_lines = [
            line
            for line, normalized in zip(lines, normalized_lines)
            if len(normalized) < 10
            or first_doc_by_line.setdefault(normalized, key) == key
        ]
        result.append(
            (
                key,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def generate_rows_with_duplicate_lines(keys):
    rng = Random(0)
    line_pool = [
        "",
        "ninechars",
        "ten chars!",
        "🚀" * 9,
        "🚀" * 10,
        "Étiquette line",
        "étiquette line",
        "\u00a0ten chars!",
    ]
    line_pool += [f"Line number {i}" for i in range(60)]
    transforms = [str, str, str.upper, " {}\r".format]
    return [
        (
            key,
            "\n".join(
                rng.choice(transforms)(line) for line in rng.choices(line_pool, k=6)
            ),
        )
        for key in keys
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_reference_regardless_of_batch_count(spark, batches):
    rows = generate_rows_with_duplicate_lines(range(-20, 40))
    assert_same_rows(
        dedup_lines(create_documents_df(spark, rows[::-1]), batches=batches).select(
            RESULT_COLUMNS
        ),
        reference_dedup(rows),
    )


def test_handles_edge_case_rows(spark):
    df = create_edge_case_documents_df(spark)
    result_df = dedup_lines(df)
    assert result_df.columns == [*df.columns, "n_dropped"]
    assert_same_rows(result_df.select(RESULT_COLUMNS), reference_dedup(EDGE_CASE_TEXTS))


def test_incremental_dedup_handles_failure_replay_and_compaction(spark, tmp_path):
    def open_runs():
        return SortedRuns(spark, str(tmp_path / "line runs"), fanout=2, buckets=2)

    rows = generate_rows_with_duplicate_lines(
        base_id + offset for base_id in (40, 30, 20, 10, 0) for offset in range(4)
    )
    expected = reference_dedup(rows)
    for batch_id in (0, 1, 2, 1, 3, 4):
        if batch_id == 3:
            failing_df = spark.range(1).selectExpr(
                "id hash_high", "id hash_low", "bigint(raise_error('stop')) owner"
            )
            with pytest.raises(Exception, match="stop"):
                open_runs().add(batch_id, failing_df)
        batch_slice = slice(4 * batch_id, 4 * batch_id + 4)
        assert_same_rows(
            dedup_new_batch(
                create_documents_df(spark, rows[batch_slice]), open_runs(), batch_id
            ).select(RESULT_COLUMNS),
            expected[batch_slice],
        )
    assert open_runs().runs_before(5) == [(0, 4), (2, 0)]
    with pytest.raises(ValueError, match="batch 5"):
        dedup_new_batch(create_documents_df(spark, rows), open_runs(), 6)


def test_stored_runs_are_joined_without_shuffle_or_sort(spark, tmp_path, monkeypatch):
    hashes_df = spark.range(50).select(
        *(F.col("id").alias(name) for name in ("hash_high", "hash_low", "owner"))
    )
    runs = SortedRuns(spark, str(tmp_path), buckets=3)
    runs.add(0, hashes_df.filter("owner < 30"))
    monkeypatch.setattr(
        runs, "_write", lambda level, index, new_hashes_df: new_hashes_df
    )
    plan_lines = (
        get_final_plan(runs.add(1, hashes_df)).split("Initial Plan")[0].splitlines()
    )
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
    )
    assert any("SortMergeJoin" in line and "LeftAnti" in line for line in plan_lines)
    assert not any(
        re.search(r"\b(Exchange|Sort) ", line)
        for line in plan_lines[scan_index - 2 : scan_index]
    )
