"""End-to-end tests for the jobs and the pipeline on full corpus directories."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dealflow.llm import jobs
from dealflow.llm.statements import (
    COLLOCATIONS_SQL,
    INFILL_EXAMPLES_SQL,
    REPEATED_LINES_SQL,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_sharding import reference_shards
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

JOBS = [
    jobs.embedding_duplicates,
    jobs.token_counts,
    jobs.simhash_duplicates,
    jobs.document_languages,
    jobs.quality_scores,
    jobs.page_texts,
    jobs.benchmark_leaks,
    jobs.packed_pieces,
    jobs.repeated_lines,
    jobs.balanced_shards,
    jobs.collocations,
    jobs.toxicity_scores,
    jobs.infill_examples,
]


def load_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def load_texts_by_id(data_dir, table_name="documents"):
    return {row["doc_id"]: row["text"] for row in load_rows(data_dir, table_name)}


def run_jobs_concurrently(spark, data_dir, selected_jobs):
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, str(data_dir)).collect(), job)
            for job in selected_jobs
        }


@pytest.fixture(scope="module")
def stages_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def result(spark, sample_dir, stages_dir):
    pipeline = partial(corpus_pipeline.run, out_dir=str(stages_dir))
    futures = run_jobs_concurrently(spark, sample_dir, [pipeline, *JOBS])
    return lambda job: futures[pipeline if job is corpus_pipeline.run else job].result()


def test_language_accuracy_on_holdout(result, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in load_rows(sample_dir, "documents")
    }
    rows = result(jobs.document_languages)
    assert sorted(row[:2] for row in rows) == sorted(
        (key, zlib.crc32(b"%d" % key) % 4 == 2) for key in languages
    )
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_quality_per_class_recall_on_holdout(result, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in load_rows(sample_dir, "labels")}
    rows = result(jobs.quality_scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            )
            >= 0.95
        )


def test_toxicity_per_class_recall_on_holdout(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_rows(data_root / "sf0.1", "labels")
    }
    rows = jobs.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            mean(
                row.predicted == label
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            )
            >= min_recall
        )


def test_page_texts_match_article_elements(result, sample_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in load_rows(sample_dir, "pages")
    }
    assert {row.page_id: row.text for row in result(jobs.page_texts)} == expected


def find_contaminated_ids(texts, data_dir):
    benchmark_texts = [row["text"].upper() for row in load_rows(data_dir, "benchmark")]
    return {
        key
        for key, text in texts.items()
        if any(map(text.upper().__contains__, benchmark_texts))
    }


def test_flags_exactly_the_documents_containing_benchmark_text(result, sample_dir):
    expected = find_contaminated_ids(load_texts_by_id(sample_dir), sample_dir)
    assert (
        expected
        and {row.doc_id for row in result(jobs.benchmark_leaks) if row.contaminated}
        == expected
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(jobs.repeated_lines, REPEATED_LINES_SQL, id="repeated_lines"),
        pytest.param(jobs.collocations, COLLOCATIONS_SQL, id="collocations"),
        pytest.param(jobs.infill_examples, INFILL_EXAMPLES_SQL, id="infill_examples"),
    ],
)
def test_job_matches_reference_sql(result, sample_dir, job, sql):
    expected = run_sql(sql, sample_dir)
    assert list(result(job)[0].asDict()) == expected.column_names
    assert_same_rows(result(job), expected)


def test_shard_manifest_matches_reference(result, sample_dir):
    texts = load_texts_by_id(sample_dir)
    expected = [
        (key, size, zlib.crc32(texts[key].encode()), "bytes", shard, slot, None)
        for key, size, shard, slot in reference_shards(texts.items(), 16)
    ]
    assert_same_rows(result(jobs.balanced_shards), expected)


def test_outputs_cover_every_input_row(result, sample_dir):
    for job in (jobs.token_counts, jobs.simhash_duplicates, jobs.toxicity_scores):
        assert sorted(row.doc_id for row in result(job)) == sorted(
            load_texts_by_id(sample_dir)
        )
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint)
        for row in result(jobs.simhash_duplicates)
    )
    assert sorted(
        row.doc_id for row in result(jobs.packed_pieces) if row.start == 0
    ) == sorted(load_texts_by_id(sample_dir))
    assert len(result(jobs.embedding_duplicates)) == len(
        load_rows(sample_dir, "embeddings")
    )


def test_each_stage_consumes_previous_stage_output(result, sample_dir, stages_dir):
    pieces = result(corpus_pipeline.run)
    high_quality, line_deduped, doc_deduped, decontaminated = (
        load_texts_by_id(stages_dir, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(high_quality) == {
        row.doc_id for row in result(jobs.quality_scores) if row.predicted
    }
    assert (
        line_deduped
        == {
            key: text for key, text, *_ in reference_dedup(sorted(high_quality.items()))
        }
        != high_quality
    )
    assert doc_deduped.items() < line_deduped.items() and len(
        set(doc_deduped.values())
    ) == len(doc_deduped)
    assert (
        set(doc_deduped) - set(decontaminated)
        == find_contaminated_ids(doc_deduped, sample_dir)
        != set()
    )
    assert {row.doc_id for row in pieces} == set(decontaminated)
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in pieces)


def test_stages_handle_edge_case_rows_and_long_texts_without_truncation(
    spark, sample_dir
):
    sample_texts = load_texts_by_id(sample_dir)
    benchmark_text = load_rows(sample_dir, "benchmark")[0]["text"]
    high_quality_texts = [
        sample_texts[row["doc_id"]]
        for row in load_rows(sample_dir, "labels")
        if row["quality"] == 1
    ]
    long_text = " ".join(
        [high_quality_texts[0].replace("\n", " ")]
        * (3_000_000 // len(high_quality_texts[0]))
    )
    # The suffix for document 21 is synthetic, deliberately corrupted text.
    suffixes = {
        20: "",
        21: " word### of$$$ the&&&" * 30,
        22: "\nA shared closing line",
        23: f" {benchmark_text}",
    }
    texts = [
        *EDGE_CASE_TEXTS,
        *((key, long_text + suffix) for key, suffix in suffixes.items()),
    ]

    def run_stage(stage):
        return stage(
            spark,
            with_conflicting_columns(create_documents_df(spark, texts)),
            sample_dir,
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        *doc_tables, pieces = pool.map(
            run_stage, [stage for _, stage in corpus_pipeline.STAGES]
        )
    assert all(
        table.column_names == corpus_pipeline.DOCUMENT_COLUMNS for table in doc_tables
    )
    input_id_counts = Counter(key for key, *_ in texts)
    low_quality, dropped_by_line_dedup, duplicates, contaminated = (
        input_id_counts - Counter(table["doc_id"].to_pylist()) for table in doc_tables
    )
    assert {1, 2, 3, 21} <= low_quality.keys() and low_quality.keys().isdisjoint(
        {None, 5, 6, 20, 22, 23}
    )
    lengths = {
        key: len(text or "")
        for key, text in collect_sorted_rows(doc_tables[1], "doc_id", "text")
    }
    assert not dropped_by_line_dedup and [lengths[key] for key in (20, 22, 23)] == [
        len(long_text),
        0,
        len(long_text + suffixes[23]),
    ]
    assert (sorted(duplicates.elements()), list(contaminated)) == (
        [2, 3, 5, 21, 22, 23],
        [23],
    )
    assert (
        Counter(
            key
            for key, start in collect_sorted_rows(pieces, "doc_id", "start")
            if start == 0
        )
        == input_id_counts
    )


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert all(
        future.result() == []
        for future in run_jobs_concurrently(
            spark, tmp_path, [corpus_pipeline.run, *JOBS]
        ).values()
    )
