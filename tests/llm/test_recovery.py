"""Tests for recovery from task failures and interrupted pipeline runs. All failures are simulated."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from dealflow.llm.collocations import CollocationRule, mine_collocations
from dealflow.llm.decontamination import flag_contaminated
from dealflow.llm.embedding_dedup import embedding_components
from dealflow.llm.line_dedup import dedup_lines
from dealflow.llm.packing import pack_documents
from dealflow.llm.sharding import assign_shards
from dealflow.llm.simhash import simhash_components
from dealflow.llm.vocabularies import read_tokenizer
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows, create_df

CIRCLE_EMBEDDING_EXPR = "array(cos(doc_id % 30), sin(doc_id % 30), doc_id % 2)"


def inject_first_attempt_failure(df):
    """Return the same rows, but fail each task's first attempt after it yields half of its first batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("lost task")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retries_do_not_change_results(spark):
    texts = [
        (
            key,
            f"{generate_text(key % 40)}\n{generate_text(key % 7 + 100, 9)}",
            "aa",
            f"site {key % 3}",
        )
        for key in range(90)
    ]
    docs_df = create_documents_df(spark, texts, partitions=2)
    transforms = [
        dedup_lines,
        simhash_components,
        partial(
            flag_contaminated,
            benchmark=create_df(
                spark, "item_id bigint, text string", [(1, generate_text(3))]
            ),
        ),
        partial(pack_documents, tokenizer=read_tokenizer(), window=128),
        partial(assign_shards, shards=5),
        partial(mine_collocations, rule=CollocationRule(min_count=5)),
        lambda df: embedding_components(
            df.selectExpr("doc_id AS vec_id", f"{CIRCLE_EMBEDDING_EXPR} AS embedding")
        ),
    ]

    def assert_same_result_after_retry(transform):
        assert_same_rows(
            transform(inject_first_attempt_failure(docs_df)), transform(docs_df)
        )

    with ThreadPoolExecutor(len(transforms)) as pool:
        list(pool.map(assert_same_result_after_retry, transforms))


class PipelineHarness:
    """Runs the pipeline with three stub stages that each append their name and the run ID to the text."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for corpus in ("corpus", "other"):
            create_documents_df(spark, [(1, "text")]).write.parquet(
                f"{folder}/{corpus}/documents.parquet"
            )

    def run(self, run_id, stop_at=None, corpus="corpus", resume=False):
        def stub_stage(name, spark, docs_df, sf_dir):
            if name == stop_at:
                raise InterruptedError(name)
            return docs_df.withColumn(
                "text", F.concat("text", F.lit(f" {name}{run_id}"))
            )

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                corpus_pipeline,
                "STAGES",
                [(name, partial(stub_stage, name)) for name in "abc"],
            )
            result_df = corpus_pipeline.run(
                self.spark,
                f"{self.folder}/{corpus}",
                f"{self.folder}/out",
                resume=resume,
            )
        return result_df.first().text


def test_resume_reuses_only_stages_completed_by_interrupted_run(spark, tmp_path):
    harness = PipelineHarness(spark, tmp_path)
    assert harness.run(1, resume=True) == "text a1 b1 c1"
    with pytest.raises(InterruptedError):
        harness.run(2, stop_at="b")
    assert harness.run(3, resume=True) == "text a2 b3 c3"
    assert harness.run(4, resume=True) == "text a2 b3 c3"
    with pytest.raises(ValueError, match="cannot go on"):
        harness.run(5, corpus="other", resume=True)
