"""Build packed training data from raw documents: filter, deduplicate, decontaminate, pack.

Each stage consumes the output of the previous one. All stages except the last return only ``DOCUMENT_COLUMNS``.
Every stage accepts an empty DataFrame. See the operator docstrings for details on edge cases.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.decontamination import drop_contaminated
from dealflow.llm.jobs import quality_model, read_table, with_piece_checksums
from dealflow.llm.line_dedup import dedup_lines
from dealflow.llm.packing import assemble_sequences, pack_documents
from dealflow.llm.progress import StageCheckpoint
from dealflow.llm.quality import drop_low_quality
from dealflow.llm.simhash import drop_near_duplicates
from dealflow.llm.vocabularies import read_tokenizer
from dealflow.session import build_session
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import create_scratch_dir, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped. Very long texts are scored
    on their lowest-quality segments.
    """
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS), quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and recompute ``n_chars`` for modified texts.

    All rows are kept, even if their text becomes empty. Null texts stay null, and null ids sort last.
    Very long texts are processed in full.
    """
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        dedup_lines(docs.select(DOCUMENT_COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates, choosing the smallest id.

    Null and empty texts form a single cluster. Rows with a null id are always kept. Very long texts are
    fingerprinted in full.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped. Very long texts are scanned
    in full.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ``ids`` and assign them to sequences that preserve the source mixture.

    A null or empty text yields only the end-of-document token. Very long texts span as many sequences as needed.
    """
    return with_piece_checksums(pack_documents(docs, read_tokenizer()))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's output is written to ``<out_dir>/<name>.parquet`` and read back by the next stage. If ``out_dir`` is
    omitted, these tables are temporary and last until the application ends. With ``resume``, stages completed by the
    previous run in ``out_dir`` are skipped, so the corpus must not have changed since that run.
    """
    out = OutputDirectory(spark, out_dir or create_scratch_dir(spark))
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = StageCheckpoint(out, sf_dir, resume)
    for name, stage in STAGES:
        if checkpoint.has_finished(name):
            docs = out.read(name)
        else:
            with checkpoint.working_on(name), scratch_scope():
                docs = out.store(name, stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages on a corpus directory, write the training sequences, and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--out-dir",
        required=True,
        help="folder for the stages' tables and the sequences",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that the last run finished",
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args(argv)
    out = OutputDirectory(build_session(args.master), args.out_dir)
    out.store(
        "sequences",
        assemble_sequences(run(out.spark, args.corpus, out.root, resume=args.resume)),
    )
    for name in (*dict(STAGES), "sequences"):
        print(f"{name}: {out.read(name).count():,} rows")


if __name__ == "__main__":
    main()
