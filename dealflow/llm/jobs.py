"""Jobs that run each operator on a full corpus table with production settings.

The corpus directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``. If an operator returns texts or token ids, its job reports their checksums so runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.collocations import mine_collocations
from dealflow.llm.columns import in_fold, text_bytes
from dealflow.llm.decontamination import flag_contaminated
from dealflow.llm.embedding_dedup import embedding_components
from dealflow.llm.extraction import extract_main_text, train_extractor_on_crawl
from dealflow.llm.infilling import fill_in_middle, restore_text
from dealflow.llm.language import identify_languages, train_language_model
from dealflow.llm.line_dedup import dedup_lines
from dealflow.llm.packing import pack_documents
from dealflow.llm.quality import QualityModel, score_quality, train_quality_model
from dealflow.llm.sharding import write_shards
from dealflow.llm.simhash import simhash_components
from dealflow.llm.token_counts import count_tokens
from dealflow.llm.toxicity import tag_toxicity, train_on_documents
from dealflow.llm.vocabularies import read_tokenizer, extract_tokenizer_pieces
from dealflow.session import apply_job_settings
from dealflow.sources.scratch import create_scratch_dir

# Each row is a whole document, so Spark's default batch sizes would use hundreds of megabytes per task.
CORPUS_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, applying job and corpus defaults for any settings the session has not set."""
    apply_job_settings(spark)
    apply_job_settings(spark, CORPUS_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors into connected components at cosine similarity >= 0.95 and keep the first of each."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        extract_tokenizer_pieces(read_tokenizer(tokenizer_path)),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are within Hamming distance 2."""
    components = simhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the corpus labels, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third are ``held_out`` from training to measure accuracy."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the same crawl."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor_on_crawl(pages))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences that each match the corpus's source mixture."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), read_tokenizer(tokenizer_path)
    )
    return with_piece_checksums(pieces).drop("ids")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and report line counts and a checksum of the remaining text."""
    cleaned = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_bytes(), 256).alias("kept_sha256")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Write documents to ``<out_dir>/shards`` in id order, in shards of similar byte size, and return the manifest.

    The sharding strategy column ``law`` is always ``bytes``. ``grown_shard`` is always null because changing the shard
    count moves every boundary. Without ``out_dir``, the files are temporary and last until the application ends.
    """
    path = f"{out_dir or create_scratch_dir(spark)}/shards"
    return write_shards(read_table(spark, data_dir, "documents"), path, shards).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate its toxic spans. A fifth are ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_on_documents(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return tag_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert half of the documents to fill-in-the-middle examples, with checksums to verify the round trip."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    texts = {
        "output": F.col("output"),
        "restored": restore_text(F.col("output"), F.col("form")),
    }
    return examples.withColumns(
        {f"{name}_sha256": F.sha2(text, 256) for name, text in texts.items()}
    ).drop("output")


def _is_quality_holdout() -> Column:
    return in_fold(3, 1)
