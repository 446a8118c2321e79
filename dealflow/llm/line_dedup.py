"""Line-level deduplication across documents, to remove licences, menus and other boilerplate."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.columns import row_key, text_or_empty, wide_hash
from dealflow.llm.sorted_runs import HASH_COLUMNS, SortedRuns
from dealflow.operators.joins import enrich
from dealflow.operators.rows import union_tables
from dealflow.sources.scratch import materialize, create_scratch_dir

WHITE_SPACE = " \t\n\v\f\r"

_MAX_DOC_ID = 2**63 - 1


def dedup_lines(
    documents: DataFrame, *, min_chars: int = 10, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the document with the smallest ``doc_id``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than
    ``min_chars`` after trimming are always kept, as are repeats within the document that keeps the line. The input is
    added to ``SortedRuns`` in ``batches`` id ranges; the batch count does not affect the result.

    Returns every row with ``text`` cleaned, plus ``n_lines`` (before deduplication) and ``n_dropped``, which overwrite
    any columns with those names. A null text stays null and counts as one line. Rows sharing an id are treated as one
    document, and rows with a null id as one document that sorts last. Long texts are split without truncation, using
    a few times their size in memory. Empty input returns no rows.
    """
    spark = documents.sparkSession
    quantiles = [i / batches for i in range(1, batches)]
    bounds = (
        documents.agg(
            F.percentile_approx(_owner_doc_id(), F.lit(quantiles).cast("array<double>"))
        ).first()[0]
        or []
    )
    batch = sum(((F.col("owner") > bound).cast("int") for bound in bounds), F.lit(0))
    hashed = _hash_lines(documents, min_chars).withColumn("batch", batch)
    scratch_path = create_scratch_dir(spark)
    hashed.write.partitionBy("batch").parquet(f"{scratch_path}/lines")
    lines = spark.read.schema(hashed.schema).parquet(f"{scratch_path}/lines")
    runs = SortedRuns(spark, f"{scratch_path}/runs")
    first_occurrences = [
        runs.add(i, lines.filter(F.col("batch") == i)) for i in range(len(bounds) + 1)
    ]
    return _drop_duplicate_lines(documents, lines, union_tables(*first_occurrences))


def dedup_new_batch(
    documents: DataFrame, runs: SortedRuns, batch_id: int, *, min_chars: int = 10
) -> DataFrame:
    """Deduplicate lines like ``dedup_lines``, but incrementally: also drop lines seen in batches before ``batch_id``.

    Earlier texts are not re-read. Batch ids are compatible with ``foreachBatch``, and a batch can safely be replayed.
    """
    lines = materialize(_hash_lines(documents, min_chars))
    return _drop_duplicate_lines(documents, lines, runs.add(batch_id, lines))


def _owner_doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    keyed = documents.select(
        row_key().alias("key"),
        _owner_doc_id().alias("owner"),
        text_or_empty().alias("text"),
    )
    lines = keyed.select(
        "key", "owner", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    lowercased = trimmed.withColumn(
        "line", F.translate("line", ascii_uppercase, ascii_lowercase)
    )
    return lowercased.select("key", "owner", "line_no", *wide_hash("line"))


def _drop_duplicate_lines(
    documents: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    # Including the owner in the join key avoids skew from lines that appear in many documents.
    duplicates = lines.join(first_occurrences, [*HASH_COLUMNS, "owner"], "left_anti")
    dropped = materialize(
        duplicates.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))
    )
    joined = enrich(
        documents.select(row_key().alias("key"), F.struct("*").alias("row")),
        dropped,
        "key",
    )
    joined = joined.withColumn("lines", F.split(text_or_empty("row.text"), "\n"))
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce(cleaned_text, F.col("row.text")))
        .withField("n_lines", F.size("lines").cast("long"))
        .withField(
            "n_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
        )
    )
    return joined.select(updated_row.alias("row")).select("row.*")
