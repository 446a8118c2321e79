"""Span- and document-level toxicity detection with a word-level conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.arrays import map_texts, run_bounds
from dealflow.llm.columns import text_or_empty
from dealflow.llm.training import balanced_sample, collect_examples, minimize, sigmoid
from dealflow.llm.word_crf import (
    TaggedWords,
    WordCrf,
    Words,
    collect_words,
    text_start_mask,
    extract_word_features,
    text_offsets,
)
from dealflow.operators.joins import keep_members

TOXICITY_THRESHOLD = 0.5

# Longer texts are decoded in chunks, which gives the same marginals with less memory at twice the compute cost.
LONG_TEXT_BYTES = 2 << 20

_PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"

# Documents are scored on their top-k word marginals, so surrounding clean text cannot dilute the score.
_POOLING_TOP_K = 4

# A word feature must be at least this many times as frequent in toxic texts as in clean ones to count as toxic.
_MIN_ENRICHMENT = 10

# Characters reserved at the end of each chunk to avoid splitting its last word.
_MAX_WORD_LENGTH = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF ``tagger`` and the ``pooling`` weights for a text's top-k marginals, with the bias term last.

    If the training labels had no word-level signal, there is no tagger and every text gets the ``constant`` score.
    """

    tagger: WordCrf | None = None
    pooling: np.ndarray | None = None
    constant: float = 0.0

    def judge(self, texts: pa.Array) -> pa.StructArray:
        if self.tagger is None:
            zero_offsets = np.zeros(len(texts), int)
            no_words = np.zeros(0, int)
            batches = [
                TaggedWords(zero_offsets, zero_offsets, no_words, no_words, no_words)
            ]
            scores = np.full(len(texts), self.constant)
        else:
            batches = list(_tag_in_batches(self.tagger, texts))
            scores = sigmoid(
                np.vstack(list(map(_top_k_marginals, batches))) @ self.pooling
            )
        return pa.StructArray.from_arrays(
            [scores, pa.concat_arrays(list(map(_extract_toxic_spans, batches)))],
            ["score", "spans"],
        )


def train_on_spans(
    annotated_df: DataFrame,
    *,
    max_rows: int = 4_000,
    max_chars: int = 8_192,
    steps: int = 300,
) -> ToxicityModel:
    """Train on ``doc_id``, ``text`` and annotated ``spans``, each with a ``start`` and ``end`` in code points.

    A word is toxic if it overlaps a span, and a text is toxic if it has any span. Texts are split into chunks of up to
    ``max_chars`` characters, and at most ``max_rows`` chunks are sampled, about half of them with a span. Null spans
    are ignored. If no word is labelled toxic, the model scores every text 0.
    """
    chunks_df = split_annotated_texts(annotated_df, max_chars).withColumn(
        "label", F.array_size("spans") > 0
    )
    chunks_df = chunks_df.withColumn("doc_id", F.xxhash64("doc_id", "start"))
    sample = sorted(
        balanced_sample(chunks_df, max_rows).select("text", "spans", "label").collect()
    )
    if not sample:
        return ToxicityModel()
    texts = pa.array([row.text.encode() for row in sample])
    words = collect_words(texts)
    word_labels = np.zeros(len(words.ids), bool)
    for row, offset in zip(sample, text_offsets(texts)):
        for span in row.spans:
            start, end = offset + np.clip(
                [span["start"], span["end"]], 0, len(row.text)
            )
            word_labels[
                words.ends.searchsorted(start, "right") : words.starts.searchsorted(end)
            ] = True
    return _fit(
        texts, words, word_labels, np.array([row.label for row in sample]), steps
    )


def split_annotated_texts(annotated_df: DataFrame, max_chars: int) -> DataFrame:
    """Split each ``text`` into consecutive chunks, each with its ``start`` offset and the ``spans`` clipped to it.

    Chunks end on a word boundary unless the word is very long. Null and empty texts produce no rows. Spans that are
    empty, out of range or missing a bound are dropped.
    """
    word_margin = min(_MAX_WORD_LENGTH, max_chars // 2)
    texts = F.regexp_extract_all(
        _valid_text(),
        F.lit(rf"(?s).{{1,{max_chars - word_margin}}}+\S{{0,{word_margin}}}+"),
        0,
    )
    boundaries = F.aggregate(
        "texts",
        F.lit([0]),
        lambda acc, text: F.array_append(acc, F.array_max(acc) + F.length(text)),
    )
    valid_spans = F.filter("spans", lambda span: span["start"] < span["end"])

    def build_chunk(text: Column, index: Column) -> Column:
        start = F.col("cuts")[index]
        end = F.col("cuts")[index + 1]

        def clip_span(span: Column) -> Column:
            span_start = F.greatest(span["start"], start)
            span_end = F.least(span["end"], end)
            return F.struct(
                (span_start - start).alias("start"), (span_end - start).alias("end")
            )

        spans = F.filter(
            "spans", lambda span: (span["start"] < end) & (span["end"] > start)
        )
        return F.struct(
            start.alias("start"),
            text.alias("text"),
            F.transform(spans, clip_span).alias("spans"),
        )

    chunked_df = annotated_df.select(
        "doc_id", texts.alias("texts"), valid_spans.alias("spans")
    ).withColumn("cuts", boundaries)
    return chunked_df.select("doc_id", F.inline(F.transform("texts", build_chunk)))


def train_on_documents(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4_000,
    max_chars: int = 8_192,
    steps: int = 300,
) -> ToxicityModel:
    """Train on document-level ``labels.toxic`` (1 or 0), joined to each document's ``text`` on ``doc_id``.

    Word labels come from weak supervision: a word in a toxic text is labelled toxic if one of its features is
    significantly enriched in toxic texts. At most ``max_rows`` documents and ``max_chars`` characters of each are used.
    Null ids and other label values are ignored. If all labels are 1, the model scores every text 1. Otherwise, if no
    feature is enriched, it scores every text 0.
    """
    valid_labels_df = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    sampled_labels_df = balanced_sample(
        keep_members(valid_labels_df, documents, "doc_id"), max_rows
    )
    sample_df = documents.select("doc_id", _valid_text().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples = collect_examples(sample_df, max_rows, max_chars)
    if len(examples.classes) < 2:
        return ToxicityModel(constant=float(sum(examples.classes)))
    texts = pa.array(
        [text for class_texts in examples.texts for text in class_texts], pa.binary()
    )
    is_toxic = np.repeat([False, True], list(map(len, examples.texts)))
    words = collect_words(texts)
    owners = text_offsets(texts).searchsorted(words.starts, "right") - 1
    return _fit(
        texts,
        words,
        _find_toxic_terms(words, owners, is_toxic)[words.ids] & is_toxic[owners],
        is_toxic,
        steps,
    )


def tag_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and the toxic ``spans`` for each row.

    ``score`` is the probability that ``text`` is toxic, and ``predicted`` is 1 if it is at least 0.5. A span is a run
    of words with marginals of at least 0.5. Its ``start`` and ``end`` are zero-based code point offsets, and its
    ``probability`` is its highest marginal.

    Null text is treated as empty, which gives the lowest score and no spans. A very long text is decoded as a single
    sequence, with only one block of words in memory at a time. Rows are scored independently, so null and duplicate
    ids pass through, other columns are ignored and empty input returns no rows.
    """
    scored_df = documents.select("doc_id", _prediction_column(model).alias("verdict"))
    predicted = (F.col("verdict.score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", "verdict.score", predicted.alias("predicted"), "verdict.spans"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``tag_toxicity`` scores below ``threshold``, preserving all columns."""
    return documents.filter(_prediction_column(model)["score"] < threshold)


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _prediction_column(model: ToxicityModel) -> Column:
    return map_texts(_valid_text().cast("binary"), model.judge, _PREDICTION_SCHEMA)


def _fit(
    texts: pa.Array,
    words: Words,
    word_labels: np.ndarray,
    is_toxic: np.ndarray,
    steps: int,
) -> ToxicityModel:
    if not word_labels.any():
        return ToxicityModel()
    is_text_start = text_start_mask(
        words.starts.searchsorted(text_offsets(texts)), len(word_labels)
    )
    tagger = WordCrf.fit(words, is_text_start, word_labels, steps)
    top_marginals = _top_k_marginals(tagger.tag(texts))
    pooling = np.zeros(_POOLING_TOP_K + 1)

    def compute_gradients() -> dict[str, np.ndarray]:
        # Keep the weights non-negative so that an additional toxic word never lowers the score.
        pooling[:-1] = pooling[:-1].clip(0)
        return {
            "pooling": (sigmoid(top_marginals @ pooling) - is_toxic) @ top_marginals
            + 0.03 * pooling
        }

    minimize({"pooling": pooling}, compute_gradients, 2 * steps, rate=0.2)
    return ToxicityModel(tagger, np.append(pooling[:-1].clip(0), pooling[-1]))


def _find_toxic_terms(
    words: Words, owners: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the vocabulary terms with a feature that is significantly enriched in toxic texts.

    ``owners`` holds the text index of each word. Terms are counted once per text. The threshold on the Chernoff bound
    is set so that at most about one feature passes by chance.
    """
    vocab_size = len(words.vocabulary)
    dedup_mask = _deduplication_mask(words, owners, is_toxic)[owners]
    text_ids, term_ids = np.divmod(
        np.unique(owners[dedup_mask] * vocab_size + words.ids[dedup_mask]), vocab_size
    )
    clean_doc_freq, toxic_doc_freq = (
        np.bincount(term_ids[is_toxic[text_ids] == label], minlength=vocab_size)
        for label in (False, True)
    )
    base_rate = (toxic_doc_freq.sum() + 1) / (len(term_ids) + 2)
    is_toxic_term = np.zeros(vocab_size, bool)
    for feature_values in extract_word_features(words.vocabulary):
        feature_ids = feature_values.dictionary_encode().indices.to_numpy()
        n_clean = np.bincount(feature_ids, clean_doc_freq) + 0.1
        n_toxic = np.bincount(feature_ids, toxic_doc_freq) + 0.1
        toxic_lift = n_toxic / (n_toxic + n_clean) / base_rate
        clean_lift = n_clean / (n_toxic + n_clean) / (1 - base_rate)
        log_likelihood_ratio = n_toxic * np.log(toxic_lift) + n_clean * np.log(
            clean_lift
        )
        is_toxic_term |= (
            (log_likelihood_ratio >= np.log(vocab_size + 1))
            & (toxic_lift >= _MIN_ENRICHMENT * clean_lift)
        )[feature_ids]
    return is_toxic_term


def _deduplication_mask(
    words: Words, owners: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask that keeps one text per label and word-trigram MinHash.

    Without deduplication, copies of a toxic text would make all of its words appear enriched.
    """
    hashes = words.ids.astype(np.uint64)
    for offset in (1, 2):
        next_ids = np.where(
            np.roll(owners, -offset) == owners, np.roll(words.ids, -offset) + 1, 0
        )
        hashes = (
            (hashes + np.uint64(1)) * _HASH_MULTIPLIER ^ next_ids.astype(np.uint64)
        ) * _HASH_MULTIPLIER
    signatures = np.full(len(is_toxic), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(signatures, owners, hashes)
    _, first_indices = np.unique(signatures ^ is_toxic, return_index=True)
    return np.bincount(first_indices, minlength=len(is_toxic)) > 0


def _tag_in_batches(tagger: WordCrf, texts: pa.Array) -> Iterator[TaggedWords]:
    """Tag long texts individually and batch the shorter texts between them."""
    long_indices = np.flatnonzero(pc.binary_length(texts).to_numpy() > LONG_TEXT_BYTES)
    for start, end in pairwise(
        np.unique([0, *long_indices, *(long_indices + 1), len(texts)]).tolist()
    ):
        yield (
            _tag_relevant_words(tagger, texts[start].as_py())
            if start in long_indices
            else tagger.tag(texts[start:end])
        )


def _tag_relevant_words(tagger: WordCrf, text: bytes) -> TaggedWords:
    """Tag one text, keeping only the words that can affect its score, belong to a span or separate two spans."""
    filtered_chunks = []
    for starts, ends, marginals in tagger.tag_in_pieces(text):
        is_toxic = marginals >= TOXICITY_THRESHOLD
        is_relevant = is_toxic | np.append(True, is_toxic)[:-1]
        is_relevant[marginals.argsort()[-_POOLING_TOP_K:]] = True
        filtered_chunks.append(
            (starts[is_relevant], ends[is_relevant], marginals[is_relevant])
        )
    return TaggedWords(
        np.zeros(1, int), np.zeros(1, int), *map(np.concatenate, zip(*filtered_chunks))
    )


def _top_k_marginals(tagged: TaggedWords) -> np.ndarray:
    """Return each text's top-k marginals in descending order, zero-padded and followed by a 1 for the bias term."""
    top_marginals = np.zeros((len(tagged.firsts), _POOLING_TOP_K + 1))
    top_marginals[:, -1] = 1
    for row, marginals in zip(
        top_marginals, np.split(tagged.marginals, tagged.firsts[1:])
    ):
        top_k = np.sort(marginals)[: -_POOLING_TOP_K - 1 : -1]
        row[: len(top_k)] = top_k
    return top_marginals


def _extract_toxic_spans(tagged: TaggedWords) -> pa.ListArray:
    """Return the spans of consecutive toxic words in each text.

    A zero sentinel is inserted before each text so that spans cannot cross text boundaries.
    """
    marginals = np.insert(tagged.marginals, tagged.firsts, 0)
    run_starts, run_ends = run_bounds(marginals >= TOXICITY_THRESHOLD)
    text_ids = (tagged.firsts + np.arange(len(tagged.firsts))).searchsorted(
        run_starts
    ) - 1
    fields = {
        "start": tagged.starts[run_starts - text_ids - 1] - tagged.offsets[text_ids],
        "end": tagged.ends[run_ends - text_ids - 2] - tagged.offsets[text_ids],
        "probability": np.maximum.reduceat(marginals, run_starts).astype(float),
    }
    list_offsets = text_ids.searchsorted(np.arange(len(tagged.firsts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
