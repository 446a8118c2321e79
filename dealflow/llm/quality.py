"""Score document quality with a byte-level convolutional network applied to the full text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.arrays import map_texts
from dealflow.llm.columns import text_bytes
from dealflow.llm.convnet import ByteConvNet
from dealflow.llm.training import (
    Examples,
    Weights,
    balanced_sample,
    collect_examples,
    minimize,
    random_crop,
)
from dealflow.operators.joins import keep_members

QUALITY_THRESHOLD = 0.5

_TEXTS_PER_STEP = 32
_MIN_CROP_BYTES = 256
_WEIGHT_DECAY = 1e-4

# Common formatting that is unrelated to quality: headings, lists, emphasis, horizontal rules, indentation and code.
_MARKUP_TEMPLATES = (
    *(b"#" * level + b" %s" for level in range(1, 6)),
    *(char * 3 for char in (b"-", b"*", b"`")),
    *(char * 70 for char in (b"-", b"=", b"*", b"#")),
    *(prefix + b"%s" for prefix in (b"- ", b"* ", b"> ", b"1. ", b"\t" * 6, b" " * 60)),
    *(
        b"**%s**",
        b"***%s***",
        b"| %s | 1 |",
        b"NOTE: %s!!",
        b"if (a && b || c) { $x = %s; }",
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """A trained network, or a constant fallback score if the labels did not include both classes."""

    network: ByteConvNet | None
    constant: float = QUALITY_THRESHOLD

    def scores(self, texts: pa.Array) -> pa.Array:
        if self.network is None:
            return pa.array(np.full(len(texts), self.constant))
        contents = texts.to_pylist()
        return pa.array(
            self.network.probabilities(contents)
            * [bool(text.strip()) for text in contents]
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 3_000,
    max_chars: int = 8_192,
    filters: int = 24,
    steps: int = 250,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) from document ``text``, joined on ``doc_id``.

    Uses at most ``max_rows`` documents and ``max_chars`` characters of each. Null ids and other label values are
    ignored. If only one class is present, its label is the score for every text; with no labels, every text scores 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    sampled_labels = balanced_sample(
        keep_members(valid_labels, documents, "doc_id"), max_rows
    )
    sample = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = collect_examples(sample, max_rows, max_chars)
    if len(examples.classes) < 2:
        return QualityModel(None, *map(float, examples.classes))
    return QualityModel(_fit(examples, filters, steps))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that ``text`` is good) and ``predicted`` (1 if score >= 0.5).

    With a trained network, null, empty and blank texts score 0. Very long texts are processed in full, using about ten
    times their size in memory, and their worst segments determine the score. Rows are scored independently, so null
    and duplicate ids pass through, other columns are ignored and an empty input returns no rows.
    """
    scored = documents.select("doc_id", _score_column(model).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_quality`` scores at or above ``threshold``, preserving all columns."""
    return documents.filter(_score_column(model) >= threshold)


def _score_column(model: QualityModel) -> Column:
    return map_texts(text_bytes(), model.scores, "double")


def _fit(examples: Examples, filters: int, steps: int) -> ByteConvNet:
    rng = np.random.default_rng(0)
    network = ByteConvNet(filters, rng)

    def compute_gradients() -> Weights:
        texts, targets = examples.draw(_TEXTS_PER_STEP, rng)
        # Max-pooled activations grow with length. Vary the crop size so length is not learned as a proxy for quality.
        crop_sizes = _MIN_CROP_BYTES << rng.integers(7, size=len(texts))
        crops = [
            _augment_with_markup(random_crop(text, size, rng), rng)
            for text, size in zip(texts, crop_sizes)
        ]
        gradients = network.gradients(crops, targets)
        return {
            name: gradient + _WEIGHT_DECAY * network.weights[name]
            for name, gradient in gradients.items()
        }

    minimize(network.weights, compute_gradients, steps, rate=0.02)
    return network


def _augment_with_markup(text: bytes, rng: np.random.Generator) -> bytes:
    """Insert a line of markup between words with probability 0.5, since the positive examples may contain none."""
    words = text.split(b" ")
    if rng.random() < 0.5:
        index = rng.integers(len(words) + 1)
        template = _MARKUP_TEMPLATES[rng.integers(len(_MARKUP_TEMPLATES))]
        words.insert(
            index, b"\n" + template.replace(b"%s", words[index - 1].title()) + b"\n"
        )
    return b" ".join(words)
