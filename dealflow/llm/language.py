"""Language identification with a byte-level bidirectional GRU over the full text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.arrays import map_texts, overlapping_chunks
from dealflow.llm.columns import text_bytes, text_or_empty
from dealflow.llm.gru import ByteGru
from dealflow.llm.training import (
    Examples,
    Weights,
    balanced_sample,
    collect_examples,
    minimize,
    random_crop,
)

UNDETERMINED = "und"

_CROPS_PER_STEP = 96
_CROP_BYTES = 48


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier over ``languages``. ``network`` is None if there was no labelled data."""

    languages: list[str]
    network: ByteGru | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability. Empty texts are undetermined."""
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            probs[:, 1:] = self.network.pooled_probabilities(texts.to_pylist())
        labels = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(probs.max(axis=1))], ["lang_pred", "score"]
        )


def train_language_model(
    documents: DataFrame,
    *,
    max_rows: int = 4_000,
    max_chars: int = 1_024,
    hidden_size: int = 16,
    steps: int = 200,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using up to ``max_rows`` rows and ``max_chars`` characters each.

    ``doc_id`` is used only for sampling. Rows with no language or no letters are skipped. Increase ``hidden_size``
    and ``steps`` for more than a few languages.
    """
    labelled = documents.filter(_has_letter()).select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    examples = collect_examples(
        balanced_sample(labelled, max_rows), max_rows, max_chars
    )
    return LanguageModel(
        examples.classes,
        _fit(examples, hidden_size, steps) if examples.classes else None,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (the mean probability over all bytes of ``text``).

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model had no training data. Ties
    are broken alphabetically. Long texts are processed in full, in overlapping chunks. Rows are scored independently:
    null and duplicate ids pass through, other columns are ignored and empty input returns no rows.
    """
    input_bytes = F.when(_has_letter(), text_bytes()).otherwise(F.lit(b""))
    prediction = map_texts(
        input_bytes, model.predict, "struct<lang_pred: string, score: double>"
    )
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _fit(examples: Examples, hidden_size: int, steps: int) -> ByteGru:
    rng = np.random.default_rng(0)
    network = ByteGru(len(examples.classes), hidden_size, rng)

    def compute_gradients() -> Weights:
        texts, targets = examples.draw(_CROPS_PER_STEP, rng)
        crops, _ = overlapping_chunks(
            [random_crop(text, _CROP_BYTES, rng) for text in texts], _CROP_BYTES, 0, 0
        )
        return network.gradients(crops.T, targets)

    minimize(network.weights, compute_gradients, steps, rate=0.03)
    return network


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")
