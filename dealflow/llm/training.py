"""Bounded sampling of training data and an Adam optimizer for fitting small models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.columns import text_or_empty

Weights = dict[str, np.ndarray]

MAX_CLASSES = 1_000

_HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class Examples:
    """Training texts grouped by class: ``texts[i]`` holds the texts labelled ``classes[i]``."""

    classes: list
    texts: list[list[bytes]]

    def draw(
        self, count: int, rng: np.random.Generator
    ) -> tuple[list[bytes], np.ndarray]:
        """Sample ``count`` texts and their class indices with replacement, with all classes equally likely."""
        targets = rng.integers(len(self.classes), size=count)
        return [
            self.texts[target][rng.integers(len(self.texts[target]))]
            for target in targets
        ], targets


def balanced_sample(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``doc_id`` hash, roughly balanced across non-null ``label`` values.

    Each class is downsampled map-side, so task output does not grow with the table size.
    """
    labelled_df = labelled_df.dropna(subset=["label"])
    class_counts = labelled_df.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"a classifier can learn at most {MAX_CLASSES} different labels"
        )
    if not class_counts:
        return labelled_df.limit(0)
    rows_per_class = max_rows / len(class_counts)
    fractions = F.create_map(
        *(
            F.lit(item)
            for label, count in class_counts
            for item in (label, rows_per_class / count)
        )
    )
    return (
        labelled_df.filter(_hash_to_uniform() < fractions[F.col("label")])
        .orderBy(_hash_to_uniform(1), "label")
        .limit(max_rows)
    )


def collect_examples(sample_df: DataFrame, max_rows: int, max_chars: int) -> Examples:
    """Collect ``text`` and ``label`` to the driver, cropping long texts to ``max_chars`` at a pseudo-random offset."""
    text = text_or_empty()
    start = (
        _hash_to_uniform(2) * F.greatest(F.length(text) - max_chars + 1, F.lit(1))
    ).cast("int") + 1
    excerpts_df = sample_df.select(
        "label", F.substring(text, start, max_chars).cast("binary").alias("excerpt")
    )
    texts_by_class: dict[object, list[bytes]] = {}
    for label, excerpt in excerpts_df.orderBy(F.xxhash64("excerpt"), "label").take(
        max_rows
    ):
        texts_by_class.setdefault(label, []).append(bytes(excerpt))
    classes = sorted(texts_by_class)
    return Examples(classes, [texts_by_class[label] for label in classes])


def random_crop(text: bytes, size: int, rng: np.random.Generator) -> bytes:
    start = rng.integers(max(1, len(text) - size + 1))
    return text[start : start + size]


def minimize(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly towards zero over the second half of training.
    """
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1.0, 2 * (steps - step + 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _hash_to_uniform(seed: int = 0) -> Column:
    """Hash ``doc_id`` to a uniform value in [0, 1) that is deterministic for a given ``seed``."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
