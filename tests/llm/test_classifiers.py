from __future__ import annotations

from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.llm import convnet
from dealflow.llm.arrays import PADDING
from dealflow.llm.gru import ByteGru
from dealflow.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from dealflow.llm.quality import drop_low_quality, score_quality, train_quality_model
from dealflow.llm.training import balanced_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

LANGUAGES = list(SYLLABLES)
LABEL_SCHEMA = "doc_id bigint, quality int"


def assert_gradients_match_finite_differences(network, gradients_fn, loss_fn):
    network.weights = {
        name: value.astype(np.float64) for name, value in network.weights.items()
    }
    rng = np.random.default_rng(0)
    for name, gradient in gradients_fn().items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        base_loss = loss_fn()
        network.weights[name] += perturbation
        assert loss_fn() - base_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        ), name
        network.weights[name] -= perturbation


def test_backpropagation_through_time():
    rng = np.random.default_rng(0)
    network = ByteGru(3, 5, rng)
    symbols = rng.integers(97, 103, (9, 4))
    targets = np.array([0, 1, 2, 1])
    symbols[6:, 0] = PADDING

    def compute_loss():
        return -np.log(network.position_probabilities(symbols)[:, targets, range(4)])[
            symbols != PADDING
        ].mean()

    assert_gradients_match_finite_differences(
        network, lambda: network.gradients(symbols, targets), compute_loss
    )


def test_backpropagation_through_max_pooling():
    network = convnet.ByteConvNet(5, np.random.default_rng(0))
    texts = [generate_text(1, 200).encode(), b"again " * 40, b"x"]
    targets = np.array([1, 0, 1])
    network.weights["thresholds"] += 0.01

    def compute_loss():
        return -np.log(np.abs(1 - targets - network.probabilities(texts))).mean()

    assert_gradients_match_finite_differences(
        network, lambda: network.gradients(texts, targets), compute_loss
    )


def logistic(value):
    return 1 / (1 + np.exp(-value))


def reference_position_probabilities(weights, text):
    """Compute per-byte class probabilities with a loop-based bidirectional GRU."""
    logits = np.tile(weights["bias"].T.astype(float), (len(text), 1))
    for direction, positions in enumerate(
        (range(len(text)), reversed(range(len(text))))
    ):
        input_weights, recurrent_weights = (
            weights["input"][direction],
            weights["recurrent"][direction],
        )
        state = np.zeros(recurrent_weights.shape[-1])
        for pos in positions:
            update, reset = (
                logistic(
                    input_weights[gate, text[pos]] + state @ recurrent_weights[gate]
                )
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_weights[2, text[pos]] + reset * (state @ recurrent_weights[2])
            )
            logits[pos] += weights["output"][direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_gru_matches_reference_implementation():
    network = ByteGru(3, 5, np.random.default_rng(0))
    texts = [
        generate_text(num_words, num_words, "bb").encode() for num_words in (1, 20, 200)
    ]
    for text, actual in zip(texts, network.pooled_probabilities(texts)):
        # Each 256-byte chunk has 12 bytes of context on either side, which closely approximates a full-text pass.
        chunks = (
            (text[max(0, start - 12) : start + 268], min(start, 12))
            for start in range(0, len(text), 256)
        )
        chunk_probs = [
            reference_position_probabilities(network.weights, chunk)[
                offset : offset + 256
            ]
            for chunk, offset in chunks
        ]
        assert actual == pytest.approx(np.vstack(chunk_probs).mean(axis=0), abs=1e-6)
        assert actual == pytest.approx(
            reference_position_probabilities(network.weights, text).mean(axis=0),
            abs=1e-4,
        )


def reference_quality_score(weights, text):
    def is_repetition(end):
        repeats = (
            text[end - 32 : end] == text[end - 32 - lag : end - lag]
            for lag in range(1, min(33, end - 31))
        )
        return text[end - 1] > 32 and any(repeats)

    symbols = [PADDING] * 5 + [
        byte + (PADDING + 1) * is_repetition(end) for end, byte in enumerate(text, 1)
    ]
    windows = (
        weights["embedding"][symbols[pos : pos + 6]].ravel() for pos in range(len(text))
    )
    activations = [
        np.maximum(weights["filters"] @ window - weights["thresholds"], 0)
        for window in windows
    ]
    pooled_sums = [
        np.sum(activations[max(0, end - 256) : end], axis=0)
        for end in range(64, len(text) + 64, 64)
    ]
    features = 8 * np.max(pooled_sums, axis=0) / min(256, max(64, len(text)))
    return logistic(features @ weights["output"] + weights["bias"][0])


def test_convnet_matches_reference_implementation():
    rng = np.random.default_rng(0)
    network = convnet.ByteConvNet(8, rng)
    network.weights["thresholds"] += rng.normal(0, 0.02, 8)
    texts = [
        (
            generate_text(seed, 40 * seed)
            + " echo" * 5 * seed
            + " " * 50 * (seed % 2)
            + "x"
        ).encode()
        for seed in range(7)
    ]
    expected = [reference_quality_score(network.weights, text) for text in texts]
    assert network.probabilities(texts) == pytest.approx(expected, abs=1e-6)


def test_tied_scores_resolve_to_first_language(spark):
    network = ByteGru(2, 4, np.random.default_rng(0))
    network.weights["output"][:] = 0
    result_df = identify_languages(
        create_documents_df(spark, [(1, "text")]), LanguageModel(["aa", "bb"], network)
    )
    assert_same_rows(result_df, [(1, "aa", 0.5)])


def test_quality_score_is_independent_of_chunking_and_batching(monkeypatch):
    network = convnet.ByteConvNet(8, np.random.default_rng(0))
    texts = [
        (generate_text(seed, 30 * seed) + " echo" * seed * 3).encode()
        for seed in range(8)
    ] * 2
    batch_scores = network.probabilities(texts)
    monkeypatch.setattr(convnet, "_CHUNK_BYTES", 80 * convnet.CELL_BYTES)
    assert batch_scores == pytest.approx(
        [network.probabilities([text])[0] for text in texts], abs=1e-6
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labels_df = spark.range(5_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 20 == 0).cast("int").alias("label")
    )
    sample = collect_sorted_rows(balanced_sample(labels_df, 200))
    assert sample == collect_sorted_rows(balanced_sample(labels_df.repartition(5), 200))
    assert (
        160 <= len(sample) <= 200 and 0.35 < mean(label for _, label in sample) < 0.65
    )


def generate_multilingual_rows(doc_ids, num_words):
    return [
        (
            doc_id,
            generate_text(doc_id, num_words, LANGUAGES[doc_id % 3]),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    return train_language_model(
        create_documents_df(
            spark,
            [*generate_multilingual_rows(range(60), 60), (99, "unlabelled", None)],
        ),
        steps=60,
    )


def test_identifies_languages_of_unseen_texts(spark, language_model):
    mixed_language_row = (
        0,
        generate_text(1, 400, "bb") + " " + generate_text(2, 3_000, "cc"),
        "cc",
    )
    unseen_rows = [*generate_multilingual_rows(range(100, 190), 8), mixed_language_row]
    result_df = identify_languages(
        create_documents_df(
            spark, [(doc_id, text, "zz") for doc_id, text, _ in unseen_rows]
        ),
        language_model,
    )
    assert_same_rows(
        result_df.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in unseen_rows],
    )


def test_language_identification_handles_edge_cases(spark, language_model):
    rows = identify_languages(
        create_edge_case_documents_df(spark), language_model
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.doc_id for row in rows if row.lang_pred not in LANGUAGES} == {
        1,
        2,
        3,
        -(2**62),
    }
    assert {row[1:] for row in rows if row.lang_pred not in LANGUAGES} == {("und", 0.0)}


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, [(1, "text", None)])
    assert_same_rows(
        identify_languages(docs_df, train_language_model(docs_df)), [(1, "und", 0.0)]
    )


def generate_corrupted_text(key):
    """Generate synthetic low-quality text by inserting symbols between words or repeating each word."""
    words = generate_text(key, 60).split()
    return (
        "### ".join(words)
        if key % 8
        else " ".join(word for word in words[:6] for _ in range(25))
    )


def generate_mixed_quality_rows(doc_ids):
    return [
        (
            doc_id,
            (
                generate_corrupted_text(doc_id)
                if doc_id % 4 == 0
                else generate_text(doc_id, 20 + doc_id % 7 * 40)
            ),
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def quality_model(spark):
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)),
        (None, 0),
        (1, None),
        (2, 7),
        (5_000, 0),
    ]
    return train_quality_model(
        create_documents_df(spark, generate_mixed_quality_rows(range(120))),
        create_df(spark, LABEL_SCHEMA, labels),
        steps=120,
    )


def test_predicts_quality_of_unseen_texts(spark, quality_model):
    corrupted_suffix_row = (
        0,
        generate_text(1, 20_000) + " " + generate_corrupted_text(4),
    )
    docs_df = create_documents_df(
        spark, [*generate_mixed_quality_rows(range(200, 320)), corrupted_suffix_row]
    )
    expected = [(doc_id, int(doc_id % 4 > 0)) for doc_id in (0, *range(200, 320))]
    assert_same_rows(
        score_quality(docs_df, quality_model).select("doc_id", "predicted"), expected
    )
    assert_same_rows(
        drop_low_quality(docs_df, quality_model), docs_df.filter("doc_id % 4 > 0")
    )


@pytest.mark.parametrize(
    "line", ["### Notes", " " * 48 + "return x", "~" * 60, "Price: $$$", "## Step 2 ##"]
)
def test_keeps_high_quality_text_with_one_formatted_line(spark, quality_model, line):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 20 + doc_id % 7 * 40)}\n{line}")
            for doc_id in range(400, 500)
        ],
    )
    assert drop_low_quality(docs_df, quality_model).count() == 100


def test_quality_scoring_handles_edge_cases(spark, quality_model):
    docs_df = create_edge_case_documents_df(spark)
    rows = score_quality(docs_df, quality_model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert (
        len(rows) == len(EDGE_CASE_TEXTS) and scores[1] == scores[2] == scores[3] == 0
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    filtered_df = drop_low_quality(docs_df, quality_model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in rows
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_quality_model_handles_fewer_than_two_classes(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "text")])
    model = train_quality_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    assert_same_rows(score_quality(docs_df, model), [(1, score, int(score >= 0.5))])
