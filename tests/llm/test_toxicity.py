"""Test the toxic span tagger against brute-force enumeration and held-out texts. All insults are invented words."""

from __future__ import annotations

import tracemalloc
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex

from dealflow.llm import toxicity, word_crf
from dealflow.llm.toxicity import (
    drop_toxic,
    split_annotated_texts,
    tag_toxicity,
    train_on_documents,
    train_on_spans,
)
from dealflow.llm.training import sigmoid
from dealflow.llm.word_crf import WordCrf, collect_words, forward_backward
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

INSULTS = ["grozzik", "Grozzak", "GROZZUM", "vlämp", "kwibx"]
LABEL_SCHEMA = "doc_id bigint, toxic int"
ANNOTATED_TEXT_SCHEMA = (
    "doc_id long, text string, spans array<struct<start: long, end: long>>"
)


def generate_toxic_text(seed, insults=INSULTS):
    """Return a text containing two to four insults, along with their (start, end) offsets."""
    rng = Random(seed)
    words = generate_text(seed, 60, "bb").split()
    for position in rng.sample(range(0, 60, 2), rng.randint(2, 4)):
        words[position] = rng.choice(["%s", "%s!", "“%s”"]) % rng.choice(insults)
    text = " ".join(words)
    return text, [match.span() for match in regex.finditer("|".join(insults), text)]


def bounds(row):
    return [(span.start, span.end) for span in row.spans]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)[0]
                if doc_id % 4 == 0
                else generate_text(doc_id, 60, "bb")
            ),
        )
        for doc_id in range(100, 500)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in texts] + [
        (None, 1),
        (101, None),
        (102, 7),
        (9999, 1),
    ]
    # Duplicates of one toxic text must not cause its benign words to be learned as toxic.
    duplicates = [
        (doc_id, f"{generate_toxic_text(1)[0]} Marigold harbour lantern")
        for doc_id in range(500, 560)
    ]
    labels += [(doc_id, 1) for doc_id, _ in duplicates]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts + duplicates)
    )
    return train_on_documents(
        documents_df,
        with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels)),
        steps=150,
    )


def compute_log_weight(labels, scores, transitions, is_text_start):
    transition_scores = (
        transitions[a, b]
        for (a, b), is_boundary in zip(pairwise(labels), is_text_start[1:])
        if not is_boundary
    )
    return np.dot(labels, scores) + sum(transition_scores)


@pytest.mark.parametrize("scan_words", [1, 3, 1_000])
def test_marginals_match_brute_force_enumeration(monkeypatch, scan_words):
    monkeypatch.setattr(word_crf, "SCAN_WORDS", scan_words)
    rng = np.random.default_rng(0)
    for length in range(1, 12):
        scores, transitions = rng.normal(0, 3, length), rng.normal(0, 2, (2, 2))
        is_text_start = np.append(True, rng.random(length - 1) < 0.25)
        label_sequences = np.array(list(product((0, 1), repeat=length)))
        weights = np.exp(
            [
                compute_log_weight(labels, scores, transitions, is_text_start)
                for labels in label_sequences
            ]
        )
        actual = sigmoid(
            scores + sum(forward_backward(scores, transitions, is_text_start))
        )
        np.testing.assert_allclose(
            actual, weights @ label_sequences / weights.sum(), atol=1e-10
        )


def test_gradients_match_finite_differences():
    words = collect_words(pa.array([b"you are a kwibx grozzik", b"a kwibx is you"]))
    is_text_start = np.isin(np.arange(9), [0, 5])
    is_toxic = np.isin(np.arange(9), [3, 4, 6])
    crf = WordCrf.fit(words, is_text_start, is_toxic, steps=0)
    rng = np.random.default_rng(1)
    weights = crf.weights
    for value in weights.values():
        value += rng.normal(0, 0.3, value.shape)
    word_features, context_features = (
        feature_ids[..., words.ids] for feature_ids in crf.look_up(words.vocabulary)
    )

    def compute_loss():
        scores = weights["bias"] + weights["own"][word_features].sum(axis=0)
        for position in np.flatnonzero(~is_text_start):
            scores[position] += weights["before"][context_features[position - 1]]
            scores[position - 1] += weights["after"][context_features[position]]
        log_weights = [
            compute_log_weight(labels, scores, weights["transitions"], is_text_start)
            for labels in product((0, 1), repeat=9)
        ]
        return np.logaddexp.reduce(log_weights) - compute_log_weight(
            is_toxic.astype(int), scores, weights["transitions"], is_text_start
        )

    for name, gradient in crf.gradients(
        word_features, context_features, is_text_start, is_toxic
    ).items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        previous_loss = compute_loss()
        weights[name] += perturbation
        assert compute_loss() - previous_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


@pytest.mark.parametrize("block_bytes", [1, 7, 1_000_000])
def test_words_and_code_point_offsets_match_regex_tokenization(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(word_crf, "BLOCK_BYTES", block_bytes)
    rng = Random(2)
    texts = [
        "".join(rng.choices("aZ9éЖ𝒜字か。—“🚀 _\n\0", k=rng.randint(0, 25)))
        for _ in range(60)
    ]
    expected = regex.finditer(r"[字か]|[aZ9éЖ𝒜]+", "\n".join(texts))
    words = collect_words(pa.array([text.encode() for text in texts]))
    actual = zip(words.vocabulary.take(words.ids).to_pylist(), words.starts, words.ends)
    assert list(actual) == [(match[0].lower(), *match.span()) for match in expected]


def test_tags_held_out_insults_at_correct_offsets(spark, model):
    cases = {
        doc_id: (
            generate_toxic_text(doc_id)
            if doc_id % 2
            else (generate_text(doc_id, 200, "bb"), [])
        )
        for doc_id in range(1000, 1100)
    }
    cases |= {
        1: generate_toxic_text(1, ["grozzel", "grozzor"]),
        2: ("Marigold harbour lantern", []),
    }
    rows = tag_toxicity(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
        ),
        model,
    ).collect()
    assert {row.doc_id: row.predicted for row in rows} == {
        doc_id: int(bool(spans)) for doc_id, (_, spans) in cases.items()
    }
    assert all(bounds(row) == cases[row.doc_id][1] for row in rows)


def test_adjacent_insults_merge_within_but_not_across_documents(spark, model):
    texts = [(1, "ü kwibx, vlämp"), (2, ""), (3, "kwibx ein kwibx"), (4, "kwibx")]
    rows = sorted(
        tag_toxicity(create_documents_df(spark, texts, partitions=1), model).collect()
    )
    assert list(map(bounds, rows)) == [[(2, 14)], [], [(0, 5), (10, 15)], [(0, 5)]]
    assert all(0.5 <= span.probability <= 1 for row in rows for span in row.spans)


def test_long_text_is_tagged_without_truncation_or_length_bias(spark, model):
    clean_text = generate_text(3, 5_000, "bb") * 150
    rows = sorted(
        tag_toxicity(
            create_documents_df(
                spark, [(1, clean_text), (2, f"{clean_text} kwibx ein vlämp")]
            ),
            model,
        ).collect()
    )
    assert len(clean_text) > 2 * word_crf.BLOCK_BYTES and [
        row.predicted for row in rows
    ] == [0, 1]
    assert bounds(rows[1]) == [
        (len(clean_text) + 1, len(clean_text) + 6),
        (len(clean_text) + 11, len(clean_text) + 16),
    ]


@pytest.mark.parametrize("block_bytes", [1, 9, 60])
def test_chunked_marginals_match_full_sequence_with_long_range_dependencies(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(word_crf, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(block_bytes)
    text = " ".join(
        rng.choice(["you", "kwibx", "vlämp", "字か", "?! " * 7], 30)
    ).encode()
    words = collect_words(pa.array([text]))
    crf = WordCrf.fit(
        words, np.arange(len(words.ids)) == 0, words.ids % 2 == 0, steps=0
    )
    for value in crf.weights.values():
        value[:] = rng.normal(0, 0.2, value.shape)
    crf.weights["transitions"] += 5 * np.eye(2)
    for input_text in (text, b"", b"?! " * 7):
        actual = map(np.concatenate, zip(*crf.tag_in_pieces(input_text)))
        np.testing.assert_allclose(
            list(actual), crf.tag(pa.array([input_text]))[2:], atol=1e-5
        )


def test_chunk_boundaries_do_not_affect_scores_or_spans(monkeypatch, model):
    texts = [
        "",
        "kwibx",
        "kwibx vlämp " * 9,
        "kwibx ein " * 9,
        "ein",
        " " * 50,
        *(generate_toxic_text(n)[0] for n in range(5)),
    ]
    batch = pa.array([text.encode() for text in texts])
    unchunked_results = model.judge(batch).to_pylist()
    monkeypatch.setattr(toxicity, "LONG_TEXT_BYTES", 20)
    monkeypatch.setattr(word_crf, "BLOCK_BYTES", 13)
    for actual, expected in zip(
        model.judge(batch).to_pylist(), unchunked_results, strict=True
    ):
        assert actual["score"] == pytest.approx(expected["score"], abs=1e-5)
        assert actual["spans"] == [
            pytest.approx(span, abs=1e-5) for span in expected["spans"]
        ]


def test_long_text_peak_memory_is_bounded(monkeypatch, model):
    monkeypatch.setattr(word_crf, "BLOCK_BYTES", 1 << 15)
    text = pa.array([b"a b " * 1_000_000])
    tracemalloc.start()
    try:
        model.judge(text)
        assert tracemalloc.get_traced_memory()[1] < 3 * text.nbytes
    finally:
        tracemalloc.stop()


def test_train_on_spans_learns_context_dependent_toxicity(spark):
    def make_example(doc_id):
        prefix = f"{generate_text(doc_id, 12)} "
        phrase = ["you mulch", "garden mulch", "you see"][doc_id % 3]
        spans = [(len(prefix), len(prefix) + len(phrase))] if doc_id % 3 == 0 else []
        return doc_id, f"{prefix}{phrase} {generate_text(-doc_id, 12)}", spans

    edge_cases = [
        (None, None, []),
        (-1, "mulch", None),
        (-2, "word", [(None, 2), None, (3, 3)]),
    ]
    span_model = train_on_spans(
        spark.createDataFrame(
            [*map(make_example, range(300)), *edge_cases], ANNOTATED_TEXT_SCHEMA
        ),
        steps=150,
    )
    held_out = list(map(make_example, range(300, 330)))
    rows = sorted(
        tag_toxicity(
            spark.createDataFrame(held_out, ANNOTATED_TEXT_SCHEMA), span_model
        ).collect()
    )
    assert [(row.predicted, bounds(row)) for row in rows] == [
        (len(spans), spans) for *_, spans in held_out
    ]


def test_split_annotated_texts_preserves_text_and_span_coverage(spark):
    rng = Random(4)
    texts = [
        "".join(rng.choices("abé𝒜🚀 \n", k=rng.randint(0, 90))) for _ in range(60)
    ] + ["x" * 70, None]
    cases = [
        (doc_id, text, [tuple(rng.sample(range(-5, 99), 2)) for _ in range(3)])
        for doc_id, text in enumerate(texts)
    ]
    annotated_df = spark.createDataFrame(cases, ANNOTATED_TEXT_SCHEMA).selectExpr(
        "*", "1 AS start", "2 AS texts", "3 AS cuts"
    )
    rows = sorted(split_annotated_texts(annotated_df, 16).collect())
    assert all(
        0 < len(row.text) <= 16
        and all(0 <= a < b <= len(row.text) for a, b in bounds(row))
        for row in rows
    )
    for doc_id, text, spans in cases:
        chunks = [row for row in rows if row.doc_id == doc_id]
        assert "".join(row.text for row in chunks) == (text or "")
        annotated_offsets = {
            row.start + offset
            for row in chunks
            for span in bounds(row)
            for offset in range(*span)
        }
        assert annotated_offsets == {
            offset
            for span in spans
            for offset in range(*span)
            if 0 <= offset < len(text or "")
        }


def test_train_on_spans_learns_from_single_long_text(spark):
    text = " ".join(
        (
            generate_toxic_text(seed)[0]
            if seed % 10 == 0
            else generate_text(seed, 60, "bb")
        )
        for seed in range(1_500)
    )
    spans = [match.span() for match in regex.finditer("|".join(INSULTS), text)]
    span_model = train_on_spans(
        spark.createDataFrame([(1, text, spans)], ANNOTATED_TEXT_SCHEMA),
        max_rows=300,
        max_chars=600,
        steps=150,
    )
    cases = {
        doc_id: (
            generate_toxic_text(doc_id)
            if doc_id % 2
            else (generate_text(doc_id, 60, "bb"), [])
        )
        for doc_id in range(2_000, 2_030)
    }
    rows = tag_toxicity(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
        ),
        span_model,
    ).collect()
    assert {row.doc_id: (row.predicted, bounds(row)) for row in rows} == {
        doc_id: (doc_id % 2, spans) for doc_id, (_, spans) in cases.items()
    }


def test_handles_edge_case_documents(spark, model):
    rows = tag_toxicity(create_edge_case_documents_df(spark), model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert collect_sorted_rows((row.doc_id,) for row in rows) == collect_sorted_rows(
        row[:1] for row in EDGE_CASE_TEXTS
    )
    assert all(row.spans == [] and row.predicted == 0 for row in rows)
    assert 0 <= scores[1] == scores[2] == min(scores.values())
    assert tag_toxicity(create_documents_df(spark, []), model).collect() == []
    mixed_df = with_conflicting_columns(
        create_documents_df(spark, [(1, None), (2, generate_toxic_text(2)[0])])
    )
    assert (
        drop_toxic(mixed_df, model).collect() == mixed_df.filter("doc_id = 1").collect()
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.0),
        ([(4, 0)], 0.0),
        ([(4, 1)], 1.0),
        ([(1, 0), (2, 1)], 0.0),
        ([(4, 0), (5, 1)], 0.0),
    ],
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    documents_df = create_edge_case_documents_df(spark)
    rows = tag_toxicity(
        documents_df,
        train_on_documents(documents_df, create_df(spark, LABEL_SCHEMA, labels)),
    ).collect()
    assert [(row.score, row.spans) for row in rows] == [(score, [])] * len(
        EDGE_CASE_TEXTS
    )
