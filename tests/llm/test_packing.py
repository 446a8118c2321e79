from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealflow.llm import mixture
from dealflow.llm.packing import assemble_sequences, pack_documents
from dealflow.llm.tokenizing import Encoder, supports_per_word_encoding
from dealflow.llm.vocabularies import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, create_df

QUEUED_ROW_SCHEMA = "row bigint, doc_tokens bigint, queue string, ahead bigint, queue_tokens bigint, share double, waits boolean"


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer()


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders(definition):
    assert supports_per_word_encoding(definition)
    return Encoder(definition, wordwise=True), Encoder(definition, wordwise=False)


def unpack(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_complete_and_contiguous(pieces, texts, encode, window):
    packed_tokens = Counter(
        (row.doc_id, row.start + i, token)
        for row in pieces
        for i, token in enumerate(unpack(row.ids))
    )
    assert packed_tokens == Counter(
        (key, *token)
        for key, text, *_ in texts
        for token in enumerate([*encode(text), 1])
    )
    position = 0
    for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        assert (row.sequence_id, row.offset) == divmod(
            position, window
        ) and row.offset + row.length <= window
        assert row.length == len(unpack(row.ids)) > 0
        position += row.length


FRAGMENTS = [
    *" \n\t\u00a0\u0085\u2003\x1faé字🚀'1!.,×÷àя",
    " the",
    " à",
    "  ",
    "'s",
    "<|endoftext|>",
]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_and_full_text_encoding_match_tokenizer(encoders, ids_of, texts):
    for encoder in encoders:
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == [
            ids_of(text) for text in texts
        ]


def reference_deficit_round_robin(queues, shares, overdrafts, quantum):
    """Return the tokens from all queues in sequential deficit round-robin order."""
    deficits, stream = dict.fromkeys(queues, 0.0), []
    while any(queues.values()):
        for name in sorted(queues):
            deficits[name] += shares[name] * quantum
            while (chunk := queues[name][:quantum]) and deficits[name] >= len(chunk) * (
                1 - overdrafts[name]
            ):
                stream += chunk
                queues[name], deficits[name] = queues[name][quantum:], deficits[
                    name
                ] - len(chunk)
    return stream


@pytest.mark.parametrize("quantum", [1, 7, 64])
def test_schedule_matches_sequential_deficit_round_robin(spark, quantum):
    rng = Random(quantum)
    row_ids = count()
    rows = []
    queues = defaultdict(list)
    shares = {f"queue {i}": rng.randint(1, 40) / 512 for i in range(25)}
    for name, share in shares.items():
        sizes = [rng.choice([1, 3, 7, 64, 150]) for _ in range(rng.randint(1, 6))]
        for size, row_id in zip(sizes, row_ids):
            rows.append(
                (row_id, size, name, len(queues[name]), sum(sizes), share, False)
            )
            queues[name] += [(row_id, start) for start in range(size)]
    queued_df = create_df(spark, QUEUED_ROW_SCHEMA, rows).repartition(5)
    overdrafts = dict(
        queued_df.select("queue", mixture.overdraft(F.col("queue"))).collect()
    )
    stream = reference_deficit_round_robin(queues, shares, overdrafts, quantum)
    token_positions = [
        (row_id, start, position) for position, (row_id, start) in enumerate(stream)
    ]
    piece_starts = [
        (row_id, start, position)
        for row_id, start, position in token_positions
        if 0 in (start, (rows[row_id][3] + start) % quantum)
    ]
    assert_same_rows(mixture.schedule_documents(queued_df, quantum), piece_starts)


def test_high_cardinality_sources_stay_within_one_quantum_of_target(
    spark, definition, ids_of
):
    texts = [
        (key, generate_text(key // 3_000, 20), "aa", f"site-{key % 3_000}")
        for key in range(6_000)
    ]
    pieces_pdf = (
        pack_documents(
            create_documents_df(spark, texts), definition, window=512, quantum=16
        )
        .drop("ids")
        .toPandas()
    )
    cumulative_tokens = (
        pieces_pdf.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
        .cumsum()
        .to_numpy()
    )
    assert cumulative_tokens.shape[1] == 3_000 and set(cumulative_tokens[-1]) == {
        len(ids_of(texts[0][1]) + ids_of(texts[-1][1])) + 2
    }
    assert (
        cumulative_tokens[-1, 0]
        > 4 * 16
        > 4
        * np.abs(
            cumulative_tokens - cumulative_tokens.mean(axis=1, keepdims=True)
        ).max()
    )


def test_pieces_span_full_quantum_except_at_document_and_sequence_boundaries(
    spark, definition, ids_of
):
    texts = [
        (key, generate_text(key, 200 + key), "aa", f"site-{key % 200}")
        for key in range(400)
    ]
    pieces = pack_documents(create_documents_df(spark, texts), definition).collect()
    assert_complete_and_contiguous(pieces, texts, ids_of, 2_048)
    interior_pieces = [
        row for row in pieces if 0 < row.start < row.doc_tokens - row.length
    ]
    interior_pieces = [
        row for row in interior_pieces if 0 < row.offset < 2_048 - row.length
    ]
    assert (
        len(interior_pieces) > 400 and min(row.length for row in interior_pieces) == 256
    )


def test_packs_unweighted_sources_last_and_preserves_large_token_ids(spark, definition):
    texts = [
        (key, generate_text(key, 30), "aa", ["books", "web", None][key % 3])
        for key in range(30)
    ]
    packed_df = pack_documents(
        create_documents_df(spark, texts),
        definition,
        quantum=8,
        end_id=70_000,
        weights={"books": 1},
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert [
        is_book for is_book, _ in groupby(row.source == "books" for row in pieces)
    ] == [True, False]
    assert sum(unpack(row.ids).count(70_000) for row in pieces) == len(texts)


def test_windows_match_target_mixture_until_a_source_is_exhausted(
    spark, definition, ids_of
):
    texts = [
        (
            key,
            generate_text(key, 5 + key % 50),
            "aa",
            ["books", "code", "web", "news"][key % 4],
        )
        for key in range(200)
    ]
    weights = {"books": 0.607, "code": 0.39, None: 0.003}
    pieces = pack_documents(
        create_documents_df(spark, texts, 5),
        definition,
        window=64,
        quantum=1,
        weights=weights,
    ).collect()
    assert_complete_and_contiguous(pieces, texts, ids_of, 64)
    cumulative_tokens = Counter()
    num_mixed_windows = max(row.sequence_id for row in pieces if row.source == "books")
    for window in range(num_mixed_windows):
        for row in (row for row in pieces if row.sequence_id == window):
            cumulative_tokens[
                row.source if row.source in weights else None
            ] += row.length
        assert all(
            abs(cumulative_tokens[source] - share * 64 * (window + 1)) < 2
            for source, share in weights.items()
        )
    assert num_mixed_windows > 50 and cumulative_tokens[None] > 5


def test_preserves_source_shares_with_skewed_document_lengths(
    spark, definition, ids_of
):
    texts = [
        (key, generate_text(key, 12), "aa", f"site-{key % 70}") for key in range(210)
    ]
    texts += [
        (key, generate_text(key, 1_500), "aa", f"book-{key}") for key in (300, 301)
    ]
    texts += [(400, "word", "aa", "tiny"), (401, "word", "aa", None)]
    pieces = pack_documents(
        create_documents_df(spark, texts), definition, window=256, quantum=4
    ).collect()
    assert_complete_and_contiguous(pieces, texts, ids_of, 256)
    cumulative_tokens = defaultdict(
        lambda: np.zeros(1 + max(row.sequence_id for row in pieces))
    )
    for row in pieces:
        cumulative_tokens[row.source][row.sequence_id :] += row.length
    total_tokens = sum(cumulative_tokens.values())
    for source, source_tokens in cumulative_tokens.items():
        assert (
            np.abs(
                source_tokens - total_tokens * source_tokens[-1] / total_tokens[-1]
            ).max()
            < 0.05 * 256
        ), source


def test_packs_and_assembles_edge_case_rows(spark, definition, ids_of):
    packed_df = pack_documents(create_edge_case_documents_df(spark), definition)
    pieces = sorted(packed_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert_complete_and_contiguous(pieces, EDGE_CASE_TEXTS, ids_of, 2_048)
    assert {(row.doc_id, row.doc_tokens) for row in pieces} == {
        (row[0], len(ids_of(row[1])) + 1) for row in EDGE_CASE_TEXTS
    }
    sequences = sorted(assemble_sequences(packed_df, pad_id=7).collect())
    stream = unpack(b"".join(row.ids for row in pieces))
    assert unpack(b"".join(row.ids for row in sequences)) == stream + [7] * (
        -len(stream) % 2_048
    )
