from __future__ import annotations

import numpy as np
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models, pre_tokenizers

from dealflow.llm.token_counts import count_tokens
from dealflow.llm.vocabularies import read_tokenizer, extract_tokenizer_pieces
from dealflow.llm.wordpiece import UNMATCHED, PieceAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows


def count_tokens_greedily(word, pieces, max_piece_length=70):
    prefixed_word, position, count = b" " + word, 0, 0
    while position < len(prefixed_word):
        candidate_ends = range(
            min(len(prefixed_word), position + max_piece_length), position, -1
        )
        position, count = (
            next(
                (
                    end
                    for end in candidate_ends
                    if prefixed_word[position:end] in pieces
                ),
                None,
            ),
            count + 1,
        )
        if position is None:
            return UNMATCHED
    return count


def byte_string_strategy(max_size):
    return strategies.text("abc", min_size=1, max_size=max_size).map(str.encode)


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(
    strategies.sets(byte_string_strategy(5), max_size=14),
    strategies.sets(byte_string_strategy(4) | strategies.just(b""), max_size=8),
    strategies.lists(byte_string_strategy(14), min_size=1, max_size=20),
)
def test_automaton_counts_match_greedy_reference(
    continuation_pieces, initial_pieces, words
):
    pieces, words = (
        continuation_pieces | {b" " + piece for piece in initial_pieces},
        words * 4,
    )
    end_offsets = np.cumsum([len(word) for word in words])
    counts = PieceAutomaton.build(pieces).count(
        np.frombuffer(b"".join(words), np.uint8),
        np.append(0, end_offsets[:-1]),
        end_offsets,
    )
    assert counts.tolist() == [count_tokens_greedily(word, pieces) for word in words]


def test_counts_match_wordpiece_tokenizer(spark):
    vocabulary = "[UNK] th the e an ing st on re ##th ##e ##an ##ing ##er ##r ##st ##on ##eran ##ingst".split()
    tokenizer = Tokenizer(
        models.WordPiece(
            {token: token_id for token_id, token in enumerate(vocabulary)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = [generate_text(seed) for seed in range(20)]
    tokens_per_doc = [tokenizer.encode(text).tokens for text in texts]
    result_df = count_tokens(
        create_documents_df(spark, enumerate(texts)),
        extract_tokenizer_pieces(tokenizer.to_str()),
    )
    assert_same_rows(
        result_df,
        [
            (key, 80, len(tokens), tokens.count("[UNK]"))
            for key, tokens in enumerate(tokens_per_doc)
        ],
    )


def test_handles_edge_case_rows_with_pretrained_vocabulary(spark):
    pieces = extract_tokenizer_pieces(read_tokenizer())
    words_per_doc = [
        (key, (text or "").encode().split()) for key, text, *_ in EDGE_CASE_TEXTS
    ]
    expected = [
        (key, len(words), sum(count_tokens_greedily(word, pieces) for word in words), 0)
        for key, words in words_per_doc
    ]
    assert_same_rows(
        count_tokens(create_edge_case_documents_df(spark), pieces), expected
    )
    assert_same_rows(
        count_tokens(create_documents_df(spark, [(1, None)]), pieces), [(1, 0, 0, 0)]
    )
