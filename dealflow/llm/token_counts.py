"""Count WordPiece tokens per document, to estimate a corpus's token budget without fully tokenizing it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dealflow.llm.arrays import map_texts
from dealflow.llm.columns import text_or_empty
from dealflow.llm.wordpiece import UNMATCHED, PieceAutomaton

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def count_tokens(documents: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown``, counted over the full ``text``.

    Text is split on ASCII whitespace. Each word is prefixed with a space and segmented by greedy longest match against
    ``vocabulary``, as loaded by ``vocabularies``. A word that cannot be segmented counts as one unknown token. For a
    BPE vocabulary, the greedy count only approximates the tokenizer's own count.

    Null, empty and blank texts have counts of 0, and word length is unlimited. Rows are counted independently, so null
    and duplicate ids pass through. Other columns are ignored, and empty input returns no rows.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        astuple(PieceAutomaton.build(vocabulary))
    )
    schema = f"struct<{', '.join(f'{name}: long' for name in _COUNT_COLUMNS)}>"
    counts = map_texts(
        text_or_empty(),
        lambda texts: _count_batch(texts, PieceAutomaton(*broadcast.value)),
        schema,
    )
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


def _count_batch(texts: pa.Array, automaton: PieceAutomaton) -> pa.StructArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    _, offsets_buffer, data = words.dictionary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(words.dictionary) + 1)
    is_word = np.diff(offsets) > 0
    token_counts = np.zeros(len(is_word), np.int64)
    token_counts[is_word] = automaton.count(
        np.frombuffer(data, np.uint8), offsets[:-1][is_word], offsets[1:][is_word]
    )
    counts_per_word = (
        is_word,
        np.where(token_counts == UNMATCHED, 1, token_counts),
        token_counts == UNMATCHED,
    )
    text_ids = word_lists.value_parent_indices().to_numpy()
    codes = words.indices.to_numpy()
    totals = [
        np.bincount(text_ids, counts[codes], len(texts)).astype(np.int64)
        for counts in counts_per_word
    ]
    return pa.StructArray.from_arrays(totals, _COUNT_COLUMNS)
