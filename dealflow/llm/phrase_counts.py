"""Exact word and n-gram counts per language, pre-aggregated within each task before the shuffle.

A corpus has the columns ``lang``, ``text`` (binary) and ``weight`` (a multiplier for the text's counts). A hash
prefilter selects the phrases to count. It depends only on the phrase, so either all or none of a phrase's occurrences
are counted, and false positives only add extra rows whose counts are still exact.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.arrays import (
    dictionary_encode_words,
    split_buffer,
    run_bounds,
    start_offsets,
)
from dealflow.llm.columns import text_bytes
from dealflow.llm.sieve import HashPrefilter, build_sieve

# Sentinel phrase that holds a language's total word count.
ALL_WORDS = ""

_COUNTS_SCHEMA = "lang string, phrase binary, a long"
_CORPUS_SCHEMA = "lang string, text binary, weight long"

# Phrases never span these characters.
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{_PHRASE_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(_PHRASE_DELIMITERS),
)
_SPACE, _STOP = b" \n"

# Matches up to a given number of words, beginning at the start of a word.
_OVERLAP_PATTERN = rb"(?<=[ \n])(?=[^ \n])(?:[^ \n]++[ \n]*+){0,%d}"

# Bytes of one language that a task processes at a time, and the limit (in blocks) on the text it buffers.
BLOCK_BYTES = 4 << 20
_MAX_PENDING_BLOCKS = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def as_corpus(documents: DataFrame) -> DataFrame:
    """Convert documents to the corpus schema, filling null ``lang`` with ``und`` and null ``text`` with empty bytes."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return documents.select(
        lang.alias("lang"),
        text_bytes().alias("text"),
        F.lit(1).cast("long").alias("weight"),
    )


def count_words(corpus: DataFrame) -> DataFrame:
    """Return ``lang``, ``phrase`` and the count ``a`` for every word, with language totals under ``ALL_WORDS``."""

    def count_block(block: _Block) -> Iterator[pa.RecordBatch]:
        yield block.report(block.vocabulary, np.bincount(block.ids))
        yield block.report(pa.array([ALL_WORDS.encode()]), np.array([len(block.ids)]))

    return _sum_counts(_map_blocks(corpus, count_block, _COUNTS_SCHEMA, 1))


def count_pairs(corpus: DataFrame, words: DataFrame) -> DataFrame:
    """Count all bigrams made up of ``words``. The result may include prefilter false positives."""
    prefilter = _build_ngram_filter(words, [1])

    def count_block(block: _Block) -> Iterator[pa.RecordBatch]:
        matches = prefilter.passes(block.hashes(1))
        yield block.count(2, matches[:-1] & matches[1:])

    return _sum_counts(_map_blocks(corpus, count_block, _COUNTS_SCHEMA, 2))


def count_extensions(
    corpus: DataFrame, phrases: DataFrame, max_words: int
) -> DataFrame:
    """Count all n-grams of up to ``max_words`` words formed by prepending or appending one word to any span of two or
    more consecutive words in ``phrases``. The result may include prefilter false positives.
    """
    prefilter = _build_ngram_filter(phrases, range(2, max_words))

    def count_block(block: _Block) -> Iterator[pa.RecordBatch]:
        for size in range(2, max_words):
            matches = prefilter.passes(block.hashes(size))
            yield block.count(size + 1, matches[:-1] | matches[1:])

    return _sum_counts(_map_blocks(corpus, count_block, _COUNTS_SCHEMA, max_words))


def prune_corpus(corpus: DataFrame, pairs: DataFrame, max_words: int) -> DataFrame:
    """Prune the corpus, preserving the counts of all phrases of 3 to ``max_words`` words made up of ``pairs``."""
    prefilter = _build_ngram_filter(pairs, [2])
    return _map_blocks(
        corpus,
        lambda block: [block.stretches(prefilter.passes(block.hashes(2)))],
        _CORPUS_SCHEMA,
        max_words,
    )


class _Block:
    """A batch of concatenated, tokenized texts with the same language and weight."""

    def __init__(self, lang: str, weight: int, texts: Sequence[bytes]) -> None:
        self.lang, self.weight = lang, weight
        self.text_starts = start_offsets(np.array([len(text) + 1 for text in texts]))
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        is_delimiter = self.data == _STOP
        self.starts, self.ends = run_bounds(~is_delimiter & (self.data != _SPACE))
        self.vocabulary, self.ids = dictionary_encode_words(
            self.data, self.starts, self.ends
        )
        follows_delimiter = np.zeros(len(self.ids) + 1, bool)
        follows_delimiter[self.starts.searchsorted(np.flatnonzero(is_delimiter))] = True
        self.pieces = np.cumsum(follows_delimiter[:-1], dtype=np.int32)

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return (hashes ^ np.uint64(xxhash.xxh3_64_intdigest(self.lang.encode())))[
            self.ids
        ]

    def hashes(self, size: int) -> np.ndarray:
        """Return the hash of each n-gram of ``size`` words, salted with the language."""
        hashes = self._word_hashes
        for offset in range(1, size):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + self._word_hashes[offset:]
        return hashes

    def is_phrase(self, size: int) -> np.ndarray:
        """Return a mask of the n-grams of ``size`` words that do not span a delimiter."""
        end_segments = self.pieces[size - 1 :]
        return self.pieces[: len(end_segments)] == end_segments

    def count(self, size: int, start_mask: np.ndarray) -> pa.RecordBatch:
        """Count the phrases of ``size`` words that start at the positions selected by ``start_mask``."""
        start_indices = np.flatnonzero(start_mask & self.is_phrase(size))
        word_ids = pa.table(
            {str(offset): self.ids[start_indices + offset] for offset in range(size)}
        )
        counts = word_ids.group_by(word_ids.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        word_columns = (
            self.vocabulary.take(counts[name].to_numpy())
            for name in word_ids.column_names
        )
        return self.report(
            pc.binary_join_element_wise(*word_columns, b" "),
            counts["count_all"].to_numpy(),
        )

    def report(self, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return self.rows(phrase=phrases, a=counts * self.weight)

    def rows(self, **columns: Sequence) -> pa.RecordBatch:
        return pa.record_batch(
            {"lang": pa.repeat(self.lang, len(next(iter(columns.values())))), **columns}
        )

    def stretches(self, bigram_mask: np.ndarray) -> pa.RecordBatch:
        """Reduce the texts to runs of two or more bigrams in ``bigram_mask``, each run followed by a delimiter."""
        run_starts, run_ends = run_bounds(bigram_mask & self.is_phrase(2))
        is_long_run = run_ends - run_starts > 1
        byte_starts = self.starts[run_starts[is_long_run]]
        byte_ends = self.ends[run_ends[is_long_run]] + 1
        lengths = np.diff(
            np.stack([byte_starts, byte_ends], axis=1).ravel(),
            prepend=0,
            append=len(self.data),
        )
        run_bytes = self.data[np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)]
        offsets = np.append(0, np.cumsum(byte_ends - byte_starts))
        run_bytes[offsets[1:] - 1] = _STOP
        texts = split_buffer(
            run_bytes,
            np.unique(
                np.append(
                    offsets[byte_starts.searchsorted(self.text_starts)], len(run_bytes)
                )
            ),
        )
        return self.rows(text=texts, weight=np.full(len(texts), self.weight))


def _map_blocks(
    corpus: DataFrame,
    func: Callable[[_Block], Iterable[pa.RecordBatch]],
    schema: str,
    max_words: int,
) -> DataFrame:
    """Apply ``func`` to each block. Across blocks, every phrase of up to ``max_words`` words counts exactly once."""

    def process_partition(batches):
        for block in _iter_blocks(batches, max_words - 1):
            yield from func(block)

    return corpus.mapInArrow(process_partition, schema)


def _iter_blocks(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[_Block]:
    buffers: dict[tuple[str, int], list[bytes]] = {}
    sizes: dict[tuple[str, int], int] = {}
    for batch in batches:
        for lang, text, weight in zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        ):
            for chunk, sign in _split_with_overlap(
                text.translate(_NORMALIZATION_TABLE), overlap
            ):
                key = lang, weight * sign
                buffers.setdefault(key, []).append(chunk)
                sizes[key] = sizes.get(key, 0) + len(chunk) + 1
                if sizes[key] >= BLOCK_BYTES:
                    del sizes[key]
                    yield _Block(*key, buffers.pop(key))
        if sum(sizes.values()) >= _MAX_PENDING_BLOCKS * BLOCK_BYTES:
            yield from (_Block(*key, texts) for key, texts in buffers.items())
            buffers, sizes = {}, {}
    yield from (_Block(*key, texts) for key, texts in buffers.items())


def _split_with_overlap(text: bytes, overlap: int) -> Iterator[tuple[bytes, int]]:
    """Split a long text into chunks that share ``overlap`` words.

    The shared words are also yielded with sign -1 to cancel out double counting.
    """
    start = 0
    while len(text) - start > BLOCK_BYTES:
        overlap_match = re.compile(_OVERLAP_PATTERN % overlap).search(
            text, start + BLOCK_BYTES
        )
        if overlap_match is None:
            break
        yield text[start : overlap_match.end()], 1
        yield overlap_match[0], -1
        start = overlap_match.start()
    yield text[start:], 1


def _build_ngram_filter(phrases: DataFrame, sizes: Sequence[int]) -> HashPrefilter:
    """Build a prefilter from all n-grams of the given ``sizes`` in ``phrases``."""

    def hash_ngrams(block: _Block) -> Iterator[pa.RecordBatch]:
        for size in sizes:
            yield pa.record_batch(
                {"hash": block.hashes(size)[block.is_phrase(size)].view(np.int64)}
            )

    corpus = as_corpus(phrases.select("lang", F.col("phrase").alias("text")))
    return build_sieve(_map_blocks(corpus, hash_ngrams, "hash long", max(sizes)))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(
        F.sum("a").alias("a")
    )
