"""Token ids of many texts under a byte-level tokenizer, computed once per distinct word."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from dealflow.llm.arrays import split_buffer, expand_ranges, start_offsets

ID_TYPE = np.dtype("<u4")

_PUNCTUATION = ",.;:!?"

# An added token that no cut between words can fall into.
_UNSPLIT_TOKEN = re.compile(rf"(?:(?![{_PUNCTUATION}])[!-~])+")

# A space and Latin or Cyrillic letters, which the tokenizer's own splitting leaves whole.
_PLAIN_WORD = r"\A [A-Za-zÀ-ÖØ-öø-ɏА-я]+\z"

# In the byte-level alphabet, a token in which a space follows such a letter or the last byte of one.
_CROSS_WORD_TOKEN = re.compile("[A-Za-zÃ-ß].?Ġ|^[Ģ-Ń¡-¿]Ġ", re.MULTILINE)

_WORD_BATCH_SIZE = 64
_WORD_CACHE_SIZE = 1_000_000
_OCCURRENCE_BATCH_SIZE = 1 << 17


def supports_per_word_encoding(definition: str) -> bool:
    """Whether a tokenizer's ids for a text are those of its words, each with the space before it."""
    tokenizer = json.loads(definition)
    splitter = tokenizer.get("pre_tokenizer") or {}
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex")
        and not splitter.get("add_prefix_space")
    )
    added = tokenizer.get("added_tokens", ())
    simple = all(
        _UNSPLIT_TOKEN.fullmatch(item["content"])
        and not (item["lstrip"] or item["rstrip"])
        for item in added
    )
    lossless = (
        set(ByteLevel.alphabet()) <= set(tokenizer["model"]["vocab"])
        if plain
        else False
    )
    return lossless and simple and not tokenizer.get("normalizer")


class Encoder:
    """Gives exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str, wordwise: bool) -> None:
        # A task has one core, so the tokenizer's own thread pool would only add hand-overs.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._wordwise = wordwise
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._unsplit = (
            _disable_regex_splitting(self._tokenizer, vocabulary) if wordwise else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids end."""
        if not self._wordwise:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids).astype(ID_TYPE), np.cumsum(
                [len(some) for some in ids]
            )
        words, words_so_far = _split_into_words(texts)
        words = words.dictionary_encode()
        entries = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        starts = start_offsets(self._lengths)[entries]
        lengths = self._lengths[entries]
        runs = np.split(
            codes, range(_OCCURRENCE_BATCH_SIZE, len(codes), _OCCURRENCE_BATCH_SIZE)
        )
        ids = np.concatenate(
            [self._ids[expand_ranges(starts[run], lengths[run])[1]] for run in runs]
        )
        return ids, np.append(0, np.cumsum(lengths[codes]))[words_so_far]

    def _forget(self) -> None:
        self._words, self._ids, self._lengths = (
            pa.array([], pa.binary()),
            np.zeros(0, ID_TYPE),
            np.zeros(0, np.int64),
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word among the remembered ones, after tokenizing those that are new."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        wanted = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        entries = np.full(len(words), -1)
        entries[wanted[wanted >= 0]] = np.flatnonzero(wanted >= 0)
        new = np.flatnonzero(entries < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(new).view(pa.string()), _PLAIN_WORD)
        )
        for some, unsplit in ((new[is_plain], self._unsplit), (new[~is_plain], None)):
            if len(some):
                entries[some] = len(self._words) + np.arange(len(some))
                self._remember(words.take(some), unsplit)
        return entries

    def _remember(self, words: pa.Array, unsplit: Tokenizer | None) -> None:
        pieces = []
        texts = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        for first in range(0, len(texts), _WORD_BATCH_SIZE):
            some = texts[first : first + _WORD_BATCH_SIZE]
            if unsplit:
                (encoding,) = unsplit.encode_batch_fast(
                    ["".join(some)], add_special_tokens=False
                )
            else:
                (encoding,) = self._tokenizer.encode_batch_fast(
                    [some], is_pretokenized=True, add_special_tokens=False
                )
            pieces.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(pieces)
        # A byte-level token has one symbol per byte, so a word ends where the tokens have used up its bytes.
        ends = np.cumsum(self._token_bytes[ids]).searchsorted(
            np.cumsum(pc.binary_length(words)), "right"
        )
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.append(
            self._ids, ids
        )
        self._lengths = np.append(self._lengths, np.diff(ends, prepend=0))


def _disable_regex_splitting(
    tokenizer: Tokenizer, vocabulary: Iterable[str]
) -> Tokenizer | None:
    """The same merges without the costly splitting, if that cannot change the ids of a row of plain words."""
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        not isinstance(model, BPE)
        or model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    if any(token.content.isalpha() for token in added) or _CROSS_WORD_TOKEN.search(
        "\n".join(vocabulary)
    ):
        return None
    unsplit = Tokenizer(model)
    unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return unsplit


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut where a byte-level tokenizer is sure to: between a visible character and a space or line break, after a
    lone line break, and between a letter and punctuation.

    Returns all words, and how many there are up to the end of each text.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    earlier = data[:-2]
    last = data[1:-1]
    following = data[2:]
    # Characters of two bytes from U+00C0 on are never white space.
    after_visible = _is_visible_ascii(last) | (earlier >= 0xC3) & (earlier <= 0xDF)
    # From U+00C0 to U+00FF, all but the signs of multiplication and division are letters.
    after_letter = ((last | 0x20) - np.uint8(ord("a")) < 26) | (earlier == 0xC3) & (
        last | 0x20 != 0xB7
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[2:-1] = (
        after_visible & _is_any_of(following, " \n")
        | _is_visible_ascii(earlier)
        & _is_any_of(last, "\n")
        & _is_visible_ascii(following)
        | after_letter & _is_any_of(following, _PUNCTUATION)
    )
    is_cut[bounds - bounds[0]] = True
    cuts = np.flatnonzero(is_cut)
    return split_buffer(data, cuts), cuts.searchsorted(bounds[1:] - bounds[0])


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


def _is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    return reduce(or_, (data == ord(character) for character in characters))
