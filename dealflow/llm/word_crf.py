"""A word-level linear-chain conditional random field (CRF) over whole texts, with exact, vectorized marginals."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealflow.llm.arrays import dictionary_encode_words, start_offsets, split_text
from dealflow.llm.training import Weights, minimize, sigmoid

# Block sizes for tokenization (in bytes) and message passing (in words).
BLOCK_BYTES = 2 << 20
SCAN_WORDS = 1 << 15

# Prefix and suffix lengths used as features alongside the full word. Affixes generalize to other forms of the word.
_PREFIXES, _SUFFIXES = (3, 4, 5, 6, 7, 8), (3, 4)

# Feature dropout: this fraction of training words keep only their stem features, to simulate unseen word forms.
_UNSEEN_FORMS, _STEM = 0.03, 5
_IN_STEM = np.array(
    [False, *(size <= _STEM for size in _PREFIXES), *(False for _ in _SUFFIXES)]
)

_STRETCH_WORDS, _STRETCHES_PER_STEP = 32, 1_024

# Reorders the evidence rows (current, next, previous word) for a reversed sequence.
_REVERSED_ORDER = [0, 2, 1]

_IS_WORD_BYTE = bytes(code >= 128 or chr(code).isalnum() for code in range(256))
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"
_WORD_BOUNDARY = re.compile(rb"[^0-9A-Za-z\x80-\xe2\xea-\xff]")


class Words(NamedTuple):
    """Words in text order, with their ids in the lowercased ``vocabulary`` and their code point offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Return the code point offset of each text in the concatenation used by ``read_words``."""
    return start_offsets(
        pc.utf8_length(texts.cast(pa.string())).to_numpy().astype(np.int64) + 1
    )


def read_words(texts: pa.Array) -> Iterator[Words]:
    """Tokenize UTF-8 texts into alphanumeric runs, one block at a time. Each kana or ideograph is a separate word."""
    joined = b"\n".join([*texts.to_pylist(), b""])
    block_start = 0
    offset = 0
    while block_start < len(joined):
        boundary = _WORD_BOUNDARY.search(joined, block_start + BLOCK_BYTES)
        block_end = boundary.start() if boundary else len(joined)
        block = pa.array([joined[block_start:block_end]]).cast(pa.string())
        normalized = (
            pc.replace_substring_regex(block, _NON_ASCII_SEPARATORS, " ")
            .cast(pa.binary())[0]
            .as_py()
        )
        data = np.frombuffer(normalized, np.uint8)
        in_word = np.frombuffer(
            b"\0" + normalized.translate(_IS_WORD_BYTE) + b"\0", bool
        )
        is_boundary = in_word[1:] != in_word[:-1]
        non_ascii = np.flatnonzero(data >= 0x80)
        continuations = non_ascii[data[non_ascii] < 0xC0]
        cjk_starts = non_ascii[(data[non_ascii] >= 0xE3) & (data[non_ascii] <= 0xE9)]
        is_boundary[cjk_starts] = is_boundary[cjk_starts + 3] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        vocabulary, ids = dictionary_encode_words(data, starts, ends)
        continuation_counts = np.bincount(
            ends.searchsorted(continuations, "right"), minlength=len(ends)
        )
        shift = offset - np.cumsum(continuation_counts)
        bounds = (starts + shift + continuation_counts).astype(np.int32), (
            ends + shift
        ).astype(np.int32)
        yield Words(pc.utf8_lower(vocabulary.cast(pa.string())), ids, *bounds)
        block_start = block_end
        offset = offset + len(data) - len(continuations)


def collect_words(texts: pa.Array) -> Words:
    """Merge the blocks from ``read_words`` under a single vocabulary. The sample must fit in memory."""
    blocks = list(read_words(texts))
    merged = pa.concat_arrays(
        [block.vocabulary for block in blocks]
    ).dictionary_encode()
    vocab_offsets = start_offsets(np.array([len(block.vocabulary) for block in blocks]))
    ids = merged.indices.to_numpy()[
        np.concatenate(
            [block.ids + offset for block, offset in zip(blocks, vocab_offsets)]
        )
    ]
    return Words(
        merged.dictionary,
        ids,
        *map(np.concatenate, zip(*(block[2:] for block in blocks))),
    )


def extract_word_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return one array per feature type: the full word, then its prefixes and suffixes."""
    prefixes = (pc.utf8_slice_codeunits(vocabulary, 0, size) for size in _PREFIXES)
    return [
        vocabulary,
        *prefixes,
        *(pc.utf8_slice_codeunits(vocabulary, -size) for size in _SUFFIXES),
    ]


@dataclass(frozen=True)
class WordCrf:
    """A CRF that labels each word as inside or outside a span from its features, adjacent words and their labels.

    Only ``features`` and ``neighbours`` observed at a positively labelled word get their own weights. All others share
    index 0 of their feature type. ``weights["transitions"][a][b]`` scores the transition from label ``a`` to ``b``.
    """

    features: list[pa.Array]
    neighbours: pa.Array
    weights: Weights

    @classmethod
    def fit(
        cls,
        words: Words,
        opens: np.ndarray,
        labels: np.ndarray,
        steps: int,
        l2_penalty: float = 0.3,
    ) -> WordCrf:
        """Fit the CRF by maximizing the L2-regularized log-likelihood of ``labels``.

        ``opens`` flags the first word of each text, where a new sequence starts. Each step uses a mini-batch of
        randomly sampled word windows.
        """
        features = [
            pc.unique(values)
            for values in extract_word_features(
                words.vocabulary.take(words.ids[labels])
            )
        ]
        is_neighbour = np.roll(labels, 1) | np.roll(labels, -1)
        neighbours = pc.unique(words.vocabulary.take(words.ids[is_neighbour]))
        shapes = {
            "own": sum(len(values) + 1 for values in features),
            "transitions": (2, 2),
            "bias": 1,
        }
        shapes |= dict.fromkeys(("before", "after"), len(neighbours) + 1)
        model = cls(
            features,
            neighbours,
            {name: np.zeros(shape) for name, shape in shapes.items()},
        )
        model.weights["bias"] += np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        feature_ids, neighbour_ids = model.look_up(words.vocabulary)
        stem_features = np.where(
            _IN_STEM[:, None], feature_ids, model.look_up(pa.array([""]))[0]
        )
        rng = np.random.default_rng(0)

        def compute_gradients() -> Weights:
            num_windows = min(_STRETCHES_PER_STEP, -(-len(labels) // _STRETCH_WORDS))
            positions = (
                rng.integers(len(labels), size=(num_windows, 1))
                + np.arange(_STRETCH_WORDS)
            ) % len(labels)
            is_sequence_start = opens[positions] | (np.arange(_STRETCH_WORDS) == 0)
            ids = words.ids[positions.ravel()]
            batch_features = feature_ids[:, ids]
            dropout_mask = rng.random(len(ids)) < _UNSEEN_FORMS
            batch_features[:, dropout_mask] = stem_features[:, ids[dropout_mask]]
            grads = model.gradients(
                batch_features,
                neighbour_ids[ids],
                is_sequence_start.ravel(),
                labels[positions.ravel()],
            )
            decay = {
                name: 0 if name == "bias" else l2_penalty * positions.size / len(labels)
                for name in grads
            }
            return {
                name: value + decay[name] * model.weights[name]
                for name, value in grads.items()
            }

        minimize(model.weights, compute_gradients, steps, rate=0.05)
        return model

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's weight indices: one per feature type for its own label, and one for adjacent labels."""
        feature_offsets = start_offsets(
            np.array([len(values) + 1 for values in self.features])
        )
        feature_ids = (
            np.array(
                list(map(_lookup_ids, extract_word_features(vocabulary), self.features))
            )
            + feature_offsets[:, None]
        )
        return feature_ids, _lookup_ids(vocabulary, self.neighbours)

    def gradients(
        self, own: np.ndarray, near: np.ndarray, opens: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the negative log-likelihood of ``labels``.

        ``own`` and ``near`` are the feature and neighbour indices returned by ``look_up``.
        """
        scores = _add_neighbour_scores(self._evidence(own, near), opens)
        forward, backward = forward_backward(scores, self.weights["transitions"], opens)
        errors = sigmoid(forward + scores + backward) - labels
        non_initial = np.flatnonzero(~opens)
        prev_probs = _label_probabilities((forward + scores)[non_initial - 1])
        next_probs = _label_probabilities((scores + backward)[non_initial])
        pair_scores = (
            prev_probs[:, None]
            * np.exp(self.weights["transitions"])[..., None]
            * next_probs
        )
        observed_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        ).reshape(2, 2)
        return {
            "own": np.bincount(
                own.ravel(), np.tile(errors, len(own)), len(self.weights["own"])
            ),
            "before": np.bincount(
                near[non_initial - 1], errors[non_initial], len(self.weights["before"])
            ),
            "after": np.bincount(
                near[non_initial], errors[non_initial - 1], len(self.weights["after"])
            ),
            "bias": errors.sum(keepdims=True),
            "transitions": (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2)
            - observed_counts,
        }

    def tag(self, texts: pa.Array) -> TaggedWords:
        """Compute the marginal probability of every word, treating each text as an independent sequence."""
        evidence, starts, ends = self._read(texts)
        offsets = text_offsets(texts)
        first_word_indices = starts.searchsorted(offsets)
        return TaggedWords(
            offsets,
            first_word_indices,
            starts,
            ends,
            self._marginals(evidence, first_word_indices),
        )

    def tag_in_pieces(
        self, text: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the same starts, ends and marginals as ``tag`` for a single text, one chunk at a time.

        A chunk depends on the rest of the text only through the adjacent word on each side and that word's incoming
        message. A backward pass stores the right contexts, then a forward pass propagates the left context.
        """
        chunks = [
            pa.array([chunk]) for chunk in split_text(text, _WORD_BOUNDARY, BLOCK_BYTES)
        ]
        transitions = self.weights["transitions"]
        left_context = np.zeros((3, 0), np.float32)
        right_contexts, offset = [left_context], 0
        for chunk in chunks[:0:-1]:
            reversed_evidence = np.hstack([self._read(chunk)[0], right_contexts[-1]])[
                _REVERSED_ORDER, ::-1
            ]
            right_contexts.append(
                _last_word_evidence(reversed_evidence, transitions.T)[_REVERSED_ORDER]
            )
        for chunk in chunks:
            evidence, starts, ends = self._read(chunk)
            marginals = self._marginals(
                np.hstack([left_context, evidence, right_contexts.pop()]), [0]
            )
            yield starts + offset, ends + offset, marginals[left_context.shape[1] :][
                : len(starts)
            ]
            left_context = _last_word_evidence(
                np.hstack([left_context, evidence]), transitions
            )
            offset += pc.utf8_length(chunk.cast(pa.string()))[0].as_py()

    def _read(self, texts: pa.Array) -> list[np.ndarray]:
        """Tokenize ``texts`` and return the ``_evidence``, start offsets and end offsets of all words."""
        blocks = [
            (
                self._evidence(*self.look_up(words.vocabulary)).astype(np.float32)[
                    :, words.ids
                ],
                words.starts,
                words.ends,
            )
            for words in read_words(texts)
        ]
        return [np.concatenate(parts, axis=-1) for parts in zip(*blocks)]

    def _marginals(
        self, evidence: np.ndarray, first_word_indices: Sequence[int]
    ) -> np.ndarray:
        is_text_start = text_start_mask(first_word_indices, evidence.shape[1])
        scores = _add_neighbour_scores(evidence, is_text_start)
        return sigmoid(
            sum(
                forward_backward(scores, self.weights["transitions"], is_text_start),
                scores,
            )
        )

    def _evidence(self, own: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Return each word's contribution to the emission scores of itself, the next word and the previous word."""
        weights = self.weights
        word_scores = weights["bias"] + weights["own"][own].sum(axis=0)
        return np.array([word_scores, weights["before"][near], weights["after"][near]])


class TaggedWords(NamedTuple):
    """Each text's code point offset and first word index, and each word's offsets and marginal probability."""

    offsets: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    marginals: np.ndarray


def text_start_mask(first_word_indices: Sequence[int], count: int) -> np.ndarray:
    """Return a mask over ``count`` words that flags the first word of each text."""
    is_text_start = np.zeros(count + 1, bool)
    is_text_start[first_word_indices] = True
    return is_text_start[:-1]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, opens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's forward and backward messages: its label log-odds from all earlier and all later words."""
    is_text_end = np.roll(opens, -1)
    return (
        _forward(scores, transitions, opens),
        _forward(scores[::-1], transitions.T, is_text_end[::-1])[::-1],
    )


def _forward(
    scores: np.ndarray, transitions: np.ndarray, opens: np.ndarray
) -> np.ndarray:
    """Compute forward messages, representing each word-to-word step as a 2x2 matrix.

    At a text boundary the matrix has equal columns, which resets the message.
    """
    messages = np.zeros(len(scores), scores.dtype)
    for start in range(0, len(scores) - 1, SCAN_WORDS):
        block = slice(start, start + SCAN_WORDS + 1)
        steps = np.repeat(
            np.exp(transitions)[..., None], len(scores[block]) - 1, axis=2
        )
        steps[..., np.flatnonzero(opens[block][1:])] = 1
        steps[1] *= np.exp(scores[block][:-1].clip(-50, 50))
        messages[block] = np.log(_scan_odds(steps, np.exp(messages[start])))
    return messages


def _last_word_evidence(evidence: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the evidence of a sequence's last word, if any, with earlier words' contributions added to its score."""
    is_text_start = text_start_mask([0], evidence.shape[1])
    scores = _add_neighbour_scores(evidence, is_text_start)
    return np.vstack(
        [
            scores[-1:] + _forward(scores, transitions, is_text_start)[-1:],
            evidence[1:, -1:],
        ]
    )


def _scan_odds(steps: np.ndarray, initial: float) -> np.ndarray:
    """Compute the odds before and after each step with a parallel prefix scan.

    Multiplying adjacent step matrices halves the sequence at each level, which avoids a per-word loop.
    """
    odds = np.full(steps.shape[2] + 1, initial, float)
    if steps.size:
        even, odd = steps[..., 0::2], steps[..., 1::2]
        paired = even[..., : odd.shape[2]]
        products = paired[:, :1] * odd[0] + paired[:, 1:] * odd[1]
        odds[0::2] = _scan_odds(products / products[0, 0], initial)
        prev_odds = odds[:-1:2]
        odds[1::2] = (even[0, 1] + prev_odds * even[1, 1]) / (
            even[0, 0] + prev_odds * even[1, 0]
        )
    return odds


def _add_neighbour_scores(
    evidence: Sequence[np.ndarray], opens: np.ndarray
) -> np.ndarray:
    scores, for_next, for_previous = evidence
    scores[1:] += for_next[:-1] * ~opens[1:]
    scores[:-1] += for_previous[1:] * ~opens[1:]
    return scores


def _label_probabilities(log_odds: np.ndarray) -> np.ndarray:
    return sigmoid(np.array([-log_odds, log_odds]))


def _lookup_ids(values: pa.Array, known: pa.Array) -> np.ndarray:
    return pc.index_in(values, known).fill_null(-1).to_numpy() + 1
