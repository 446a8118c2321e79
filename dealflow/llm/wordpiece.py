"""Count greedy longest-match WordPiece tokens in linear time (Song et al., Fast WordPiece Tokenization, 2021)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Prepended to every word, so pieces with this prefix can only match at the start of a word.
WORD_START = b" "

UNMATCHED = -1

_ROOT, _NO_STATE = 0, -1

# Below this many active words, vectorized operations are slower than a plain loop.
_MIN_VECTORIZED_WORDS = 16


@dataclass(frozen=True)
class PieceAutomaton:
    """A byte-level trie of subword pieces with failure links, with states numbered in breadth-first order.

    ``edges[i]`` encodes the edge into state ``i + 1`` as ``parent * 256 + byte``. When a state has no edge for the next
    byte, the longest-matching pieces are popped from the front of its prefix: ``pops`` holds their count and
    ``failures`` the state for the remaining suffix. This avoids backtracking and never materializes the pieces.
    """

    edges: np.ndarray
    failures: np.ndarray
    pops: np.ndarray

    @classmethod
    def build(cls, pieces: Iterable[bytes]) -> PieceAutomaton:
        pieces = set(pieces) - {b""}
        prefixes = {
            piece[:size] for piece in pieces for size in range(len(piece) + 1)
        } | {b"", WORD_START}
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        children = {
            states[prefix[:-1]] * 256 + prefix[-1]: state
            for prefix, state in states.items()
            if prefix
        }
        failures, pops = [_NO_STATE], [0]
        for prefix in list(states)[1:]:
            if prefix in pieces:
                failure, pop_count = _ROOT, 1
            else:
                parent = states[prefix[:-1]]
                failure = failures[parent]
                pop_count = pops[parent]
                while (
                    failure != _NO_STATE and failure * 256 + prefix[-1] not in children
                ):
                    failure, pop_count = failures[failure], pop_count + pops[failure]
                failure = children.get(failure * 256 + prefix[-1], _NO_STATE)
            failures.append(failure)
            pops.append(pop_count)
        # Append a sentinel edge that never matches, so that searchsorted results stay in bounds.
        return cls(
            np.array([*children, len(states) * 256]), np.array(failures), np.array(pops)
        )

    def count(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the piece count of each word ``data[start:end]``, or ``UNMATCHED`` where greedy matching fails."""
        counts = np.zeros(len(starts), np.int64)
        word_ids = np.arange(len(starts))
        positions = starts.astype(np.int64)
        states = np.full(len(starts), self.edges.searchsorted(WORD_START[0]) + 1)
        while len(word_ids) >= _MIN_VECTORIZED_WORDS:
            at_end = positions == ends
            keys = states * 256 + data.take(positions, mode="clip")
            edge_indices = self.edges.searchsorted(keys)
            has_edge = (self.edges[edge_indices] == keys) & ~at_end
            counts[word_ids] += np.where(has_edge, 0, self.pops[states])
            states = np.where(has_edge, edge_indices + 1, self.failures[states])
            positions = positions + has_edge
            counts[word_ids[states == _NO_STATE]] = UNMATCHED
            active = (states != _NO_STATE) & ~(at_end & (states == _ROOT))
            word_ids = word_ids[active]
            states = states[active]
            positions = positions[active]
            ends = ends[active]
        for word_id, state, position, end in zip(
            word_ids, states.tolist(), positions, ends
        ):
            counts[word_id] = self._finish(
                state, int(counts[word_id]), data[position:end].tobytes()
            )
        return counts

    def _finish(self, state: int, count: int, suffix: bytes) -> int:
        position = 0
        while state != _NO_STATE and (position < len(suffix) or state != _ROOT):
            key = state * 256 + suffix[position] if position < len(suffix) else -1
            edge_index = int(self.edges.searchsorted(key))
            if self.edges.item(edge_index) == key:
                state, position = edge_index + 1, position + 1
            else:
                state, count = self.failures.item(state), count + self.pops.item(state)
        return UNMATCHED if state == _NO_STATE else count
