"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from dealflow.llm.arrays import PADDING, overlapping_chunks
from dealflow.llm.training import Weights

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))

# Texts are split into chunks and processed in batches. The context bytes around a chunk warm up the hidden state.
_CHUNK_BYTES = 256
_CONTEXT_BYTES = 12
_CHUNK_BATCH_SIZE = 768


class _Step(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru:
    """Byte-level GRU over symbols of shape (position, sequence). Each of the three gates has its own byte embedding."""

    def __init__(
        self, classes: int, hidden_size: int, rng: np.random.Generator
    ) -> None:
        self.weights: Weights = {
            "input": rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size)).astype(
                np.float32
            ),
            "recurrent": rng.normal(
                0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
            ).astype(np.float32),
            "output": rng.normal(0, 0.1, (2, classes, hidden_size)).astype(np.float32),
            "bias": np.zeros((classes, 1), np.float32),
        }
        # Force the update gate to zero on padding, so it leaves the hidden state unchanged and receives no gradient.
        self.weights["input"][:, _UPDATE, PADDING] = -1e4

    def pooled_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's class probabilities, mean-pooled over its bytes, or zeros for an empty text."""
        chunks, text_indices = overlapping_chunks(
            texts, _CHUNK_BYTES, _CONTEXT_BYTES, _CONTEXT_BYTES
        )
        without_context = slice(_CONTEXT_BYTES, -_CONTEXT_BYTES)
        n_classes = len(self.weights["bias"])
        totals = np.zeros((len(texts), n_classes))
        batch_size = _CHUNK_BATCH_SIZE // (1 + n_classes // 32)
        for start in range(0, len(chunks), batch_size):
            symbols = np.ascontiguousarray(
                chunks[start : start + batch_size].T, np.intp
            )
            probs = self.position_probabilities(symbols)[without_context] * (
                symbols[without_context, None] != PADDING
            )
            np.add.at(
                totals, text_indices[start : start + batch_size], probs.sum(axis=0).T
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def position_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, sequence)."""
        return self._classify(
            symbols, [self._steps(symbols, direction) for direction in range(2)]
        )

    def gradients(self, symbols: np.ndarray, targets: np.ndarray) -> Weights:
        """Backpropagate the mean cross-entropy through time, using each sequence's target for all of its bytes."""
        passes = [list(self._steps(symbols, direction)) for direction in range(2)]
        grad_logits = self._classify(symbols, passes)
        grad_logits[:, targets, np.arange(len(targets))] -= 1
        is_byte = symbols != PADDING
        grad_logits *= is_byte[:, None] / max(1, is_byte.sum())
        grads = {name: np.zeros_like(value) for name, value in self.weights.items()}
        grads["bias"][:, 0] = grad_logits.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTIONS):
            self._unroll(
                direction, symbols[order], passes[direction], grad_logits[order], grads
            )
        return grads

    def _steps(self, symbols: np.ndarray, direction: int) -> Iterator[_Step]:
        w_input = self.weights["input"][direction]
        w_recurrent = self.weights["recurrent"][direction]
        state = np.zeros((symbols.shape[1], w_recurrent.shape[-1]), w_recurrent.dtype)
        for step_symbols in symbols[_DIRECTIONS[direction]]:
            gates = w_input.take(step_symbols, axis=1)
            hidden_proj = state @ w_recurrent
            update, reset, candidate = gates
            _sigmoid_of_sum(gates[:_CANDIDATE], hidden_proj[:_CANDIDATE])
            candidate += reset * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= update
            state += prev_state
            yield _Step(
                prev_state, update, reset, hidden_proj[_CANDIDATE], candidate, state
            )

    def _classify(self, symbols: np.ndarray, passes: Sequence) -> np.ndarray:
        logits = np.tile(self.weights["bias"], (len(symbols), 1, symbols.shape[1]))
        for order, w_output, steps in zip(_DIRECTIONS, self.weights["output"], passes):
            for step_logits, step in zip(logits[order], steps):
                step_logits += w_output @ step.state.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _unroll(
        self,
        direction: int,
        symbols: np.ndarray,
        steps: list,
        grad_logits: np.ndarray,
        grads: Weights,
    ) -> None:
        """Accumulate one direction's gradients into ``grads``, iterating over its time steps in reverse."""
        w_output = self.weights["output"][direction]
        w_recurrent_t = self.weights["recurrent"][direction].swapaxes(1, 2)
        grad_state = np.zeros_like(steps[0].state)
        grad_input = np.empty((3, len(steps), *grad_state.shape), grad_state.dtype)
        for position, step in reversed(list(enumerate(steps))):
            grads["output"][direction] += grad_logits[position] @ step.state
            grad_state += grad_logits[position].T @ w_output
            grad_candidate = grad_state * step.update * (1 - step.candidate**2)
            grad_update = (
                grad_state
                * (step.candidate - step.previous)
                * step.update
                * (1 - step.update)
            )
            grad_reset = grad_candidate * step.recalled * step.reset * (1 - step.reset)
            grad_input[:, position] = grad_update, grad_reset, grad_candidate
            grad_hidden_proj = np.stack(
                [grad_update, grad_reset, grad_candidate * step.reset]
            )
            grads["recurrent"][direction] += step.previous.T @ grad_hidden_proj
            grad_state = grad_state * (1 - step.update) + (
                grad_hidden_proj @ w_recurrent_t
            ).sum(axis=0)
        unique_symbols = np.unique(symbols)
        one_hot = (unique_symbols[:, None] == symbols.ravel()).astype(grad_input.dtype)
        grads["input"][direction][:, unique_symbols] = one_hot @ grad_input.reshape(
            3, symbols.size, -1
        )


def _sigmoid_of_sum(values: np.ndarray, addends: np.ndarray) -> None:
    """Compute ``sigmoid(values + addends)`` in place, since this runs for every byte of the corpus."""
    values += addends
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
