"""A byte-level convolutional network: embeddings, filters, max-pooling and a logistic output.

Filters are narrow, but their activations are averaged over a pooling window of a few lines before max-pooling. This
distinguishes an isolated match, such as one heading, from a page where the same pattern occurs throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dealflow.llm.arrays import PADDING, overlapping_chunks
from dealflow.llm.training import Weights, sigmoid

FILTER_BYTES = 6
_EMBEDDING_SIZE = 8

# A pooling window spans a few adjacent cells. A shorter text is a single window, averaged over at least one cell.
CELL_BYTES = 64
POOL_WINDOW_CELLS = 4

_CHUNK_BYTES = 8 * CELL_BYTES
_MARK_BATCH_SIZE = 256
_CELL_BATCH_SIZE = 48

# Filters are too narrow to detect repetition, so a byte uses a second embedding when it ends a repeat: a sequence
# of _REPEAT_BYTES bytes that also ended at most _REPEAT_LOOKBACK bytes earlier. Whitespace is never marked.
_REPEAT_BYTES = 32
_REPEAT_LOOKBACK = 32

# Activations are sparse, so scale up their means to let the output weights be learned in a few training steps.
_GAIN = 8


class ByteConvNet:
    """A byte-level CNN for binary text classification.

    Chunks overlap by more than the filter width, so the result matches a single pass over the whole text.
    """

    def __init__(self, filters: int, rng: np.random.Generator) -> None:
        fan_in = FILTER_BYTES * _EMBEDDING_SIZE
        self.weights: Weights = {
            "embedding": rng.normal(0, 0.05, (2 * PADDING + 1, _EMBEDDING_SIZE)).astype(
                np.float32
            ),
            "filters": rng.normal(0, fan_in**-0.5, (filters, fan_in)).astype(
                np.float32
            ),
            "thresholds": np.zeros(filters, np.float32),
            # Negative initial weights make filters detect defects, so a text too short to trigger any is not penalised.
            "output": np.full(filters, -0.2, np.float32),
            "bias": np.ones(1, np.float32),
        }

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        cells, owners = _cells(texts)
        return self._combine(self._pool(cells, owners)[0] * _mean_pool_scales(texts))

    def gradients(self, texts: Sequence[bytes], targets: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy. Only bytes in a filter's max-pooled window contribute."""
        (cells, owners), scales, filters = (
            _cells(texts),
            _mean_pool_scales(texts),
            self.weights["filters"],
        )
        pooled, argmax_cells = self._pool(cells, owners)
        logit_grads = (self._combine(pooled * scales) - targets) / len(texts)
        pool_mask = (
            argmax_cells[owners] - np.arange(len(cells))[:, None]
        ) // POOL_WINDOW_CELLS == 0
        active = np.flatnonzero(pool_mask.any(axis=1))
        cell_grads = (logit_grads[:, None] * scales * self.weights["output"]).astype(
            filters.dtype
        )[owners[active]] * pool_mask[active]
        patches, activations = self._convolve(cells[active])
        conv_grads = (
            cell_grads[:, None]
            * (activations > 0)
            * _non_padding_mask(cells[active])[..., None]
        ).reshape(-1, len(filters))
        patch_grads = (conv_grads @ filters).reshape(
            len(active), CELL_BYTES, FILTER_BYTES, _EMBEDDING_SIZE
        )
        byte_grads = np.zeros((*cells[active].shape, _EMBEDDING_SIZE), filters.dtype)
        for offset in range(FILTER_BYTES):
            byte_grads[:, offset : offset + CELL_BYTES] += patch_grads[:, :, offset]
        tokens = cells[active].ravel()
        channel_grads = byte_grads.reshape(-1, _EMBEDDING_SIZE).T
        return {
            "embedding": np.array(
                [np.bincount(tokens, grad, 2 * PADDING + 1) for grad in channel_grads]
            ).T,
            "filters": conv_grads.T @ patches,
            "thresholds": -conv_grads.sum(axis=0),
            "output": logit_grads @ (pooled * scales),
            "bias": logit_grads.sum(keepdims=True),
        }

    def _combine(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.weights["output"] + self.weights["bias"])

    def _pool(
        self, cells: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum activation sum of any pooling window, and that window's last cell, per (text, filter).

        ``owners`` holds the text index of each cell.
        """

        def sum_activations(batch: np.ndarray) -> np.ndarray:
            _, activations = self._convolve(batch)
            return (
                _non_padding_mask(batch)[:, None].astype(activations.dtype)
                @ activations
            )[:, 0]

        cell_sums = np.concatenate(
            list(map(sum_activations, _split_batches(cells, _CELL_BATCH_SIZE)))
        )
        window_sums = cell_sums.copy()
        for lag in range(1, POOL_WINDOW_CELLS):
            window_sums[lag:] += (
                cell_sums[:-lag] * (owners[lag:] == owners[:-lag])[:, None]
            )
        text_starts = np.flatnonzero(np.diff(owners, prepend=-1))
        pooled = np.maximum.reduceat(window_sums, text_starts)
        cell_indices = np.arange(len(cells), dtype=np.int32)[:, None]
        return pooled, np.maximum.reduceat(
            (window_sums == pooled[owners]) * cell_indices, text_starts
        )

    def _convolve(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patch at each byte of the cells, and the ReLU activations shaped (cell, byte, filter)."""
        embedded = self.weights["embedding"].take(cells, axis=0).reshape(len(cells), -1)
        fan_in = FILTER_BYTES * _EMBEDDING_SIZE
        patches = np.ascontiguousarray(
            sliding_window_view(embedded, fan_in, axis=1)[:, ::_EMBEDDING_SIZE]
        )
        activations = (patches.reshape(-1, fan_in) @ self.weights["filters"].T).reshape(
            len(cells), -1
        )
        # Tile the thresholds across a whole cell so that NumPy can vectorise over long rows.
        thresholds = np.tile(self.weights["thresholds"], CELL_BYTES)
        np.maximum(activations, thresholds, out=activations)
        activations -= thresholds
        return patches.reshape(-1, fan_in), activations.reshape(
            len(cells), CELL_BYTES, -1
        )


def _cells(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's tokens, prefixed with the left context for its first filter position, and its text index."""
    context_bytes = _REPEAT_BYTES + _REPEAT_LOOKBACK
    chunks, owners = overlapping_chunks(
        texts, _CHUNK_BYTES, context_bytes + FILTER_BYTES - 1, 0
    )
    chunks = np.concatenate(
        [
            _mark_repeats(batch)[:, context_bytes:]
            for batch in _split_batches(chunks, _MARK_BATCH_SIZE)
        ]
    )
    cells = sliding_window_view(chunks, CELL_BYTES + FILTER_BYTES - 1, axis=1)[
        :, ::CELL_BYTES
    ]
    keep_mask = cells[..., FILTER_BYTES - 1] != PADDING
    keep_mask[:, 0] = True
    return cells[keep_mask], np.repeat(owners, keep_mask.sum(axis=1))


def _non_padding_mask(cells: np.ndarray) -> np.ndarray:
    return cells[:, FILTER_BYTES - 1 :] != PADDING


def _mean_pool_scales(texts: Sequence[bytes]) -> np.ndarray:
    """Return the per-text factor that converts pooling window sums to means, scaled by ``_GAIN``."""
    return _GAIN / np.clip(
        [[len(text)] for text in texts], CELL_BYTES, POOL_WINDOW_CELLS * CELL_BYTES
    )


def _split_batches(chunks: np.ndarray, size: int) -> list[np.ndarray]:
    return [chunks[start : start + size] for start in range(0, len(chunks), size)]


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Remap bytes that end a repeated sequence to the tokens above ``PADDING``.

    The leading columns of each row lack their left context, so their marks are unreliable.
    """
    tokens = chunks.ravel()
    rolling_hashes, span = tokens.astype(np.uint32), 1
    while span < _REPEAT_BYTES:
        rolling_hashes[span:] += rolling_hashes[:-span] * np.uint32(
            pow(0x9E3779B1, span, 1 << 32)
        )
        span *= 2
    is_repeat = np.zeros(len(tokens), bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[distance:] |= rolling_hashes[distance:] == rolling_hashes[:-distance]
    is_repeat &= (tokens != PADDING) & (tokens > ord(" "))
    return (tokens + is_repeat * np.uint16(PADDING + 1)).reshape(chunks.shape)
