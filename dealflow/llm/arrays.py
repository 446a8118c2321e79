"""Array helpers for the work inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

# The symbol that stands before the first byte of a text and after its last.
PADDING = 256

SLICE_BYTES = 2 << 20


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts that exceed ``max_bytes`` by one text at most."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, firsts = np.unique(start_offsets(sizes) // max_bytes, return_index=True)
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(texts)])
    )


def split_text(text: bytes, gap: re.Pattern[bytes], size: int) -> Iterator[bytes]:
    """Cut a text wherever a ``gap`` first begins after ``size`` more bytes. An empty text is one piece."""
    start = 0
    while found := gap.search(text, start + size):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def map_texts(
    texts: Column, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to non-null texts a few megabytes at a time, whatever the session's batch size."""

    def sliced(batch):
        return pa.concat_arrays(
            [function(batch[rows]) for rows in slice_by_bytes(batch)]
        )

    return F.arrow_udf(sliced, result_type)(texts)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item begins if items of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def expand_ranges(
    firsts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``first .. first + count - 1``, as (which range, number)."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) + (firsts - start_offsets(counts))[owners]


def split_buffer(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two neighbouring ``bounds``, without copying them."""
    offsets = pa.array(bounds.astype(np.int64) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def overlapping_chunks(
    texts: Sequence[bytes], size: int, before: int, after: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cover every text with chunks of ``size`` own bytes, each with context ``before`` and ``after`` them.

    Returns the chunks as rows of symbols, and the ascending index of each one's text. An empty text has one chunk.
    """
    counts = np.array([max(1, -(-len(text) // size)) for text in texts])
    spans = before + counts * size + after
    starts = start_offsets(spans)
    symbols = np.full(spans.sum(), PADDING, np.uint16)
    for text, start in zip(texts, starts + before):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    owners, numbers = expand_ranges(np.zeros_like(counts), counts)
    return (
        sliding_window_view(symbols, before + size + after)[
            starts[owners] + numbers * size
        ],
        owners,
    )


def run_bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values begins, and where it ends."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def dictionary_encode_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The distinct words that lie between these ascending bounds in ``data``, and which of them each occurrence is."""
    bounds = np.append(np.stack([starts, ends], axis=1), len(data))
    coded = (
        split_buffer(data, bounds).take(2 * np.arange(len(starts))).dictionary_encode()
    )
    return coded.dictionary, coded.indices.to_numpy()
