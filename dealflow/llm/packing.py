"""Pack documents into training sequences that all have the same source mixture."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.arrays import (
    slice_by_bytes,
    split_buffer,
    expand_ranges,
    start_offsets,
)
from dealflow.llm.columns import text_or_empty
from dealflow.llm.mixture import Weights, schedule_documents, with_shares
from dealflow.llm.tokenizing import ID_TYPE, Encoder, supports_per_word_encoding
from dealflow.operators.joins import join_required
from dealflow.sources.scratch import materialize

MAX_WINDOW = 1 << 16

_TOKENS_SCHEMA = (
    "doc_id long, source string, block long, ahead long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"

# Larger slices have relatively fewer distinct words to tokenize.
_SLICE_BYTES = 8 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    *,
    window: int = 2_048,
    quantum: int = 256,
    end_id: int = 1,
    weights: Weights | None = None,
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``window`` tokens with the target source mixture.

    Each ``text`` is encoded with ``tokenizer``, a ``tokenizers`` definition, and terminated with ``end_id``. Returns
    one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` in the document, ``length``, ``sequence_id``,
    ``offset`` in that sequence, and ``ids`` as little-endian 32-bit integers. Only the last sequence may be short.

    Each ``source`` has a queue that emits its documents in storage order, ``quantum`` tokens per turn, and any number
    of sources is supported. Unused credit carries over to the next sequence, so a source stays within one quantum of
    its allocation. A smaller quantum interleaves sources more finely; a larger one splits documents less often.

    By default, a source's target is its share of all tokens. ``weights`` overrides this, and unlisted sources split
    the ``None`` key's weight by token count. Zero-weight sources are scheduled last, and an exhausted source's share
    is redistributed to the rest. Ties within a round are broken by source name.

    A null text is treated as empty and encodes to just ``end_id``. Long texts are tokenized in full, using about twenty
    times their size in memory. A null source is treated as its own source. Null and duplicate ids pass through, and
    every row is packed. Other columns are ignored, and empty input returns no rows.
    """
    if (
        not 0 < window <= MAX_WINDOW
        or quantum < 1
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            f"need a window of 1 to {MAX_WINDOW} tokens, a positive quantum and no negative weight"
        )
    inputs = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)
    tokenize = partial(
        _tokenize_partition,
        definition=definition,
        wordwise=supports_per_word_encoding(tokenizer),
        end_id=end_id,
    )
    key_cols = {
        "row": F.monotonically_increasing_id(),
        "queue": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
    }
    tokens = materialize(
        inputs.mapInArrow(tokenize, _TOKENS_SCHEMA).withColumns(key_cols),
        compression="zstd",
    )

    queue_window = Window.partitionBy("queue")
    runs = tokens.groupBy("queue", "source", "block").agg(
        F.sum("doc_tokens").alias("held")
    )
    run_offset = F.sum("held").over(queue_window.orderBy("block")) - F.col("held")
    runs = materialize(
        runs.withColumns(
            {"before": run_offset, "queue_tokens": F.sum("held").over(queue_window)}
        )
    )
    queued_docs = join_required(
        tokens.drop("source"), with_shares(runs, weights), "queue", "block"
    )
    parts = schedule_documents(
        queued_docs.withColumn("ahead", F.col("before") + F.col("ahead")), quantum
    )
    schedules = parts.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "position"))).alias("parts")
    )
    scheduled_docs = tokens.join(schedules.hint("shuffle_hash"), "row").select(
        "doc_id", "source", "doc_tokens", "ids", "parts"
    )
    return scheduled_docs.mapInArrow(
        partial(_split_into_pieces, window=window), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``. A short sequence is padded to
    ``window`` unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(window)
        * ID_TYPE.itemsize
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            ids, padded_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
    )


def _tokenize_partition(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    wordwise: bool,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition (``block``) and record each document's partition-local token offset in its queue (``ahead``).

    Token ids are stored as uint16 when they fit, to reduce shuffle size.
    """
    encoder = Encoder(definition.value, wordwise)
    tokens_by_source = Counter()
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
        ):
            ids, ends = encoder.encode(chunk["text"])
            ids = np.insert(ids, ends, end_id)
            bounds = np.append(0, ends) + np.arange(len(ends) + 1)
            queue_offsets = []
            for source, size in zip(
                chunk["source"].to_pylist(), np.diff(bounds).tolist()
            ):
                queue_offsets.append(tokens_by_source[source])
                tokens_by_source[source] += size
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in ("doc_id", "source")},
                    "block": np.full(len(chunk), TaskContext.get().partitionId()),
                    "ahead": queue_offsets,
                    "doc_tokens": np.diff(bounds),
                    "ids": split_buffer(
                        ids.astype("<u2") if ids.max() < 1 << 16 else ids, bounds
                    ),
                }
            )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        id_widths = (
            pc.binary_length(batch["ids"]).to_numpy() // batch["doc_tokens"].to_numpy()
        )
        for width in np.unique(id_widths):
            yield _pieces(
                batch.filter(id_widths == width), np.dtype(f"<u{width}"), window
            )


def _pieces(
    documents: pa.RecordBatch, id_type: np.dtype, window: int
) -> pa.RecordBatch:
    """Merge a document's parts that are contiguous in the token stream, then split them at sequence boundaries."""
    doc_idx = pc.list_parent_indices(documents["parts"]).to_numpy()
    starts, positions = (
        field.to_numpy() for field in documents["parts"].flatten().flatten()
    )
    doc_sizes = documents["doc_tokens"].to_numpy()
    is_new_span = (starts == 0) | (np.diff(positions - starts, prepend=0) != 0)
    doc_idx, starts, positions = (
        doc_idx[is_new_span],
        starts[is_new_span],
        positions[is_new_span],
    )
    ends = positions + np.diff(
        start_offsets(doc_sizes)[doc_idx] + starts, append=doc_sizes.sum()
    )
    span_idx, sequence_ids = expand_ranges(
        positions // window, (ends - 1) // window - positions // window + 1
    )
    piece_positions = np.maximum(positions[span_idx], sequence_ids * window)
    lengths = np.minimum(ends[span_idx], (sequence_ids + 1) * window) - piece_positions
    ids = np.frombuffer(b"".join(documents["ids"].to_pylist()), id_type).astype(ID_TYPE)
    return pa.record_batch(
        {
            **{
                name: documents[name].take(doc_idx[span_idx])
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": starts[span_idx] + piece_positions - positions[span_idx],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": piece_positions % window,
            "ids": split_buffer(ids, np.append(0, np.cumsum(lengths))),
        }
    )
