"""Serialize a vector shard and its HNSW graph to one table cell that any task can read by file path and row index."""

from __future__ import annotations

import re
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from dealflow.llm.hnsw import Hnsw
from dealflow.llm.vector_links import LinkSettings, Shard


class StoredShard(NamedTuple):
    """A shard's node ids, duplicate counts (``copies``), unnormalized vectors and HNSW graph ``layers``."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, table: pa.Table, settings: LinkSettings) -> StoredShard:
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        graph = Hnsw.build(
            _l2_normalize(vectors).astype(np.float32),
            settings.degree,
            settings.build_beam,
        )
        return cls(
            table["node"].to_numpy(), table["copies"].to_numpy(), vectors, graph.layers
        )

    @classmethod
    def unpack(cls, payload: bytes) -> StoredShard:
        nodes, copies, vectors, *layers = np.load(BytesIO(payload)).values()
        return cls(nodes, copies, vectors, [layer.astype(np.int32) for layer in layers])

    def pack(self) -> bytes:
        buffer = BytesIO()
        index_dtype = np.min_scalar_type(-len(self.nodes))
        np.savez(
            buffer,
            self.nodes,
            self.copies,
            self.vectors,
            *(layer.astype(index_dtype) for layer in self.layers),
        )
        return buffer.getvalue()

    def open(self, settings: LinkSettings) -> Shard:
        vectors = _l2_normalize(self.vectors)
        return Shard(vectors, Hnsw(vectors.astype(np.float32), self.layers), settings)


def read_cell(column: str, file_path: str, row_index: int) -> bytes:
    """Read a single value from a Parquet file, given the file's URI as reported by Spark."""
    with _open(file_path) as file:
        return (
            pq.ParquetFile(file)
            .read([column], use_threads=False)[column][row_index]
            .as_py()
        )


def can_open(file_path: str) -> bool:
    """Return whether Arrow has the driver and permissions to open a file. Arrow does not see the Hadoop config."""
    try:
        _open(file_path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _open(file_path: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", file_path))
    return file_system.open_input_file(path)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Rescale first so that squaring very large or very small components does not overflow or underflow.
    vectors = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
