"""A merge-on-read table that ingests incremental batches without a full rewrite or full scan per batch."""

from __future__ import annotations

import re
from collections.abc import Callable, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.operators.skew import group_limit
from dealflow.sources import files
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import materialize, scratch_scope

PARTS_PER_COMPACTION = 8

_MAX_BUCKET_BITS = 16
_PART_PATTERN = re.compile(r"batches-(\d+)-(\d+)\.parquet")
_BUCKET_PATTERN = re.compile(r"bucket=(\d+)")


class MergeOnReadTable:
    """Stores batches, with IDs starting at 0, as separate datasets (parts) and merges them on read.

    A part is visible only once Spark has marked it complete, so an interrupted write leaves the table unchanged.
    An existing batch ID is not written again, so replays are idempotent. Every eight batches are compacted into
    one part, every eight such parts into a larger one, and so on. Read and write amplification therefore grow
    only logarithmically.

    A writer deletes the parts it created one batch after they are superseded. Parts from earlier runs are left
    to the storage retention policy. Concurrent writers are not supported.

    Args:
        merge: Reduces rows to one per key. Pre-merging a subset of the rows must not change the result.
        key: The lookup key column. Each part is hash-bucketed on it, with the bucket count scaled to the part's
            size, so that a batch reads only the buckets containing its keys.
    """

    def __init__(
        self,
        folder: OutputDirectory,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        key: str | None = None,
    ) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.merge = merge
        self.key = key
        self._made: dict[range, files.ManagedDirectory] = {}

    def next_number(self) -> int:
        """Return the next batch ID. After an interrupted write, this is the ID of the incomplete batch."""
        return max((part.stop for part in self._live_parts()), default=0)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch, compact if due, and return the batch's stored rows, merged within the batch only."""
        self._retire_before(batch_id)
        end, num_batches = batch_id + 1, 1
        stored_df = self._write_once(range(batch_id, end), df)
        while end % (num_batches * PARTS_PER_COMPACTION) == 0:
            num_batches *= PARTS_PER_COMPACTION
        if num_batches > 1:
            span = range(end - num_batches, end)
            self._write_once(
                span,
                self._read(
                    [part for part in self._live_parts(end) if part.start in span]
                ),
            )
        return stored_df

    def rewrite(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Merge ``df`` and write it as a full snapshot as of ``batch_id``. Intended for small tables."""
        self._retire_before(batch_id)
        return self._write_once(range(batch_id + 1), df)

    def rows(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the unmerged rows of all batches, or of those with an ID less than ``before``.

        If ``near`` is given, the read is pruned to the buckets containing its keys.
        """
        parts = self._live_parts(before)
        return self._read(
            parts, self._buckets_of(near) if parts and near is not None else None
        )

    def read(self) -> DataFrame:
        """Return the current table with all batches merged."""
        return self.merge(self.rows())

    def _bucket(self, bits: int) -> Column:
        """Return the bucket ID: a 1 bit followed by the top ``bits`` of the key hash. Halving it gives its parent."""
        leaf_bucket = F.shiftrightunsigned(
            F.xxhash64(self.key), 64 - _MAX_BUCKET_BITS
        ) + (1 << _MAX_BUCKET_BITS)
        return F.shiftright(leaf_bucket, _MAX_BUCKET_BITS - bits)

    def _buckets_of(self, df: DataFrame) -> set[int]:
        leaf_buckets = df.select(self._bucket(_MAX_BUCKET_BITS)).distinct().collect()
        return {
            bucket >> shift
            for (bucket,) in leaf_buckets
            for shift in range(_MAX_BUCKET_BITS + 1)
        }

    def _live_parts(self, before: int | None = None) -> list[range]:
        """Return the most compacted complete parts that cover each batch exactly once, newest first."""
        matches = filter(
            None,
            map(
                _PART_PATTERN.fullmatch, files.list_names(self.spark, self.folder.root)
            ),
        )
        parts = (range(int(match[1]), int(match[2]) + 1) for match in matches)
        live_parts = []
        for part in sorted(parts, key=lambda part: (-part.stop, part.start)):
            if (before is None or part.stop <= before) and self.folder.is_complete(
                _name(part)
            ):
                live_parts.append(part)
                before = part.start
        return live_parts

    def _retire_before(self, batch_id: int) -> None:
        """Delete this writer's parts superseded before ``batch_id``. Once it starts, no earlier batch is replayed."""
        live_parts = self._live_parts(batch_id)
        for part in [
            part
            for part in self._made
            if part.stop <= batch_id and part not in live_parts
        ]:
            self._made.pop(part).remove()

    @scratch_scope()
    def _write_once(self, part: range, df: DataFrame) -> DataFrame:
        if self.folder.is_complete(_name(part)):
            return self._read([part])
        if not files.exists(self.spark, self._path(part)):
            self._made[part] = files.ManagedDirectory(self.spark, self._path(part))
        if self.key is None:
            self.folder.store(_name(part), self.merge(df))
        else:
            merged_df = materialize(self.merge(df))
            bits = min(
                (merged_df.count() // group_limit(self.spark)).bit_length(),
                _MAX_BUCKET_BITS,
            )
            bucketed_df = merged_df.withColumn("bucket", self._bucket(bits)).hint(
                "rebalance", "bucket"
            )
            self.folder.store(_name(part), bucketed_df, "bucket")
        return self._read([part])

    def _read(self, parts: list[range], buckets: Set[int] | None = None) -> DataFrame:
        paths = [self._path(part) for part in parts]
        if self.key is not None:
            paths = [
                f"{path}/{match[0]}"
                for path in paths
                for match in filter(
                    None,
                    map(_BUCKET_PATTERN.fullmatch, files.list_names(self.spark, path)),
                )
                if buckets is None or int(match[1]) in buckets
            ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _path(self, part: range) -> str:
        return self.folder.path(f"{_name(part)}.parquet")


def _name(part: range) -> str:
    return f"batches-{part[0]:08d}-{part[-1]:08d}"
