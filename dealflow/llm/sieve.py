"""A fixed-size bitmap that approximates a set of hashes of any size, so tasks can skip definite non-members."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The high bits of a hash index into an 8 MB bitmap, which is built in pages.
_FILTER_BITS = 26
_PAGE_BITS = 20


@dataclass(frozen=True)
class HashPrefilter:
    """A single-hash Bloom filter. It has no false negatives, and its false positive rate grows as it fills."""

    bits: Broadcast

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)).view(
            np.int64
        )
        return (
            self.bits.value[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)
        ) & 1 == 1


def build_sieve(hashes: DataFrame) -> HashPrefilter:
    """Build and broadcast a prefilter from a DataFrame's 64-bit ``hash`` column."""

    def build_page(group):
        indices = group["place"].to_numpy()
        page = np.zeros(1 << _PAGE_BITS, bool)
        page[indices % len(page)] = True
        return pa.table(
            {
                "page": indices[:1] // len(page),
                "bits": [np.packbits(page, bitorder="little").tobytes()],
            }
        )

    bit_indices = hashes.select(
        F.shiftrightunsigned("hash", 64 - _FILTER_BITS).alias("place")
    ).distinct()
    pages = bit_indices.withColumn("page", F.shiftright("place", _PAGE_BITS)).groupBy(
        "page"
    )
    bitmap = np.zeros(
        (1 << (_FILTER_BITS - _PAGE_BITS), (1 << _PAGE_BITS) // 8), np.uint8
    )
    for page, bits in pages.applyInArrow(
        build_page, "page long, bits binary"
    ).collect():
        bitmap[page] = np.frombuffer(bits, np.uint8)
    return HashPrefilter(hashes.sparkSession.sparkContext.broadcast(bitmap.ravel()))
