"""Drop non-matching rows at scan time with a Bloom filter, so a selective join does not shuffle them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.operators.skew import is_small

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4

# Cap the filter at 8 MB. Beyond its capacity, more false positives reach the exact join.
_MAX_WORDS = 1 << 20


def bloom_prefilter(df: DataFrame, stored: DataFrame, *join_keys: str) -> DataFrame:
    """Keep rows of ``df`` whose key, including null, may be in ``stored``. An exact join or filter must follow.

    Key types must match on both sides. The Bloom filter has a false positive rate of about 1%. Small tables are
    not worth the overhead and are returned unfiltered.
    """
    if is_small(df):
        return df
    num_words = min(stored.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    key_hash = F.xxhash64(*join_keys)
    low_bit = F.lit(1).cast("long")
    word_index = F.shiftrightunsigned(key_hash, 32) % num_words
    offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (F.call_function("shiftleft", low_bit, n) for n in offsets),
    )
    bit_array = _collect_bit_array(
        stored.select(word_index.alias("word"), mask.alias("bits")), num_words
    )
    return df.filter(F.get(bit_array, word_index.cast("int")).bitwiseAND(mask) == mask)


def _collect_bit_array(masks_df: DataFrame, words: int) -> Column:
    zeros_df = masks_df.sparkSession.range(words, numPartitions=1).select(
        "id", F.lit(0)
    )
    merged_df = (
        masks_df.union(zeros_df).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    return merged_df.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
