"""Filters of 64-bit keys with a bounded size, to leave out early what cannot matter.

A filter lets every key pass that it was made from, and some others: fewer than one in
sixteen, until the keys are so many that its size reaches the bound.  Results must not
depend on the others; they only cost time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A filter has 16 to 32 bits for each key, and at most this many (64 MB).
MOST_BITS = 1 << 29


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the column ``key`` (hashes, spread over all 64 bits), built by Spark in pieces of 4 KB."""
    size = min(MOST_BITS, 1 << max(15, (16 * keys.count()).bit_length()))
    pieces = (keys.select((F.col("key").bitwiseAND(size - 1) + 1).alias("place"))
              .groupBy(F.bitmap_bucket_number("place").alias("number"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for piece in pieces:
        bits[piece["number"] - 1] = np.frombuffer(piece["bits"], np.uint8)
    return bits.ravel()


def passing(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` pass the filter."""
    places = keys & np.uint64(8 * len(bits) - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0
