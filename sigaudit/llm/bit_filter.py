"""A set of 64-bit hashes as one bit for each, small enough to send to every task.

The filter never misses a member.  It lets some others pass, more of them once the set
outgrows the largest filter, so whatever passes must be compared exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each member, and the fewest and most bits of a filter.
BITS_EACH = 1024
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 28


def bit_filter(members: DataFrame, column: str, bits_each: int = BITS_EACH, most_bits: int = MOST_BITS) -> np.ndarray:
    """The filter over a column of hashes, built by Spark and collected as at most ``most_bits`` bits (a power of two)."""
    bits = min(most_bits, max(LEAST_BITS, 1 << (bits_each * members.count()).bit_length()))
    place = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = (members.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(`{column}` & 63 AS int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(bits // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be a member."""
    place = hashes & np.uint64(64 * len(table) - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
