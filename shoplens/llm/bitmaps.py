"""Sets of hashed keys as bitmaps of bounded size, which travel to every task.

A key sets two bits. A bitmap may seem to hold a key that was never added, so it
only serves to leave out keys early, never to decide a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most bits of a bitmap, as a power of two: 16 MB. With more keys, fewer are left out.
_MOST_BITS = 27


def bits_for(keys: int) -> int:
    """The size of a bitmap for so many keys, as a power of two: at least 32 bits for each, within bounds."""
    return min(_MOST_BITS, max(16, (32 * keys).bit_length()))


def bitmap(keys: DataFrame, bits: int, width: int = 64) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits for the column ``key``, whose values have ``width`` random bits.

    No more rows than the bitmap has 64-bit words reach the driver.
    """
    places = F.array(F.shiftrightunsigned("key", width - bits), F.col("key").bitwiseAND(F.lit((1 << bits) - 1)))
    words = (keys.select(F.col("key").cast("long").alias("key")).select(F.explode(places).alias("at"))
             .groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("bits")).toArrow())
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def held(known: np.ndarray, keys: np.ndarray, width: int = 64) -> np.ndarray:
    """Whether ``known`` may hold each of the unsigned ``keys``."""
    bits = 64 * len(known)
    found = np.ones(len(keys), bool)
    for at in (keys >> np.uint64(width + 1 - bits.bit_length()), keys & np.uint64(bits - 1)):
        found &= (known[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found
