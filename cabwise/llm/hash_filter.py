"""A set of 64-bit hashes as a bitmap of fixed size, small enough for every task however large the set.

It never loses a member. Strangers that share a bit with one pass too, so whatever passes is
counted exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The leading bits of a hash that name its place: 2^27 places take 16 MB.
BITS = 27


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The bitmap of all ``hash`` values of a DataFrame, put together by Spark 64 places at a time."""
    place = hashes.select(F.shiftrightunsigned("hash", 64 - BITS).alias("place"))
    rows = place.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def passes_one(bitmap: bytes | memoryview, unsigned: int) -> bool:
    """The same for one hash and the bytes of a bitmap."""
    place = unsigned >> (64 - BITS)
    return bool(bitmap[place >> 3] >> (place & 7) & 1)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may belong to the set."""
    place = hashes >> np.uint64(64 - BITS)
    return ((bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)).astype(np.int64)) & 1).astype(bool)
