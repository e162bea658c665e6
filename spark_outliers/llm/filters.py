"""A bit filter over 64-bit keys, small enough for every task to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 27  # 16 MB


class KeyFilter:
    """Says of any key whether it may be among ``keys``; it never misses one that is.

    It has 16 bits per key, up to ``MAX_BITS``.  Beyond that more other keys pass, which
    costs the caller work and never changes a result.
    """

    def __init__(self, keys: DataFrame):
        (name,) = keys.columns
        self.mask = min(MAX_BITS, 1 << max(16, (16 * keys.count()).bit_length())) - 1
        place = F.col(name).bitwiseAND(F.lit(self.mask).cast("long"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63).cast("long")).cast("int"))
        found = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        words = np.zeros((self.mask + 1) // 64, np.int64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.shared = keys.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(self.mask)
        return (self.shared.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    def __getstate__(self) -> dict:
        return {"mask": self.mask, "shared": self.shared}
