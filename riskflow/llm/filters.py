"""A bitmap of 64-bit hashes that lets tasks skip values sure to have no partner."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BITS = 20
MOST_WORD_BITS = 22


class HashBitmap:
    """``2 ** 26`` bits (8 MB), one per value of the hashes' leading bits.

    A hash that was put in is always found; others are found by chance, the more often the
    fuller the bitmap.  Given the number of ``values``, it grows to 16 bits a value and up to
    32 MB.  It only ever saves work, so its size is bounded and callers check exactly what
    passes it.
    """

    def __init__(self, hashes: DataFrame, column: str, values: int = 0):
        self.word_bits = min(max(WORD_BITS, (values // 4).bit_length()), MOST_WORD_BITS)
        value = F.col(column)
        word = F.shiftrightunsigned(value, 64 - self.word_bits).alias("word")
        bit = F.shiftrightunsigned(value, 58 - self.word_bits).bitwiseAND(F.lit(63)).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mask")
        table = hashes.select(word, mask).groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
        self.words = np.zeros(1 << self.word_bits, np.uint64)
        self.words[table["word"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        word = self.words[hashes >> np.uint64(64 - self.word_bits)]
        return (word >> (hashes >> np.uint64(58 - self.word_bits) & np.uint64(63)) & np.uint64(1)).astype(bool)
