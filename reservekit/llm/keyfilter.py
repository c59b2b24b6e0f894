"""A filter of fixed size over any number of 64-bit keys, for use inside tasks.

The keys' low bits are marked in a bit array whose size is a parameter, so
what reaches the driver and the executors is bounded whatever the number of
keys. A key that was marked always passes; others pass by chance, more of them
the fuller the array. It only spares rows a later join, which decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservekit.llm.storing import shuffles_removed


class KeyFilter:
    """Marked low bits of keys; pickled to the executors once per use."""

    def __init__(self, bits: int, marks: np.ndarray):
        self.bits, self.marks = bits, marks

    def passes(self, keys: np.ndarray) -> np.ndarray:
        low = keys.astype(np.uint64) & np.uint64((1 << self.bits) - 1)
        return (self.marks[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame, column: str, bits: int = 24) -> KeyFilter:
    """Mark the keys of ``column`` (bigint; nulls are skipped) in at most ``2**bits`` bits.

    While few bits are set, the array is folded in half, so few keys make a
    small filter.
    """
    low = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    pieces = (
        keys.where(F.col(column).isNotNull())
        .select(F.shiftright(low, 15).alias("piece"), low.bitwiseAND(F.lit(32767)).alias("position"))
        .groupBy("piece")
        .agg(F.bitmap_construct_agg("position").alias("marks"))
    )
    marks = np.zeros(1 << (bits - 3), np.uint8)
    with shuffles_removed(keys.sparkSession):
        for piece, found in pieces.collect():  # at most 2**bits / 8 bytes in all
            marks[piece * 4096 : (piece + 1) * 4096] = np.frombuffer(bytes(found), np.uint8)
    while bits > 16 and np.count_nonzero(marks) < len(marks) // 8:
        marks = marks[: len(marks) // 2] | marks[len(marks) // 2 :]
        bits -= 1
    return KeyFilter(bits, marks)
