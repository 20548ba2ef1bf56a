"""A bit set of fixed size over hashed keys, for dropping rows before a join.

The set is built by Spark as the bitwise "or" of 64-bit words, so what reaches
the driver and the executors never exceeds ``bits`` / 8 bytes, however many
keys there are. A row without its bit has no partner; a row with it may have
one, which the join then settles.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import shuffles_removed

BITS = 1 << 27


class BitSet:
    """Bits in 64-bit words. It travels compressed, so a mostly empty set costs next to nothing to send."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def has(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63)) & 1 == 1

    def __getstate__(self) -> bytes:
        return zlib.compress(self.words.tobytes(), 1)

    def __setstate__(self, state: bytes) -> None:
        self.words = np.frombuffer(zlib.decompress(state), np.int64)


def key_filter(keys: DataFrame, key: Column, bits: int = BITS) -> Broadcast:
    """Broadcast ``BitSet`` over the 64-bit hashes in ``key``."""
    place = F.pmod(key, F.lit(bits))
    with shuffles_removed(keys.sparkSession):
        words = (
            keys.select(F.shiftright(place, 6).alias("word"), (place % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
        ).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("mask").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(BitSet(out))


def may_contain(held: BitSet, hashes: np.ndarray) -> np.ndarray:
    return held.has(hashes.view(np.int64) % (64 * len(held.words)))
