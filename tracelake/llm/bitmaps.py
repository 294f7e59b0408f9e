"""Broadcast bitmaps of fixed size that tell tasks which hashed keys may be worth sending on.

A bitmap never misses a key that was put in. Two keys may share a bit, so what passes has to be joined or counted exactly
afterwards; a full bitmap costs time, never a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A bitmap has 2 ** BITS bits, 16 MB.
BITS = 27


def broadcast_bitmap(slots: DataFrame) -> Broadcast:
    """A bitmap with the bits of ``slots`` (slot, from 0 to 2 ** BITS - 1) set."""
    one = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    rows = slots.groupBy(F.expr("slot div 64").alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    full = np.zeros(1 << (BITS - 6), np.int64)
    full[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return slots.sparkSession.sparkContext.broadcast(full.view(np.uint64))


def slots_of(hashes: np.ndarray) -> np.ndarray:
    """The slots of unsigned 64-bit hashes: their highest bits."""
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def is_set(bitmap: Broadcast, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set."""
    return (bitmap.value[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1
