"""A table of which hashes are wanted, to hold back rows before a shuffle.

A hash falls into one of at most ``2 ** SLOT_BITS`` slots.  A marked slot may also
let other hashes through, never hold a wanted one back, so an exact join follows.
The table grows with the hashes marked in it, up to 16 MB: each executor keeps a
copy on disk.  Beyond that it gets fuller, and more rows pass to the join.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 27
#: Slots for each marked one, so that about one in so many unwanted hashes passes.
ROOM = 64


def slot_of(hashed: Column) -> Column:
    """The slot of a 64-bit hash: its first bits."""
    return F.shiftrightunsigned(hashed, 64 - SLOT_BITS)


def marked_slots(df: DataFrame, hashed: Column) -> Broadcast:
    """The slots of all hashes in ``df``, packed eight to a byte."""
    words = (
        df.select(slot_of(hashed).alias("slot"))
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 AS int)))").alias("bits"))
        .toArrow()
    )
    bits = words["bits"].to_numpy()
    needed = ROOM * int(np.bitwise_count(bits.view(np.uint64)).sum()) // 64  # whole words, as the slots are packed
    out = np.zeros(1 << min(SLOT_BITS - 6, needed.bit_length()), dtype=np.int64)
    np.bitwise_or.at(out, words["word"].to_numpy() % len(out), bits)
    return df.sparkSession.sparkContext.broadcast(out.view(np.uint8))


def in_marked(marked: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the slot of each unsigned hash is marked."""
    slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64) & (8 * len(marked) - 1)
    return (marked[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
