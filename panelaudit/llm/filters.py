"""Filters of hashes with a bounded size, built by Spark and carried by its tasks.

A filter has ``SLOTS`` bits unless its maker asks for another number, so it may travel with a task.  It
answers "perhaps there" or "surely not there"; operators use it only to leave out work
that can't matter, never to decide a result.  A larger corpus fills it and lets more
through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26
MOST_SLOTS = 1 << 31
PROBES = 3  # bits set for each hash of a fitted filter


def build(hashes: DataFrame, slots: int = SLOTS, probes: int = 1) -> np.ndarray:
    """The filter of a table with one ``long`` column named ``hash``; ``slots`` is a power of two from 64 up."""
    slot = F.explode(F.array(*[F.pmod(F.shiftrightunsigned("hash", 16 * i), F.lit(slots)) for i in range(probes)]))
    words = hashes.select(slot.alias("s")).groupBy(F.shiftright("s", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(s % 64 as int))")).alias("bits")).toArrow()  # at most slots / 64 rows
    out = np.zeros(slots // 64, np.uint64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def fitted(hashes: DataFrame) -> np.ndarray:
    """A filter for ``lets_through``, with 16 to 32 bits for each row of a written table, up to ``MOST_SLOTS`` in all."""
    return build(hashes, min(MOST_SLOTS, max(1 << 16, 1 << (16 * hashes.count()).bit_length())), PROBES)


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter."""
    slot = hashes.view(np.uint64) & np.uint64(64 * len(table) - 1)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def lets_through(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in a fitted filter: all its bits are set."""
    left = np.flatnonzero(holds(table, hashes))
    for i in range(1, PROBES):
        left = left[holds(table, hashes[left].view(np.uint64) >> np.uint64(16 * i))]
    found = np.zeros(len(hashes), bool)
    found[left] = True
    return found
