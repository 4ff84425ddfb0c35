"""Texts of an Arrow column as flat NumPy arrays: bytes, words and 64-bit hashes.

Tasks that read whole texts work on these arrays instead of one Python string per
word, so a task's cost is a few array passes over its bytes.  A slice holds whole
documents and about ``SLICE_BYTES`` bytes (one longer document is a slice of its
own), which bounds the memory of a task.  Arrays with eight bytes or more for each byte
of text are made for a stretch of ``STRETCH`` bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
STRETCH = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True  # the bytes that separate words
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20210).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers_of(name: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < max(n, 1):
        steps = np.full(1 << max(n, STRETCH).bit_length(), factor, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n > 2 * SLICE_BYTES:
            return table[:n]  # a very long document's table isn't kept
        _powers[name] = table
    return _powers[name][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range; equal contents hash alike wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, _powers_of("up", _FACTOR, len(values)), out=sums[1:])
    np.cumsum(sums, out=sums)
    raw = (sums[ends] - sums[starts]) * _powers_of("down", _INVERSE, len(values) + 1)[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


class Slice:
    """Consecutive rows ``first..last`` of a column: their bytes end to end and where each row begins."""

    def __init__(self, first: int, last: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.last, self.data, self.offsets = first, last, data, offsets

    def words(self, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the index of each row's first word (one more entry than rows)."""
        n = len(self.data)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self.offsets), np.int64)
        space = separators[self.data]
        before, after = np.ones(n, bool), np.ones(n, bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        before[inner], after[inner - 1] = True, True
        word = ~space
        starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash of the bytes of each range, with A-Z lower-cased on request; ``starts`` ascend."""
        hashes = np.empty(len(starts), np.uint64)
        cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(self.data) + 1, STRETCH)), len(starts)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            low = starts[a]
            data = self.data[low:ends[a:b].max()]
            hashes[a:b] = range_hashes(_BYTE_VALUES[LOWER[data] if lower else data], starts[a:b] - low, ends[a:b] - low)
        return hashes

    def cut(self, limit: int) -> Iterator[Slice]:
        """The rows in slices of about ``limit`` bytes."""
        first, rows, offsets = 0, len(self.offsets) - 1, self.offsets
        while first < rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, rows)
            yield Slice(self.first + first, self.first + last, self.data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last

    def text(self, start: int, end: int) -> bytes:
        return self.data[start:end].tobytes()


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The rows of a string or binary column in slices; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = pc.fill_null(column, b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    yield from Slice(0, len(column), data, offsets).cut(limit)


def runs_of(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each run, end to end: the indexes that gather ragged rows."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def gathered(data: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``data`` in each run, end to end."""
    ends = np.cumsum(lengths)
    out = np.empty(ends[-1] if len(ends) else 0, data.dtype)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(out) + 1, STRETCH)), len(ends)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        out[ends[a] - lengths[a]:ends[b - 1]] = data[runs_of(lengths[a:b], starts[a:b])]
    return out
