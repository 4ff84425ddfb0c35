"""Removal of byte strings that occur more than once, by column-wise suffix sorting.

A byte goes if a string of ``WINDOW`` bytes that covers it starts anywhere else too.

1. Each window of a text is anchored at the smallest hash of a short run of bytes inside
   it, so equal windows have equal anchors at the same distance.  Neighbouring windows with
   one anchor form a range of at most ``WIDTH``; the bytes they all share are its core.
2. Spark counts the cores.  A filter of repeated cores keeps the ranges that matter;
   only their bytes (a piece of at most ``WIDTH + WINDOW`` bytes) are gathered, by core.
3. The pieces of a core are aligned.  Going through their columns from right to left, each
   round puts one symbol of every piece in front of its suffix: the symbols read in the
   current order extend the collection's Burrows-Wheeler transform, a stable sort by them
   gives the next order, and the common prefixes of neighbours follow from range minima of
   the former ones.  A window is repeated when its suffix shares ``WINDOW`` bytes with a
   neighbour.  The number of rounds is fixed, however long the documents are, and the
   collection of a task is a bounded run of a sorted shuffle file.

Equal pieces of a slice of documents travel once with all their places.  A core with more
than ``LARGE_GROUP`` pieces is split into narrower ranges with longer cores until its
groups are small; at width one, all pieces are equal.

A null text counts as empty.  Repeated rows remove each other's bytes, as copies do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.llm import filters
from panelaudit.llm.byte_pairs import binary_column, map_rows
from panelaudit.llm.repeated_passages import row_key
from panelaudit.llm.text_arrays import STRETCH, Slice, gathered, mix, range_hashes, runs_of, slices
from panelaudit.sources.storage import written

WINDOW = 200
WIDTH = 128  # a power of two; wider ranges hold more windows for the bytes they carry, but share a shorter core
ANCHOR = 32  # bytes hashed for an anchor
LARGE_GROUP = 50_000
_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_PIECES = "core long, width int, first int, weight int, piece binary, places binary"


def _ranges(part: Slice) -> dict[str, np.ndarray]:
    """Per range: where its windows start, how many there are, where it could begin, and its core's hash."""
    found = []
    for stretch in part.cut(STRETCH):
        ranges = _ranges_of_stretch(stretch)
        found.append(ranges | {"start": ranges["start"] + part.offsets[stretch.first - part.first]})
    return {name: np.concatenate([ranges[name] for ranges in found]) for name in found[0]}


def _ranges_of_stretch(part: Slice) -> dict[str, np.ndarray]:
    values = _VALUES[part.data]
    counts = np.maximum(np.diff(part.offsets) - WINDOW + 1, 0)
    start = runs_of(counts, part.offsets[:-1])
    if not len(start):
        none = np.zeros(0, np.int64)
        return {"start": none, "n": none, "first": none, "core": none.view(np.uint64)}
    grams = np.arange(len(values) - ANCHOR + 1)
    order = (range_hashes(values, grams, grams + ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | (0xFFFFFFFF - grams).astype(np.uint64)
    reach, span = 1, WINDOW - ANCHOR + 1
    while 2 * reach <= span:  # the smallest of each window, by doubling
        order = np.minimum(order[:-reach], order[reach:])
        reach *= 2
    order = np.minimum(order[:len(order) - (span - reach)], order[span - reach:])
    anchor = 0xFFFFFFFF - (order[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = anchor - (anchor - start) // WIDTH * WIDTH - WIDTH + 1
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (begin[1:] != begin[:-1])
    at = np.flatnonzero(new)
    core = range_hashes(values, begin[at] + WIDTH - 1, begin[at] + WINDOW)
    return {"start": start[at], "n": np.diff(at, append=len(start)), "first": start[at] - begin[at], "core": core}


def _core_filter(documents: DataFrame) -> np.ndarray:
    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            cores = [_ranges(part)["core"] for part in slices(batch.column(0))]
            cores, counts = np.unique(np.concatenate(cores or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cores.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int32))], ["hash", "n"])

    counted = documents.select("text").mapInArrow(tasks, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n"))
    return filters.fitted(written(counted.filter("n > 1").select("hash"), "cores"))


def _pieces(documents: DataFrame, repeated: np.ndarray) -> DataFrame:
    """The bytes of ranges whose core may repeat; equal pieces of a slice once, with the row and start of each place."""
    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            keys = batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                found = _ranges(part)
                may = filters.lets_through(repeated, found["core"])
                start, n, first, core = (found[k][may] for k in ("start", "n", "first", "core"))
                size = n + WINDOW - 1
                same = mix(range_hashes(_VALUES[part.data], start, start + size) + first.astype(np.uint64))
                order = np.argsort(same, kind="stable")
                _, begin = np.unique(same[order], return_index=True)
                one = order[begin]
                row = np.searchsorted(part.offsets, start[order], "right") - 1
                places = np.stack([keys[part.first + row], start[order] - part.offsets[row]], 1).reshape(-1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(core[one].view(np.int64)), pa.array(np.full(len(one), WIDTH, np.int32)), pa.array(first[one].astype(np.int32)),
                    pa.array(np.minimum(np.diff(begin, append=len(order)), 2).astype(np.int32)),
                    binary_column(gathered(part.data, size[one], start[one]), np.concatenate([[0], np.cumsum(size[one])])),
                    binary_column(places, 2 * np.append(begin, len(order)))], ["core", "width", "first", "weight", "piece", "places"])

    return documents.select(row_key().alias("key"), "text").mapInArrow(tasks, _PIECES)


def _halved(pieces: DataFrame) -> DataFrame:
    """The same windows in ranges of half the width; at width one equal cores are equal windows, so they repeat."""
    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            rows = []
            for r in batch.to_pylist():
                if r["width"] == 1:
                    rows.append(r | {"weight": 2, "core": int.from_bytes(hashlib.blake2b(r["places"], digest_size=7).digest())})
                    continue
                half, n = r["width"] // 2, len(r["piece"]) - WINDOW + 1
                for low in (0, half):
                    a, b = max(low - r["first"], 0), min(low + half - r["first"], n)
                    if a < b:
                        first = r["first"] + a - low
                        piece = np.frombuffer(r["piece"], np.uint8)[a:b + WINDOW - 1]
                        core = range_hashes(_VALUES[piece], np.array([half - 1 - first]), np.array([WINDOW - first]))
                        places = np.frombuffer(r["places"], np.int64).reshape(-1, 2) + np.array([0, a])
                        rows.append({"core": int(core.view(np.int64)[0]), "width": half, "first": first, "weight": r["weight"],
                                     "piece": piece.tobytes(), "places": places.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    return pieces.mapInArrow(tasks, _PIECES)


def _small_groups(pieces: DataFrame, limit: int) -> DataFrame:
    done = None
    while True:
        large = written(pieces.groupBy("core").count().filter(F.col("count") > limit).select("core"), "large-cores")
        if large.isEmpty():
            return pieces if done is None else done.union(pieces)
        small = pieces.join(large, "core", "left_anti").select(pieces.columns)
        done = small if done is None else done.union(small)
        pieces = written(_halved(pieces.join(large, "core", "left_semi").select(pieces.columns)), "pieces")


def repeated_windows(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """For each piece and column, whether the window that starts there also starts in another piece.

    Pieces are rows of bytes; ``first`` is the column of each one's first byte.
    """
    m, columns = len(first), width + WINDOW - 1
    symbols = np.zeros((columns, m), np.uint16)  # 0 where a piece has no byte
    size = np.diff(offsets)
    symbols[runs_of(size, first), np.repeat(np.arange(m), size)] = data.astype(np.uint16) + 1
    order, common = np.arange(m), np.zeros(m, np.int16)  # common prefix of each suffix with the one before
    found = np.zeros((m, width), bool)
    for column in range(columns - 1, -1, -1):
        transform = symbols[column][order]
        to = np.argsort(transform, kind="stable")
        levels = [common]  # minima of 1, 2, 4, ... neighbours
        while 2 << (len(levels) - 1) <= m:
            reach = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-reach], levels[-1][reach:]))
        lowest = np.zeros(m, np.int16)
        same = np.flatnonzero((transform[to[1:]] == transform[to[:-1]]) & (transform[to[1:]] > 0)) + 1
        low, high = to[same - 1] + 1, to[same] + 1
        level = np.frexp(high - low)[1] - 1
        for k, minima in enumerate(levels):
            at = np.flatnonzero(level == k)
            lowest[same[at]] = np.minimum(minima[low[at]], minima[high[at] - (1 << k)]) + 1
        order, common = order[to], lowest
        if column < width:
            hit = common >= WINDOW
            hit[:-1] |= hit[1:]
            found[order[hit], column] = True
    return found


def _spans(pieces: DataFrame) -> DataFrame:
    """``key`` and packed ``spans`` (first window, last window + 1) of repeated windows."""
    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for width in np.unique(table["width"].to_numpy()):
            rows = table.filter(pa.compute.equal(table["width"], int(width))).combine_chunks()
            part = next(slices(rows["piece"], 1 << 40))
            first, weight = rows["first"].to_numpy(), rows["weight"].to_numpy()
            found = repeated_windows(part.data, part.offsets, first, int(width))
            n = np.diff(part.offsets) - WINDOW + 1
            column = np.arange(width)
            found |= (weight > 1)[:, None]
            found &= (column >= first[:, None]) & (column < (first + n)[:, None])
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            piece, a = np.nonzero(edge > 0)
            b = np.nonzero(edge < 0)[1]
            places = next(slices(rows["places"], 1 << 40))
            where, count = places.data.view(np.int64).reshape(-1, 2), np.diff(places.offsets) // 16
            copies = count[piece]
            at = where[runs_of(copies, (places.offsets[:-1] // 16)[piece])]
            spans = np.stack([at[:, 1] + np.repeat(a - first[piece], copies), at[:, 1] + np.repeat(b - first[piece], copies)], 1)
            order = np.argsort(at[:, 0], kind="stable")
            keys, begin = np.unique(at[order, 0], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), binary_column(spans[order].reshape(-1), 2 * np.append(begin, len(order)))], ["key", "spans"])

    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in stream:
            if not len(batch):
                continue
            cores = batch.column(0).to_numpy()
            cut = int(np.searchsorted(cores, cores[-1]))  # the last core may go on in the next batch
            if cut:
                yield from solve(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and held[-1].column(0)[-1].as_py() != cores[0]:
                yield from solve(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from solve(pa.Table.from_batches(held))

    return (pieces.repartition("core").sortWithinPartitions("core").mapInArrow(tasks, "key long, spans binary")
            .groupBy("key").agg(F.array_join(F.collect_list(F.hex("spans")), "").alias("spans")).select("key", F.unhex("spans").alias("spans")))


def remove_repeats(documents: DataFrame, kept_columns: tuple[str, ...] = ("doc_id",), large_group: int = LARGE_GROUP,
                   whole_characters: bool = False) -> DataFrame:
    """``kept_columns``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the other bytes end to end.

    With ``whole_characters``, a character that loses a byte goes as a whole, so what is kept is text.
    """
    pieces = _small_groups(written(_pieces(documents, _core_filter(documents)), "pieces"), large_group)
    joined = documents.select(*dict.fromkeys([*kept_columns, "text"]), row_key().alias("__key")).join(_spans(pieces).toDF("__key", "__spans"), "__key", "left")

    def work() -> Callable:
        def step(batch: pa.RecordBatch) -> Iterator[tuple]:
            for part in slices(batch.column("text"), STRETCH):
                change = np.zeros(len(part.data) + 1, np.int32)
                for i, found in enumerate(batch.column("__spans").slice(part.first, part.last - part.first)):
                    if found.is_valid:
                        spans = np.frombuffer(found.as_py(), np.int64).reshape(-1, 2) + part.offsets[i]
                        np.add.at(change, spans[:, 0], 1)
                        np.add.at(change, spans[:, 1] + WINDOW - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters and gone.any():
                    character = np.cumsum((part.data & 0xC0) != 0x80)
                    gone = (np.bincount(character[gone], minlength=character[-1] + 1) > 0)[character]
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                edge = part.offsets[:-1][np.diff(part.offsets) > 0]
                opens[edge] = gone[edge]
                total, runs = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens))
                yield np.arange(part.first, part.last), {
                    "n_bytes": pa.array(np.diff(part.offsets)), "n_removed": pa.array(np.diff(total[part.offsets])), "n_spans": pa.array(np.diff(runs[part.offsets])),
                    "kept": binary_column(part.data[~gone], part.offsets - total[part.offsets])}

        return step

    return map_rows(joined, list(kept_columns), "n_bytes long, n_removed long, n_spans long, kept binary", work)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text`` and ``n_chars`` counted anew."""
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    cut = remove_repeats(rows, ("row",), whole_characters=True).select("row.*", F.col("kept").cast("string").alias("__text"))
    text = F.when(F.col("text").isNotNull(), F.col("__text"))
    new = {"text": text, "n_chars": F.char_length(text).cast(documents.schema["n_chars"].dataType)}
    return cut.select(*[new[c].alias(c) if c in new else c for c in documents.columns])
