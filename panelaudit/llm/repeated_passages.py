"""Removal of word passages that occur more than once in a corpus.

A passage counts as repeated when its run of ``WINDOW`` words starts anywhere else too.
Each document is cut into reference blocks of half that length that don't overlap; a
repeated window always holds a whole block of the other place.  So every rolling window
of block length probes the index of blocks, and only the windows around a hit can be
repeated.  Those are counted exactly, which extends each hit to the maximal repeat.

The index travels with the tasks as a filter that grows with the number of blocks, up to
a bound; a fuller filter lets more windows be counted and changes no result.  Counting
happens once per slice of documents before anything is shuffled, so a passage that a
third of all documents share costs a row for each slice, not for each document.

A null text has no words.  Repeated rows remove each other's passages, as copies do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.llm import filters
from panelaudit.llm.byte_pairs import binary_column, map_rows
from panelaudit.llm.text_arrays import Slice, range_hashes, runs_of, slices
from panelaudit.sources.storage import written

WINDOW = 35


def row_key() -> F.Column:
    """A key of a document's row by content; rows that share it are equal and fare alike."""
    return F.xxhash64("doc_id", "text")


def _rolling(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position and hash of each run of ``length`` words within a row, and how far into its row it starts."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    at = runs_of(counts, first[:-1])
    return at, range_hashes(hashes, at, at + length), at - np.repeat(first[:-1], counts)


def _blocks(part: Slice, block: int) -> np.ndarray:
    starts, ends, first = part.words()
    _, hashes, into = _rolling(part.byte_hashes(starts, ends), first, block)
    return hashes[into % block == 0]


def block_filters(documents: DataFrame, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters of all reference blocks, and of those that occur twice or more."""
    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            hashes, counts = np.unique(np.concatenate([_blocks(part, block) for part in slices(batch.column(0))] or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])

    counted = written(documents.select("text").mapInArrow(tasks, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")), "blocks")
    return filters.fitted(counted.select("hash")), filters.fitted(counted.filter("n > 1").select("hash"))


def _candidates(part: Slice, every: np.ndarray, repeated: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that hold a hit: their hashes, rows and offsets into the rows."""
    block = (window + 1) // 2
    starts, ends, first = part.words()
    words = part.byte_hashes(starts, ends)
    at, hashes, into = _rolling(words, first, block)
    hit = np.where(into % block == 0, filters.lets_through(repeated, hashes), filters.lets_through(every, hashes))
    hits = np.zeros(len(words) + 1, np.int64)
    hits[at[hit] + 1] = 1
    hits = np.cumsum(hits)
    at, hashes, into = _rolling(words, first, window)
    near = hits[at + window - block + 1] > hits[at]
    return hashes[near], np.searchsorted(first, at[near], "right") - 1, into[near]


def repeated_starts(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key`` of each row with repeated windows, and the ``starts`` of those windows in words."""
    every, repeated = block_filters(documents, (window + 1) // 2)

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = [_candidates(part, every, repeated, window)[0] for part in slices(batch.column(0))]
            hashes, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int32))], ["hash", "n"])

    twice = written(documents.select("text").mapInArrow(count, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1").select("hash"), "windows")

    def places(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per distinct window of a slice, with all its places there."""
        for batch in stream:
            keys = batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                hashes, row, into = _candidates(part, every, repeated, window)
                order = np.argsort(hashes, kind="stable")
                unique, begin = np.unique(hashes[order], return_index=True)
                where = np.stack([keys[part.first + row[order]], into[order]], 1)
                yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), binary_column(where.reshape(-1), np.append(begin, len(order)) * 2)], ["hash", "places"])

    def unpack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of neighbouring windows of one document, from the places of repeated ones."""
        for batch in stream:
            where = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, 2)
            where = where[np.lexsort((where[:, 1], where[:, 0]))]
            new = np.ones(len(where), bool)
            new[1:] = (where[1:, 0] != where[:-1, 0])
            at = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays([pa.array(where[at, 0]), binary_column(where[:, 1].astype(np.int32), np.append(at, len(where)))], ["key", "starts"])

    located = documents.select(row_key().alias("key"), "text").mapInArrow(places, "hash long, places binary")
    return (located.join(twice, "hash", "left_semi").select("places").mapInArrow(unpack, "key long, starts binary")
            .groupBy("key").agg(F.array_join(F.collect_list(F.hex("starts")), "").alias("starts")).select("key", F.unhex("starts").alias("starts")))


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by single spaces."""
    joined = documents.select("doc_id", "text", row_key().alias("key")).join(repeated_starts(documents, window), "key", "left")

    def work() -> Callable:
        def step(batch: pa.RecordBatch) -> Iterator[tuple]:
            for part in slices(batch.column("text")):
                starts, ends, first = part.words()
                removed = np.zeros(len(starts) + 1, np.int64)
                for i, found in enumerate(batch.column("starts").slice(part.first, part.last - part.first)):
                    if found.is_valid:
                        at = first[i] + np.unique(np.frombuffer(found.as_py(), np.int32))
                        removed[at] += 1
                        removed[at + window] -= 1
                gone = np.cumsum(removed[:-1]) > 0
                total = np.concatenate([[0], np.cumsum(gone)])
                kept = np.flatnonzero(~gone)
                last = np.zeros(len(starts) + 1, bool)  # the last kept word of a row has no space behind it
                counts = np.searchsorted(kept, first)
                last[kept[counts[1:][np.diff(counts) > 0] - 1]] = True
                lengths = ends[kept] - starts[kept] + ~last[kept]
                data = np.append(part.data, np.uint8(32))
                flat = data[np.minimum(runs_of(lengths, starts[kept]), len(part.data))]
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                flat[(bounds[1:] - 1)[~last[kept]]] = 32
                yield np.arange(part.first, part.last), {"n_words": pa.array(np.diff(first)), "n_removed": pa.array(np.diff(total[first])),
                                                         "kept": binary_column(flat, bounds[counts], pa.string())}

        return step

    return map_rows(joined, ["doc_id"], "n_words long, n_removed long, kept string", work)
