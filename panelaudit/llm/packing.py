"""Packing documents into training sequences by powers of two.

Each document's ids, closed by an end id, are cut into pieces whose lengths are the
binary digits of its length: as many pieces of the maximum length as fit, then one
for each remaining digit, longest first.  Every piece is a sequence of its own, so no
sequence crosses documents and none needs padding.  Training batches take sequences
of one bucket (one ``length``) at a time.

A null text packs as an empty one: a single piece that holds the end id.  Repeated
rows are packed each for itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.llm.byte_pairs import Encoder, Vocabulary, binary_column, map_rows
from panelaudit.llm.text_arrays import runs_of


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and length of each piece of rows of the given lengths, in order; ``longest`` is a power of two."""
    rows, sizes = [np.repeat(np.arange(len(lengths)), lengths // longest)], [np.full(int((lengths // longest).sum()), longest)]
    size = longest // 2
    while size:
        has = np.flatnonzero(lengths & size)
        rows.append(has)
        sizes.append(np.full(len(has), size))
        size //= 2
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return row[order], np.concatenate(sizes)[order]


def pack(df: DataFrame, vocabulary: Vocabulary, longest: int = 4096, end_id: int = 2, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, packed ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def work() -> Callable:
        encoder = Encoder(vocabulary)

        def step(batch: pa.RecordBatch) -> Iterator[tuple]:
            for part, ids, offsets in encoder.encode(batch.column(text)):
                lengths = np.diff(offsets)
                closed = np.full(len(ids) + len(lengths), end_id, np.uint32)
                closed[runs_of(lengths, offsets[:-1] + np.arange(len(lengths)))] = ids
                row, size = binary_pieces(lengths + 1, longest)
                ends = np.cumsum(size)
                start = ends - size - (offsets[:-1] + np.arange(len(lengths)))[row]
                yield part.first + row, {"start": pa.array(start), "length": pa.array(size), "doc_tokens": pa.array((lengths + 1)[row]),
                                         "ids": binary_column(closed, np.concatenate([[0], ends]))}

        return step

    pieces = map_rows(df.select(key, text), [key], "start long, length long, doc_tokens long, ids binary", work)
    return pieces.select(key, "start", "length", "ids", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))


def packing_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    return pack(documents, vocabulary).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                              "sequence_id", "offset")
