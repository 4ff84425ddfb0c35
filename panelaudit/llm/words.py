"""The distinct words of a corpus, counted by Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.llm.text_arrays import LOWER, runs_of, slices


def count_words(df: DataFrame, lower: bool = False) -> DataFrame:
    """``key`` (a hash), ``word`` and its ``count`` in the rows where ``counts`` is true, for every distinct word of ``text``."""
    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            known: list[tuple] = []
            counted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for part in slices(batch.column(0)):
                starts, ends, first = part.words()
                keys, where, inverse = np.unique(part.byte_hashes(starts, ends, lower=lower), return_index=True, return_inverse=True)
                counts = np.bincount(inverse, np.repeat(counted[part.first:part.last], np.diff(first)), len(keys)).astype(np.int64)
                lengths = (ends - starts)[where]
                letters = part.data[runs_of(lengths, starts[where])]
                known.append((keys, counts, lengths, LOWER[letters] if lower else letters))
            if not known:
                continue
            keys, counts, lengths, data = map(np.concatenate, zip(*known))
            unique, where, inverse = np.unique(keys, return_index=True, return_inverse=True)
            begin = np.cumsum(lengths) - lengths
            offsets = np.concatenate([[0], np.cumsum(lengths[where])])
            words = pa.Array.from_buffers(pa.binary(), len(unique), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[runs_of(lengths[where], begin[where])])])
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), words, pa.array(np.bincount(inverse, counts, len(unique)).astype(np.int64))], ["key", "word", "count"])

    found = df.select("text", "counts").mapInArrow(tasks, "key long, word binary, count long")
    return found.groupBy("key").agg(F.first("word").alias("word"), F.sum("count").alias("count"))
