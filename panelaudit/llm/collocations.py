"""Phrases whose words occur together more often than their parts suggest, by language.

Only the longest windows are counted: each word with up to four that follow it in its
piece of text, padded with nulls.  A ``ROLLUP`` over the five word columns then sums
those counts to every shorter phrase, so no text is cut into phrases of each length.

A phrase can be frequent only if its words, pairs and triples are.  Those are counted
first, as hashes, and a window ends before the first word that would make an infrequent
one.  No frequent phrase loses an occurrence that way.  The frequent hashes travel as
filters that grow with their number up to ``MOST_SLOTS`` bits; a fuller filter lets more
windows grow long, which costs time and changes no result.

A null text has no words and a null language counts as ``und``.  Repeated rows count each
time.  An empty table has no phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.llm import filters
from panelaudit.llm.byte_pairs import binary_column
from panelaudit.llm.text_arrays import Slice, mix, runs_of, slices
from panelaudit.sources.storage import written

LONGEST = 5
MOST_SLOTS = 1 << 31
_PARTS = [f"w{i}" for i in range(1, LONGEST + 1)]
_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?\n\x0b\x0c\r"]] = True  # the bytes that end a piece
_SEPARATORS = _STOPS.copy()
_SEPARATORS[[9, 32]] = True
_UPPER = np.zeros(256, np.uint8)
_UPPER[65:91] = 32
_NEXT = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The words of a slice: places, row, hash within the row's language, and whether the next word is in the same piece."""

    def __init__(self, part: Slice, languages: pa.Array):
        self.part = part
        self.starts, self.ends, firsts = part.words(_SEPARATORS)
        self.rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        seeds = np.array([zlib.crc32(x.encode()) for x in languages.to_pylist()], np.uint64)
        self.hashes = mix(part.byte_hashes(self.starts, self.ends, lower=True) + mix(seeds)[self.rows])
        stops = np.cumsum(_STOPS[part.data])[self.starts]
        self.joined = (stops[1:] == stops[:-1]) & (self.rows[1:] == self.rows[:-1])

    def runs(self, size: int) -> np.ndarray:
        """A hash of each run of ``size`` words."""
        out = self.hashes
        for k in range(1, size):
            out = mix(out[:-1] * _NEXT + self.hashes[k:])
        return out

    def linked(self, known: np.ndarray) -> np.ndarray:
        """Whether each word and the next one are a frequent pair of one piece."""
        return self.joined & filters.holds(known, self.runs(2))

    def texts(self) -> pa.DictionaryArray:
        """The words with A-Z lower-cased, each distinct one stored once."""
        lengths = self.ends - self.starts
        letters = self.part.data[runs_of(lengths, self.starts)]
        return binary_column(letters | _UPPER[letters], np.concatenate([[0], np.cumsum(lengths)]), pa.string()).dictionary_encode()


def _words_of(batch: pa.RecordBatch) -> Iterator[tuple[_Words, pa.Array]]:
    languages = pc.fill_null(batch.column("lang"), "und")
    for part in slices(batch.column("text")):
        own = languages.slice(part.first, part.last - part.first)
        yield _Words(part, own), own


def _frequent(documents: DataFrame, least: int, hashes_of: Callable[[_Words], np.ndarray]) -> np.ndarray:
    """A filter of the hashes that occur ``least`` times or more."""
    def tally(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for words, _ in _words_of(batch):
                hashes, counts = np.unique(hashes_of(words), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])

    counted = documents.select("text", "lang").mapInArrow(tally, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    found = written(counted.filter(F.col("n") >= least).select("hash"), "frequent")
    return filters.build(found, min(MOST_SLOTS, max(1 << 16, 1 << (32 * found.count()).bit_length())))


def _shifted(values: np.ndarray, by: int, length: int, fill: int) -> np.ndarray:
    """``values`` moved ``by`` places to the front, padded to ``length``."""
    return np.concatenate([values[by:], np.full(length, fill, values.dtype)])[:length]


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``n``: each frequent phrase, and per language all words as size 0."""
    short = _frequent(documents, least, lambda words: np.concatenate([words.hashes, words.runs(2)[words.joined]]))

    def triples(words: _Words) -> np.ndarray:
        linked = words.linked(short)
        return words.runs(3)[linked[:-1] & linked[1:]]

    known = _frequent(documents, least, triples)

    def windows(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for words, languages in _words_of(batch):
                texts, count = words.texts(), len(words.hashes)
                ids = np.where(filters.holds(short, words.hashes), texts.indices.to_numpy(), -1).astype(np.int32)
                pair = words.linked(short)
                triple = pair[:-1] & pair[1:] & filters.holds(known, words.runs(3))
                columns, grows, language = [ids], np.ones(count, bool), languages.dictionary_encode()
                for k in range(1, LONGEST):
                    grows = grows & (_shifted(pair, 0, count, 0) if k == 1 else _shifted(triple, k - 2, count, 0))
                    columns.append(np.where(grows, _shifted(ids, k, count, -1), np.int32(-1)))
                table = pa.table([language.indices.to_numpy()[words.rows], *columns], ["lang", *_PARTS])
                distinct = table.group_by(table.column_names).aggregate([([], "count_all")]).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [language.dictionary.take(distinct["lang"].combine_chunks()),
                     *(texts.dictionary.take(pc.if_else(pc.less(distinct[p], 0), None, distinct[p]).combine_chunks()) for p in _PARTS),
                     distinct["count_all"].combine_chunks()], ["lang", *_PARTS, "n"])

    schema = "lang string, " + "".join(f"{p} string, " for p in _PARTS) + "n long"
    longest = documents.select("text", "lang").mapInArrow(windows, schema).groupBy("lang", *_PARTS).agg(F.sum("n").alias("n"))
    size = F.lit(LONGEST) - F.length(F.regexp_replace(F.bin(F.grouping_id()), "0", ""))  # each column summed over sets a bit
    summed = longest.rollup("lang", *_PARTS).agg(F.sum("n").alias("n"), size.alias("size"))
    last = F.coalesce(*(F.when(F.col("size") == k, F.col(p).isNotNull()) for k, p in enumerate(_PARTS, 1)))
    return summed.filter((F.col("size") == 0) | (last & (F.col("n") >= least))).select("lang", F.concat_ws(" ", *_PARTS).alias("phrase"), "size", "n")


def collocations(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words in each language, by how far they exceed what their parts suggest.

    A phrase with count ``a`` among ``n`` words is cut into two parts with counts ``l``
    and ``r`` where ``1000 * a * n / (l * r)``, rounded down, is lowest.  That is its
    ``score``.  A phrase that always occurs inside the same longer one is left out.
    """
    counts = written(phrase_counts(documents, least), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.filter("size > 1").withColumn("words", words)

    def part(start: str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")

    def count_of(name: str, alias: str) -> DataFrame:
        return counts.filter("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(alias))

    longer = (phrases.filter("size > 2").select("lang", "n", F.explode(F.array(part("1", "size - 1"), part("2", "size - 1"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = phrases.join(longer, ["lang", "phrase"], "left").filter("longer is null or longer < n")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", part("1", "cut").alias("head"), part("cut + 1", "size - cut").alias("tail"))
    totals = counts.filter("size = 0").select("lang", "n")
    wide = "cast({} as decimal(15, 0))".format
    score = f"(1000 * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})"
    scored = (cuts.join(count_of("head", "l"), ["lang", "head"]).join(count_of("tail", "r"), ["lang", "tail"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(score).alias("score"), "cut", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
