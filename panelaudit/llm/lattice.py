"""Document likelihood under a subword unigram model that sums over all segmentations.

The pieces are those of an existing subword vocabulary, weighted by its scores (see
``piece_weights``).  A word's probability is the sum over all ways to cut it into pieces, by
a forward recursion in log space.  No piece spans two stretches of ``STRETCH`` bytes of one
word, so a word of any length takes bounded memory and time in proportion.  A word of the training documents is also one piece by
itself, weighted by its count less ``DISCOUNT``; what the discounts free goes to the
subword pieces.  A document's probability is the product over its words and one end, and
the probabilities of all texts add up to at most one.

Word counts cover all training documents and stay in Spark.  The ``COMMON_WORDS`` most
frequent words travel with the tasks (a fixed bound), which takes the hot keys out of
the join that looks up the others.

A null text counts as empty: one end, no words.  Repeated rows are scored each for itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.llm.byte_pairs import map_rows
from panelaudit.llm.text_arrays import Slice, mix, range_hashes, runs_of, slices
from panelaudit.llm.words import count_words
from panelaudit.sources.storage import written

COMMON_WORDS = 250_000
FOLDS, HELD_OUT_FOLD = 7, 2
END = 0.25  # chance that a word ends after a piece
STRETCH = 256
GROUP_BYTES = 100_000  # of stretches that are scored at once
DISCOUNT = 0.75
_BEGIN = "▁".encode()
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def piece_weights(scores: np.ndarray) -> np.ndarray:
    """Log probability of each piece from the scores of its vocabulary.

    A unigram vocabulary's scores are log probabilities already.  Those of a byte-pair
    vocabulary are whole numbers that fall with the order of the merges, which is about the
    order of frequency; by Zipf's law a piece's probability falls with its rank.
    """
    log_p = scores
    if (scores == np.floor(scores)).all():
        rank = np.empty(len(scores))
        rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
        log_p = -np.log(rank)
    return log_p - np.logaddexp.reduce(log_p)


class Lattice:
    """Piece probabilities and the recursion over all segmentations of a word."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        lengths = np.array([*map(len, pieces)])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(lengths)
        keys = mix(range_hashes(_BYTES[data], ends - lengths, ends))
        self.longest = int(lengths.max())
        order = np.argsort(keys)
        self.keys, self.piece = keys[order], order
        self.log_p, self.log_end = np.asarray(log_p) + np.log(1 - END), float(np.log(END))

    @classmethod
    def load(cls, path: str) -> Lattice:
        """The pieces of a sentencepiece vocabulary; its byte pieces make every text possible."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces: dict[bytes, float] = {}
        lowest = min(map(model.get_score, range(model.get_piece_size())))
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                pieces.setdefault(bytes([int(model.id_to_piece(i)[3:5], 16)]), lowest - 1)  # only for what no other piece spells
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[model.id_to_piece(i).encode()] = model.get_score(i)
        return cls([*pieces], piece_weights(np.array([*pieces.values()])))

    def _arcs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Piece that ends before each byte position with each length, -1 if none; row p holds ends at p + 1."""
        arcs = np.full((len(data), self.longest), -1, np.int32)
        values = _BYTES[data]
        begin = np.repeat(offsets[:-1], np.diff(offsets))
        at = np.arange(len(data))
        for length in range(1, self.longest + 1):
            fits = at[at + 1 - length >= begin]
            if not len(fits):
                break
            keys = mix(range_hashes(values, fits + 1 - length, fits + 1))
            where = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[where] == keys
            arcs[fits[hit], length - 1] = self.piece[where[hit]]
        return arcs

    def _forward(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log probability of all segmentations up to each byte, row by row of equal progress."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begin, left = offsets[:-1][order], -lengths[order]
        reach = np.full(len(scores) + 1, -np.inf)
        back = np.arange(1, self.longest + 1)
        for t in range(int(lengths.max(initial=0))):
            now = begin[:np.searchsorted(left, -t, "left")] + t
            before = now[:, None] - back  # the byte that a piece follows; one before the word's start is the start itself
            start = (now - t)[:, None] - 1
            paths = scores[now] + np.where(before == start, 0.0, np.where(before > start, reach[before], -np.inf))
            most = np.maximum(paths.max(1), -1e300)  # finite, so impossible prefixes stay at minus infinity
            with np.errstate(divide="ignore"):
                reach[now] = most + np.log(np.exp(paths - most[:, None]).sum(1))
        return reach[:-1]

    def _stretches(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log probability of each stretch of ``data`` over all its segmentations."""
        log_p, out, first = np.append(self.log_p, -np.inf), np.zeros(len(bounds) - 1), 0
        while first < len(out):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + GROUP_BYTES, "right")) - 1)
            offsets = bounds[first:last + 1] - bounds[first]
            out[first:last] = self._forward(log_p[self._arcs(data[bounds[first]:bounds[last]], offsets)], offsets)[offsets[1:] - 1]
            first = last
        return out

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Natural log probability of each word, with its end, over all its segmentations."""
        out = np.zeros(len(words))
        for part in slices(words):
            lengths = np.diff(part.offsets)
            offsets = np.concatenate([[0], np.cumsum(lengths + len(_BEGIN))])
            data = np.empty(offsets[-1], np.uint8)  # each word behind the sign that begins a word
            for i, b in enumerate(_BEGIN):
                data[offsets[:-1] + i] = b
            data[runs_of(lengths, offsets[:-1] + len(_BEGIN))] = part.data
            counts = -(-np.diff(offsets) // STRETCH)
            begins = STRETCH * runs_of(counts, np.zeros(len(counts), np.int64)) + np.repeat(offsets[:-1], counts)
            scores = self._stretches(data, np.append(begins, offsets[-1]))
            out[part.first:part.last] = np.add.reduceat(scores, np.cumsum(counts) - counts)
        return out + self.log_end


def _score_words(words: DataFrame, lattice: Lattice, tokens: int, distinct: int) -> DataFrame:
    """``key``, ``count`` and ``log_p`` (log10) of each word."""
    def score(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            whole = np.log(np.maximum(batch.column(2).to_numpy() - DISCOUNT, 1e-300))
            parts = lattice.word_scores(batch.column(1)) + np.log(DISCOUNT * max(distinct, 1))
            log_p = (np.logaddexp(whole, parts) - np.log(max(tokens, 1))) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(log_p)], ["key", "count", "log_p"])

    return words.select("key", "word", "count").mapInArrow(score, "key long, count long, log_p double")


def score_documents(documents: DataFrame, lattice: Lattice, key: str = "doc_id") -> DataFrame:
    """Per document: fold, token counts, add-one unigram score and lattice score (both log10 of the text)."""
    held_out = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    docs = documents.select(F.col(key).alias("doc_id"), "text", held_out.alias("held_out"), F.monotonically_increasing_id().alias("row"))
    counted = written(count_words(docs.select("text", (~F.col("held_out")).alias("counts")), lower=True), "words")
    ends = docs.filter("not held_out").count()
    total, distinct = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    tokens, vocabulary = total + ends, distinct + (ends > 0)
    words = written(_score_words(counted, lattice, tokens, distinct), "word-scores")
    common = words.orderBy(F.desc("count"), "key").limit(COMMON_WORDS).toPandas().sort_values("key")
    keys, counts, log_p = common["key"].to_numpy(np.int64), common["count"].to_numpy(np.int64), common["log_p"].to_numpy(float)
    scale = np.log10(tokens + vocabulary + 1)
    end = {"known": int(ends > 0), "base": float(np.log10(ends + 1) - scale), "score": float(np.log10(max(ends, DISCOUNT) / max(tokens, 1)))}

    def work() -> Callable:
        def step(batch: pa.RecordBatch) -> Iterator[tuple]:
            for part in slices(batch.column("text")):
                yield from _score_slice(part, keys, counts, log_p, scale, end)

        return step

    parts = map_rows(docs, ["row", "doc_id", "held_out"], "key long, n int, n_tokens long, n_known long, base_score double, score double", work)
    found = parts.join(words.withColumnRenamed("count", "c"), "key", "left")
    n, known = F.col("n"), F.coalesce(F.col("c"), F.lit(0))
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(known > 0, n).otherwise(0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + n * (F.log10(known + 1) - F.lit(float(scale)))).alias("base_score"),
        F.sum(F.col("score") + F.when(n > 0, n * F.col("log_p")).otherwise(0.0)).alias("score")).drop("row")


def _score_slice(part: Slice, keys: np.ndarray, counts: np.ndarray, log_p: np.ndarray, scale: float, end: dict) -> Iterator[tuple]:
    """One row per document with what its common words and its end add, and one per other distinct word to look up."""
    rows = part.last - part.first
    starts, ends, first = part.words()
    words = part.byte_hashes(starts, ends, lower=True).view(np.int64)
    row = np.repeat(np.arange(rows), np.diff(first))
    at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
    common = keys[at] == words if len(keys) else np.zeros(len(words), bool)
    c, hit = counts[at[common]], row[common]
    total = np.diff(first) + 1
    yield np.arange(part.first, part.last), {
        "key": pa.array(mix(np.arange(part.first, part.last, dtype=np.uint64) + np.uint64(len(words))).view(np.int64)), "n": pa.array(np.zeros(rows, np.int32)),
        "n_tokens": pa.array(total), "n_known": pa.array(np.bincount(hit[c > 0], minlength=rows) + end["known"]),
        "base_score": pa.array(np.bincount(hit, np.log10(c + 1) - scale, rows) + end["base"]),
        "score": pa.array(np.bincount(hit, log_p[at[common]], rows) + end["score"])}
    rare, rare_row = words[~common], row[~common]
    order = np.lexsort((rare, rare_row))
    rare, rare_row = rare[order], rare_row[order]
    new = np.ones(len(rare), bool)
    new[1:] = (rare[1:] != rare[:-1]) | (rare_row[1:] != rare_row[:-1])
    at = np.flatnonzero(new)
    none = np.zeros(len(at))
    yield part.first + rare_row[at], {
        "key": pa.array(rare[at]), "n": pa.array(np.diff(at, append=len(rare)).astype(np.int32)), "n_tokens": pa.array(none.astype(np.int64)),
        "n_known": pa.array(none.astype(np.int64)), "base_score": pa.array(none), "score": pa.array(none)}
