"""Quality rules: word statistics and a character n-gram perplexity band per language.

A word is read as its characters between two spaces.  Spark counts all runs of four
characters over the distinct words of the corpus; from the counts a modified Kneser-Ney
model is estimated, as tables that grow with the corpus and stay in Spark.  Each distinct
word counts once, so a line that is repeated everywhere doesn't pass as language.  A
document's score is that of its words, and a word's that of its runs.  The ``COMMON_WORDS``
and ``COMMON_RUNS`` most frequent ones travel with the tasks (fixed bounds), the others
are looked up by joins.

A document's perplexity per character must lie in
its language's band: the language's median plus or minus a number of robust standard
deviations of the log perplexity, more for short texts, whose perplexity varies more.
Text made of common words alone falls below the band, and text of unusual words above it.

Documents without a language form a group with a band of its own.  Where fewer than
``MIN_BAND_DOCUMENTS`` documents of a language pass the base rules, there is no band to
hold them against, and those that pass are kept.  A null text counts as empty; it fails
the base rules.  Repeated rows are judged each for itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.llm.byte_pairs import map_rows
from panelaudit.llm.text_arrays import Slice, mix, range_hashes, runs_of, slices
from panelaudit.llm.words import count_words
from panelaudit.sources.storage import written

ORDER = 4
COMMON_WORDS = 250_000
COMMON_RUNS = 1_000_000
MIN_WORDS = 20
REPEATED_WINDOW = 8
MAX_REPEATED_PERCENT = 30
BAND_WIDTH = 1.25  # robust standard deviations on either side of a language's median
SHORT_TEXT = 8000  # characters at which a text's own variation doubles the variance between texts
MIN_BAND_DOCUMENTS = 50  # fewer don't show how far a language's perplexity spreads
SYMBOLS = b"#*$%&|<>"
CHARACTERS = 0x110000  # of Unicode
_BITS = 21  # of a character in a history
_SPACE = 32
_LEADING = np.array([0, 0x7F, 0x1F, 0x0F, 0x07])  # bits of a character's first byte, by its number of bytes
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def word_runs(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a slice with one word per row: the three characters before, packed, and the next; and each word's number of runs."""
    starts = np.flatnonzero((part.data & 0xC0) != 0x80)
    widths = np.minimum(np.diff(starts, append=len(part.data)), 4)
    characters = part.data[starts] & _LEADING[widths]
    for i in range(1, 4):
        longer = np.flatnonzero(widths > i)
        characters[longer] = characters[longer] << 6 | (part.data[starts[longer] + i] & 0x3F)
    lengths = np.diff(np.searchsorted(starts, part.offsets))
    begins = np.cumsum(lengths + ORDER) - lengths - 1  # of each word, behind three spaces and before one
    text = np.full(lengths.sum() + ORDER * len(lengths), _SPACE)
    text[runs_of(lengths, begins)] = characters
    at = runs_of(lengths + 1, begins)
    return text[at - 3] << 2 * _BITS | text[at - 2] << _BITS | text[at - 1], text[at], lengths + 1


def count_runs(words: DataFrame) -> DataFrame:
    """``history`` (three characters), the ``symbol`` after it and their count ``n`` over all rows of ``word``."""
    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in slices(batch.column(0)):
                history, symbol, _ = word_runs(part)
                order = np.lexsort((symbol, history))
                history, symbol = history[order], symbol[order]
                first = np.flatnonzero((np.diff(history, prepend=-1) != 0) | (np.diff(symbol, prepend=-1) != 0))
                yield pa.RecordBatch.from_arrays([pa.array(history[first]), pa.array(symbol[first]), pa.array(np.diff(first, append=len(order)))],
                                                 ["history", "symbol", "n"])

    found = words.select("word").mapInArrow(tasks, "history long, symbol long, n long")
    return found.groupBy("history", "symbol").agg(F.sum("n").alias("n"))


def _discounts(runs: DataFrame) -> list[float]:
    """What to take from runs seen once, twice, and three times or more."""
    of = dict.fromkeys(range(1, 5), 0) | {r["n"]: r["count"] for r in runs.filter("n <= 4").groupBy("n").count().collect()}
    y = of[1] / max(1, of[1] + 2 * of[2])
    return [min(max(k - (k + 1) * y * of[k + 1] / of[k], 0.1), k - 0.1) if of[k] else 0.5 for k in (1, 2, 3)]


def estimate(runs: DataFrame) -> list[DataFrame]:
    """Modified Kneser-Ney tables, the longest histories first.

    Each has ``history``, ``symbol``, their count ``n``, the symbol's probability ``p`` after the history, and
    the history's ``weight``: a symbol that never follows it has ``weight`` times its
    probability after the shorter history.  Without history, a character that never occurs
    has ``weight`` divided by the number of characters.
    """
    levels = [runs]
    for length in range(ORDER - 2, -1, -1):  # shorter runs count the different characters before them
        shorter = F.col("history").bitwiseAND((1 << _BITS * length) - 1).alias("history")
        levels.append(levels[-1].groupBy(shorter, "symbol").agg(F.count("*").alias("n")))
    found: list[DataFrame] = []
    after = Window.partitionBy("history")  # at most one row for each character
    for length, level in enumerate(reversed(levels)):
        taken = F.element_at(F.array(*map(F.lit, _discounts(level))), F.least("n", F.lit(3)).cast("int"))
        rows = level.withColumn("taken", taken).withColumns({"total": F.sum("n").over(after), "weight": F.sum("taken").over(after) / F.sum("n").over(after)})
        if found:
            lower = found[-1].select(F.col("history").alias("shorter"), "symbol", F.col("p").alias("base"))
            rows = rows.withColumn("shorter", F.col("history").bitwiseAND((1 << _BITS * (length - 1)) - 1)).join(lower, ["shorter", "symbol"])
        else:
            rows = rows.withColumn("base", F.lit(1 / CHARACTERS))
        found.append(rows.select("history", "symbol", ((F.col("n") - F.col("taken")) / F.col("total") + F.col("weight") * F.col("base")).alias("p"), "weight", "n"))
    return found[::-1]


def _most_frequent(table: DataFrame, count: str, most: int) -> pd.DataFrame:
    """The rows with the highest counts, ``most`` at the utmost; rows of equal count come together or not at all."""
    sizes = table.groupBy(count).agg(F.count("*").alias("rows")).toPandas().sort_values(count, ascending=False)  # one row per different count
    fitting = sizes[count][sizes["rows"].cumsum() <= most]
    return table.filter(F.col(count) >= int(fitting.min()) if len(fitting) else F.lit(False)).toPandas()


def score_words(words: DataFrame, model: DataFrame) -> DataFrame:
    """``key``, ``count`` and ``log_p`` (log10 of the probability of its characters and end) of each word."""
    common = _most_frequent(model, "n", COMMON_RUNS).sort_values(["history", "symbol"])
    histories, at = np.unique(common["history"].to_numpy(np.int64), return_inverse=True)
    codes, log_p = at << _BITS | common["symbol"].to_numpy(np.int64), np.log10(common["p"].to_numpy(float))

    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in slices(batch.column(2)):
                history, symbol, counts = word_runs(part)
                word = np.repeat(np.arange(len(counts)), counts)
                near = np.minimum(np.searchsorted(histories, history), max(len(histories) - 1, 0))
                code = near << _BITS | symbol
                at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
                known = (histories[near] == history) & (codes[at] == code) if len(codes) else np.zeros(len(code), bool)
                other = np.flatnonzero(~known)
                rows = np.concatenate([np.arange(len(counts)), word[other]]) + part.first
                sums = np.concatenate([np.bincount(word[known], log_p[at[known]], len(counts)), np.zeros(len(other))])
                look_up = np.arange(len(rows)) < len(counts)  # no run to look up in a word's own row
                runs = [pa.array(np.concatenate([np.zeros(len(counts), np.int64), v[other]]), mask=look_up) for v in (history, symbol)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), *runs, pa.array(sums)],
                                                 ["key", "count", "history", "symbol", "log_p"])

    parts = written(words.select("key", "count", "word").mapInArrow(tasks, "key long, count long, history long, symbol long, log_p double"), "quality-word-runs")
    others = parts.filter("history is not null").select("key", "history", "symbol").join(model, ["history", "symbol"])
    others = others.groupBy("key").agg(F.sum(F.log10("p")).alias("others"))
    return parts.filter("history is null").join(others, "key", "left").select("key", "count", (F.col("log_p") + F.coalesce("others", F.lit(0.0))).alias("log_p"))


def word_statistics(part: Slice) -> dict[str, np.ndarray]:
    """Counts per row of a slice: words, their characters, symbols, repeated lines and repeated words."""
    rows = len(part.offsets) - 1
    starts, ends, first = part.words()
    total = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum((part.data & 0xC0) != 0x80, out=total[1:])
    lengths = total[ends] - total[starts]
    chars = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=chars[1:])
    np.cumsum(_IS_SYMBOL[part.data], out=total[1:])
    symbols = total[part.offsets]

    # lines: cut after each line break and between rows; those with a word are compared within their row
    cuts = np.unique(np.concatenate([part.offsets, np.flatnonzero(part.data == 10) + 1]))
    line_starts, line_ends = cuts[:-1], cuts[1:].copy()
    broken = part.data[line_ends - 1] == 10 if len(line_ends) else np.zeros(0, bool)
    line_ends[broken] -= 1
    with_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    row_of = np.searchsorted(part.offsets, line_starts, "right") - 1
    keys = mix(part.byte_hashes(line_starts, line_ends) + row_of.astype(np.uint64))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False

    # words of windows that occur twice or more in their row
    hashes = part.byte_hashes(starts, ends)
    windows = np.maximum(np.diff(first) - REPEATED_WINDOW + 1, 0)
    at = runs_of(windows, first[:-1])
    keys = mix(range_hashes(hashes, at, at + REPEATED_WINDOW) + np.repeat(np.arange(rows), windows).astype(np.uint64))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(twice):
        hit = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        np.add.at(covered, hit, 1)
        np.add.at(covered, hit + REPEATED_WINDOW, -1)
    repeated = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(np.cumsum(covered[:-1]) > 0, out=repeated[1:])
    return {"n_words": np.diff(first), "word_chars": np.diff(chars[first]), "n_symbols": np.diff(symbols),
            "n_dup_lines": np.bincount(row_of[again], minlength=rows), "n_repeat_words": np.diff(repeated[first])}


def _score_slice(part: Slice, keys: np.ndarray, log_p: np.ndarray) -> Iterator[tuple]:
    """One row per document with its statistics and what its common words add, and one per other distinct word to look up."""
    rows = part.last - part.first
    found = word_statistics(part)
    starts, ends, first = part.words()
    words = part.byte_hashes(starts, ends).view(np.int64)
    row = np.repeat(np.arange(rows), np.diff(first))
    at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
    common = keys[at] == words if len(keys) else np.zeros(len(words), bool)
    found |= {"n_runs": found["n_words"] + found["word_chars"], "key": np.zeros(rows, np.int64), "n": np.zeros(rows, np.int64)}
    yield np.arange(part.first, part.last), {k: pa.array(v.astype(np.int64)) for k, v in found.items()} | {"log_p": pa.array(np.bincount(row[common], log_p[at[common]], rows))}
    rare, rare_row = words[~common], row[~common]
    order = np.lexsort((rare, rare_row))
    rare, rare_row = rare[order], rare_row[order]
    at = np.flatnonzero((np.diff(rare_row, prepend=-1) != 0) | (np.diff(rare, prepend=0) != 0))
    none = pa.array(np.zeros(len(at), np.int64))
    yield part.first + rare_row[at], dict.fromkeys(found, none) | {"key": pa.array(rare[at]), "n": pa.array(np.diff(at, append=len(rare))), "log_p": pa.array(np.zeros(len(at)))}


def measure(df: DataFrame, words: DataFrame, kept: list[str]) -> DataFrame:
    """``kept`` columns, word statistics and ``log_perplexity`` (log10 per character; null without words) of each row's ``text``."""
    common = _most_frequent(words, "count", COMMON_WORDS).sort_values("key")
    keys, log_p = common["key"].to_numpy(np.int64), common["log_p"].to_numpy(float)

    def work() -> Callable:
        def step(batch: pa.RecordBatch) -> Iterator[tuple]:
            for part in slices(batch.column("text")):
                yield from _score_slice(part, keys, log_p)

        return step

    rows = df.select(*kept, "text", F.monotonically_increasing_id().alias("row"))
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_runs"]
    parts = written(map_rows(rows, ["row", *kept], ", ".join(f"{c} long" for c in [*statistics, "key", "n"]) + ", log_p double", work), "quality-words")
    others = parts.filter("n > 0").select("row", "key", "n").join(words.select("key", F.col("log_p").alias("each")), "key")
    others = others.groupBy("row").agg(F.sum(F.col("n") * F.col("each")).alias("others"))
    mean = -(F.col("log_p") + F.coalesce("others", F.lit(0.0))) / F.nullif("n_runs", F.lit(0))
    return parts.filter("n = 0").join(others, "row", "left").select(*kept, *statistics, mean.alias("log_perplexity"))


def base_failed() -> F.Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def perplexity_bands(measured: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """``band_lang``, the ``middle`` of its log perplexity and ``half`` the band's width, from the documents that pass the base rules."""
    rows = measured.filter(~base_failed() & F.col("log_perplexity").isNotNull())
    bands = rows.groupBy(F.col("lang").alias("band_lang")).agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q"), F.count("*").alias("n"))
    spread = F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(1e-3)) / 1.349  # the quartiles of a normal distribution lie that far apart
    return bands.filter(F.col("n") >= MIN_BAND_DOCUMENTS).select("band_lang", F.col("q")[1].alias("middle"), (width * spread).alias("half"))


class Judge:
    """The word scores of a corpus, its measured documents and the perplexity bands of its languages."""

    def __init__(self, documents: DataFrame, width: float = BAND_WIDTH):
        words = written(count_words(documents.select("text", F.lit(True).alias("counts"))), "quality-vocabulary")
        model = written(estimate(written(count_runs(words), "quality-runs"))[0].select("history", "symbol", "n", "p"), "quality-model")
        rows = documents.select("doc_id", "lang", "text", F.xxhash64("text").alias("text_hash"))
        self.measured = written(measure(rows, written(score_words(words, model), "quality-scores"), ["doc_id", "lang", "text_hash"]), "quality")
        self.bands = written(perplexity_bands(self.measured, width), "quality-bands")

    def verdicts(self, measured: DataFrame) -> DataFrame:
        """Measured rows with ``kept``: whether they pass the base rules and lie in their language's band, if it has one."""
        allowed = F.col("half") * F.sqrt(1 + SHORT_TEXT / F.col("n_runs"))
        inside = F.col("half").isNull() | (F.abs(F.col("log_perplexity") - F.col("middle")) <= allowed)
        joined = measured.join(self.bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        return joined.withColumn("kept", ~base_failed() & F.coalesce(inside, F.lit(False)))


def judge(documents: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Per document: word statistics, ``base_failed``, ``kept`` and ``log_perplexity``."""
    judged = Judge(documents, width)
    return judged.verdicts(judged.measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                   base_failed().alias("base_failed"), "kept", "log_perplexity")


def keep_good(documents: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """The documents that pass, with all their columns."""
    judged = Judge(documents, width)
    good = judged.verdicts(judged.measured).filter("kept").select(F.col("doc_id").alias("good_id"), F.col("lang").alias("good_lang"), "text_hash")
    # rows alike in all three have the same verdict
    alike = (F.xxhash64("text") == F.col("text_hash")) & F.col("doc_id").eqNullSafe(F.col("good_id")) & F.col("lang").eqNullSafe(F.col("good_lang"))
    return documents.join(good, alike, "left_semi")
