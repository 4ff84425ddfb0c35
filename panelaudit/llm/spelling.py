"""Spelling variants: words one letter apart, grouped under their most frequent form.

Two words are near if they differ by one added, removed or replaced letter.  Words of each
length lie in a k-d tree over their letter counts (``letter_trees``).  A tree over a
bounded sample only decides how all words are dealt out to Spark groups; each group then
holds the words of one box and those of other boxes that may be near one of them, and
finds the near pairs in a tree of its own.  Only a count and the best form of each word
leave a group, never the pairs.

Words are compared by code point.  Null words are left out, repeated ones count together,
and an empty table has no variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.llm.letter_trees import LetterTree, letters_of, one_edit_apart
from panelaudit.sources.storage import written

SAMPLE = 200_000  # words that decide how all words are dealt out
GROUP = 20_000  # words a group is meant to hold
LEAF = 32
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``: each run of Latin letters in a text, with A-Z lower-cased; a null text has none."""
    runs = F.regexp_extract_all("text", F.lit("([A-Za-zÀ-ÿ]+)"), F.lit(1))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length, the places of its words in the list, and their letters."""
    lengths = np.array([*map(len, words)], np.int64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, letters_of([words[i] for i in at], length)


def _dealt(words: DataFrame) -> DataFrame:
    """Every word once in the group of its own box (``home``) and once in each group that may hold a near word."""
    count = words.count()
    share = min(1.0, SAMPLE / max(count, 1))
    sample = [r.word for r in words.select("word").sample(share, seed=11).collect()]
    trees = {length: LetterTree(letters, max(1, round(GROUP * share)), open_boxes=True) for length, _, letters in _by_length(sample)}

    def deal(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for length, at, letters in _by_length(batch.column("word").to_pylist()):
                for size, budget, home in ((length, 0, True), (length, 2, False), (length + 1, 1, False)):
                    row, box = np.arange(len(at)), np.zeros(len(at), np.int64)
                    if size in trees:
                        row, box = trees[size].leaves(trees[size].bits_of(letters), budget)
                    own = batch.take(pa.array(at[row]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), size)), pa.array(box), pa.array(np.full(len(row), home)), *own.columns],
                                                     ["size", "box", "home", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "size long, box long, home boolean, word string, n long")


def _near_in_group(group: pa.Table) -> pa.Table:
    """``n_near`` and the best near word of each word that has any within the group."""
    words, n, home = group["word"].to_pylist(), group["n"].to_numpy(), group["home"].to_numpy()
    lengths = np.array([*map(len, words)], np.int64)
    size = group["size"][0].as_py()
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    own = np.flatnonzero(home)
    if len(own):
        held = letters_of([words[i] for i in own], size)
        tree = LetterTree(held, LEAF)
        for length, budget in ((size, 2), (size - 1, 1)):
            asking = np.flatnonzero(~home & (lengths == length))
            letters = letters_of([words[i] for i in asking], length)
            for row, member in tree.within(letters, budget):
                true = one_edit_apart(letters[row], held[member])
                a, b = asking[row[true]], own[member[true]]
                for x, y in ((a, b), (b, a))[:1 if length == size else 2]:  # words of one length ask for each other
                    near += np.bincount(x, minlength=len(near))
                    np.minimum.at(best, x, rank[y])
    found = np.flatnonzero(near)
    form = order[best[found]]
    return pa.table({"word": pa.array([words[i] for i in found], pa.string()), "n_near": pa.array(near[found]),
                     "form": pa.array([words[i] for i in form], pa.string()), "form_n": pa.array(n[form])})


def _with_roots(words: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.

    A form is at least twice as frequent as its word, so chains are short; every round
    doubles the steps taken.
    """
    links = written(words.filter("form is not null").select("word", F.col("form").alias("root")), "links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
        links = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Each word of ``shortest`` letters or more that occurs ``least`` times or more, with its variants.

    ``words`` has one row per occurrence.  ``form`` is the near word with the largest count
    (the smallest of equals) if it occurs ``ratio`` times as often, else null, and
    ``form_n`` its count.  ``root`` is the last form reached from the word.
    """
    counted = written(words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least), "words")
    found = _dealt(counted).groupBy("size", "box").applyInArrow(_near_in_group, "word string, n_near long, form string, form_n long")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    variants = written(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n")), "variants")
    return _with_roots(variants).select("word", "form", "root", "n", "n_near", "form_n")
