"""Spelling variants against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from panelaudit.llm import spelling
from panelaudit.llm.letter_trees import LetterTree, letters_of, one_edit_apart


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, shortest=5, least=3, ratio=2):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= shortest and c >= least}
    found, form = {w: [v for v in n if near(w, v)] for w in n}, {}
    for w, others in found.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w] or "", root(w), n[w], len(found[w]), n.get(form[w], 0)) for w in n)


def made_up(rng):
    bases = ["".join(rng.choice("aeinrstéß") for _ in range(rng.randint(4, 11))) for _ in range(40)] + ["x" * 400, "ab" * 150]
    words = []
    for base in bases:
        for _ in range(25):
            i, w = rng.randrange(len(base)), base
            for _ in range(rng.randint(0, 2)):
                w = rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("aeinrstéß") + w[i:], w[:i] + rng.choice("aeinrstéß") + w[i + 1:], w])
            words += [w] * rng.choice([1, 2, 3, 3, 4, 8, 20])
    return [*words, None, None, None, "", "漢字漢字漢", "漢字漢字漢", "漢字漢字漢"]


def test_variants_equal_all_pairs(spark, monkeypatch):
    words = made_up(random.Random(11))
    table = spark.createDataFrame([(w, "clash", 1) for w in words], "word string, form string, n int").repartition(4)
    want = expected(words)
    for group in (spelling.GROUP, 30):  # all words of a length together, and dealt out to many groups
        monkeypatch.setattr(spelling, "GROUP", group)
        got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling.spelling_variants(table).collect())
        assert got == want
    assert sum(w[1] != "" for w in want) > 50 and any(w[2] != w[1] != "" for w in want)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été À-b, C3PO ŒUF"), (2, None), (3, ""), (None, "x")], "doc_id long, text string")
    got = [tuple(r) for r in spelling.document_words(docs).collect()]
    assert got == [(1, "Été"), (1, "À"), (1, "b"), (1, "c"), (1, "po"), (1, "uf"), (None, "x")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_tree_finds_all_edits_of_a_word():
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abcdé") for _ in range(7)) for _ in range(4000)})
    letters = letters_of(words, 7)
    tree = LetterTree(letters, 8)
    pairs = {(int(r), int(m)) for row, member in tree.within(letters[:50], 2) for r, m in zip(row, member) if one_edit_apart(letters[[r]], letters[[m]])[0]}
    assert pairs == {(i, j) for i in range(50) for j in range(len(words)) if np.sum(letters[i] != letters[j]) == 1}
