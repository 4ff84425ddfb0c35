"""Collocations against a direct count of every phrase, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from panelaudit.llm.collocations import collocations


def expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i:i + k]]}
        scored = []
        for p in set(found) - inside:
            score, cut = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_equals_a_direct_count(spark):
    rng = random.Random(13)
    words = ["a", "B", "c", "é", "É", "漢字", "😀", "the", "The", "x" * 300, "\xa0"]
    fixed = ["new york city hall now", "to be or not", "a a a a a a a"]
    marks = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "!?", "\r\n"]
    rows = [("en", None), (None, ""), ("", " . , "), ("en", "a")]
    for _ in range(400):
        text = "".join(rng.choice([*words, *fixed]) + rng.choice(marks) for _ in range(rng.randint(0, 30)))
        rows.append((rng.choice(["en", "en", "de", None, "und", ""]), text))
    rows += rows[-30:]  # repeated rows
    docs = spark.createDataFrame([(l, t, "clash", 1) for l, t in rows], "lang string, text string, phrase string, n int").repartition(4)
    for least, top in ((3, 10_000), (12, 40)):
        got = sorted(tuple(r) for r in collocations(docs, least, top).collect())
        assert len(got) > 50 and got == expected(rows, least, top)


def test_one_long_text_without_pieces(spark):
    text = "one two three " * 60_000
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    assert [tuple(r) for r in collocations(docs).collect()] == expected([("en", text)], 100, 2000)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations(empty).count() == 0
