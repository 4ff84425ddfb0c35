"""Vector search against brute force, and licence scans of pages made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from panelaudit.llm import inner_products, licences


def test_top_products_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1 + i % 3) for _ in range(20)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)]  # ties
    odd = [(400, None), (450, [None] * 20), (500, [math.nan] * 20), (550, [math.inf] * 20), (600, [0.0] * 20)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, score int")
    got = sorted(tuple(r) for r in inner_products.top_products(df, F.col("id") % 50 == 0).collect())
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in df.filter("vec_id < 400 or vec_id = 600").collect()}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_vectors_are_not_broadcast(spark, capsys):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(100)], "vec_id long, embedding array<float>")
    inner_products.top_products(df, F.col("id") % 50 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_repeated_rows_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(9)]
    search = lambda rows: sorted(tuple(r) for r in inner_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0).collect())
    once = search(rows)
    assert len({r[2] for r in once}) == 5 and search([*rows, rows[0], rows[8]]) == once


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in inner_products.top_products(df, F.col("id") % 50 == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert inner_products.top_products(df.filter("vec_id > 5"), F.lit(True)).count() == 0


def test_licences_match_and_inherit(spark):
    pages = [(1, "http://h/a/x.html?q=1", "<p>Released under the MIT License.</p>"), (2, "http://h/a/b/y.html", "<p>nothing</p>"),
             (3, "http://h/c/z.html", None), (4, None, "This work is licensed under the GNU General Public License, version 3."),
             (5, "http://h/a/LICENSE", "Licensed under the Apache License, Version 2.0."), (6, "http://h/a/w.html", ""),
             (7, "http://g", "We license nothing of the sort to anybody here today")]
    got = {r.page_id: (r.licence, r.licence_from) for r in licences.scan(spark.createDataFrame([(*p, 1.0) for p in pages], "page_id long, url string, html string, similarity double")).collect()}
    assert got == {1: ("MIT", "own"), 2: ("Apache-2.0", "h/a"), 3: (None, None), 4: ("GPL-3.0", "own"), 5: ("Apache-2.0", "own"),
                   6: ("Apache-2.0", "h/a"), 7: (None, None)}
    assert licences.scan(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_whole_texts_variants_and_versions(spark):
    texts = {r.licence: r.text for r in licences.licence_texts(spark).collect()}
    whole = [(name, texts[name].replace("Benjamin Peterson", "A Person")) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "Apache-2.0")]
    header = ("/*\n * This library is free software; you can redistribute it and/or modify it under the\n * terms of the GNU Lesser General Public License as published by the"
              " Free Software\n * Foundation; either version 2.1 of the License, or any later version.\n */\n\nint x;")
    notices = [("GPL-2.0", "Licensed under the GNU General Public License, version 2"), ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
               ("CC-BY-SA-4.0", "<p>This work is licensed under a <a href='x'>Creative Commons Attribution-ShareAlike 4.0 International License</a>.</p>"),
               ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"), ("LGPL-2.1", header)]
    rows = [(i, f"http://h/{i}/LICENSE", t) for i, (_, t) in enumerate(whole)] + [(100 + i, f"http://g/{i}/x.c", t) for i, (_, t) in enumerate(notices)] + [(50, "http://h/0/a.c", "int x;")]
    got = {r.page_id: r.licence for r in licences.scan(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: n for i, (n, _) in enumerate(whole)} | {100 + i: n for i, (n, _) in enumerate(notices)} | {50: "MIT"}


def test_large_components_keep_their_order(spark):
    rows = [(0, [9e6, 1.0]), (1, [1e7, 0.0]), (2, [1e3, 0.0]), (3, [-1e7, 2.0]), (4, [9.9e6, 0.0])]
    got = inner_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0, k=4).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 4, 2, 3]
    assert got[0].score == 256 * 256 * int(9e6) * int(1e7)


def test_notice_similarity_against_counted_words(spark):
    """Statements made up for the test, one of them very long."""
    weights, other = licences._weights()
    vector = lambda text: {w: n * weights.get(w, other) for w, n in Counter(x.strip(".") for x in licences._words(text)).items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    notices = [vector(t) for family, t in licences.NOTICES if family == "MIT"]
    statements = ["Released under the MIT License", "this, this and THIS are under the MIT license. the the the", "MIT " + "license of word " * 15_000]
    rows = spark.createDataFrame([(s,) for s in statements], "s string")
    for r in rows.select("s", licences.best_notice(F.col("s")).alias("best")).collect():
        own = vector(r.s)
        want = max(sum(x * v.get(w, 0) for w, x in own.items()) / length(own) / length(v) for v in notices)
        assert r.best.licence == "MIT" and math.isclose(r.best.similarity, want, rel_tol=1e-9)
