"""The corpus pipeline on a small table made up for the test, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row int"


def documents(spark):
    rng = random.Random(2)
    words = ["the", "house", "river", "über", "été", "stone", "walks", "slowly", "green", "quiet", "morning", "letter", "rain", "road"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(60)
    texts = [text(rng.randint(60, 300)) for _ in range(60)] + [text(50) + " " + passage + " " + text(70) for _ in range(3)]
    texts += [texts[5], texts[5] + " end", None, "", "too short"]
    rows = [(i, t, ["en", None][i % 2], None, len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], COLUMNS), passage


def test_stages(spark):
    docs, passage = documents(spark)
    tables = [docs]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(stage(spark, tables[-1], "").cache())
    good, distinct, cut, packed = tables[1:]
    assert all(t.schema.simpleString() == docs.schema.simpleString() for t in (good, distinct, cut))
    kept = [r.doc_id for r in good.collect()]
    assert not {65, 66, 67} & set(kept) and len(kept) >= 62
    once = [r.doc_id for r in distinct.collect()]
    assert len(once) == len(set(once)) and 5 in once and not {63, 64} & set(once)
    texts = {r.doc_id: r for r in cut.collect()}
    assert sorted(texts) == sorted(once)
    assert all(passage not in r.text and r.n_chars == len(r.text) for r in texts.values())
    assert {r.doc_id for r in packed.collect()} == set(once)


def test_exchanged_letters_go(spark):
    # texts made up for the test: Russian words, and the same words spelt backwards under an id that a good text has too
    rng = random.Random(3)
    words = "дом река камень утро письмо тихо зелёный идёт медленно дождь дорога город вечер окно старый книга".split()
    texts = [[rng.choice(words) for _ in range(200)] for _ in range(100)]
    rows = [(i, " ".join(t), "ru", None, 1, 1) for i, t in enumerate(texts)]
    backwards = " ".join(w[::-1] for w in texts[7])
    rows += [(7, backwards, "ru", None, 1, 2), rows[8]]
    good = corpus_pipeline.good_documents(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert backwards not in {r.text for r in good}
    assert len(good) >= 99 and sum(r.doc_id == 8 for r in good) == 2


def test_empty_documents(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
