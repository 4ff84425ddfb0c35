"""Repeated passages against brute force, on texts made up for the test."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from panelaudit.llm import repeated_passages, suffix_repeats
from panelaudit.llm.text_arrays import gathered, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    rng = random.Random(11)
    words = [f"w{i}é" for i in range(3000)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    shared, line = text(60), text(20)
    docs = [text(rng.randint(0, 150)) for _ in range(30)]
    docs += [text(17) + shared + text(9), text(40) + shared, shared[5:45] + text(50), shared[:34] + text(3)]
    docs += [line + text(30) for _ in range(20)] + [text(10) + shared[20:] + text(5) + shared[:41]]
    docs += [docs[3], docs[3], ["x"] * 90, text(30) + ["y"] * 36, ["y"] * 35]
    return [" \n".join(d) for d in docs] + [None, "", " \t", docs[0] and " ".join(docs[0])]


def test_repeated_words_go(spark):
    texts = corpus()
    rows = [(i, t, "k") for i, t in enumerate(texts)] + [(0, texts[0], "k")]  # a repeated row
    got = sorted(tuple(r) for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect())
    lists = [(i, WORD.findall(t or "")) for i, t, _ in rows]
    counts = Counter(tuple(w[s:s + 35]) for _, w in lists for s in range(len(w) - 34))
    want = []
    for i, w in lists:
        gone = {j for s in range(len(w) - 34) if counts[tuple(w[s:s + 35])] > 1 for j in range(s, s + 35)}
        want.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert got == sorted(want)


def test_empty_table(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def byte_corpus():
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice("abcdefghij é\n") for _ in range(n))
    shared, line = text(700), text(150)
    docs = [text(rng.randint(0, 900)) for _ in range(25)] + [None, "", "z" * 450, text(90) + "z" * 210, "ab" * 300]
    docs += [text(77) + shared + text(31), shared[100:400] + text(300), text(5) + shared[:330] + "!" + shared[331:], shared[300:498]]
    docs += [text(rng.randint(0, 99)) + line + text(200) for _ in range(12)] + [text(k) + shared[200:420] + text(k) for k in range(12)]
    return docs + [docs[4], docs[5] + "x", docs[6]]


def check_bytes(spark, **options):
    rows = [(i, t, 1) for i, t in enumerate(byte_corpus())]
    df = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, core int").repartition(3)
    got = sorted(tuple(r[:4]) + (bytes(r[4]),) for r in suffix_repeats.remove_repeats(df, **options).collect())
    data = [(i, (t or "").encode()) for i, t, _ in rows + rows[:1]]
    counts = Counter(d[s:s + 200] for _, d in data for s in range(len(d) - 199))
    want = []
    for i, d in data:
        gone = {j for s in range(len(d) - 199) if counts[d[s:s + 200]] > 1 for j in range(s, s + 200)}
        want.append((i, len(d), len(gone), sum(j - 1 not in gone for j in gone), bytes(x for j, x in enumerate(d) if j not in gone)))
    assert got == sorted(want)


def test_repeated_bytes_go(spark):
    check_bytes(spark)


def test_large_groups_are_split(spark):
    check_bytes(spark, large_group=3)


def test_no_bytes(spark):
    assert suffix_repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_memory_for_a_slice_of_texts():
    text = " ".join(f"word{i * 7919 % 10007}" for i in range(2000))
    part = next(slices(pa.array([text] * 100)))
    starts, ends, _ = part.words()
    for step in (lambda: suffix_repeats._ranges(part), lambda: part.byte_hashes(starts, ends, lower=True)):
        step()  # tables that stay are made once
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 16 * len(part.data)


def test_stretches_and_whole_slices_hash_alike():
    texts = ["", "a" * 300_000 + " b", "", "x y " * 90_000, "end "]
    part = next(slices(pa.array(texts)))
    starts, ends, _ = part.words()
    hashes = dict(zip(part.byte_hashes(starts, ends).tolist(), (part.text(a, b) for a, b in zip(starts, ends))))
    assert sorted(hashes.values()) == sorted({w.encode() for t in texts for w in t.split()})
    assert gathered(part.data, ends - starts, starts).tobytes() == b"".join(w.encode() for t in texts for w in t.split())
