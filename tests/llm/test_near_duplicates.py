"""Near-duplicate groups against all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

from panelaudit.llm import similar_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def groups(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "  ", "One two", "one TWO", "one two three", "a b c d e", "a b c d e f", "a b c d e f"]
    for size in (6, 9, 15, 40, 80, 200, 600):
        base = [rng.choice(words) for _ in range(size)]
        texts.append(" ".join(base).upper())
        for _ in range(14):  # chains of edits, so that links reach further than one step
            base = list(base)
            for _ in range(rng.randint(0, 1 + size // 25)):
                base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base[:rng.randint(int(len(base) * 0.85), len(base))]))
        texts += [" ".join(rng.choice(words) for _ in range(size)) for _ in range(3)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    texts = [texts[i] for i in order]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert sorted(tuple(r) for r in similar_sets.near_duplicates(df).collect()) == groups(texts)


def test_linked_sets_agree_in_a_part():
    import numpy as np
    rng = np.random.default_rng(4)
    for _ in range(3000):
        a = int(rng.integers(1, 120))
        shared = int(rng.integers(max(1, a * 3 // 4), a + 1))
        most = int(shared / 0.75) - a  # further members that the other set may have
        pool = rng.integers(1, 1 << 63, a + max(most, 0), dtype=np.uint64)
        x, y = pool[:a], np.concatenate([pool[:shared], pool[a:a + int(rng.integers(0, most + 1))]]) if most >= 0 else pool[:a]
        union = len(np.union1d(x, y))
        if 4 * len(np.intersect1d(x, y)) >= 3 * union:
            assert len(np.intersect1d(similar_sets.part_keys(x)[0], similar_sets.part_keys(y)[0])), (len(x), len(y))


def test_many_edits_of_one_text(spark):
    """Edits of one text that link with it, with each other only, or with nothing, in more than one block."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(260):
        words = list(base)
        for _ in range(rng.randint(2, 9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
        texts.append(" ".join(words))
        if rng.random() < 0.2:  # a second edit of the edited text
            words[rng.randrange(len(words))] = "y"
            texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in similar_sets.near_duplicates(df).collect()) == groups(texts)


def test_variants_that_do_not_link_are_hardly_compared(spark, monkeypatch):
    rng = random.Random(3)
    texts = []
    for _ in range(3):
        base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        for _ in range(80):  # most of these share over half of their shingles, but not three quarters
            words = list(base)
            for at in rng.sample(range(300), 11):
                words[at] = f"x{rng.randrange(40)}"
            texts.append(" ".join(words))
    compared, linked = [], similar_sets._linked

    def counted(pairs, sets):
        pairs = pairs.cache()
        compared.append(pairs.count())
        return linked(pairs, sets)

    monkeypatch.setattr(similar_sets, "_linked", counted)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in similar_sets.near_duplicates(df).collect()) == groups(texts)
    assert max(compared) <= len(texts), compared


def test_sketches_differ_in_no_more_bits_than_sets():
    import numpy as np
    rng = np.random.default_rng(6)
    for size in (1, 5, 80, 700, 5000):
        pool = rng.integers(1, 1 << 63, 2 * size, dtype=np.uint64)
        x, y = pool[:size], pool[size // 5:size + size // 5]
        a, b = similar_sets._sketches(np.concatenate([x, y]), np.array([len(x), len(y)]))
        assert int(np.bitwise_count((a ^ b).view(np.uint64)).sum()) <= len(np.setxor1d(x, y))


def test_empty_table(spark):
    assert similar_sets.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
