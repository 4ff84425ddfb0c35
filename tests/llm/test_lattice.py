"""Document likelihoods against a plain recursion over every segmentation."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelaudit.llm import lattice

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = ["the cat sat", "The CAT ran, ran and ran", None, "", "été à la mer", "x" * 500, "the the the", "the the the"] + [f"word{i} the house number {i % 3}" for i in range(40)]


PIECES = [b"\xe2\x96\x81", b"\xe2\x96\x81a", b"a", b"b", b"ab", b"bab", b"ba"]


def small_model():
    return lattice.Lattice(PIECES, lattice.piece_weights(np.log([0.3, 0.1, 0.15, 0.15, 0.1, 0.05, 0.15])))


def every_way(model, text):
    """Probability of a text, added up over each way to cut it into pieces."""
    if not text:
        return math.exp(model.log_end)
    return sum(math.exp(model.log_p[i]) * every_way(model, text[len(p):]) for i, p in enumerate(PIECES) if text.startswith(p))


def test_sum_over_all_segmentations():
    model = small_model()
    words = [b"a", b"ab", b"babab", b"abba", b"c"]
    for word, score in zip(words, model.word_scores(pa.array(words, pa.binary()))):
        want = every_way(model, b"\xe2\x96\x81" + word)
        assert score == pytest.approx(math.log(want)) if want else score == -math.inf


def test_whole_documents_against_every_segmentation(spark):
    model, texts = small_model(), ["ab BA", "abba abba a", "", "bab", "ba ab ab", "aab", "bbb ab", "baab", "a", "b ab"]
    rows = [(i, t) for i, t in enumerate(texts)]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    words = [t.lower().split() for t in texts]
    counts = Counter(w for ws, out in zip(words, held) if not out for w in ws)
    ends = len(held) - sum(held)
    total = sum(counts.values()) + ends
    got = {r.doc_id: r.score for r in lattice.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    for i, ws in enumerate(words):
        free = lattice.DISCOUNT * len(counts)
        each = [(max(counts[w] - lattice.DISCOUNT, 0) + free * every_way(model, b"\xe2\x96\x81" + w.encode())) / total for w in ws]
        assert got[i] == pytest.approx(sum(map(math.log10, each)) + math.log10(ends / total))


def test_weights_follow_the_vocabulary():
    ranks = lattice.piece_weights(np.array([0.0, -2.0, -1.0]))
    assert np.exp(ranks) == pytest.approx(np.array([6, 2, 3]) / 11)
    assert lattice.piece_weights(np.log([0.5, 0.25, 0.25])) == pytest.approx(np.log([0.5, 0.25, 0.25]))


def test_very_long_word_is_scored_in_stretches():
    model = small_model()
    long, short = b"ab" * 2_500_000, b"ab" * 100
    scores = model.word_scores(pa.array([long, short, b"a"], pa.binary()))
    assert np.isfinite(scores).all() and scores[0] < 1000 * scores[1]
    assert scores[1:] == pytest.approx(model.word_scores(pa.array([short, b"a"], pa.binary())))


def test_empty_table(spark):
    assert lattice.score_documents(spark.createDataFrame([], "doc_id long, text string"), small_model()).count() == 0


def test_documents(spark):
    model = lattice.Lattice.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(i, t, 0.5) for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r for r in lattice.score_documents(spark.createDataFrame(rows, "doc_id long, text string, score double"), model).collect()}
    tokens = [[w.decode() for w in map(str.encode, WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))] + [None] for _, t, _ in rows]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(rows))]
    counts = Counter(t for ts, out in zip(tokens, held) if not out for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(rows) and any(held), held
    for i, ts in enumerate(tokens):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[i], len(ts), total)
        assert r.n_known == sum(counts[t] > 0 for t in ts)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in ts))
        assert -math.inf < r.score < 0
    assert got[6].score == got[7].score
