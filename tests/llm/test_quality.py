"""Word statistics against a plain count, and verdicts on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from panelaudit.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(repeated)


def texts():
    rng = random.Random(5)
    vocabulary = ["the", "house", "river", "über", "été", "stone", "walks", "slowly", "green", "quiet", "morning", "letter"]
    plain = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(30, 200))) for _ in range(300)]
    odd = [None, "", " ", "\n\n", "a", "a b\na b\n\na b \n", "x " * 50, "one two three four five six seven eight " * 3, "é# <|>\n" * 4]
    return plain + odd + ["%$#@ }{ ]] [[ ~~ ^^ " * 3 + " ".join(f"{rng.randrange(10**9)}#$%" for _ in range(200))]


def test_statistics_and_verdicts(spark):
    rows = [(i, t, ["en", None, "xx"][i % 3], 1) for i, t in enumerate(texts())]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")).collect()}
    assert len(got) == len(rows)
    for i, text, _, _ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(text), repr(text)[:60]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert sum(got[i].kept for i in range(300)) >= 299  # ordinary texts stay
    assert not got[len(rows) - 1].base_failed and not got[len(rows) - 1].kept  # signs and numbers go


def test_rare_languages_stay(spark):
    # texts made up for the test: 3,000 in one language, 60 and 2 in others with letters and perplexity of their own
    rng = random.Random(8)
    words = {"en": "the house river stone walks slowly green quiet morning letter".split(), "pl": "żółć gęś łódź źdźbło świt chrząszcz trzcina książka wąż jeż".split(),
             "ru": "дом река камень утро письмо тихо зелёный идёт медленно дождь".split()}
    langs = ["en"] * 3000 + ["pl"] * 60 + ["ru"] * 2
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(150)), lang) for i, lang in enumerate(langs)]
    signs = " ".join(f"{rng.randrange(10**9)}#$%" for _ in range(150))
    rows += [(len(rows), signs, "pl"), (len(rows) + 1, "short", "ru")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.judge(df).filter("kept").collect()}
    assert len(kept & set(range(3000, 3060))) >= 59 and set(range(3060, 3062)) <= kept
    assert not {3062, 3063} & kept
    assert {r.doc_id for r in quality.keep_good(df).collect()} == kept


def test_labelled_documents(spark, sf001):
    judged = quality.judge(spark.read.parquet(f"{sf001}/documents.parquet")).filter("not base_failed")
    rows = judged.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("quality is not null").select("quality", "kept").collect()
    bad, good = ([r.kept for r in rows if r.quality == q] for q in (0, 1))
    assert sum(bad) < 0.3 * len(bad) and sum(good) >= 0.99 * len(good)


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def plain_model(words):
    """Probability of a character after a history, by the formulas of modified Kneser-Ney smoothing."""
    counts = [Counter((f"   {w} "[i - 3:i], f"   {w} "[i]) for w in words for i in range(3, len(w) + 4))]
    for _ in range(3):
        counts.append(Counter((h[1:], c) for h, c in counts[-1]))
    discounts = []
    for level in counts:
        of = Counter(level.values())
        y = of[1] / max(1, of[1] + 2 * of[2])
        discounts.append([0] + [min(max(k - (k + 1) * y * of[k + 1] / of[k], 0.1), k - 0.1) if of[k] else 0.5 for k in (1, 2, 3)])

    def p(history, c):
        level = counts[3 - len(history)]
        taken = discounts[3 - len(history)]
        after = [n for (h, _), n in level.items() if h == history]
        shorter = p(history[1:], c) if history else 1 / 0x110000
        if not after:
            return shorter
        n = level[history, c]
        return (n - taken[min(n, 3)] + sum(taken[min(k, 3)] for k in after) * shorter) / sum(after)

    return p


def test_perplexity_against_plain_model(spark, monkeypatch):
    # words made up for the test; the last two documents differ in the order of their letters alone
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeйцукен漢字éß😀") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 60))), "en") for i in range(40)]
    rows += [(40, "кен кен 漢字", "en"), (41, "нке екн 字漢", "en"), (42, " ", "en"), (43, None, None)]
    p = plain_model({w for _, t, _ in rows for w in WORD.findall(t or "")})
    for common in (1000, 5):  # all words and runs travel with the tasks, or most are looked up
        monkeypatch.setattr(quality, "COMMON_WORDS", common)
        monkeypatch.setattr(quality, "COMMON_RUNS", common)
        got = {r.doc_id: r.log_perplexity for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
        for i, text, _ in rows:
            runs = [(f"   {w} "[k - 3:k], f"   {w} "[k]) for w in WORD.findall(text or "") for k in range(3, len(w) + 4)]
            if not runs:
                assert got[i] is None
            else:
                assert abs(got[i] + sum(math.log10(p(*r)) for r in runs) / len(runs)) < 1e-9
        assert abs(got[40] - got[41]) > 1e-3


def test_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", range(8, 0, -1), k=rng.randint(1, 9))) for _ in range(600)]
    runs = quality.count_runs(spark.createDataFrame([(w,) for w in words], "word string"))
    levels = [{(r.history, r.symbol): (r.p, r.weight) for r in level.collect()} for level in quality.estimate(runs)]
    weights = [{h: weight for (h, _), (_, weight) in level.items()} for level in levels]

    def p(history, symbol, level=0):
        if level == 4:
            return 1 / quality.CHARACTERS
        history &= (1 << 21 * (3 - level)) - 1
        if (history, symbol) in levels[level]:
            return levels[level][history, symbol][0]
        return weights[level].get(history, 1) * p(history, symbol, level + 1)

    seen = {symbol for _, symbol in levels[3]}
    for history in (*list(weights[0])[:2], ord("z") << 42 | ord("z") << 21 | ord("a")):
        total = sum(p(history, symbol) for symbol in seen) + (quality.CHARACTERS - len(seen)) * p(history, ord("z"))
        assert abs(total - 1) < 1e-9
