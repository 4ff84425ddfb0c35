"""Secrets in texts: credentials, access keys and tokens, with their places.

All rules are compiled into one automaton that finds where any of them begins in a single
pass over a text's bytes.  At those places the rule's own pattern gives the end of the
match.  Matches of one rule are taken from the left and don't overlap; a match whose
``value`` is too short is no secret, but nothing else is looked for inside it.  Matches of
different rules may overlap.

A null text counts as empty and has no secrets.  Every row is judged by itself, so
repeated rows have equal results.  The work grows in proportion to a text's length.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.llm.automata import Automaton
from panelaudit.llm.byte_pairs import map_rows


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, whose last group is the value, and the value's least length."""

    kind: str
    pattern: str
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    Rule("access", r"(AKIA[A-Z0-9]+)", 18),
    Rule("hex", r"([0-9a-f]{16,})"),
)
# Public token formats of common services, and credentials in well-known places.
SERVICE_RULES = (
    Rule("github", r"gh[opsur]_([A-Za-z0-9]+)", 36),
    Rule("gitlab", r"glpat-([A-Za-z0-9_-]+)", 20),
    Rule("google", r"AIza([A-Za-z0-9_-]+)", 35),
    Rule("jwt", r"(eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)", 40),
    Rule("private_key", r"(-----BEGIN [A-Z ]*PRIVATE KEY-----)"),
    Rule("slack", r"xox[abeoprs]-([A-Za-z0-9-]+)", 10),
    Rule("stripe", r"[rs]k_live_([A-Za-z0-9]+)", 16),
    Rule("url_password", r"://[A-Za-z0-9._%+-]+:([A-Za-z0-9._%+!$&*=-]+)@", 4),
)
RULES = BASE_RULES + SERVICE_RULES


@functools.lru_cache(maxsize=8)
def _automaton(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton([rule.pattern for rule in rules])


class Scanner:
    """Finds the secrets of one text at a time."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules, self.automaton = rules, _automaton(rules)
        self.patterns = [re.compile(rule.pattern.encode()) for rule in rules]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, rule number and end of each secret in UTF-8 ``data``, by start and then rule; in code points."""
        found, free = [], [0] * len(self.rules)
        for at, begun in self.automaton.starts(data):
            for i in begun:
                if at >= free[i]:
                    match = self.patterns[i].match(data, at)
                    free[i] = match.end()
                    if match.end(1) - match.start(1) >= self.rules[i].least:
                        found.append((at, i, match.end()))
        if not found or data.isascii():
            return found
        characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
        return [(int(characters[at]), i, int(characters[end])) for at, i, end in found]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``: kind, start and end (exclusive, in code points) of each, by start and then rule."""
    _automaton(rules)  # a faulty rule fails here, before any task starts

    def work() -> Callable:
        scanner = Scanner(rules)

        def step(batch: pa.RecordBatch) -> Iterator[tuple]:
            texts = batch.column("text").cast(pa.binary())
            rows = [[{"kind": rules[i].kind, "start": at, "end": end} for at, i, end in scanner.find(text.as_py() or b"")] for text in texts]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield np.arange(len(rows)), {"secrets": pa.array(rows, kind)}

        return step

    return map_rows(documents.select("doc_id", "text"), ["doc_id"], "secrets array<struct<kind: string, start: bigint, end: bigint>>", work)


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document: secrets of each base kind, a digest of their places, and the places of all secrets as text."""
    found = find_secrets(documents)
    base = F.filter("secrets", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))

    def places(secrets: F.Column) -> F.Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
