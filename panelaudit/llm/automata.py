"""One deterministic automaton that finds where any of many patterns begins in a text's bytes.

The text is read once, from its end to its start.  A state is the set of pattern places
from which the bytes read so far complete a match, so it tells at every byte which
patterns begin there, whatever their length.  States come from subset construction, are
merged by minimisation and end up in one array of transitions.

Patterns use the usual notation: bytes, classes, groups, ``|``, ``?``, ``*``, ``+``,
``{m}`` and ``{m,}``, and ``(?i:...)`` for A-Z and a-z alike.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np

_ANY = (1 << 256) - 1


def _members(mask: int) -> Iterator[int]:
    while mask:
        low = mask & -mask
        yield low.bit_length() - 1
        mask ^= low


class _Reader:
    """Turns a pattern into nested tuples: sets of bytes, sequences, choices and repetitions."""

    def __init__(self, pattern: str):
        self.pattern, self.at = pattern, 0

    def take(self, text: str) -> bool:
        found = self.pattern.startswith(text, self.at)
        self.at += len(text) * found
        return found

    def choice(self, fold: bool = False) -> tuple:
        options = [self.sequence(fold)]
        while self.take("|"):
            options.append(self.sequence(fold))
        return "choice", options

    def sequence(self, fold: bool) -> tuple:
        parts = []
        while self.at < len(self.pattern) and self.pattern[self.at] not in "|)":
            part = self.item(fold)
            while self.at < len(self.pattern) and self.pattern[self.at] in "?*+{":
                part = self.repeated(part)
            parts.append(part)
        return "sequence", parts

    def repeated(self, part: tuple) -> tuple:
        if self.take("{"):
            end = self.pattern.index("}", self.at)
            least, comma, most = self.pattern[self.at:end].partition(",")
            self.at = end + 1
            if most:
                raise ValueError(f"{self.pattern}: a repetition with an upper bound isn't supported")
            return "sequence", [part] * int(least) + [("repeat", part)] * bool(comma)
        sign = self.pattern[self.at]
        self.at += 1
        return {"?": ("choice", [part, ("sequence", [])]), "*": ("repeat", part), "+": ("sequence", [part, ("repeat", part)])}[sign]

    def item(self, fold: bool) -> tuple:
        if self.take("("):
            inner = self.choice(self.take("?i:") or self.take("?:") and fold or fold)
            if not self.take(")"):
                raise ValueError(f"{self.pattern}: a group isn't closed")
            return inner
        if self.take("["):
            others, mask = self.take("^"), 0
            while not self.take("]"):
                low = high = self.byte()
                if self.pattern[self.at] == "-" and self.pattern[self.at + 1] != "]":
                    self.at += 1
                    high = self.byte()
                mask |= sum(1 << b for b in range(low, high + 1))
        else:
            others, mask = False, 1 << self.byte()
        if fold:
            mask |= sum(1 << (b ^ 32) for b in _members(mask) if chr(b).isascii() and chr(b).isalpha())
        return "bytes", mask ^ _ANY if others else mask

    def byte(self) -> int:
        if self.take("\\x"):
            self.at += 2
            return int(self.pattern[self.at - 2:self.at], 16)
        self.take("\\")
        self.at += 1
        return ord(self.pattern[self.at - 1])


class _Places:
    """The places of all patterns: which bytes each accepts, and which places may follow it."""

    def __init__(self):
        self.bytes, self.follow = [], []

    def add(self, node: tuple) -> tuple[bool, int, int]:
        """Whether the node matches nothing at all, and the places where its matches begin and end."""
        kind, inner = node
        if kind == "bytes":
            self.bytes.append(inner)
            self.follow.append(0)
            return False, 1 << (len(self.bytes) - 1), 1 << (len(self.bytes) - 1)
        if kind == "repeat":
            _, first, last = self.add(inner)
            self.link(last, first)
            return True, first, last
        parts = (self.add(part) for part in inner)
        empty, first, last = kind == "sequence", 0, 0
        for skips, begins, ends in parts:
            if kind == "choice":
                empty, first, last = empty or skips, first | begins, last | ends
            else:
                self.link(last, begins)
                first |= begins if empty else 0
                last = ends | (last if skips else 0)
                empty = empty and skips
        return empty, first, last

    def link(self, ends: int, begins: int) -> None:
        for p in _members(ends):
            self.follow[p] |= begins


class Automaton:
    """``starts`` gives every position where a pattern begins; ``patterns`` are numbered in the order given."""

    def __init__(self, patterns: list[str]):
        places, begins, ends = _Places(), [], 0
        for pattern in patterns:
            reader = _Reader(pattern)
            empty, first, last = places.add(reader.choice())
            if empty or reader.at < len(pattern):
                raise ValueError(f"{pattern}: matches the empty text, or isn't closed")
            begins.append(first)
            ends |= last
        signature = [sum(1 << p for p, mask in enumerate(places.bytes) if mask >> b & 1) for b in range(256)]
        kinds = sorted(set(signature))
        self.kinds = bytes(kinds.index(s) for s in signature)  # bytes that no pattern tells apart share a kind
        before = [sum(1 << p for p, follow in enumerate(places.follow) if follow >> q & 1) for q in range(len(places.bytes))]
        states, rows = {0: 0}, []
        for state in iter(lambda: list(states)[len(rows)] if len(rows) < len(states) else None, None):
            reach = ends
            for q in _members(state):
                reach |= before[q]
            rows.append([states.setdefault(reach & kind, len(states)) for kind in kinds])
        found = [sum(1 << i for i, first in enumerate(begins) if first & state) for state in states]
        self._minimise(np.array(rows), found)

    def _minimise(self, rows: np.ndarray, found: list[int]) -> None:
        """Merge states that act alike, number those where a pattern begins last, and lay the table out flat."""
        masks = sorted(set(found))
        label, count = np.array([masks.index(m) for m in found]), 0
        while len(set(label.tolist())) > count:
            count = len(set(label.tolist()))
            _, label = np.unique(np.column_stack([label, label[rows]]), axis=0, return_inverse=True)
            label = label.ravel()
        _, one = np.unique(label, return_index=True)
        order = np.argsort([found[i] > 0 for i in one], kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        width = rows.shape[1]
        self.table = (number[label[rows[one[order]]]] * width).ravel().tolist()
        self.initial = int(number[label[0]]) * width
        self.matching = width * sum(found[i] == 0 for i in one)
        self.begins = {int(n) * width: [*_members(found[i])] for n, i in enumerate(one[order]) if found[i]}

    def starts(self, data: bytes) -> Iterator[tuple[int, list[int]]]:
        """Positions in ascending order, each with the numbers of the patterns that begin there."""
        table, matching, state, at = self.table, self.matching, self.initial, len(data)
        where, which = array("q"), array("q")
        for kind in reversed(data.translate(self.kinds)):
            at -= 1
            state = table[state + kind]
            if state >= matching:
                where.append(at)
                which.append(state)
        return zip(reversed(where), map(self.begins.__getitem__, reversed(which)))
