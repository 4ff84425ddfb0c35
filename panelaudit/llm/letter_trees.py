"""K-d trees over the letter counts of words of one length, for range searches by edit.

One edit changes the letter counts by at most two in all: a replaced letter takes one from
a count and adds one to another, an added letter only adds one.  So words near a given one
lie in few boxes of the tree.  The tree splits on questions such as "at least two e?".  The
answers to up to 64 of them are a word's bits, and the differing bits of two words never
outnumber the difference of their counts.  Letters whose code points are equal modulo 64
are counted together, which also only lowers the difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from panelaudit.llm.text_arrays import runs_of

_LETTERS = 64
_BLOCK = 1 << 22  # values that one step works on at a time
_ALL = np.uint64((1 << 64) - 1)


def letters_of(words: list[str], length: int) -> np.ndarray:
    """The code points of words that all have ``length`` of them, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)


def _counts(letters: np.ndarray) -> np.ndarray:
    cells = (letters % _LETTERS) + np.arange(len(letters))[:, None] * _LETTERS
    return np.bincount(cells.ravel(), minlength=len(letters) * _LETTERS).reshape(-1, _LETTERS)


class LetterTree:
    """Words as rows of ``letters``, cut into leaves of about ``leaf`` words.

    With ``open_boxes`` the leaves' boxes cover every possible word, not only those given.
    """

    def __init__(self, letters: np.ndarray, leaf: int, open_boxes: bool = False):
        counts = _counts(letters[::1 + len(letters) // 20_000])
        levels = np.quantile(counts, [0.25, 0.5, 0.75], axis=0, method="higher").astype(np.int64)
        asked = {(k, t) for k in range(_LETTERS) for level in levels[:, k].tolist() for t in (level, level + 1) if t > 0}
        asked = sorted(asked, key=lambda q: (abs(np.mean(counts[:, q[0]] >= q[1]) - 0.5), q))[:64]
        self.which, self.least = np.array([*zip(*asked)], np.int64)
        self.bits = self.bits_of(letters)
        self.order = np.arange(len(letters))
        boxes, children, spans = [(np.uint64(0), _ALL)], [-1], [(0, len(letters))]
        for node, (begin, end) in enumerate(spans):  # grows while it is read
            own = self.bits[self.order[begin:end]]
            low, high = np.bitwise_and.reduce(own, initial=_ALL), np.bitwise_or.reduce(own, initial=np.uint64(0))
            if end - begin > leaf and low != high:
                ones = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                bit = np.uint64(1) << np.uint64(np.argmin(np.abs(2 * ones - len(own))))
                has = (own & bit) > 0
                self.order[begin:end] = np.concatenate([self.order[begin:end][~has], self.order[begin:end][has]])
                middle = end - int(has.sum())
                children[node] = len(spans)
                spans += [(begin, middle), (middle, end)]
                children += [-1, -1]
                boxes += [(boxes[node][0], boxes[node][1] & ~bit), (boxes[node][0] | bit, boxes[node][1])]
            if not open_boxes:
                boxes[node] = (low, high)
        self.low, self.high = np.array(boxes, np.uint64).T
        self.children, self.spans = np.array(children), np.array(spans)

    def bits_of(self, letters: np.ndarray) -> np.ndarray:
        """The answers for each row, as 64 bits."""
        out = [np.zeros(0, np.uint64)]
        step = max(1, _BLOCK // max(_LETTERS, letters.shape[1]))
        for at in range(0, len(letters), step):
            answers = np.zeros((len(letters[at:at + step]), 64), bool)
            answers[:, :len(self.which)] = _counts(letters[at:at + step])[:, self.which] >= self.least
            out.append(np.packbits(answers, axis=1, bitorder="little").view(np.uint64).ravel())
        return np.concatenate(out)

    def leaves(self, bits: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``bits`` and a leaf that may hold words within ``budget`` of it."""
        rows, nodes, found = np.arange(len(bits)), np.zeros(len(bits), np.int64), []
        while len(rows):
            own = bits[rows]
            near = np.bitwise_count(self.low[nodes] & ~own) + np.bitwise_count(own & ~self.high[nodes]) <= budget
            rows, nodes = rows[near], nodes[near]
            child = self.children[nodes]
            found.append((rows[child < 0], nodes[child < 0]))
            rows, child = rows[child >= 0], child[child >= 0]
            rows, nodes = np.concatenate([rows, rows]), np.concatenate([child, child + 1])
        return np.concatenate([np.zeros(0, np.int64), *(r for r, _ in found)]), np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])

    def within(self, letters: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row of ``letters`` and a word of the tree whose bits differ in at most ``budget`` places."""
        bits = self.bits_of(letters)
        for at in range(0, len(bits), 2048):
            rows, nodes = self.leaves(bits[at:at + 2048], budget)
            begins, sizes = self.spans[nodes, 0], self.spans[nodes, 1] - self.spans[nodes, 0]
            blocks = np.cumsum(sizes) // _BLOCK
            for block in np.unique(blocks):
                part = blocks == block
                row, member = np.repeat(rows[part] + at, sizes[part]), self.order[runs_of(sizes[part], begins[part])]
                close = np.bitwise_count(bits[row] ^ self.bits[member]) <= budget
                yield row[close], member[close]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of rows differs by exactly one replaced letter, or one added if ``long`` has a column more."""
    out, length = [np.zeros(0, bool)], short.shape[1]
    step = max(1, _BLOCK // max(1, length))
    for at in range(0, len(short), step):
        a, b = short[at:at + step], long[at:at + step]
        if b.shape[1] == length:
            out.append((a != b).sum(1) == 1)
        else:  # all letters agree up to some place, and all after it one place further on
            front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
            back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
            out.append(front + back >= length)
    return np.concatenate(out)
