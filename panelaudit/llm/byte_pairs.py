"""Byte-pair encoding and decoding of whole texts with an index of pair occurrences.

A task first reduces its texts to distinct pieces, as most words repeat.  All pieces
of an Arrow batch are then merged together: the index maps each pair of neighbouring
symbols to every position where it occurs, the lowest active rank is applied at all
its positions at once, and only the lists of the pairs beside a merge change.  This
gives the ids that merging one piece at a time gives, since pieces don't touch.

Ids travel as packed little-endian unsigned 32-bit integers (``ids``), four bytes each.
Null texts encode as empty ones; special tokens written out in a text are recognized.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.llm.text_arrays import Slice, runs_of, slices

# How texts fall into pieces.  \0 ends a chunk when many chunks are split at once, so it counts as an end of text.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\0\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?![^\0\p{White_Space}])|\p{White_Space}+|\0")
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\0\p{White_Space}\p{L}\p{N}]+|\0"
_ZERO = "\U0010FFFD"
KEPT_PIECES = 2_000_000  # encoded pieces that a task keeps for its next batches


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary as arrays, small enough to travel with a task."""

    byte_ids: np.ndarray  # id of each byte inside a piece
    last_byte_ids: np.ndarray  # id of each byte at the end of a piece
    pairs: np.ndarray  # sorted left << 32 | right
    pair_ranks: np.ndarray
    left: np.ndarray  # by rank
    right: np.ndarray
    merged: np.ndarray
    token_bytes: np.ndarray  # all tokens' bytes, end to end by id
    token_offsets: np.ndarray
    specials: dict[str, int]
    by_word: bool  # lower-cased words without white space, instead of whole texts

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        letters = _byte_characters()
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([ids[a] for a, _ in merges], np.int64)
        right = np.array([ids[b] for _, b in merges], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        byte_of = {c: b for b, c in enumerate(letters)}
        by_id = {i: t for t, i in ids.items()}
        tokens = [b""] * (max([*by_id, *specials.values()]) + 1)
        for i, t in by_id.items():
            tokens[i] = bytes(byte_of[c] for c in t.removesuffix(suffix)) if all(c in byte_of for c in t.removesuffix(suffix)) else t.encode()
        for t, i in specials.items():
            tokens[i] = t.encode()
        return cls(np.array([ids[c] for c in letters], np.int32), np.array([ids[c + suffix] for c in letters], np.int32),
                   keys[order], order, left, right, np.array([ids[a + b] for a, b in merges], np.int32),
                   np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]), specials, bool(suffix))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where no merge exists."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], -1)


def merge_pieces(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray,
                 fixed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces end to end, and where each piece's ids begin.

    ``offsets`` bound the pieces (none empty); ``fixed`` gives the id of pieces that are special tokens.
    """
    n = len(data)
    symbol = vocabulary.byte_ids[data]
    symbol[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
    after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
    after[offsets[1:] - 1], before[offsets[:-1]] = -1, -1
    merged_by = np.full(n, -1, np.int32)  # the rank that last merged here
    for piece, token in fixed.items():
        start, end = offsets[piece], offsets[piece + 1]
        symbol[start:end], after[start:end] = -1, -1
        symbol[start] = token
    at: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def index(positions: np.ndarray, ranks: np.ndarray | None = None) -> None:
        if ranks is None:
            ranks = vocabulary.ranks(symbol[positions], symbol[after[positions]])
        known = ranks >= 0
        positions, ranks = positions[known], ranks[known]
        if not len(ranks):
            return
        if len(ranks) > 1:
            order = np.argsort(ranks.astype(np.uint16) if len(vocabulary.left) < 1 << 16 else ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in at:
                at[rank] = []
                heapq.heappush(active, rank)
            at[rank].append(positions[a:b])

    pairs = np.flatnonzero(after >= 0).astype(np.int32)
    single = np.unique([*vocabulary.byte_ids, *vocabulary.last_byte_ids])  # a small table ranks the pairs of single bytes
    table = vocabulary.ranks(*np.meshgrid(single, single, indexing="ij")).astype(np.int32)
    place = np.zeros(single[-1] + 1, np.int32)
    place[single] = np.arange(len(single))
    index(pairs, table[place[symbol[pairs]], place[symbol[after[pairs]]]])
    while active:
        rank = heapq.heappop(active)
        lists = at.pop(rank)
        here = lists[0] if len(lists) == 1 else np.concatenate(lists)
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        follows = after[here]
        here = here[(symbol[here] == left) & (follows >= 0) & (symbol[follows] == right)]
        if left == right and len(here) > 1:  # in a run of one symbol, every second pair from the left
            here.sort()
            new_run = np.ones(len(here), bool)
            new_run[1:] = after[here[:-1]] != here[1:]
            first = np.maximum.accumulate(np.where(new_run, np.arange(len(here)), 0))
            here = here[(np.arange(len(here)) - first) % 2 == 0]
        if not len(here):
            continue
        gone = after[here]
        beyond = after[gone]
        symbol[here], symbol[gone], after[gone], after[here] = vocabulary.merged[rank], -1, -1, beyond
        inside = beyond >= 0
        before[beyond[inside]] = here[inside]
        merged_by[here] = rank
        ahead = before[here]
        index(np.concatenate([ahead[(ahead >= 0) & (merged_by[ahead] != rank)], here[inside]]))
    alive = symbol >= 0
    counts = np.zeros(n + 1, np.int64)
    np.cumsum(alive, out=counts[1:])
    return symbol[alive].astype(np.uint32), counts[offsets]


#: First bytes of characters that may be white space, and of special tokens: a space before them is no safe cut.
_UNSAFE = np.zeros(256, bool)
_UNSAFE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 60, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _chunks(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges that encode alone as in their text: each begins with the text or with a space before a word."""
    cut = np.zeros(len(part.data) + 1, bool)
    cut[:-2] = (part.data[:-1] == 32) & ~_UNSAFE[part.data[1:]] if len(part.data) > 1 else False
    cut[part.offsets] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(part.data))[:len(starts)], np.searchsorted(starts, part.offsets)


class Encoder:
    """Encodes the texts of one task, batch by batch, and keeps what it has encoded for the next batch."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(WORD_PIECES if vocabulary.by_word else PIECES).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.specials)) + ")")
        self.forget()

    def forget(self) -> None:
        self.keys, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _split(self, text: str) -> list[str]:
        if self.vocabulary.by_word:
            if not text.isascii():
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # a capital sigma lower-cases alike everywhere
            text = text.lower()
        return self.split(text)

    def _plain(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes, lengths and count per chunk of the pieces of chunks that each end in \\0."""
        flat = np.frombuffer("\1".join([*self._split(data.tobytes().decode("utf-8", "replace")), ""]).encode(), np.uint8)
        ends = np.flatnonzero(flat == 1)
        lengths = np.diff(ends, prepend=-1) - 1
        chunk_ends = flat[ends - 1] == 0
        return flat[flat > 1], lengths[~chunk_ends], np.diff(np.cumsum(~chunk_ends)[chunk_ends], prepend=0)

    def learn(self, data: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> None:
        """Encode chunks not met before, all at once; ``data`` holds them end to end."""
        ends = np.cumsum(lengths)
        odd = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data < 2) | (data == 60), out=odd[1:])  # a separator, or perhaps a special token
        odd = odd[ends] > odd[ends - lengths]
        apart = np.zeros(int(lengths[~odd].sum() + (~odd).sum()), np.uint8)
        if len(apart):
            apart[runs_of(lengths[~odd], np.cumsum(lengths[~odd] + 1) - lengths[~odd] - 1)] = data[np.repeat(~odd, lengths)]
        pieces, sizes, counts = self._plain(apart)
        keys = np.concatenate([keys[~odd], keys[odd]])
        more, more_counts, fixed = [], [], {}
        for end, length in zip(ends[odd].tolist(), lengths[odd].tolist()):
            known = len(more)
            for part in self.special.split(data[end - length:end].tobytes().decode("utf-8", "replace")):
                if part in self.vocabulary.specials:
                    fixed[len(sizes) + len(more)] = self.vocabulary.specials[part]
                    more.append(part)
                else:  # \\0 in a text is a sign like others: a private character stands for it while splitting
                    more += [x.replace(_ZERO, "\0") for x in self._split(part.replace("\0", _ZERO))]
            more_counts.append(len(more) - known)
        encoded = [p.encode() for p in more]
        pieces = np.concatenate([pieces, np.frombuffer(b"".join(encoded), np.uint8)])
        offsets = np.cumsum(np.concatenate([[0], sizes, np.array([*map(len, encoded)], np.int64)]).astype(np.int64))
        counts = np.concatenate([counts, np.array(more_counts, np.int64)])
        ids, bounds = merge_pieces(self.vocabulary, pieces, offsets, fixed) if len(pieces) else (self.ids[:0], np.zeros(1, np.int64))
        self.offsets = np.append(self.offsets, len(self.ids) + bounds[np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids])
        order = np.concatenate([self.order, np.arange(len(self.order), len(self.order) + len(keys))])
        keys = np.concatenate([self.keys, keys])
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.order = keys[by_key], order[by_key]

    def encode(self, column: pa.Array) -> Iterator[tuple[Slice, np.ndarray, np.ndarray]]:
        """For each slice of the column: its ids end to end and where each row's begin."""
        if len(self.keys) > KEPT_PIECES:
            self.forget()
        parts, new_keys, new_chunks = [], [], []
        for part in slices(column):
            starts, ends, firsts = part.words() if self.vocabulary.by_word else _chunks(part)
            keys, where, inverse = np.unique(part.byte_hashes(starts, ends), return_index=True, return_inverse=True)
            fresh = ~np.isin(keys, self.keys, assume_unique=True)
            for old in new_keys[-1:]:
                fresh &= ~np.isin(keys, old, assume_unique=True)
            if fresh.any():
                at = where[fresh]
                new_chunks.append((part.data[runs_of(ends[at] - starts[at], starts[at])], ends[at] - starts[at]))
                new_keys = [np.concatenate([*new_keys, keys[fresh]])]
            parts.append((part, keys, inverse.astype(np.int32), firsts))
        if new_chunks:
            self.learn(*map(np.concatenate, zip(*new_chunks)), new_keys[0])
        for part, keys, inverse, firsts in parts:
            rows = self.order[np.searchsorted(self.keys, keys)][inverse]
            lengths = self.offsets[rows + 1] - self.offsets[rows]
            bounds = np.zeros(len(lengths) + 1, np.int64)
            np.cumsum(lengths, out=bounds[1:])
            yield part, self.ids[runs_of(lengths, self.offsets[rows])], bounds[firsts]


def binary_column(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Ragged rows of ``values`` as a binary (or string) Arrow column."""
    at = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The text of each row of ids, as a string column; bytes that are no UTF-8 become U+FFFD."""
    lengths = np.diff(vocabulary.token_offsets)[ids]
    data = vocabulary.token_bytes[runs_of(lengths, vocabulary.token_offsets[ids])]
    bounds = np.zeros(len(ids) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    column = binary_column(data, bounds[offsets])
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in column.to_pylist()], pa.string())


def map_rows(df: DataFrame, kept: list[str], schema: str, work: Callable) -> DataFrame:
    """Apply ``work()`` to a task's Arrow batches; it yields row numbers and new columns, and ``kept`` columns go along."""
    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = work()
        for batch in stream:
            for rows, columns in step(batch):
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(at) for c in kept), *columns.values()], [*kept, *columns])

    own = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept)
    return df.mapInArrow(batches, f"{own}, {schema}")


def encode_texts(df: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
                 decode: bool = False) -> DataFrame:
    """``key`` and packed ``ids`` of each row's whole text; with ``decode``, also the text decoded from them."""
    def work() -> Callable:
        encoder = Encoder(vocabulary)

        def step(batch: pa.RecordBatch) -> Iterator[tuple]:
            for part, ids, offsets in encoder.encode(batch.column(text)):
                yield np.arange(part.first, part.last), {"ids": binary_column(ids, offsets)} | ({"decoded": decode_ids(vocabulary, ids, offsets)} if decode else {})

        return step

    return map_rows(df.select(key, text), [key], "ids binary" + ", decoded string" * decode, work)


def round_trip_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: token count, and SHA-256 of its packed ids and of the text decoded from them."""
    coded = encode_texts(documents, vocabulary, decode=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
