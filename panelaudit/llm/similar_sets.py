"""Near-duplicate documents: an exact Jaccard join on word shingles with parity sketches.

A document's set holds its distinct runs of five lower-cased words.  Two documents link
when their sets share at least three quarters of their union, so sets of sizes a and b
differ in at most (a + b) / 7 shingles.

1. Documents with equal sets count as one from here on.
2. Spark counts in how many documents shingles occur.  Two sets differ by all shingles of
   both that occur in one document only, which leaves most sets without a possible partner.
   Half of the shingles show that already, so only those with a hash below 2^63 are counted;
   nothing is ruled out because of the others.
3. Shingles are dealt to parts, and each part keeps the exclusive-or of its shingles'
   hashes.  Each shingle by which two sets differ changes one part, so the number of parts
   that differ is at most the number of shingles that do.  Each size band has more parts
   than partners may differ in, hence linked documents agree in several parts: the parts are
   the keys of an equi-join, and each set leaves out its most frequent ones.
4. Each set is first compared with one head, a set from the middle of its group, and then
   in blocks with the sets of the same head.  Verified links form components.  Then each set
   meets the most central set of another component among those that share its keys.
5. Sets of components that are still apart meet by key.  Each carries a short sketch, the
   parity of its shingles in 1,024 groups, and only pairs whose sketches differ in few enough
   bits are compared shingle by shingle.  Very long sets fill the sketch, so more of their
   pairs are compared.

A null text or one without words has an empty set and no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.llm import filters
from panelaudit.llm.byte_pairs import binary_column, map_rows
from panelaudit.llm.text_arrays import Slice, mix, range_hashes, runs_of, slices
from panelaudit.sources.storage import written

WORDS = 5
COLUMNS = 4096  # shingles that are compared at once
SPREAD_SHINGLES, SPREAD_BLOCKS = 1 << 14, 32  # a head's sets go to a block for so many shingles, up to so many blocks
BLOCK_SHINGLES, BLOCK_SETS = 1 << 22, 1000  # beyond those, a block holds about so many at most
SKETCH = [f"s{i}" for i in range(16)]  # 64 bits each
HOT_SETS = 2000  # a key's sets meet in blocks of so many
RANGES = 1024  # of shingle hashes below 2^63, each counted by itself
RANGE_SHIFT = 53
BAND = 4 / 3  # ratio of a size band, the most that linked sets may differ in size


def shingle_sets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, in order of row and hash, and where each row's begin."""
    starts, ends, first = part.words()
    words = part.byte_hashes(starts, ends, lower=True)
    n = np.diff(first)
    counts = np.where(n >= WORDS, n - WORDS + 1, np.minimum(n, 1))
    at = runs_of(counts, first[:-1])
    row = np.repeat(np.arange(len(n)), counts)
    hashes = range_hashes(words, at, at + np.minimum(WORDS, n)[row])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def _signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each row's whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _bands(n: int) -> list[tuple[int, int]]:
    """Band number and most differing shingles of the bands in which a set of ``n`` may have a larger partner."""
    first = int(np.floor(np.log(n) / np.log(BAND) + 1e-9))
    found = []
    for band in range(max(first - 1, 0), first + 3):
        low, high = int(np.ceil(BAND**band - 1e-9)), int(np.ceil(BAND ** (band + 1) - 1e-9)) - 1
        if high >= n and low <= 4 * n / 3 and high >= low:
            found.append((band, int(2 * high / 7)))
    return found


def part_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The join keys of one set, which are the parts of its parity sketch in each band, and how many of a key's band are spare.

    A key's lowest six bits hold its band.  Of ``present`` parts at most ``most`` differ from a partner's,
    so the two share ``present - most`` keys at least, and one of them remains when each set
    leaves out ``present - most - 1`` keys that come first in an order common to all sets.
    """
    keys, spare = [], []
    for band, most in _bands(len(hashes)):
        parts = most + most // 4 + 1
        part = (mix(hashes + np.uint64(99)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        present, begin = np.unique(part[order], return_index=True)
        parity = np.bitwise_xor.reduceat(hashes[order], begin)
        left_out = max(len(present) - most - 1, 0)
        if len(present) <= most:  # partners might agree in empty parts only
            empty = np.setdiff1d(np.arange(parts), present)
            present, parity = np.concatenate([present, empty]), np.concatenate([parity, np.zeros(len(empty), np.uint64)])
        key = mix(parity ^ mix((present + (band << 40)).astype(np.uint64) + np.uint64(1)))
        keys.append(key & ~np.uint64(63) | np.uint64(band))
        spare.append(np.full(len(key), left_out, np.int32))
    return (np.concatenate(keys), np.concatenate(spare)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int32))


def _is_counted(hashes: np.ndarray) -> np.ndarray:
    return hashes < np.uint64(1 << 63)


def _packed(hashes: np.ndarray) -> np.ndarray:
    """The upper five bytes of each hash."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 3:].reshape(-1)


def _common_shingles(documents: DataFrame) -> np.ndarray:
    """A filter of the counted shingles that occur in two documents or more, by the upper bits of their hashes.

    Its size follows their number, so that it rules out as much in a large corpus as in a small one.
    """
    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in slices(batch.column(0)):
                hashes = shingle_sets(part)[0]
                hashes = np.sort(hashes[_is_counted(hashes)])
                third = np.zeros(len(hashes), bool)
                third[2:] = hashes[2:] == hashes[:-2]
                hashes = hashes[~third]
                cuts = np.searchsorted(hashes, np.arange(RANGES + 1, dtype=np.uint64) << np.uint64(RANGE_SHIFT))
                held = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([pa.array(held), binary_column(_packed(hashes), 5 * np.append(cuts[held], len(hashes)))], ["range", "hashes"])

    def common(table: pa.Table) -> pa.Table:
        hashes = np.sort(_wide(b"".join(table["hashes"].to_pylist())))
        hashes = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
        return pa.table({"range": table["range"][:1], "n": pa.array([len(hashes)]), "hashes": pa.array([_packed(hashes).tobytes()], pa.binary())})

    found = documents.select("text").mapInArrow(tasks, "range long, hashes binary").groupBy("range").applyInArrow(common, "range long, n long, hashes binary")
    found = written(found, "common-shingles")
    total = found.agg(F.sum("n")).first()[0] or 0
    slots = min(filters.MOST_SLOTS, max(1 << 16, 1 << (4 * total).bit_length()))

    def bits(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for number, hashes in zip(batch.column(0), batch.column(1).to_pylist()):
                held = np.zeros(slots // RANGES, bool)
                held[_slots(_wide(hashes), slots) & np.uint64(len(held) - 1)] = True
                yield pa.RecordBatch.from_arrays([pa.array([number.as_py()]), pa.array([np.packbits(held, bitorder="little").tobytes()], pa.binary())], ["range", "bits"])

    out = np.zeros((RANGES, slots // RANGES // 64), np.uint64)
    for row in found.select("range", "hashes").mapInArrow(bits, "range long, bits binary").toLocalIterator():  # slots / 8 bytes in all
        out[row["range"]] = np.frombuffer(row["bits"], np.uint64)
    return out.reshape(-1)


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return hashes >> np.uint64(64 - slots.bit_length())


def _sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set the parity of its shingles in 1,024 groups, as rows of 16 words.

    A shingle that only one of two sets holds changes one bit, so the bits in which the sketches differ are at most the shingles that do.
    """
    bits = np.zeros(len(sizes) << 10, np.uint8)
    np.add.at(bits, (np.repeat(np.arange(len(sizes)), sizes) << 10) + (hashes & np.uint64(1023)).astype(np.int64), 1)
    return np.packbits(bits & 1, bitorder="little").view(np.int64).reshape(-1, len(SKETCH))


def _may_link(a: str, b: str) -> str:
    """Whether sizes and sketches, in columns with these endings, leave room for a link: it allows a seventh of both sizes to differ."""
    differing = " + ".join(f"bit_count({s}{a} ^ {s}{b})" for s in SKETCH)
    return f"4 * n{a} >= 3 * n{b} and 4 * n{b} >= 3 * n{a} and 7 * ({differing}) <= n{a} + n{b}"


def _candidates(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """``signature``, ``n``, ``excess``, packed ``shingles`` (five bytes each) and sketch of each set that may have a partner."""
    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in slices(batch.column(0)):
                hashes, offsets = shingle_sets(part)
                alone = np.concatenate([[0], np.cumsum(_is_counted(hashes) & ~filters.holds(common, _slots(hashes, 64 * len(common))))])
                n = np.diff(offsets)
                signatures = _signatures(hashes, offsets)
                alone = np.diff(alone[offsets])
                may = np.flatnonzero((n > 0) & (4 * alone <= n))
                may = may[np.unique(signatures[may], return_index=True)[1]]
                held = hashes[runs_of(n[may], offsets[:-1][may])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(signatures[may]), pa.array(n[may]), pa.array(7 * alone[may] - n[may]),
                    binary_column(_packed(held), 5 * np.concatenate([[0], np.cumsum(n[may])])), *map(pa.array, _sketches(held, n[may]).T)],
                    ["signature", "n", "excess", "shingles", *SKETCH])

    return documents.select("text").mapInArrow(tasks, "signature long, n long, excess long, shingles binary, " + ", ".join(f"{s} long" for s in SKETCH))


def _keys_of(sets: DataFrame) -> DataFrame:
    """``key``, ``signature`` and ``spare`` of every set's join keys."""
    def tasks(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = [part_keys(_wide(x)) for x in batch.column(1).to_pylist()]
            if found:
                keys, spare = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), [len(k) for k, _ in found])), pa.array(spare)], ["key", "signature", "spare"])

    return sets.select("signature", "shingles").mapInArrow(tasks, "key long, signature long, spare int")


def _rare_keys(sets: DataFrame) -> DataFrame:
    """``key``, ``signature`` and ``weight`` of the shared keys left when each set leaves out its most frequent ones.

    The weight adds up how many sets share the keys of a set: it is highest in the middle of a group.
    """
    keys = _keys_of(sets)
    shared = written(keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"), "keys")
    band = Window.partitionBy("signature", F.col("key").bitwiseAND(63))
    ranked = keys.join(shared, "key").select(
        "key", "signature", "spare", F.sum("members").over(band).alias("weight"),
        F.row_number().over(band.orderBy(F.desc("members"), "key")).alias("place"))
    return ranked.filter("place > spare").select("key", "signature", "weight")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets share three quarters of their union."""
    def verify(stream: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in stream:
            good = []
            for x, y in zip(batch["x"], batch["y"]):
                both = np.concatenate([_wide(x), _wide(y)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= 75 * (len(both) - shared))
            yield batch.loc[good, ["a", "b"]]

    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("signature").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    near = pairs.join(side("a", "n", *SKETCH), "a").join(side("b", "n", *SKETCH), "b").filter(_may_link("_a", "_b"))
    near = written(near.select("a", "b"), "near-pairs")  # few, so the sets themselves travel for these only
    both = near.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    return both.select("a", "b", F.col("shingles_a").alias("x"), F.col("shingles_b").alias("y")).mapInPandas(verify, "a long, b long")


def _wide(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).reshape(-1)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of each node with an edge (``a``, ``b``)."""
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    roots = written(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.node == near.a).select("node", "root", F.least("root", "near").alias("low"))
        onward = roots.select(F.col("node").alias("low"), F.col("root").alias("next"))  # follow each root to its own root
        moved = written(lower.join(onward, "low").select("node", "root", F.least("low", "next").alias("low")), "roots")
        roots = moved.select("node", F.col("low").alias("root"))
        if moved.filter("low < root").isEmpty():
            return roots


def _connected(hashes: np.ndarray, rows: np.ndarray, sizes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """For each set the first one that links reach from it; only links between different roots are looked at.

    ``hashes`` holds the shingles of all sets and ``rows`` the set of each.
    """
    n = len(sizes)
    values, column, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[counts[column[order]] > 1]  # a shingle of one set adds to no intersection
    rows, column = rows[order], (np.cumsum(counts > 1) - 1)[column[order]]
    shared = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((n, COLUMNS), np.float32)
        held[rows[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    linked = 100 * shared.astype(np.int64) >= 75 * (sizes[:, None] + sizes - shared.astype(np.int64))
    linked &= roots[:, None] != roots
    a, b = np.nonzero(linked)
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _links_under_heads(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Connections (``a``, ``b``) between sets of one head that different roots hold so far.

    A head's sets are dealt to blocks, and every two blocks meet in one task.  A block's size is
    bounded, and each task returns one connection per set at most, however many sets link.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sizes, names = group["n"].to_numpy(), group["signature"].to_numpy()
        label = _connected(_wide(b"".join(group["shingles"])), np.repeat(np.arange(len(sizes)), sizes), sizes, group["root"].to_numpy())
        moved = label != np.arange(len(label))
        return pd.DataFrame({"a": names[moved], "b": names[label[moved]]})

    spread = F.least(F.ceil(F.col("shingles") / SPREAD_SHINGLES), F.lit(SPREAD_BLOCKS))
    blocks = F.greatest(spread, F.ceil(F.col("shingles") / BLOCK_SHINGLES), F.ceil(F.col("members") / BLOCK_SETS))
    heads = placed.groupBy("head").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.sum("n").alias("shingles"), F.count("*").alias("members"))
    heads = heads.filter("low < high").select("head", blocks.alias("blocks"))
    dealt = placed.join(heads, "head").withColumn("own", F.pmod(F.xxhash64("signature"), "blocks"))
    dealt = dealt.join(sets.select("signature", "shingles"), "signature").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    dealt = dealt.select("head", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "signature", "root", "n", "shingles")
    return dealt.groupBy("head", "i", "j").applyInPandas(compare, "a long, b long")


def _pairs_with_rivals(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Each set (``a``) with one central set of another root (``b``), the one it shares most keys with."""
    held = members.join(placed.select("signature", "root"), "signature")
    top = held.groupBy("key").agg(F.max(F.struct("weight", "signature", "root")).alias("top"), F.min("root").alias("low"), F.max("root").alias("high"))
    held = written(held.join(top.filter("low < high").select("key", "top"), "key"), "rivals")
    second = held.filter("root != top.root").groupBy("key").agg(F.max(F.struct("weight", "signature")).alias("second"))
    rival = F.when(F.col("root") != F.col("top.root"), F.col("top.signature")).otherwise(F.col("second.signature"))
    return held.join(second, "key").groupBy(F.col("signature").alias("a"), rival.alias("b")).count().groupBy("a").agg(
        F.max_by("b", F.struct("count", "b")).alias("b"))


def _pairs_across_heads(members: DataFrame, placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of sets that share a key but neither head nor root, and whose own shingles and sketches leave room to link."""
    held = members.select("key", "signature").join(placed, "signature")
    open_keys = held.groupBy("key").agg(*(f(c).alias(f"{c}_{f.__name__}") for c in ("root", "head") for f in (F.min, F.max)), F.count("*").alias("members"))
    open_keys = open_keys.filter("root_min < root_max and head_min < head_max")
    open_keys = open_keys.select("key", F.ceil(F.col("members") / HOT_SETS).alias("blocks"))
    held = written(held.join(open_keys, "key").join(sets.select("signature", *SKETCH), "signature"), "open-groups")
    columns = ("signature", "head", "root", "n", "excess", *SKETCH)
    a = held.select("key", F.pmod(F.xxhash64("signature"), "blocks").alias("block"), *(F.col(c).alias(f"{c}_a") for c in columns))
    b = held.select("key", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), *(F.col(c).alias(f"{c}_b") for c in columns))
    apart = "signature_a < signature_b and head_a != head_b and root_a != root_b and excess_a + excess_b <= 0"
    found = a.join(b, ["key", "block"]).filter(f"{apart} and {_may_link('_a', '_b')}")
    return found.select(F.col("signature_a").alias("a"), F.col("signature_b").alias("b")).distinct()


def link_groups(documents: DataFrame) -> DataFrame:
    """``signature`` and ``root`` of every set that links with a different one."""
    sets = written(_candidates(documents, _common_shingles(documents)).groupBy("signature").agg(
        *(F.first(c).alias(c) for c in ("n", "excess", "shingles", *SKETCH))), "sets")
    members = written(_rare_keys(sets), "shared-keys")
    heads = members.groupBy("key").agg(F.max_by("signature", F.struct("weight", "signature")).alias("head"))
    # each set first meets the head with which it shares most parts
    best = written(members.join(heads, "key").filter("signature != head").groupBy("signature", "head").count()
                   .groupBy("signature").agg(F.max_by("head", F.struct("count", "head")).alias("head")), "heads")
    links = written(_linked(best.select(F.col("signature").alias("a"), F.col("head").alias("b")), sets), "links")

    def place(links: DataFrame) -> DataFrame:
        known = components(links).withColumnRenamed("node", "signature")
        return written(sets.select("signature", "n", "excess").join(best, "signature", "left").join(known, "signature", "left").select(
            "signature", "n", "excess", F.coalesce("head", "signature").alias("head"), F.coalesce("root", "signature").alias("root")), "placed")

    links = links.union(written(_links_under_heads(place(links), sets), "links"))
    placed = place(links)
    links = links.union(written(_linked(_pairs_with_rivals(members, placed), sets), "links"))
    placed = place(links)
    return components(links.union(written(_linked(_pairs_across_heads(members, placed, sets), sets), "links")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach from the document."""
    def work():
        def step(batch: pa.RecordBatch) -> Iterator[tuple]:
            for part in slices(batch.column("text")):
                hashes, offsets = shingle_sets(part)
                yield np.arange(part.first, part.last), {"n_shingles": pa.array(np.diff(offsets)), "signature": pa.array(_signatures(hashes, offsets))}

        return step

    docs = written(map_rows(documents.select("doc_id", "text"), ["doc_id"], "n_shingles long, signature long", work), "signatures")
    groups = link_groups(documents).withColumnRenamed("node", "signature")
    named = docs.filter("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
    named = named.join(groups, "signature", "left").filter("n > 1 or root is not null").select("signature", F.coalesce("root", "signature").alias("root"), "low")
    named = written(named, "named")
    lowest = written(named.groupBy("root").agg(F.min("low").alias("component")), "lowest")
    named = written(named.join(lowest, "root").select("signature", "component"), "components")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return docs.join(named, "signature", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` with only the document of the smallest id left of each group of near duplicates; repeated rows stay once."""
    first = near_duplicates(documents).filter("component_id <=> doc_id").select(F.col("doc_id").alias("__first"))
    rows = documents.withColumn("__key", F.xxhash64("doc_id", "text"))
    return rows.join(written(first, "first"), F.col("doc_id").eqNullSafe(F.col("__first")), "left_semi").dropDuplicates(["__key", "doc_id"]).drop("__key")
