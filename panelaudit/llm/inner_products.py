"""Exact search for the highest inner products, longest vectors first.

Components become integers, ``floor(256 * x)``, so scores up to 2^53 are exact.  Candidates are
sorted by length and packed into blocks.  The block of the longest vectors gives each
query a first lower bound of its k-th best score.  In every other block, a candidate is
dropped as soon as Cauchy-Schwarz shows that it cannot reach the bound: first by its
length, then by the inner product over the leading axes of a rotation (the singular
vectors of all candidates) plus the product of the lengths that remain.  The exact
integer score is computed for the rest.

Null vectors and those with null or non-finite components take no part; shorter
vectors count as ending in zeros.  Rows equal in id and integer vector count once.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.sources.storage import written

BLOCK = 4096
QUERY_BLOCK = 1024
LEADING = 16  # rotated axes summed before the residual bound is tried


def integer_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and integer vector ``v`` of the rows that take part."""
    whole = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return df.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & whole).select(
        F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The singular vectors of all rows, most important first, from their ``width`` x ``width`` product matrix."""
    def products(stream: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in stream:
            m = _matrix(batch["v"], width)
            total += m.T @ m
        yield pd.DataFrame({"i": np.arange(width), "row": list(total)})

    rows = vectors.select("v").mapInPandas(products, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    total = np.zeros((width, width))
    for i, j, x in rows.groupBy("i", "j").agg(F.sum("x")).collect():  # width squared numbers
        total[i, j] = x
    return np.linalg.eigh(total)[1][:, ::-1]


def _blocks(vectors: DataFrame, width: int, size: int, name: str) -> DataFrame:
    """Rows packed into matrices of up to ``size`` vectors, in the order of each partition."""
    def pack(stream: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in stream:
            for a in range(0, len(batch), size):
                part = batch.iloc[a:a + size]
                m = _matrix(part["v"], width)
                yield pd.DataFrame({f"{name}_ids": [part["id"].to_numpy(np.int64).tobytes()], name: [m.astype(float).tobytes()],
                                    f"{name}_longest": [float(np.sqrt((m * m).sum(1)).max())]})

    return vectors.mapInPandas(pack, f"{name}_ids binary, {name} binary, {name}_longest double")


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indexes of each query's k best scores."""
    order = np.lexsort((ids, -score, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate row and score of the k best candidates per query that reach its bound."""
    lengths, query_lengths = np.sqrt((vectors**2).sum(1)), np.sqrt((queries**2).sum(1))
    bounds = bounds - 0.5 - 1e-12 * lengths.max() * query_lengths  # leaves room for rounding
    close = lengths.max() * query_lengths >= bounds  # the longest vector may still reach the bound
    rows = np.flatnonzero(close)
    leading, query_leading = vectors @ turn[:, :LEADING], queries[rows] @ turn[:, :LEADING]
    rest = np.sqrt(np.maximum(lengths**2 - (leading**2).sum(1), 0))
    query_rest = np.sqrt(np.maximum(query_lengths[rows] ** 2 - (query_leading**2).sum(1), 0))
    found = []
    for a in range(0, len(rows), 128):
        part = slice(a, a + 128)
        most = query_leading[part] @ leading.T + np.outer(query_rest[part], rest)
        i, j = np.nonzero(most >= bounds[rows[part], None])
        i = rows[part][i]
        other = query_ids[i] != ids[j]
        i, j = i[other], j[other]
        left, at = np.unique(j, return_inverse=True)
        exact = (queries[rows[part]] @ vectors[left].T)[np.searchsorted(rows[part], i), at]
        reach = exact >= bounds[i]
        i, j, exact = i[reach], j[reach], exact[reach]
        top = _best(i, ids[j], exact, k)
        found.append((i[top], j[top], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def top_products(df: DataFrame, query: F.Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best other rows for each row that meets ``query``, a condition on ``id``."""
    schema = "query_id long, rank int, vec_id long, score long"
    vectors = written(integer_vectors(df, key, vector).dropDuplicates(["id", "v"]), "vectors")
    width, rows = vectors.agg(F.max(F.size("v")), F.count("*")).first()
    if not width:
        return df.sparkSession.createDataFrame([], schema)
    turn = rotation(vectors, width)
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    parts = -(-rows // BLOCK)
    ordered = vectors.withColumn("n", length).repartitionByRange(parts, F.desc("n"), "id").sortWithinPartitions(F.desc("n"), "id")
    blocks = written(_blocks(ordered.select("id", "v"), width, BLOCK, "c").withColumn("part", F.spark_partition_id()), "blocks")
    queries = _blocks(vectors.filter(query), width, QUERY_BLOCK, "q")

    def matrix(data: bytes) -> np.ndarray:
        return np.frombuffer(data).reshape(-1, width)

    def first_bounds(stream: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in stream:
            low = []
            for r in batch.itertuples():
                ids, bounds = np.frombuffer(r.q_ids, np.int64), np.full(len(r.q_ids) // 8, -np.inf)
                at, _, score = search_block(matrix(r.q), ids, bounds, matrix(longest.c), np.frombuffer(longest.c_ids, np.int64), turn, k)
                for i in np.flatnonzero(np.bincount(at, minlength=len(ids)) >= k):
                    bounds[i] = score[at == i].min()
                low.append(bounds.tobytes())
            yield batch.assign(bounds=low)

    # only the chosen block comes to the driver, not the best one of every task
    length, first = blocks.groupBy("part").agg(F.max("c_longest").alias("length")).agg(F.max(F.struct("length", -F.col("part")))).first()[0]
    longest = blocks.filter((F.col("part") == -first) & (F.col("c_longest") == length)).first()
    bounded = written(queries.mapInPandas(first_bounds, "q_ids binary, q binary, q_longest double, bounds binary"), "queries")

    def search(stream: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in stream:
            for r in batch.itertuples():
                query_ids, ids = np.frombuffer(r.q_ids, np.int64), np.frombuffer(r.c_ids, np.int64)
                i, j, score = search_block(matrix(r.q), query_ids, np.frombuffer(r.bounds), matrix(r.c), ids, turn, k)
                yield pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[j], "score": score.astype(np.int64)})

    # each block of queries meets each block of candidates once; their files are far smaller than the blocks in memory, so neither side is broadcast
    last = blocks.agg(F.max("part")).first()[0]
    pairs = bounded.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(blocks.hint("merge"), "part").drop("part")
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
