"""Nearest vectors by cosine: a block matrix join over int8 tiles.

Queries and candidates are dealt out in blocks of bounded size, and each pair of
blocks meets in one task.  There, 8-bit copies of the unit vectors are
multiplied; the rounding error of each copy bounds how far the product can be
off.  Pairs that could still be among a query's nearest are computed again in
double precision, and heaps merge what the blocks found.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a block of candidates and of a block of queries.
BLOCK_ROWS = 8192
#: Products of 8-bit numbers over so many dimensions stay exact in single precision.
_EXACT = 1024
_STRIP = 256


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One vector of doubles for each id, without those that have no direction."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        .where("id IS NOT NULL AND vector IS NOT NULL")
        .where(finite & F.exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dims", F.size("vector"))
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    return table["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit numbers: these, their scale, their length, and the length of the error."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= _lengths(unit)[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    near = small * scale[:, None]
    return small, scale, _lengths(near), _lengths(unit - near)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], _EXACT):
        out += a[:, at : at + _EXACT].astype(np.float32) @ b[:, at : at + _EXACT].astype(np.float32).T
    return out


def nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and cosine of each query's ``k`` nearest among the candidates."""
    # Of equal vectors only the smallest ids can win, and one of them may be the query itself.
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    fresh = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
    place = np.arange(len(ids)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    ids, vectors = ids[place <= k], vectors[place <= k]

    small, scale, length, error = _rounded(vectors)
    small_q, scale_q, length_q, error_q = _rounded(queries)
    norms, norms_q = _lengths(vectors), _lengths(queries)
    found = []
    for at in range(0, len(queries), _STRIP):
        some = slice(at, at + _STRIP)
        about = _products(small_q[some], small) * scale_q[some, None] * scale
        off = error_q[some, None] * (length + error) + length_q[some, None] * error + 1e-12
        own = query_ids[some, None] == ids
        about[own] = -np.inf
        least = np.full(len(about), -np.inf)
        if len(ids) > k:
            least = np.partition(about - off, len(ids) - k, axis=1)[:, len(ids) - k]
        row, column = np.nonzero((about + off >= least[:, None]) & ~own)
        exact = np.empty(len(row))
        for i in range(0, len(row), 1 << 16):
            r, c = row[i : i + (1 << 16)] + at, column[i : i + (1 << 16)]
            exact[i : i + (1 << 16)] = (queries[r] * vectors[c]).sum(axis=1) / (norms_q[r] * norms[c])
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((query_ids[row[best] + at], ids[column[best]], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_vectors(
    queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest rows of ``vectors``.

    ``score`` is the cosine in double precision; equal scores rank the smaller
    id first.  A query is not its own neighbour.  Ids are whole numbers.
    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do rows without an id; vectors of another length are not
    compared.  An id that repeats counts once, with the smallest of its vectors
    in component order.
    """
    queries, vectors = (_usable(df, id_col, vector_col) for df in (queries, vectors))
    bands, blocks = (max(1, -(-df.count() // BLOCK_ROWS)) for df in (vectors, queries))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dims", "band", "block"]
    left = queries.withColumn("block", deal(blocks)).select("*", every(bands).alias("band"))
    right = vectors.withColumn("band", deal(bands)).select("*", every(blocks).alias("block"))

    def tile(asked: pa.Table, held: pa.Table) -> pa.Table:
        columns = [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())]
        if asked.num_rows and held.num_rows:
            columns = list(nearest_in_block(*_matrix(asked), *_matrix(held), k))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, "query_id long, vec_id long, score double")

    def merge(batches):
        heaps = defaultdict(list)
        for batch in batches:
            for query, vector, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                (heapq.heappush if len(heaps[query]) < k else heapq.heappushpop)(heaps[query], (score, -vector))
        rows = [(q, i, -v, s) for q, heap in heaps.items() for i, (s, v) in enumerate(sorted(heap, reverse=True), 1)]
        names, kinds = ("query_id", "rank", "vec_id", "score"), (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    return found.repartition("query_id").mapInArrow(merge, "query_id long, rank int, vec_id long, score double")
