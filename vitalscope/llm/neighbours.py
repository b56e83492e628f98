"""Nearest neighbours by inner product: a join of vector blocks.

Vectors are dealt to blocks, and a task compares a block of queries with a block
of candidates tile by tile.  The products of vectors rounded to 8-bit numbers give
each score within a proven error, which rules out nearly all pairs; scores of
the others are worked out from the vectors as they are.  Heaps keep the nearest of
each query, first in a task, then over all of them.  So results are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalscope.sources.storage import saved

NEAREST = 20
#: Bytes of 32-bit numbers in a block of vectors, which bounds a task's memory.
BLOCK_BYTES = 8_000_000
#: Blocks of candidates at least.  Each returns its nearest for every query, so
#: more blocks than memory asks for would only add rows to merge.
SPREAD = 16
#: Queries and candidates multiplied at a time, and pairs scored at a time.
TILE = (128, 8192)
SCORED = 50_000


class Heaps:
    """The ``size`` best of each query: highest score first, ties to the smaller id."""

    def __init__(self, size: int):
        self.size = size
        self.best: dict[int, list[tuple[float, int]]] = defaultdict(list)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for query, entry in zip(queries.tolist(), zip(scores.tolist(), (-ids).tolist())):
            heap = self.best[query]
            if len(heap) < self.size:
                heappush(heap, entry)
            elif entry > heap[0]:
                heappushpop(heap, entry)

    def floor(self, queries: np.ndarray) -> np.ndarray:
        """Score that a candidate of each query must reach."""
        heaps = (self.best[q] for q in queries.tolist())
        return np.array([heap[0][0] if len(heap) == self.size else -np.inf for heap in heaps])

    def table(self) -> pa.Table:
        rows = [(query, rank + 1, -negated, score) for query, heap in self.best.items()
                for rank, (score, negated) in enumerate(sorted(heap, reverse=True))]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                        ["query_id", "rank", "vec_id", "score"])


class Rounded:
    """Vectors as 8-bit numbers times a scale, with the length of what rounding changed."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / self.scale[:, None])
        self.lost = np.linalg.norm(vectors - codes * self.scale[:, None], axis=1)
        self.length = np.linalg.norm(vectors, axis=1)
        # 32-bit floats hold sums of up to 1,040 products of 8-bit numbers exactly.
        self.codes = codes.astype(np.int8).astype(np.float32 if vectors.shape[1] <= 1040 else np.float64)


def bounds(queries: Rounded, candidates: Rounded, q: slice, c: slice) -> tuple[np.ndarray, np.ndarray]:
    """Rounded scores of a tile and how far the true ones may lie from them."""
    score = (queries.codes[q] @ candidates.codes[c].T) * queries.scale[q, None] * candidates.scale[c]
    error = np.outer(queries.length[q] + queries.lost[q], candidates.lost[c]) + np.outer(queries.lost[q], candidates.length[c])
    return score, error * (1 + 1e-6) + np.outer(queries.length[q], candidates.length[c] * 1e-6)


def _cell(table: pa.Table, nearest: int) -> pa.Table:
    """Nearest candidates of this cell for each of its queries."""
    ids = table.column("vec_id").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = values.astype(np.float64).reshape(len(ids), -1)
    asks = table.column("asks").to_numpy()
    heaps = Heaps(nearest)
    if asks.any() and not asks.all():
        queries, candidates = Rounded(vectors[asks]), Rounded(vectors[~asks])
        query_ids, candidate_ids = ids[asks], ids[~asks]
        for i in range(0, len(query_ids), TILE[0]):
            for j in range(0, len(candidate_ids), TILE[1]):
                _tile(heaps, queries, candidates, query_ids, candidate_ids, slice(i, i + TILE[0]), slice(j, j + TILE[1]))
    return heaps.table()


def _tile(heaps: Heaps, queries: Rounded, candidates: Rounded, query_ids: np.ndarray, candidate_ids: np.ndarray,
          q: slice, c: slice) -> None:
    score, error = bounds(queries, candidates, q, c)
    own = query_ids[q, None] == candidate_ids[c]
    least = np.where(own, -np.inf, score - error)
    floor = heaps.floor(query_ids[q])
    if least.shape[1] > heaps.size:
        floor = np.maximum(floor, np.partition(least, -heaps.size, axis=1)[:, -heaps.size])
    rows, columns = np.nonzero(~(score + error < floor[:, None]) & ~own)
    for start in range(0, len(rows), SCORED):
        a, b = rows[start:start + SCORED], columns[start:start + SCORED]
        exact = (queries.vectors[q][a] * candidates.vectors[c][b]).sum(axis=1)
        found = candidate_ids[c][b]
        # Only the best of each query go through its heap.
        order = np.lexsort((found, -exact, a))
        place = np.arange(len(order)) - np.searchsorted(a[order], a[order])
        order = order[place < heaps.size]
        heaps.add(query_ids[q][a[order]], found[order], exact[order])


def _merge(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pa.RecordBatch]:
    heaps = Heaps(nearest)
    for batch in batches:
        heaps.add(*(batch.column(c).to_numpy() for c in ("query_id", "vec_id", "score")))
    yield from heaps.table().to_batches()


def nearest_neighbours(vectors: DataFrame, asks: Column, nearest: int = NEAREST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the rows nearest to each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``asks``, a condition on
    ``vec_id``, holds are the queries.  Every other row is a candidate, and the
    ``nearest`` with the largest inner products are returned, ties to the smaller
    vec_id; fewer if there are fewer.  Rows without an id and vectors that are null,
    zero or hold a null or non-finite number take no part.  Of rows that share an id
    the least vector counts.  Vectors of different lengths aren't compared.  Other
    columns are ignored.
    """
    v = F.col("embedding")
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = saved(vectors.where(F.col("vec_id").isNotNull() & usable).groupBy(F.col("vec_id").cast("bigint")).agg(
        F.min("embedding").alias("vector")).withColumn("asks", asks), "vectors")
    n, n_queries, longest = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    most = max(1, block_bytes // (4 * (longest or 1)))
    across = max(-(-n // most), SPREAD)
    down = max(-(-n_queries // most), 1)
    key, size = F.xxhash64("vec_id"), F.size("vector").alias("size")
    candidates = rows.select("vec_id", "vector", size, F.lit(False).alias("asks"), F.pmod(key, F.lit(across)).alias("column"),
                             F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("row"))
    queries = rows.where("asks").select("vec_id", "vector", size, "asks", F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("column"),
                                        F.pmod(key, F.lit(down)).alias("row"))
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    found = candidates.unionByName(queries).groupBy("size", "row", "column").applyInArrow(lambda cell: _cell(cell, nearest), schema)
    return found.repartition("query_id").mapInArrow(partial(_merge, nearest=nearest), schema)
