"""Exact search for the vectors with the largest inner product, by Fagin's threshold algorithm.

Vectors are dealt to blocks. Within a block every dimension has its list of
vectors sorted by their entry. A query reads all lists from their best end at
once and scores each vector when it first turns up. No vector that hasn't
turned up can score more than the entries last read would together, so the
query stops once that bound is below its k-th best score. Queries come to each
block with a score that k vectors are known to reach, which ends the hopeless
blocks early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.vectors import matrix
from ordermill.sources.workspace import materialize

BLOCK_ROWS = 8_192
QUERY_ROWS = 2_048
# Vectors that give every query its first threshold.
FIRST_ROWS = 2_048
# Entries read from each list before the bound is looked at again; doubled every time.
FIRST_DEPTH = 8
# Whole numbers up to this size multiply exactly in double precision.
EXACT = 2**53


class SortedLists:
    """A block of vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.order = np.ascontiguousarray(np.argsort(rows, axis=0, kind="stable").T, np.int32)
        self.largest = int(np.abs(rows).max(initial=0))
        self.floats = rows.astype(float)

    def best(self, query_id: int, query: np.ndarray, k: int, floor: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the `k` best vectors but the query itself, and how many vectors were scored.

        Vectors below `floor` may be missing. Ties go to the smaller id.
        """
        rows = self.floats if self.largest * int(np.abs(query).max(initial=0)) * len(query) < EXACT else self.rows
        query = query.astype(rows.dtype)
        falling, rising = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        if not len(falling) and not len(rising):
            # Every score is zero, so any list will do.
            rising = np.arange(1)
        used, total = np.append(falling, rising), len(self.ids)
        seen = np.zeros(total, bool)
        ids, scores, depth, step, scored = self.ids[:0], rows[:0, 0], 0, FIRST_DEPTH, 0
        while scored < total:
            start, depth, step = depth, min(total, depth + step), 2 * step
            read = np.concatenate([self.order[falling, total - depth : total - start][:, ::-1], self.order[rising, start:depth]])
            new = np.zeros(total, bool)
            new[read.ravel()] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            scored += len(new)
            ids, scores = top(np.append(ids, self.ids[new]), np.append(scores, rows[new] @ query), k, query_id)
            bound = query[used] @ rows[read[:, -1], used]
            if bound < max(scores[-1] if len(scores) == k else -np.inf, -np.inf if floor is None else floor):
                break
        return ids, scores.astype(np.int64), scored


def top(ids: np.ndarray, scores: np.ndarray, k: int, but: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` highest scores in falling order, ties by id, without those of the id `but`."""
    other = ids != but
    ids, scores = ids[other], scores[other]
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _packed(points: DataFrame, rows_at_once: int, rows: int, path: str) -> DataFrame:
    """Deal rows evenly to blocks and write each as one row: `block`, `ids` and `rows`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), matrix(b.column(1))) for b in batches if b.num_rows]
        if parts:
            ids, rows = (np.concatenate(p) for p in zip(*parts, strict=True))
            packed = [pa.array([ids.astype("<i8").tobytes()]), pa.array([rows.astype("<i4").tobytes()])]
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), *packed], names=["block", "ids", "rows"])

    dealt = points.select("vec_id", "vector").repartition(max(1, -(-rows // rows_at_once)))
    return materialize(dealt.mapInArrow(pack, "block int, ids binary, rows binary"), path)


def _unpacked(ids: pa.BinaryScalar, rows: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_py(), "<i8")
    return ids, np.frombuffer(rows.as_py(), "<i4").reshape(len(ids), -1).astype(np.int64)


def largest_products(points: DataFrame, queries: DataFrame, workspace: str, k: int = 5) -> DataFrame:
    """The `k` vectors of `points` with the largest inner product with each query, but for those with the query's own id.

    Both tables have `vec_id` and `vector`, arrays of one length of longs of
    less than 2^26 in size, without NULLs (see `vectors.fixed_point`). Returns
    `query_id`, `rank` (from 1), `vec_id` and `score`; all vectors if there are
    fewer than `k`, and ties to the smaller id. Rows without an id take no part.
    A vector that occurs several times counts as often; of several queries with
    one id, the one with the greatest vector counts. Empty tables give an empty
    result.

    Every query meets every block once: the work is the product of both tables,
    spread over tasks that each read some blocks and some queries. Neither table
    is broadcast or shuffled for it.
    """
    points = points.where("vec_id IS NOT NULL")
    queries = queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    blocks = _packed(points, BLOCK_ROWS, points.count(), f"{workspace}/blocks")
    asked = _packed(queries, QUERY_ROWS, queries.count(), f"{workspace}/queries")
    octets = 8 * FIRST_ROWS
    first = blocks.selectExpr(
        f"substring(ids, 1, {octets}) AS ids", f"substring(rows, 1, int({octets}L * length(rows) div length(ids))) AS rows"
    ).limit(1).toArrow()
    if not first.num_rows:
        return points.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    first_ids, first_rows = _unpacked(first.column(0)[0], first.column(1)[0])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lists = SortedLists(*_unpacked(batch.column(0)[i], batch.column(1)[i]))
                query_ids, rows = _unpacked(batch.column(2)[i], batch.column(3)[i])
                known = rows @ first_rows.T
                known[query_ids[:, None] == first_ids] = np.iinfo(np.int64).min
                enough = (query_ids[:, None] != first_ids).sum(axis=1) >= k
                found = []
                for at, (query_id, row) in enumerate(zip(query_ids, rows, strict=True)):
                    floor = np.partition(known[at], -k)[-k] if enough[at] else None
                    ids, scores, _ = lists.best(query_id, row, k, floor)
                    found.append((np.full(len(ids), query_id), ids, scores))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    # Without the hint Spark would broadcast the smaller table, and the queries grow with the vectors.
    pairs = blocks.select("ids", "rows").hint("shuffle_replicate_nl").crossJoin(asked.selectExpr("ids AS query_ids", "rows AS query_rows"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = found.selectExpr("query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
