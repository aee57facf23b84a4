"""Whitening of embeddings: principal components of equal variance, from an exact covariance.

A covariance follows from variances alone: var(a + b) = var(a) + var(b) + 2 cov(a, b).
So tasks only add up squares, of every dimension and of the sum of every pair of
dimensions. Entries are whole numbers, taken relative to the floor of their mean
before they are squared; the totals are therefore exact, whatever the size of the
table and the order of its rows, and free of the cancellation that a large common
offset causes in floating point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.vectors import matrix
from ordermill.sources.workspace import materialize

# Rows whose pair sums are squared at once, so that they stay in the processor's cache.
CACHED_ROWS = 256
# A component with less than this share of the largest variance is rounding noise and can't be scaled to variance 1.
LEAST_VARIANCE = 1e-10


def _exact(rows: np.ndarray, terms: int) -> np.ndarray:
    """`rows` as Python's unbounded integers if the sum of `terms` squares of their pair sums may pass 64 bits."""
    largest = 2 * max(abs(int(rows.max())), abs(int(rows.min())))
    return rows.astype(object) if largest**2 * terms >= 2**63 else rows


def squares(rows: np.ndarray) -> np.ndarray:
    """Sum of squares of every dimension, then of the sum of every pair of dimensions: (0, 1), (0, 2), ... (1, 2), ..."""
    size = rows.shape[1]
    total = np.zeros(size * (size + 1) // 2, object)
    for start in range(0, len(rows), CACHED_ROWS):
        part = _exact(rows[start : start + CACHED_ROWS], CACHED_ROWS)
        pairs = [((part[:, i : i + 1] + part[:, i + 1 :]) ** 2).sum(axis=0) for i in range(size - 1)]
        total += np.concatenate([(part**2).sum(axis=0), *pairs]).astype(object)
    return total


def covariance_of(squared: list[int], rests: list[int], n: int) -> np.ndarray:
    """The covariance matrix from the totals of `squares` over `n` rows.

    `rests` are the rows' sums in each dimension. The arithmetic is exact; each entry is rounded once.
    """
    size = len(rests)
    first, second = np.triu_indices(size, 1)
    covariance = np.empty((size, size))
    for i in range(size):
        covariance[i, i] = (n * squared[i] - rests[i] ** 2) / n**2
    for i, j, both in zip(first.tolist(), second.tolist(), squared[size:], strict=True):
        product = (both - squared[i] - squared[j]) // 2
        covariance[i, j] = covariance[j, i] = (n * product - rests[i] * rests[j]) / n**2
    return covariance


def _totals(points: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The exact totals over all rows of what `terms` computes from a block of them; none for an empty table."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            columns = [pa.array(np.arange(len(total), dtype=np.int32)), pa.array([str(t) for t in total])]
            yield pa.RecordBatch.from_arrays(columns, names=["term", "total"])

    # One number per term and task is shuffled, and one per term reaches Spark's driver.
    parts = points.select("vector").mapInArrow(add_up, "term int, total string")
    found = parts.groupBy("term").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r["total"]) for r in sorted(found)]


def whiten(points: DataFrame, workspace: str, components: int = 32) -> DataFrame:
    """The whitened coordinates of every vector: one row per vector and component.

    `points` has `vec_id` and `vector`, equally long arrays of longs without
    NULLs (see `vectors.fixed_point`). All of them fit the model; a repeated row
    counts again. Returns `vec_id` and

    - `component`, from 1 by falling variance, up to `components`. Components
      that all vectors share have no variance and are left out, so equal vectors
      give no rows, as does an empty table;
    - `n`, the number of vectors;
    - `deviation`, the exact sum over dimensions of (n * entry - sum of entries)
      squared; NULL if it has more than 38 digits;
    - `whitened`, the vector's distance from the mean along the component, in standard deviations;
    - `explained`, the component's share of the total variance;
    - `identity_error`, by how much the covariance of all whitened coordinates differs from the identity at most.

    Spark's driver holds one number per pair of dimensions; no vector is collected.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    counted = _totals(points, lambda rows: np.append(rows.astype(object).sum(axis=0), len(rows)))
    if not counted:
        return points.sparkSession.createDataFrame([], schema)
    *sums, n = counted
    floors, rests = np.array([s // n for s in sums]), [s % n for s in sums]
    covariance = covariance_of(_totals(points, lambda rows: squares(rows - floors)), rests, n)
    variances, directions = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    kept = min(components, int((variances > LEAST_VARIANCE * variances[0]).sum())) if variances[0] > 0 else 0
    if not kept:
        return points.sparkSession.createDataFrame([], schema)
    scaled = directions[:, :kept] / np.sqrt(variances[:kept])
    offsets = np.array([r / n for r in rests])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = matrix(batch.column(1)) - floors
            whole = n * centred.astype(object) - rests if n * (abs(int(centred.max())) + abs(int(centred.min())) + 1) >= 2**62 else n * centred - np.array(rests)
            deviation = (_exact(whole, whole.shape[1]) ** 2).sum(axis=1)
            coordinates = (centred - offsets) @ scaled
            lists = pa.ListArray.from_arrays(np.arange(0, coordinates.size + 1, kept, dtype=np.int32), coordinates.ravel())
            columns = [batch.column(0), pa.array([str(d) for d in deviation]), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "whitened"])

    projected = points.select("vec_id", "vector").mapInArrow(project, "vec_id long, deviation string, whitened array<double>")
    written = materialize(projected, f"{workspace}/whitened")
    numbered = written.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*(F.lit(float(v)) for v in variances[:kept] / np.trace(covariance)))
    return numbered.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS decimal(38,0))").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(_identity_error(written, n)).alias("identity_error"),
    )


def _identity_error(written: DataFrame, n: int) -> float:
    """The largest difference between the covariance of the whitened coordinates and the identity matrix."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = np.hstack([np.ones((batch.num_rows, 1)), matrix(batch.column(0))]) if batch.num_rows else np.zeros((0, 1))
            total = total + rows.T @ rows if len(rows) else total
        if isinstance(total, np.ndarray):
            columns = [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["term", "total"])

    found = written.select("whitened").mapInArrow(add_up, "term int, total double").groupBy("term").agg(F.sum("total").alias("total")).collect()
    moments = np.array([r["total"] for r in sorted(found)]) / n
    moments = moments.reshape(int(len(moments) ** 0.5), -1)
    means = moments[0, 1:]
    return float(np.abs(moments[1:, 1:] - np.outer(means, means) - np.eye(len(means))).max())
