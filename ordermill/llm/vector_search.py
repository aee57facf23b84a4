"""Nearest neighbours by inner product, with an inverted-file index and an adaptive dimension scan.

Vectors are dealt to lists by their nearest centroid. A query looks only into
the lists nearest to it; how many it needs for a wanted recall is measured on a
sample. There, vectors are compared in a randomly rotated basis a block of
dimensions at a time: any block then says how far two vectors are likely to be
apart, and a hypothesis test abandons a candidate as soon as its partial
distance rules it out. Survivors get their exact score.

One more coordinate, sqrt(bound - |x|^2) for indexed vectors and 0 for queries,
makes the nearest vector by distance the one with the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidates, and queries, travel in blocks of about this many rows.
BLOCK_ROWS = 4_096
QUERIES_AT_ONCE = 256
DIMENSION_BLOCK = 16
# Standard errors by which a partial distance must exceed the threshold before its candidate is abandoned.
CONFIDENCE = 2.1
# Sampled vectors that give each query its first threshold.
THRESHOLD_ROWS = 4_096


def usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """`vec_id` and `embedding` (array of double) without those that have no direction or no length.

    Left out: NULL, empty and zero vectors, those that hold a NULL or a value
    that is not finite, rows without an id, and vectors of another length than
    `size`, by default the length that most have (of equally common ones, the
    smallest).
    """
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL "
        "AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf')) AND exists(embedding, x -> x != 0)"
    )
    if size is None:
        common = clean.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
        size = common["size"] if common else 0
    return clean.where(F.size("embedding") == size)


def centroids_of(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """K-means centroids of a sample; a list that runs empty keeps its centroid."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = _distances(sample, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances but for each row's own constant."""
    return (points**2).sum(axis=1) - 2 * rows @ points.T


def _lifted(vectors: np.ndarray, bound: float) -> np.ndarray:
    """Vectors with the coordinate that turns inner products into distances."""
    rest = np.sqrt(np.maximum(0.0, bound - (vectors**2).sum(axis=1)))
    return np.hstack([vectors, rest[:, None]])


def _rotation(size: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def scan(queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, candidate) of the pairs whose squared distance is likely within the query's threshold.

    Both tables are in the rotated basis. Distances grow by one block of
    dimensions after the other: as a whole matrix while most pairs are in the
    race, then only for the pairs that are left.
    """
    size = queries.shape[1]
    partial = np.zeros((len(queries), len(candidates)))
    pairs = None
    for start in range(0, size, DIMENSION_BLOCK):
        stop = min(size, start + DIMENSION_BLOCK)
        a, b = queries[:, start:stop], candidates[:, start:stop]
        slack = 1 + (CONFIDENCE / math.sqrt(stop) if stop < size else 1e-6)
        limits = thresholds * (stop / size * slack**2)
        if pairs is None:
            partial += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
            passed = partial <= limits[:, None]
            if stop == size or np.count_nonzero(passed) < 0.1 * passed.size:
                pairs = np.nonzero(passed)
                partial = partial[pairs]
        else:
            partial += ((a[pairs[0]] - b[pairs[1]]) ** 2).sum(axis=1)
            passed = partial <= limits[pairs[0]]
            pairs, partial = (pairs[0][passed], pairs[1][passed]), partial[passed]
    return pairs


@dataclass(frozen=True)
class Index:
    """What tasks need to know of the index: its centroids, and a sample of vectors with their lists."""

    bound: float
    centroids: np.ndarray
    sizes: np.ndarray
    sample: np.ndarray
    sample_lists: np.ndarray
    probes: int

    def list_of(self, rows: np.ndarray) -> np.ndarray:
        return _distances(_lifted(rows, self.bound), self.centroids).argmin(axis=1)

    def probed(self, queries: np.ndarray, least: int) -> np.ndarray:
        """Which lists (columns) each query (row) looks into; they hold at least `least` vectors if there are as many."""
        order = _distances(_as_queries(queries), self.centroids).argsort(axis=1, kind="stable")
        needed = np.maximum(self.probes, (self.sizes[order].cumsum(axis=1) < least).sum(axis=1) + 1)
        mask = np.zeros(order.shape, bool)
        np.put_along_axis(mask, order, np.arange(order.shape[1]) < needed[:, None], axis=1)
        return mask

    def thresholds(self, queries: np.ndarray, probed: np.ndarray, k: int) -> np.ndarray:
        """A squared distance within which each query has `k` sampled vectors in its lists; infinite if there are fewer."""
        if len(self.sample) < k:
            return np.full(len(queries), np.inf)
        found = _distances(_as_queries(queries), self.sample) + (queries**2).sum(axis=1)[:, None]
        found[~probed[:, self.sample_lists]] = np.inf
        return np.partition(found, k - 1, axis=1)[:, k - 1]


def _as_queries(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, np.zeros((len(vectors), 1))])


def _probes_for(recall: float, points: np.ndarray, lists: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """How many lists hold `recall` of the `k` nearest sampled vectors of sampled queries.

    A sample's neighbours are farther away than those among all vectors and lie
    in more lists, so the recall over all vectors is higher.
    """
    queries = points[:500].copy()
    queries[:, -1] = 0
    found = _distances(queries, points)
    found[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    k = min(k, len(points) - 1)
    if k < 1:
        return 1
    near = np.argpartition(found, k - 1, axis=1)[:, :k]
    place = _distances(queries, centroids).argsort(axis=1, kind="stable").argsort(axis=1)
    return 1 + int(np.quantile(np.take_along_axis(place, lists[near], axis=1), recall, method="higher"))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, sample_rows: int = 20_000, max_lists: int = 4_096
) -> DataFrame:
    """The `k` indexed vectors with the largest inner product with each query, but for the query's own id.

    Both tables have `vec_id` and `embedding`; see `usable` for vectors that
    take no part. The centroids, and the number of lists that a query probes,
    come from a sample of at most `sample_rows` vectors, chosen by a hash of
    their ids; every vector is indexed. A query probes more lists where those
    hold few vectors, so that it gets `k` results whenever there are as many.
    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, with ties going
    to the smaller id. An id that occurs more than once counts as several
    vectors. Empty tables give an empty result.
    """
    vectors = usable(vectors)
    stats = vectors.agg(F.count("*").alias("n"), F.max(F.expr("aggregate(embedding, 0D, (s, x) -> s + x * x)")).alias("bound")).first()
    if not stats.n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow().column(0).combine_chunks()
    points = _lifted(sample.flatten().to_numpy().reshape(len(sample), -1), stats.bound)
    asked = usable(queries, points.shape[1] - 1)
    centroids = centroids_of(points, min(len(points), max_lists, max(1, math.isqrt(stats.n))))
    lists = _distances(points, centroids).argmin(axis=1)
    probes = _probes_for(recall, points, lists, centroids, k)
    index = Index(stats.bound, centroids, np.zeros(len(centroids), np.int64), points[:THRESHOLD_ROWS], lists[:THRESHOLD_ROWS], probes)

    @F.pandas_udf("int")
    def list_of(embeddings: pd.Series) -> pd.Series:
        return pd.Series(index.list_of(np.stack(embeddings)).astype("int32"))

    listed = vectors.withColumn("list", list_of("embedding"))
    for row in listed.groupBy("list").count().collect():
        index.sizes[row["list"]] = row["count"]
    # Small lists share a block; a large one is spread over several.
    first = (index.sizes.cumsum() - index.sizes) // BLOCK_ROWS
    spread = 1 + index.sizes // BLOCK_ROWS

    @F.pandas_udf("array<int>")
    def blocks_of(embeddings: pd.Series) -> pd.Series:
        probed = index.probed(np.stack(embeddings), 10 * k)
        return pd.Series([np.unique(np.concatenate([np.arange(first[i], first[i] + spread[i]) for i in np.flatnonzero(p)])).astype("int32") for p in probed])

    places = F.array(*(F.struct(F.lit(int(f)).alias("first"), F.lit(int(n)).alias("spread")) for f, n in zip(first, spread, strict=True)))
    place = F.get(places, F.col("list"))
    own_block = (place["first"] + F.pmod(F.xxhash64("vec_id"), place["spread"])).cast("int")
    kept = _gathered(listed.withColumn("block", own_block), F.lit(0), ["vec_id", "embedding", "list"], "candidates")
    routed = asked.withColumn("block", F.explode(blocks_of("embedding")))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 + stats.n // (20 * BLOCK_ROWS)))
    wanted = _gathered(routed, part, ["vec_id", "embedding"], "queries")
    rotation = _rotation(points.shape[1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (ids, rows), (query_ids, query_rows) = (_unpacked(batch.column(c)[i]) for c in (0, 1))
                own_lists = batch.column(0)[i].values.field("list").to_numpy()
                members = [(n, np.flatnonzero(own_lists == n)) for n in np.unique(own_lists)]
                rotated = _lifted(rows, index.bound) @ rotation
                for at in range(0, len(query_ids), QUERIES_AT_ONCE):
                    asked_ids, asked_rows = query_ids[at : at + QUERIES_AT_ONCE], query_rows[at : at + QUERIES_AT_ONCE]
                    probed = index.probed(asked_rows, 10 * k)
                    # Twice as many as wanted, as the test abandons a few wrongly.
                    thresholds = index.thresholds(asked_rows, probed, 2 * k)
                    turned = _as_queries(asked_rows) @ rotation
                    pairs = []
                    for n, own in members:
                        askers = np.flatnonzero(probed[:, n])
                        q, c = scan(turned[askers], rotated[own], thresholds[askers])
                        pairs.append((askers[q], own[c]))
                    q, c = (np.concatenate(x) for x in zip(*pairs, strict=True))
                    yield _best(asked_ids, asked_rows, ids, rows, q, c, k)

    found = kept.join(wanted, "block").select("candidates", "queries").mapInArrow(search, "query_id long, vec_id long, score double")
    ranked = found.selectExpr("query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _best(query_ids, query_rows, ids, rows, q, c, k: int) -> pa.RecordBatch:
    """The `k` best of the pairs (q, c) of each query by their exact score."""
    other = query_ids[q] != ids[c]
    q, c = q[other], c[other]
    scores = np.concatenate([np.zeros(0), *((query_rows[q[i : i + 65_536]] * rows[c[i : i + 65_536]]).sum(axis=1) for i in range(0, len(q), 65_536))])
    order = np.lexsort((ids[c], -scores, q))
    q, c, scores = q[order], c[order], scores[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    columns = query_ids[q[best]], ids[c[best]], scores[best]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])


def _gathered(rows: DataFrame, part: Column, columns: list[str], name: str) -> DataFrame:
    """Gather the rows of each block, in parts of bounded size."""
    return rows.groupBy("block", part.alias("part")).agg(F.collect_list(F.struct(*columns)).alias(name)).drop("part")


def _unpacked(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    rows = block.values
    ids = rows.field("vec_id").to_numpy()
    return ids, rows.field("embedding").flatten().to_numpy().reshape(len(ids), -1)
