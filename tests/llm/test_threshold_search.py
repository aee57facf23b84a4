from __future__ import annotations

import numpy as np
import pytest

from ordermill.llm import threshold_search
from ordermill.llm.vectors import fixed_point


def expected(ids, x, query, k):
    scores = x @ x[query]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]][:k]
    return [(int(ids[i]), int(scores[i])) for i in order]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string, block int")


@pytest.mark.parametrize("scale", [1.0, 100_000.0])  # products of the second pass double precision
def test_results_equal_all_comparisons(spark, scratch, monkeypatch, scale):
    monkeypatch.setattr(threshold_search, "BLOCK_ROWS", 300)
    monkeypatch.setattr(threshold_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(2)
    entries = (rng.standard_normal((1_000, 12)) * 0.5 ** np.arange(12)).clip(-2.5, 2.5) * scale
    entries[100:450] = entries[100]  # a third of all rows are one vector, so ties abound
    entries[50] = 0
    ids = rng.permutation(1_000)
    points = fixed_point(table(spark, [(int(i), e.tolist(), "x", 1) for i, e in zip(ids, entries, strict=True)]), 256, limit=2**26)
    queries = points.where("vec_id % 50 = 0 OR vec_id = " + str(ids[50]))
    found: dict[int, list] = {}
    for r in threshold_search.largest_products(points, queries, scratch).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    x = np.floor(entries * 256).astype(np.int64)
    place = {int(i): at for at, i in enumerate(ids)}
    assert len(found) >= 20
    assert all(got == expected(ids, x, place[q], 5) for q, got in found.items())


def test_queries_are_not_broadcast(spark, scratch):
    points = fixed_point(spark.range(3_000).selectExpr("id AS vec_id", "transform(sequence(1, 16), i -> sin(id * i)) AS embedding"), 256, limit=2**26)
    result = threshold_search.largest_products(points, points.where("vec_id % 100 = 0"), scratch)
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
    assert result.count() == 30 * 5


def test_lists_are_left_early():
    rng = np.random.default_rng(8)
    rows = np.floor(rng.standard_normal((5_000, 8)) * 1000 * 0.4 ** np.arange(8)).astype(np.int64)
    lists = threshold_search.SortedLists(np.arange(5_000), rows)
    scored = 0
    for query in range(0, 5_000, 100):
        ids, scores, seen = lists.best(query, rows[query], 5)
        assert list(zip(ids.tolist(), scores.tolist(), strict=True)) == expected(np.arange(5_000), rows, query, 5)
        scored += seen
    assert scored < 0.2 * 50 * 5_000


def test_odd_vectors(spark, scratch):
    good = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [0.0, 0.0])]
    bad = [(4, None), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0]), (None, [1.0, 1.0])]
    points = fixed_point(table(spark, [(*r, "x", 1) for r in good + bad]), 256, limit=2**26)
    got = threshold_search.largest_products(points, points.where("vec_id IN (0, 2, 4, 7)"), f"{scratch}/odd").orderBy("query_id", "rank")
    half = 128 * 256
    assert [tuple(r) for r in got.collect()] == [
        (0, 1, 1, half), (0, 2, 2, half), (0, 3, 2, half), (0, 4, 3, 0),
        (2, 1, 0, half), (2, 2, 1, half), (2, 3, 3, 0),
    ]
    assert threshold_search.largest_products(points.limit(0), points, f"{scratch}/a").count() == 0
    assert threshold_search.largest_products(points, points.limit(0), f"{scratch}/b").count() == 0
