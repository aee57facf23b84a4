from __future__ import annotations

import numpy as np

from ordermill.llm.vector_search import nearest


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, list int")


def exact(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [int(ids[i]) for i in order]


def test_recall_against_all_comparisons(spark):
    rng = np.random.default_rng(3)
    ids, vectors = np.arange(6_000), rng.standard_normal((6_000, 24)) * rng.uniform(0.5, 2, (6_000, 1))
    vectors[1000:3000] = vectors[1000]  # a third of all rows are one vector
    rows = table(spark, [(int(i), v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)])
    got: dict[int, list] = {}
    for r in nearest(rows, rows.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == 300 and all(len(found) == 20 for found in got.values())
    hits = 0
    for query, found in got.items():
        assert np.allclose([s for _, s in found], [vectors[query] @ vectors[i] for i, _ in found])
        assert [i for i, _ in sorted(found, key=lambda f: (-f[1], f[0]))] == [i for i, _ in found]
        hits += len({i for i, _ in found} & set(exact(ids, vectors, query, 20)))
    assert hits / (20 * len(got)) >= 0.9


def test_odd_vectors_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, [0.5, 0.5], 1), (3, [-1.0, 0.0], 1)]
    bad = [(4, None, 1), (5, [0.0, 0.0], 1), (6, [None, 1.0], 1), (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [1.0], 1), (None, [1.0, 1.0], 1)]
    rows = table(spark, good + bad)
    got = nearest(rows, rows.where("vec_id = 0 OR vec_id > 3")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 3, -1.0)]
    assert nearest(rows.limit(0), rows).count() == 0
    assert nearest(rows, rows.limit(0)).count() == 0
