from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from ordermill.llm import whitening
from ordermill.llm.vectors import fixed_point


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int, whitened string")


@pytest.fixture(scope="module")
def entries():
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((700, 9)) @ rng.standard_normal((9, 9)) + 3
    rows[200:450] = rows[200]  # over a third of all rows are one vector
    return rows


def test_whitened_coordinates_match_a_dense_computation(spark, scratch, entries):
    points = fixed_point(table(spark, [(i, e.tolist(), 1, "x") for i, e in enumerate(entries)]).repartition(3), 64, 1_000_000)
    got = whitening.whiten(points, scratch, components=4).collect()
    x = np.floor(entries * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    deviations = {i: sum(int(n * e - s) ** 2 for e, s in zip(row, sums, strict=True)) for i, row in enumerate(x.tolist())}
    assert all(r.deviation == Decimal(deviations[r.vec_id]) for r in got)
    for component in range(1, 5):
        own = {r.vec_id: r for r in got if r.component == component}
        expected = (x - x.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
        found = np.array([own[i].whitened for i in range(n)])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-6)
        assert own[0].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
    assert got[0].identity_error < 1e-9


def test_covariance_is_exact_far_from_zero(entries):
    x = np.floor(entries * 64).astype(np.int64)
    totals = whitening.squares(x + 2**45)  # squares of these need more than 64 bits
    expected = whitening.covariance_of([int(t) for t in whitening.squares(x)], [int(s) for s in x.sum(axis=0)], len(x))
    found = whitening.covariance_of([int(t) for t in totals], [int(s) for s in (x + 2**45).sum(axis=0)], len(x))
    assert (found == expected).all() and np.allclose(found, np.cov(x.T, bias=True))


def test_odd_vectors(spark, scratch):
    good = [(1, [0.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [0.0, 2.0])]
    bad = [(4, None), (5, []), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("-inf"), 1.0]), (9, [1.0]), (10, [1e300, 1.0])]
    points = fixed_point(table(spark, [(*r, 1, "x") for r in good + bad]), 64, 5)
    got = whitening.whiten(points, f"{scratch}/odd").collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert got[0].identity_error < 1e-9
    assert whitening.whiten(points.where("vec_id = 2"), f"{scratch}/same").count() == 0
    assert whitening.whiten(points.limit(0), f"{scratch}/empty").count() == 0
