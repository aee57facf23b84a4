"""Baskets, products bought together and double submissions. All orders are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from ordermill import schemas
from ordermill.operators import baskets

DAY = dt.date(2026, 3, 1)


def landed(spark, rows):
    """Rows of (order id, customer, product, timestamp text), with a price of 2.50 and 2 units."""
    return spark.createDataFrame([(o, c, p, t, 2.5, 2, "paypal", "US", DAY) for o, c, p, t in rows], schemas.LAKE)


def test_gap_midnight_and_replays(spark):
    rows = [
        ("a", "c1", "p1", "2026-03-01T23:50:00"),
        ("b", "c1", "p2", "2026-03-02 00:20:00"),  # exactly 30 minutes later, on the next day
        ("c", "c1", "p2", "2026-03-02T00:50:01.250Z"),  # one second too late
        ("d", "c1", None, "2026-03-02T00:50:01"),
        ("e", "c2", "p1", "2026-03-02T00:50:01"),
        ("f", "c1", "p1", "2026-03-02"),
        ("g", "c1", "p1", "2026-02-30T10:00:00"),
        ("h", None, "p1", "2026-03-02T00:50:01"),
        ("i", "c1", "p1", None),
    ]
    once = landed(spark, rows)
    replayed = once.unionByName(once.withColumn("date", once.date + 1))
    got = {tuple(r) for r in baskets.customer_baskets(replayed).collect()}
    at = dt.datetime.fromisoformat
    five = Decimal("5.00")
    assert got == {
        ("c1", at("2026-03-01 23:50:00"), at("2026-03-02 00:20:00"), 2, 2, 2 * five),
        ("c1", at("2026-03-02 00:50:01"), at("2026-03-02 00:50:01"), 2, 1, 2 * five),
        ("c2", at("2026-03-02 00:50:01"), at("2026-03-02 00:50:01"), 1, 1, five),
    }
    assert baskets.customer_baskets(once.limit(0)).count() == 0


@pytest.fixture(scope="module")
def busy(spark):
    """One customer with over a third of all orders, some of its baskets lasting for days."""
    rng, rows, at = random.Random(6), [], dt.datetime(2026, 3, 1)
    for i in range(900):
        at += dt.timedelta(seconds=5_000 if i % 200 == 199 else 1_801 if i % 60 == 59 and i > 400 else rng.choice([0, 40, 900, 1_700, 1_800]))
        rows.append((f"r{i}", "reseller", f"p{rng.randrange(25)}", at.isoformat()))
    for i in range(1_500):
        at = dt.datetime(2026, 3, rng.randrange(1, 9), rng.randrange(24), rng.randrange(60), rng.randrange(60))
        rows.append((f"o{i}", f"c{rng.randrange(60)}", f"p{min(rng.randrange(25), rng.randrange(25))}", at.isoformat()))
    return rows, landed(spark, rows).repartition(4).cache()


def plain_baskets(rows):
    found, last = defaultdict(list), {}
    for _, customer, product, text in sorted(rows, key=lambda r: r[3]):
        at = dt.datetime.fromisoformat(text)
        if customer not in last or at - last[customer] > dt.timedelta(minutes=30):
            found[customer].append([])
        found[customer][-1].append((at, product))
        last[customer] = at
    return found


def test_busy_customer_matches_a_plain_loop(busy):
    rows, lake = busy
    expected = {(c, b[0][0], b[-1][0], len(b), len({p for _, p in b})) for c, own in plain_baskets(rows).items() for b in own}
    assert {tuple(r)[:5] for r in baskets.customer_baskets(lake).collect()} == expected
    assert max(n for *_, n, _ in expected) > 100


@pytest.mark.parametrize("large_basket", [1, 3, 500])
def test_pairs_match_a_plain_count_for_any_basket_size(spark, busy, large_basket):
    rows, lake = busy
    # Another customer with a large basket, and a product only resellers buy.
    more = [(f"x{i}", c, f"p{i}" if i < 30 else "rare", f"2026-03-20T10:00:{i:02d}") for c in ("reseller", "other") for i in range(20, 32)]
    all_baskets = [(c, {p for _, p in b}) for c, own in plain_baskets(rows + more).items() for b in own]
    held = defaultdict(list)
    for customer, products in all_baskets:
        for pair in combinations(sorted(products), 2):
            held[pair].append(customer)
    single = {p: sum(p in b for _, b in all_baskets) for p in {p for _, b in all_baskets for p in b}}
    expected = {
        (a, b, len(set(c)), len(c)): len(c) * len(all_baskets) / single[a] / single[b] for (a, b), c in held.items() if len(set(c)) > 1
    }
    items = baskets.basket_items(lake.unionByName(landed(spark, more))).cache()
    got = {tuple(r)[:4]: r.lift for r in baskets.products_bought_together(items, 2, large_basket).collect()}
    assert got.keys() == expected.keys() and ("p20", "rare", 2, 2) in got
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())


def test_double_submissions_match_all_pairs(spark):
    rng = random.Random(9)
    rows = [
        (f"O{i}" if i % 7 else f"o{i - 1}", "c1" if i % 3 else "c2", f"p{rng.randrange(2)}", f"2026-03-01T{23 if i % 2 else 22}:{rng.randrange(50, 60)}:{rng.randrange(60):02d}")
        for i in range(120)
    ]
    rows += [("m1", "c1", "p9", "2026-03-01T23:59:30"), ("m2", "c1", "p9", "2026-03-02T00:01:30Z"), ("m3", "c1", "p9", "2026-03-02T00:01:31")]
    rows += [("n", None, "p9", "2026-03-02T00:01:31"), (None, "c1", "p9", "2026-03-02T00:01:31"), ("n", "c1", None, "2026-03-02T00:01:31")]
    whole = {(o.lower(), c, p, dt.datetime.fromisoformat(t[:19])) for o, c, p, t in rows if o and c and p}
    expected = set()
    for a, b in combinations(sorted(whole, key=lambda r: (r[3], r[0])), 2):
        if a[0] != b[0] and a[1:3] == b[1:3] and b[3] - a[3] <= dt.timedelta(minutes=2):
            expected.add((*a[1:3], a[0], a[3], b[0], b[3]))
    got = baskets.double_submitted_orders(landed(spark, rows + rows[:50])).collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected
    assert ("c1", "p9", "m1") in {r[:3] for r in expected}
