"""Repairs of staging, facts and dimensions, and erasure. All orders are made up for these tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from ordermill import schemas
from ordermill.plans import closing, repairs, runs
from ordermill.sources import lake as lake_ops
from ordermill.sources import warehouse
from ordermill.sources.warehouse import Warehouse

D = dt.date


def landed(spark, rows):
    """Rows of (order id, customer, landing day of January)."""
    return spark.createDataFrame([(o, c, "p", "2026-01-01T10:00:00", 2.5, 2, None, "US", D(2026, 1, d)) for o, c, d in rows], schemas.LAKE).coalesce(1).cache()


def content(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def stop(monkeypatch):
    """Make the nth finished load from now on the last: the job stops just before it."""

    def after(loads):
        left, put = [loads], warehouse.put_marker

        def marker(*args):
            left[0] -= 1
            if left[0] < 0:
                raise KeyboardInterrupt
            put(*args)

        monkeypatch.setattr(warehouse, "put_marker", marker)
        return lambda: monkeypatch.setattr(warehouse, "put_marker", put)

    return after


def test_staging_gets_the_lakes_days(spark, scratch, stop):
    same = [("a", "c", 1), ("a", "c", 1), (None, None, 1)]
    lake = landed(spark, [*same, ("b", "c", 2), ("c", "c", 3), ("d", "c", 3), ("e", "c", 5), ("f", "c", 9)])
    # Day 2 was loaded three times, of day 3 one row is missing and one is wrong, day 4 has left the lake, day 5 was skipped.
    staged = landed(spark, [*same, *[("b", "c", 2)] * 3, ("c", "c", 3), ("d", None, 3), ("x", "c", 4), ("g", "c", 8)])
    wh = Warehouse(spark, f"{scratch}/wh", {"staging_orders": schemas.conform(staged, schemas.STAGING)})
    before = content(wh.read("staging_orders"))
    resume = stop(0)
    with pytest.raises(KeyboardInterrupt):
        repairs.repair_staging(wh, lake)
    resume()
    assert content(wh.read("staging_orders")) == before
    found = {tuple(r) for r in repairs.repair_staging(wh, lake).collect()}
    assert found == {(D(2026, 1, 2), 3, 1, 0, 2), (D(2026, 1, 3), 2, 2, 1, 1), (D(2026, 1, 5), 0, 1, 1, 0)}
    expected = landed(spark, [*same, ("b", "c", 2), ("c", "c", 3), ("d", "c", 3), ("x", "c", 4), ("e", "c", 5), ("g", "c", 8)])
    assert content(wh.read("staging_orders")) == content(schemas.conform(expected, schemas.STAGING))
    assert repairs.repair_staging(wh, lake).count() == 0
    assert repairs.repair_staging(Warehouse(spark, f"{scratch}/new"), lake).count() == 0


def facts(spark, rows):
    """Rows of (order id, customer, product, day of January, price)."""
    return spark.createDataFrame(
        [(o, c, p, d and D(2026, 1, d), 1, price and Decimal(price), price and Decimal(price), None) for o, c, p, d, price in rows], schemas.FACT
    )


def test_every_fact_row_is_accounted_for(spark, scratch, stop):
    good = [("a", "c", "p", 1, "1.00"), ("A", "c", "p", 1, "1.00"), ("b", None, None, None, None)]
    conflict = [("x", "c", "p", 1, "1.00"), ("x", "c", "p", 1, None), ("y", "c", "p", 1, "1.00"), ("y", None, "p", 1, "1.00")]
    null = [(None, "c", "p", 2, "5.00")]
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append("fact_orders", facts(spark, good * 2 + conflict + conflict[:1] + null * 3))
    resume = stop(1)  # the facts are replaced, the metrics aren't refreshed yet
    with pytest.raises(KeyboardInterrupt):
        repairs.repair_fact_table(wh)
    resume()
    assert wh.read("daily_sales_metrics").count() == 0
    repaired, aside = repairs.repair_fact_table(wh)
    assert content(repaired) == content(facts(spark, good)) and aside.count() == 0
    assert {(r.metric_date, r.revenue) for r in wh.read("daily_sales_metrics").collect()} == {(D(2026, 1, 1), Decimal("2.00")), (None, None)}

    clean, aside = repairs.split_facts(facts(spark, good * 2 + conflict + conflict[:1] + null * 3))
    assert content(clean) == content(facts(spark, good))
    assert Counter(r.reason for r in aside.collect()) == {"conflicting_id": 4, "null_id": 1}
    assert content(aside.drop("reason")) == content(facts(spark, conflict + null))


def test_a_repair_that_fails_its_check_changes_nothing(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append("fact_orders", facts(spark, [("a", "c", "p", 1, "1.00"), ("b", "c", "p", 1, "1.00")]))
    split = repairs.split_facts
    monkeypatch.setattr(repairs, "split_facts", lambda fact: split(fact.where("order_id = 'a'")))
    with pytest.raises(repairs.RepairError, match="1 of 2"):
        repairs.repair_fact_table(wh)
    assert wh.read("fact_orders").count() == 2


def test_missing_dimension_rows(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append("fact_orders", facts(spark, [("a", "new", "p1", 3, "1.00"), ("b", "new", "p1", 2, "2.01"), ("c", "old", "p2", None, None), ("d", None, None, 2, "1.00")]))
    wh.append("dim_customer", spark.createDataFrame([("old", "FR", None)], schemas.DIM_CUSTOMER))
    wh.append("staging_orders", landed(spark, [("s", "new", 5)]))
    got = {tuple(r) for r in repairs.fill_missing_dimension_rows(wh).collect()}
    assert got == {
        ("dim_customer", "new", "US", D(2026, 1, 2), None),
        ("dim_product", "p1", None, None, Decimal("1.51")),
        ("dim_product", "p2", None, None, None),
        ("dim_date", "2026-01-02", None, None, None),
        ("dim_date", "2026-01-03", None, None, None),
    }
    assert wh.read("dim_date").where("date_key = '2026-01-03'").first().is_weekend
    assert repairs.fill_missing_dimension_rows(wh).count() == 0


@pytest.mark.parametrize("finished", [0, 1, 2, 3])
def test_erasure_finishes_after_a_stop(spark, scratch, stop, finished):
    rows = [("a", "c1", 1), ("b", " C1\t", 1), ("c", "c2", 1), ("d", "c2", 2), ("e", None, 1), ("f", "c11", 3)]
    lake_path = f"{scratch}/lake"
    lake_ops.land_orders(landed(spark, rows), lake_path)
    wh = Warehouse(spark, f"{scratch}/wh")
    runs.incremental_load(wh, lake_ops.read_lake(spark, lake_path))
    runs.build_star(wh, wh.read("staging_orders"))
    ids = spark.createDataFrame([("c1",), (None,), ("nobody",)], "customer_id string")
    if finished < 3:
        resume = stop(finished)
        with pytest.raises(KeyboardInterrupt):
            repairs.erase_customers(wh, lake_path, ids)
        resume()
    done = {r.table_name: (r.rows_erased, r.rows_left) for r in repairs.erase_customers(wh, lake_path, ids).collect()}
    # The lake was done before any stop; a table that was finished has nothing left to erase.
    assert done == {
        "landed_orders": (0 if finished < 3 else 2, 6),
        "staged_orders": (0 if 1 <= finished < 3 else 2, 6),
        "stored_facts": (0 if finished == 2 else 2, 6),
        "known_customers": (2, 2),
    }
    left = {None, "c2", "c11"}
    assert all({r.customer_id for r in t.collect()} == left for t in (lake_ops.read_lake(spark, lake_path), wh.read("staging_orders"), wh.read("fact_orders")))
    assert {r.customer_id for r in wh.read("dim_customer").collect()} == {"c2", "c11"}
    assert wh.earlier_versions("fact_orders") and not set(wh.earlier_versions("fact_orders")) & {p.rsplit("/", 1)[0] for p in wh.loads("fact_orders")}


def test_corrected_orders_reach_facts_and_metrics(spark, scratch, stop):
    wh = Warehouse(spark, f"{scratch}/wh")
    first = landed(spark, [("a", "c", 1), ("b", "c", 1), ("b", "c", 2), ("x", "c", 1), ("same", "c", 1), (None, "c", 1)])
    runs.incremental_load(wh, first)
    runs.build_star(wh, wh.read("staging_orders"))
    again = landed(spark, [("a", "c", 3), ("b", "c", 3), ("x", "c", 3), ("new", "c", 3), (None, "c", 3)]).withColumn("quantity", repairs.F.lit(5).cast("long"))
    again = again.unionByName(landed(spark, [("x", "c", 3), ("same", "c", 3)]))
    resume = stop(0)
    with pytest.raises(KeyboardInterrupt):
        repairs.correct_orders(wh, again)
    resume()
    more = Decimal("7.50")
    assert {tuple(r) for r in repairs.correct_orders(wh, again).collect()} == {
        ("a", "corrected", 1, more), ("b", "corrected", 2, 2 * more), ("x", "conflict", 1, 0), ("new", "not_stored", 0, 0), ("same", "unchanged", 1, 0),
    }
    assert sorted((r.order_id or "", r.quantity) for r in wh.read("fact_orders").collect()) == [("", 2), ("a", 5), ("b", 5), ("b", 5), ("same", 2), ("x", 2)]
    assert wh.read("daily_sales_metrics").first().revenue == Decimal("52.50")
    assert {r.outcome for r in repairs.correct_orders(wh, again).where("order_id IN ('a', 'b')").collect()} == {"unchanged"}


def test_spellings_of_a_customer_become_one(spark, scratch, stop):
    wh = Warehouse(spark, f"{scratch}/wh")
    runs.incremental_load(wh, landed(spark, [("a", "C1 ", 1), ("b", "c1", 1), ("c", None, 2), ("d", "c2", 3)]))
    runs.build_star(wh, wh.read("staging_orders"))
    wh.overwrite("dim_customer", spark.createDataFrame(
        [("C1 ", None, D(2026, 1, 1)), ("c1", "US", D(2026, 1, 1)), (" c1", "FR", None), ("c2", "DE", None), ("C3", "DE", None)], schemas.DIM_CUSTOMER
    ))
    expected = {("c1", None, D(2026, 1, 1), 3, 2), ("c2", "DE", None, 1, 1), ("c3", "DE", None, 1, 0)}
    resume = stop(2)  # staging and facts are done
    with pytest.raises(KeyboardInterrupt):
        repairs.unify_customer_ids(wh)
    resume()
    assert {tuple(r) for r in repairs.unify_customer_ids(wh).collect()} == expected
    for table in ("staging_orders", "fact_orders"):
        assert Counter(r.customer_id for r in wh.read(table).collect()) == {"c1": 2, None: 1, "c2": 1}
    assert {tuple(r)[:3] + r[4:] for r in repairs.unify_customer_ids(wh).collect()} == {e[:3] + e[4:] for e in expected}


def test_closed_months_never_change(spark, scratch):
    def orders(rows):
        """Rows of (order id, order date, landing day)."""
        return spark.createDataFrame([(o, "c", "p", f"{day}T10:00:00", 2.5, 2, None, "US", D.fromisoformat(at)) for o, day, at in rows], schemas.LAKE).coalesce(1)

    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append("fact_orders", facts(spark, [("old", "c", "p", 1, "1.00")]))
    january = [("a", "2026-01-05", "2026-01-05"), ("b", "2026-01-31", "2026-02-01"), ("old", "2026-01-05", "2026-01-05"), ("x", "no date", "2026-01-06"), (None, "2026-01-07", "2026-01-07")]
    jan, feb, mar = D(2026, 1, 1), D(2026, 2, 1), D(2026, 3, 1)
    books = lambda df: {tuple(r)[:3] for r in df.collect()}
    assert books(closing.close_months(wh, orders(january))) == {(jan, jan, 3)}
    assert wh.read("closed_months").count() == 0  # January is open through 1 February
    late = january + [("c", "2026-01-31", "2026-02-02"), ("a", "2026-01-05", "2026-02-03"), ("d", "2026-03-09", "2026-02-04")]
    after = {(jan, jan, 3), (feb, jan, 1), (mar, mar, 1)}
    assert books(closing.close_months(wh, orders(late))) == after
    assert books(wh.read("closed_months")) == {(jan, jan, 3)}
    # A row filed under a day long past would change January, had it not been closed.
    assert books(closing.close_months(wh, orders(late + [("e", "2026-01-08", "2026-01-08")]))) == after
