"""Key checks over small tables whose faults are counted by hand. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

from ordermill import schemas
from ordermill.operators import quality

DAY, OTHER_DAY = dt.date(2026, 1, 3), dt.date(2026, 1, 4)


def test_primary_keys(spark):
    good = spark.createDataFrame([("a",), ("A",), ("a ",)], "id string")
    bad = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "id string")
    good_row, bad_row = sorted(
        quality.check_primary_keys([("good", good, "id"), ("bad", bad, "id")]).collect(), key=lambda r: not r.passed
    )
    assert (good_row.null_keys, good_row.repeated_keys, good_row.passed) == (0, 0, True)
    # "a" and NULL are the values found on more than one row.
    assert (bad_row.null_keys, bad_row.repeated_keys, bad_row.passed) == (2, 2, False)


def test_foreign_keys(spark):
    facts = [("1", "c1", "p1", DAY), ("2", "c9", "p1", DAY), ("3", "c9", None, OTHER_DAY), ("4", "C1", "p1", None)]
    fact = spark.createDataFrame([(*f, 1, None, None, None) for f in facts], schemas.FACT)
    customers = spark.createDataFrame([("c1", "US", DAY), (None, "US", DAY)], schemas.DIM_CUSTOMER)
    products = spark.createDataFrame([("p1", None)], schemas.DIM_PRODUCT)
    dates = spark.createDataFrame([(DAY, 6, 1, 1, 2026, True)], schemas.DIM_DATE)
    found = {r.fact_column: tuple(r)[1:] for r in quality.check_foreign_keys(fact, customers, products, dates).collect()}
    assert found == {"customer_id": (3, 2, False), "product_id": (0, 0, True), "order_date": (1, 1, False)}
