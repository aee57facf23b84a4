"""The order generator: deterministic, within its domains, independent of partitioning."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.sources import synthetic


def test_batches_are_deterministic_and_within_domains(spark):
    df = synthetic.synthetic_orders(spark, "2026-01-30", "2026-02-01", per_day=200, seed=3)
    rows = df.collect()
    assert df.schema.simpleString() == schemas.LAKE.simpleString() and len(rows) == 600
    assert len({r["order_id"] for r in rows}) == 600
    assert {r["date"] for r in rows} == {dt.date(2026, 1, 30), dt.date(2026, 1, 31), dt.date(2026, 2, 1)}
    for r in rows:
        assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r["order_id"])
        assert 1 <= int(r["customer_id"][5:]) <= 2000 and re.fullmatch(r"cust_\d{5}", r["customer_id"])
        assert 1 <= int(r["product_id"][5:]) <= 500 and re.fullmatch(r"prod_\d{4}", r["product_id"])
        assert r["order_timestamp"].startswith(r["date"].isoformat() + "T") and len(r["order_timestamp"]) == 19
        assert 5.0 <= r["price"] <= 500.0 and abs(round(r["price"] * 100) - r["price"] * 100) < 1e-6
        assert 1 <= r["quantity"] <= 10
        assert r["payment_method"] in synthetic.PAYMENT_METHODS and r["country"] in synthetic.COUNTRIES
    again = synthetic.synthetic_orders(spark, "2026-01-30", "2026-02-01", per_day=200, seed=3)
    assert sorted(map(tuple, again.repartition(7).collect())) == sorted(map(tuple, rows))
    other = synthetic.synthetic_orders(spark, "2026-01-30", "2026-02-01", per_day=200, seed=4)
    assert other.join(df, "order_id").count() == 0


def test_reversed_range_is_empty(spark):
    assert synthetic.synthetic_orders(spark, "2026-02-01", "2026-01-30", per_day=5).count() == 0


def test_generated_orders_flow_through_the_lake(spark, scratch):
    from ordermill.sources import lake as lake_ops

    lake_ops.land_orders(synthetic.synthetic_orders(spark, "2026-03-01", "2026-03-02", per_day=50), f"{scratch}/lake")
    assert lake_ops.read_lake(spark, f"{scratch}/lake").groupBy("date").count().where(F.col("count") == 50).count() == 2
