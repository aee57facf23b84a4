"""Streams over the lake: exactly-once staging across restarts, late-row dropping, per-id dedup."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.sources import lake as lake_ops
from ordermill.streaming import ingest

D = dt.date.fromisoformat


def landed(spark, rows):
    # Made-up landed orders for the test: (order_id, timestamp, price, quantity, landing day).
    return spark.createDataFrame(
        [(o, "c1", "p1", ts, p, q, "paypal", "US", D(d)) for o, ts, p, q, d in rows], schemas.LAKE
    )


FIRST = [
    ("o1", "2026-01-01T10:00:00", 10.0, 1, "2026-01-01"),
    ("o1", "2026-01-01T10:00:00", 10.0, 1, "2026-01-01"),
    ("o2", "2026-01-01T11:00:00", 5.0, 2, "2026-01-01"),
    ("o3", "2025-12-20T09:00:00", 7.0, 1, "2026-01-02"),
]
SECOND = [
    ("o1", "2026-01-01T10:00:00", 10.0, 1, "2026-01-05"),
    ("o4", "2026-01-04T12:00:00", 3.0, 3, "2026-01-05"),
    (None, "2026-01-05T12:00:00", 1.0, 1, "2026-01-05"),
]


def test_stream_to_staging_survives_restart(spark, scratch):
    lake = f"{scratch}/lake"
    lake_ops.land_orders(landed(spark, FIRST), lake)
    ingest.stream_to_staging(spark, lake, f"{scratch}/staging", f"{scratch}/ck").awaitTermination()
    assert ingest.read_staging_sink(spark, f"{scratch}/staging").count() == 4
    # Restart with nothing new: nothing is added.
    ingest.stream_to_staging(spark, lake, f"{scratch}/staging", f"{scratch}/ck").awaitTermination()
    assert ingest.read_staging_sink(spark, f"{scratch}/staging").count() == 4
    # New files, including a late one in an old day folder, arrive; the restart loads each once.
    lake_ops.land_orders(landed(spark, SECOND), lake)
    late = landed(spark, [("o9", "2026-01-01T23:00:00", 2.0, 1, "2026-01-01")])
    schemas.conform(late, schemas.LAKE).drop("date").write.mode("append").parquet(f"{lake}/date=2026-01-01")
    ingest.stream_to_staging(spark, lake, f"{scratch}/staging", f"{scratch}/ck").awaitTermination()
    got = ingest.read_staging_sink(spark, f"{scratch}/staging")
    assert got.count() == 8
    assert got.schema == schemas.STAGING
    assert got.where(F.col("order_id") == "o1").count() == 3


def test_stream_daily_metrics_drops_late_rows_across_restarts(spark, scratch):
    lake = f"{scratch}/lake"
    lake_ops.land_orders(landed(spark, FIRST), lake)
    ingest.stream_daily_metrics(spark, lake, f"{scratch}/out", f"{scratch}/ck", max_lag_days=7).awaitTermination()
    lake_ops.land_orders(landed(spark, SECOND), lake)
    ingest.stream_daily_metrics(spark, lake, f"{scratch}/out", f"{scratch}/ck", max_lag_days=7).awaitTermination()
    got = {r["order_date"]: (r["total_orders"], r["revenue"]) for r in ingest.read_daily_metrics_sink(spark, f"{scratch}/out").collect()}
    # o3 landed 13 days after its order date and is dropped; the o1 replay landed 4 days late and counts.
    assert got == {
        D("2026-01-01"): (4, Decimal("40.00")),
        D("2026-01-04"): (1, Decimal("9.00")),
        D("2026-01-05"): (0, Decimal("1.00")),
    }


def test_stream_daily_metrics_do_not_depend_on_the_order_of_arrival(spark, scratch):
    # Made up: a mistyped year arrives first, then a March day, then a January one.
    lake = f"{scratch}/lake"
    days = [("2062-01-01", "2026-01-02"), ("2026-03-01", "2026-03-01"), ("2026-01-01", "2026-01-01")]
    for i, (ordered, landing) in enumerate(days):
        lake_ops.land_orders(landed(spark, [(f"o{i}", f"{ordered}T10:00:00", 1.0, 1, landing)]), lake)
        ingest.stream_daily_metrics(spark, lake, f"{scratch}/out", f"{scratch}/ck", max_lag_days=7).awaitTermination()
    got = ingest.read_daily_metrics_sink(spark, f"{scratch}/out").collect()
    assert sorted(r.order_date for r in got) == [D("2026-01-01"), D("2026-03-01"), D("2062-01-01")]


def test_stream_dedup_emits_one_row_per_id(spark, scratch):
    lake = f"{scratch}/lake"
    lake_ops.land_orders(landed(spark, FIRST), lake)
    ingest.stream_dedup_orders(spark, lake, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    first = {tuple(r) for r in ingest.read_feed(spark, f"{scratch}/out").collect()}
    files = set(ingest.read_feed(spark, f"{scratch}/out").inputFiles())
    lake_ops.land_orders(landed(spark, SECOND), lake)
    ingest.stream_dedup_orders(spark, lake, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    feed = ingest.read_feed(spark, f"{scratch}/out")
    # The feed only grew: a replay writes no id again and changes nothing that was there.
    assert files < set(feed.inputFiles()) and first < {tuple(r) for r in feed.collect()}
    assert sorted(r.order_id for r in feed.collect()) == ["o1", "o2", "o3", "o4"]
    got = {r["order_id"]: r for r in ingest.read_copies(spark, f"{scratch}/out").join(feed, "order_id").collect()}
    assert got["o1"]["copies"] == 3 and got["o1"]["first_landed_date"] == D("2026-01-01")
    assert got["o1"]["total_amount"] == Decimal("10.00") and got["o1"]["order_date"] == D("2026-01-01")
    assert got["o4"]["copies"] == 1 and got["o4"]["total_amount"] == Decimal("9.00")
