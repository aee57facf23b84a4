"""Lake writes and staging loads: the loading scenarios and the lake's partition rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.plans import runs
from ordermill.sources import lake as lake_ops
from ordermill.sources import warehouse
from ordermill.sources.warehouse import Warehouse

D = dt.date.fromisoformat


def orders(spark, days, per_day=2, quantity=1):
    # Made-up landed orders for the test: `per_day` orders on each listed landing day.
    rows = [
        (f"{d}-{i}", f"c{i}", f"p{i}", f"{d}T10:00:0{i}", 10.0 + i, quantity, "paypal", "US", D(d))
        for d in days
        for i in range(per_day)
    ]
    return spark.createDataFrame(rows, schemas.LAKE)


@pytest.fixture()
def lake(spark, scratch):
    path = f"{scratch}/lake"
    lake_ops.land_orders(orders(spark, ["2026-01-03", "2026-01-04", "2026-01-06"]), path)
    return path


def staged_days(wh):
    return sorted({r["date"] for r in wh.read("staging_orders").select("date").collect()})


def test_incremental_loads(spark, scratch, lake):
    wh = Warehouse(spark, f"{scratch}/wh")
    lk = lake_ops.read_lake(spark, lake)
    assert runs.incremental_load(wh, lk) == (6, None)
    assert staged_days(wh) == [D("2026-01-03"), D("2026-01-04"), D("2026-01-06")]
    assert runs.incremental_load(wh, lk) == (0, D("2026-01-06"))
    # Day 5 lands late, at or before the mark: the incremental load skips it.
    lake_ops.land_orders(orders(spark, ["2026-01-05"]), lake)
    assert runs.incremental_load(wh, lake_ops.read_lake(spark, lake))[0] == 0
    assert D("2026-01-05") not in staged_days(wh)


def test_incremental_load_adds_only_newer_days(spark, scratch, lake):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append("staging_orders", lake_ops.lake_rows_between(lake_ops.read_lake(spark, lake), "2026-01-03", "2026-01-04"))
    assert runs.incremental_load(wh, lake_ops.read_lake(spark, lake)) == (2, D("2026-01-04"))
    assert staged_days(wh) == [D("2026-01-03"), D("2026-01-04"), D("2026-01-06")]


def test_backfill(spark, scratch, lake):
    wh = Warehouse(spark, f"{scratch}/wh")
    lk = lake_ops.read_lake(spark, lake)
    runs.incremental_load(wh, lk)
    assert runs.backfill(wh, lk, "2026-01-03", "2026-01-04") == 4
    assert staged_days(wh) == [D("2026-01-03"), D("2026-01-04")]
    assert runs.high_water_mark(wh) == D("2026-01-04")
    with pytest.raises(ValueError, match="2026-01-05"):
        runs.backfill(wh, lk, "2026-01-04", "2026-01-06")
    with pytest.raises(ValueError, match="reversed"):
        runs.backfill(wh, lk, "2026-01-06", "2026-01-03")
    assert staged_days(wh) == [D("2026-01-03"), D("2026-01-04")]
    assert runs.backfill(wh, lk, "2026-01-04", "2026-01-06", allow_missing=True) == 4


def test_loading_a_day_twice_duplicates_it(spark, scratch, lake):
    wh = Warehouse(spark, f"{scratch}/wh")
    lk = lake_ops.read_lake(spark, lake)
    runs.load_partition(wh, lk, "2026-01-04")
    runs.load_partition(wh, lk, "2026-01-04")
    runs.load_partition(wh, lk, "2026-01-05")
    assert wh.read("staging_orders").count() == 4
    assert wh.read("staging_orders").schema == schemas.STAGING


def test_rewriting_a_day_leaves_other_days(spark, lake):
    lake_ops.land_orders(orders(spark, ["2026-01-04"], per_day=1, quantity=7), lake)
    got = lake_ops.read_lake(spark, lake)
    per_day = {r["date"]: r["n"] for r in got.groupBy("date").agg(F.count("*").alias("n")).collect()}
    assert per_day == {D("2026-01-03"): 2, D("2026-01-04"): 1, D("2026-01-06"): 2}
    assert got.where(F.col("date") == D("2026-01-04")).first()["quantity"] == 7


def test_publish_files_rows_under_the_chosen_day(spark, lake):
    rows = orders(spark, ["2025-12-30", "2025-12-31"]).drop("date")
    lake_ops.publish_partition(rows, "2026-01-10", lake)
    day = lake_ops.read_lake(spark, lake, ["2026-01-10"])
    assert day.count() == 4 and {r["date"] for r in day.collect()} == {D("2026-01-10")}
    assert lake_ops.read_lake(spark, lake).count() == 10


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    path = f"{scratch}/small"
    orders(spark, ["2026-01-03", "2026-01-04"], per_day=40).repartition(8).write.partitionBy("date").parquet(path)
    before = sorted(tuple(r) for r in lake_ops.read_lake(spark, path).collect())
    assert lake_ops.lake_files_per_day(lake_ops.read_lake(spark, path)).agg(F.max("files")).first()[0] > 1
    assert lake_ops.compact_partitions(spark, path) == [D("2026-01-03"), D("2026-01-04")]
    assert {r.files for r in lake_ops.lake_files_per_day(lake_ops.read_lake(spark, path)).collect()} == {1}
    assert sorted(tuple(r) for r in lake_ops.read_lake(spark, path).collect()) == before
    assert lake_ops.compact_partitions(spark, path) == []


def test_missing_days_and_listing(spark, lake):
    lk = lake_ops.read_lake(spark, lake)
    assert [r["day"] for r in lake_ops.missing_days(lk, "2026-01-02", "2026-01-06").collect()] == [
        D("2026-01-02"), D("2026-01-05")
    ]
    with pytest.raises(ValueError):
        lake_ops.missing_days(lk, "2026-01-06", "2026-01-02")
    assert [r["date"] for r in lake_ops.available_partitions(lk).collect()] == [
        D("2026-01-03"), D("2026-01-04"), D("2026-01-06")
    ]


def test_daily_run_logs_success_and_failure(spark, scratch, lake):
    wh = Warehouse(spark, f"{scratch}/wh")
    lk = lake_ops.read_lake(spark, lake)
    clock = iter([dt.datetime(2026, 1, 7, 6, 0, s) for s in range(60)])
    result = runs.run_daily(wh, lk, as_of="2026-01-06", run_id="r1", clock=lambda: next(clock))
    assert result.status == "success" and result.rows_loaded == 6
    assert wh.read("daily_sales_metrics").count() == 3
    # Nothing new lands and no order is dated 2026-01-07: freshness fails, metrics stay.
    with pytest.raises(Exception, match="freshness"):
        runs.run_daily(wh, lk, as_of="2026-01-07", run_id="r2", clock=lambda: next(clock))
    log = {r["run_id"]: r for r in wh.read("pipeline_runs").collect()}
    assert log["r1"]["status"] == "success" and log["r1"]["rows_processed"] == 6
    assert log["r2"]["status"] == "failed" and log["r2"]["rows_processed"] == 0
    assert wh.read("daily_sales_metrics").count() == 3
    facts = wh.read("fact_orders")
    assert facts.count() == 6 and facts.schema == schemas.FACT


def fact_rows(spark, rows):
    df = spark.createDataFrame(rows, "order_id string, order_date date, total_amount decimal(12,2)")
    for c, t in [("customer_id", "string"), ("product_id", "string"), ("quantity", "int"),
                 ("price", "decimal(10,2)"), ("payment_method", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    return schemas.conform(df, schemas.FACT)


def test_upsert_rewrites_only_touched_dates(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    # Made-up fact rows for the test.
    stored = fact_rows(spark, [("x1", D("2026-01-03"), Decimal("10.00")), ("x2", D("2026-02-01"), Decimal("5.00"))])
    wh.append("fact_orders", stored)
    runs.refresh_daily_metrics(wh)
    batch = fact_rows(spark, [("x3", D("2026-01-03"), Decimal("2.00")), ("x4", None, Decimal("1.00"))])
    wh.append("fact_orders", batch)
    runs.upsert_daily_metrics(wh, batch)
    got = {r["metric_date"]: (r["total_orders"], r["revenue"]) for r in wh.read("daily_sales_metrics").collect()}
    assert got == {
        D("2026-01-03"): (2, Decimal("12.00")),
        D("2026-02-01"): (1, Decimal("5.00")),
        None: (1, Decimal("1.00")),
    }


def test_day_by_day_loads_equal_one_load(spark, scratch):
    from ordermill.operators import star as star_ops
    from ordermill.sources.synthetic import synthetic_orders

    # Generated orders: every order lands on its own order date, so landing order is date order.
    lake_path = f"{scratch}/lake"
    lake_ops.land_orders(synthetic_orders(spark, "2026-02-01", "2026-02-04", per_day=60, seed=11), lake_path)
    lake = lake_ops.read_lake(spark, lake_path)

    daily = Warehouse(spark, f"{scratch}/daily")
    for i in range(4):
        day = dt.date(2026, 2, 1 + i)
        clock = iter([dt.datetime(2026, 2, 2 + i, 6, 0, s) for s in range(10)])
        runs.run_daily(
            daily, lake.where(F.col("date") <= day), as_of=day, clock=lambda: next(clock), new_days_only=True
        )
    once = Warehouse(spark, f"{scratch}/once")
    runs.build_star(once, lake)

    def table(wh, name):
        return sorted(tuple(r) for r in wh.read(name).collect())

    for name in ["fact_orders", "dim_customer", "dim_date"]:
        assert table(daily, name) == table(once, name), name
    again = runs.build_star(once, lake).rows_added
    assert again == {"dim_customer": 0, "dim_product": 0, "dim_date": 0, "fact_orders": 0}
    assert len(table(daily, "pipeline_runs")) == 4
    assert star_ops.new_facts(lake, once.read("fact_orders")).count() == 0


def test_quarantine_split_is_an_exact_round_trip(spark, data_root):
    from ordermill import jobs

    folder = f"{data_root}/odd"
    quarantined = jobs.quarantine_invalid_orders(spark, folder)
    root = quarantined.inputFiles()[0].split("/orders/")[0]
    ready = spark.read.schema(quarantined.schema).parquet(f"{root}/orders").where("reason IS NULL").drop("reason")
    landed = jobs._lake(spark, folder)
    from collections import Counter

    both = Counter(map(tuple, ready.collect())) + Counter(map(tuple, quarantined.drop("reason").collect()))
    assert both == Counter(map(tuple, landed.collect()))
    counts = {r["reason"]: r["rows"] for r in jobs.quarantine_reason_counts(spark, folder).collect()}
    assert sum(counts.values()) == quarantined.count()
    assert {r.reason: r.rows for r in spark.read.parquet(f"{root}/counts").collect()} == counts | {None: ready.count()}
    assert set(counts) <= {"null_order_id", "bad_timestamp", "missing_amount", "non_positive_amount"}


def test_warehouse_sql_with_named_parameters(spark, scratch, lake):
    wh = Warehouse(spark, f"{scratch}/wh")
    runs.incremental_load(wh, lake_ops.read_lake(spark, lake))
    got = wh.sql(
        "SELECT date, COUNT(*) AS n FROM staging_orders WHERE date >= :d GROUP BY date ORDER BY date",
        {"d": dt.date(2026, 1, 4)},
    ).collect()
    assert [(r["date"], r["n"]) for r in got] == [(D("2026-01-04"), 2), (D("2026-01-06"), 2)]


def test_concurrent_appends_finish_and_raise_the_error(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    good = spark.createDataFrame([("p1", Decimal("1.00"))], schemas.DIM_PRODUCT)
    bad = spark.createDataFrame([("x",)], "unexpected string")
    with pytest.raises(Exception):
        wh.append_all({"dim_product": good, "dim_customer": bad})
    assert [tuple(r) for r in wh.read("dim_product").collect()] == [("p1", Decimal("1.00"))]
    assert wh.append_all({"dim_product": good, "dim_date": schemas.empty(spark, schemas.DIM_DATE)}) == {
        "dim_product": 1,
        "dim_date": 0,
    }


def test_compaction_leaves_a_large_day_alone_once_it_is_done(spark, scratch):
    path = f"{scratch}/large"
    orders(spark, ["2026-01-03"], per_day=400).repartition(8).write.partitionBy("date").parquet(path)
    size = lake_ops.lake_files_per_day(lake_ops.read_lake(spark, path)).first().bytes
    lake_ops.compact_partitions(spark, path, file_bytes=size // 3)
    left = 10
    while days := lake_ops.compact_partitions(spark, path, file_bytes=size // 3):
        assert days and (left := left - 1)  # every rewrite leaves fewer files, so this ends
    assert lake_ops.read_lake(spark, path).count() == 400


def test_publishing_no_rows_empties_the_day(spark, scratch, lake):
    lake_ops.publish_partition(orders(spark, ["2026-02-01"]).limit(0), "2026-01-04", lake)
    days = [r.date for r in lake_ops.available_partitions(lake_ops.read_lake(spark, lake)).collect()]
    assert days == [D("2026-01-03"), D("2026-01-06")]


def test_days_of_an_interrupted_run_reach_the_facts(spark, scratch, lake, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    first = lake_ops.lake_rows_between(lake_ops.read_lake(spark, lake), "2026-01-03", "2026-01-03")
    runs.run_daily(wh, first, as_of="2026-01-03", new_days_only=True)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(runs, "build_star", stop)
        second = lake_ops.lake_rows_between(lake_ops.read_lake(spark, lake), "2026-01-03", "2026-01-04")
        with pytest.raises(KeyboardInterrupt):
            runs.run_daily(wh, second, as_of="2026-01-04", new_days_only=True)
    runs.run_daily(wh, lake_ops.read_lake(spark, lake), as_of="2026-01-06", new_days_only=True)
    assert {r.order_id[:10] for r in wh.read("fact_orders").collect()} == {"2026-01-03", "2026-01-04", "2026-01-06"}
    assert wh.unbuilt_loads() == []


def test_separate_loads_reach_the_facts_of_a_run_over_new_days(spark, scratch, lake):
    wh = Warehouse(spark, f"{scratch}/wh")
    landed = lake_ops.read_lake(spark, lake)
    runs.run_daily(wh, landed.where("date = '2026-01-03'"), as_of="2026-01-03", new_days_only=True)
    runs.incremental_load(wh, landed.where("date <= '2026-01-04'"))
    lake_ops.land_orders(orders(spark, ["2026-01-02"]), lake)  # late, so only a load of its own picks it up
    runs.load_partition(wh, lake_ops.read_lake(spark, lake), "2026-01-02")
    runs.run_daily(wh, lake_ops.read_lake(spark, lake), as_of="2026-01-06", new_days_only=True)
    days = ["2026-01-02", "2026-01-03", "2026-01-04", "2026-01-06"]
    assert sorted(r.order_id for r in wh.read("fact_orders").collect()) == [f"{d}-{i}" for d in days for i in range(2)]


def test_a_load_that_stops_halfway_is_run_again(spark, scratch, lake, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    landed = lake_ops.read_lake(spark, lake)
    runs.incremental_load(wh, landed.where("date = '2026-01-03'"))

    def stop(*args):
        raise KeyboardInterrupt

    for write in (lambda: runs.incremental_load(wh, landed), lambda: runs.backfill(wh, landed, "2026-01-04", "2026-01-04")):
        with monkeypatch.context() as patch:
            # All files are there, but the load was never finished.
            patch.setattr(warehouse, "put_marker", stop)
            with pytest.raises(KeyboardInterrupt):
                write()
        assert staged_days(wh) == [D("2026-01-03")] and runs.high_water_mark(wh) == D("2026-01-03")
    assert runs.incremental_load(wh, landed) == (4, D("2026-01-03"))
    assert wh.read("staging_orders").count() == 6


def test_created_tables_are_empty_with_the_declared_types(spark, scratch, lake):
    wh = Warehouse(spark, f"{scratch}/wh")
    runs.incremental_load(wh, lake_ops.read_lake(spark, lake))
    wh.create_tables()
    for name, (schema, _) in schemas.WAREHOUSE_TABLES.items():
        assert wh.read(name).count() == 0 and wh.read(name).schema == schema


def test_given_rows_are_read_in_place(spark, scratch, lake):
    given = schemas.conform(orders(spark, ["2026-01-03"]), schemas.STAGING)
    wh = Warehouse(spark, f"{scratch}/wh", {"staging_orders": given})
    assert runs.high_water_mark(wh) == D("2026-01-03")
    assert runs.incremental_load(wh, lake_ops.read_lake(spark, lake)) == (4, D("2026-01-03"))
    assert staged_days(wh) == [D("2026-01-03"), D("2026-01-04"), D("2026-01-06")]
    assert {r.date for r in wh.read_written("staging_orders").collect()} == {D("2026-01-04"), D("2026-01-06")}
    # A day may be replaced whether its rows were given or written.
    wh.overwrite_partitions("staging_orders", orders(spark, ["2026-01-03", "2026-01-04"], per_day=1, quantity=9))
    assert sorted((r.date.day, r.quantity) for r in wh.read("staging_orders").collect()) == [(3, 9), (4, 9), (6, 1), (6, 1)]
    # Replacing the table lets go of the given rows.
    runs.backfill(wh, lake_ops.read_lake(spark, lake), "2026-01-04", "2026-01-04")
    assert staged_days(wh) == [D("2026-01-04")]
