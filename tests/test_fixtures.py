"""Small hand-built inputs with exact expected answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.operators import metrics, quality, star
from ordermill.plans import runs
from ordermill.sources.warehouse import Warehouse

D = dt.date.fromisoformat

# Made-up orders for the test: two loads into the warehouse, the second replaying a3.
BATCH_1 = [
    ("a1", "c1", "p1", "2026-01-03T09:00:00", Decimal("10.00"), 2, "paypal", "US", D("2026-01-03")),
    ("a2", "c1", "p1", "2026-01-03T08:00:00", Decimal("10.01"), 1, "credit_card", "DE", D("2026-01-03")),
    ("a3", "c2", "p2", "2026-01-04T23:59:59", Decimal("5.00"), 10, "debit_card", "UK", D("2026-01-04")),
]
BATCH_2 = [
    ("a3", "c2", "p2", "2026-01-04T23:59:59", Decimal("5.00"), 10, "debit_card", "UK", D("2026-01-05")),
    ("a4", "c1", "p1", "2026-01-05T00:00:00", Decimal("40.00"), 1, "paypal", "FR", D("2026-01-05")),
    ("a5", "c3", "p3", "2026-01-05T12:00:00", Decimal("25.00"), 2, "paypal", "CA", D("2026-01-05")),
    ("a6", "c3", "p3", "2026-01-05T13:00:00", Decimal("25.00"), 0, "paypal", "CA", D("2026-01-05")),
]


@pytest.fixture()
def two_batch_warehouse(spark, scratch):
    wh = Warehouse(spark, scratch)
    for batch in (BATCH_1, BATCH_2):
        runs.build_star(wh, spark.createDataFrame(batch, schemas.STAGING))
    return wh


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_two_batches_build_the_star(two_batch_warehouse):
    wh = two_batch_warehouse
    assert rows(wh.read("fact_orders"), "order_id", "total_amount") == [
        ("a1", Decimal("20.00")), ("a2", Decimal("10.01")), ("a3", Decimal("50.00")),
        ("a4", Decimal("40.00")), ("a5", Decimal("50.00")), ("a6", Decimal("0.00")),
    ]
    assert rows(wh.read("dim_customer"), "customer_id", "country", "first_seen_date") == [
        ("c1", "DE", D("2026-01-03")), ("c2", "UK", D("2026-01-04")), ("c3", "CA", D("2026-01-05")),
    ]
    assert rows(wh.read("dim_product"), "product_id", "avg_price") == [
        ("p1", Decimal("10.01")), ("p2", Decimal("5.00")), ("p3", Decimal("25.00")),
    ]
    assert rows(wh.read("dim_date"), "date_key", "day_of_week", "is_weekend") == [
        (D("2026-01-03"), 6, True), (D("2026-01-04"), 0, True), (D("2026-01-05"), 1, False),
    ]


def test_one_batch_prices_products_over_all_rows(spark):
    both = spark.createDataFrame(BATCH_1 + BATCH_2, schemas.STAGING)
    empty = schemas.empty(spark, schemas.DIM_PRODUCT)
    got = rows(star.new_products(both, empty), "product_id", "avg_price")
    assert got[0] == ("p1", Decimal("20.00"))


def test_reports_over_two_batches(spark, two_batch_warehouse):
    fact = two_batch_warehouse.read("fact_orders")
    assert rows(metrics.daily_sales_metrics(fact), "metric_date", "total_orders", "revenue", "avg_order_value") == [
        (D("2026-01-03"), 2, Decimal("30.01"), Decimal("15.01")),
        (D("2026-01-04"), 1, Decimal("50.00"), Decimal("50.00")),
        (D("2026-01-05"), 3, Decimal("90.00"), Decimal("30.00")),
    ]
    clv = metrics.customer_lifetime_value(fact).collect()
    assert [tuple(r) for r in clv] == [
        ("c1", 3, Decimal("70.01"), Decimal("23.34"), D("2026-01-03"), D("2026-01-05"), "repeat"),
        ("c2", 1, Decimal("50.00"), Decimal("50.00"), D("2026-01-04"), D("2026-01-04"), "one-time"),
        ("c3", 2, Decimal("50.00"), Decimal("25.00"), D("2026-01-05"), D("2026-01-05"), "repeat"),
    ]
    assert [tuple(r) for r in metrics.product_performance(fact).collect()] == [
        ("p1", 3, Decimal("70.01"), Decimal("23.34"), 4),
        ("p2", 1, Decimal("50.00"), Decimal("50.00"), 10),
        ("p3", 2, Decimal("50.00"), Decimal("25.00"), 2),
    ]
    kpi = metrics.kpi_summary(metrics.daily_sales_metrics(fact)).first()
    assert tuple(kpi) == (Decimal("170.01"), 6, Decimal("31.67"), Decimal("28.34"), 3)
    assert [tuple(r) for r in metrics.repeat_customers(fact).collect()] == [("c1", 3), ("c3", 2)]
    assert [r["product_id"] for r in metrics.top_products(fact, 2).collect()] == ["p1", "p2"]
    report = quality.quality_report(fact, "2026-01-05").collect()
    by = {r["check_name"]: r for r in report}
    assert all(r["passed"] for r in report if r["severity"] == "error")
    assert by["positive"]["observed"] == 1 and not by["positive"]["passed"]
    quality.enforce_gate(report)


def test_rerunning_the_star_adds_only_null_ids(spark, scratch):
    wh = Warehouse(spark, scratch)
    # Made-up rows for the test, one without an order id.
    batch = spark.createDataFrame(
        BATCH_1 + [(None, "c9", "p9", "2026-01-06T10:00:00", Decimal("1.00"), 1, "paypal", "US", D("2026-01-06"))],
        schemas.STAGING,
    )
    first = runs.build_star(wh, batch).rows_added
    second = runs.build_star(wh, batch).rows_added
    assert first == {"dim_customer": 3, "dim_product": 3, "dim_date": 3, "fact_orders": 4}
    assert second == {"dim_customer": 0, "dim_product": 0, "dim_date": 0, "fact_orders": 1}


# Made-up fact rows for the test: repeats, NULL ids and non-positive or missing amounts.
DIRTY = [
    ("d1", D("2026-01-05"), Decimal("10.00")),
    ("d1", D("2026-01-05"), Decimal("10.00")),
    ("d1", D("2026-01-04"), Decimal("12.00")),
    (None, D("2026-01-04"), Decimal("5.00")),
    (None, D("2026-01-04"), Decimal("6.00")),
    ("d2", D("2026-01-04"), Decimal("0.00")),
    ("d3", D("2026-01-04"), Decimal("-1.00")),
    ("d4", D("2026-01-04"), None),
]


@pytest.fixture()
def dirty(spark):
    df = spark.createDataFrame(DIRTY, "order_id string, order_date date, total_amount decimal(12,2)")
    for c in ["customer_id", "product_id", "payment_method"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("quantity", F.lit(1)).withColumn("price", F.col("total_amount").cast("decimal(10,2)"))
    return schemas.conform(df, schemas.FACT)


def test_dirty_fact_checks(dirty):
    assert tuple(quality.check_not_null(dirty).first()) == (2, False)
    assert [tuple(r) for r in quality.check_unique(dirty).collect()] == [("d1", 3), (None, 2)]
    assert tuple(quality.check_freshness(dirty, "2026-01-05").first()) == (D("2026-01-05"), 2, True)
    assert tuple(quality.check_freshness(dirty, "2026-01-06").first())[1:] == (0, False)
    assert tuple(quality.check_positive(dirty).first()) == (2, False)
    day = [r for r in metrics.daily_sales_metrics(dirty).collect() if r["metric_date"] == D("2026-01-04")][0]
    assert tuple(day) == (D("2026-01-04"), 4, Decimal("22.00"), Decimal("4.40"))
    report = quality.quality_report(dirty, "2026-01-05").collect()
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(report)


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", Decimal("0.01")), ("a", Decimal("0.02")), ("b", Decimal("-0.01")), ("b", Decimal("-0.02"))],
        "k string, x decimal(12,2)",
    )
    from ordermill.functions import money_mean

    got = dict((r["k"], r["m"]) for r in df.groupBy("k").agg(money_mean("x").alias("m")).collect())
    assert got == {"a": Decimal("0.02"), "b": Decimal("-0.02")}


def test_order_date_reading(spark):
    from ordermill.functions import order_date_of

    # Made-up timestamps in the shapes orders arrive in.
    cases = {
        "2025-07-01T10:48:47": D("2025-07-01"),
        "2025-07-01 10:48:47": D("2025-07-01"),
        "2025-06-30T21:40:55+02:00": D("2025-06-30"),
        "2025-07-02T07:09:39Z": D("2025-07-02"),
        "2025-07-04T15:25:18.566": D("2025-07-04"),
        "07/07/2025 08:51": None,
        "": None,
        "2025-02-30T00:00:00": None,
        "2025-7-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "ts string")
    got = {r["ts"]: r["d"] for r in df.select("ts", order_date_of("ts").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_day_by_day_replay_equals_first_appearance(spark, scratch):
    from ordermill.sources.warehouse import Warehouse

    batch = spark.createDataFrame(BATCH_1 + BATCH_2, schemas.STAGING)
    wh = Warehouse(spark, scratch)
    wh.append("dim_product", spark.createDataFrame([("p3", Decimal("99.00"))], schemas.DIM_PRODUCT))
    expected = rows(star.first_appearance_products(batch, wh.read("dim_product")), "product_id", "avg_price")
    assert runs.replay_products_by_day(wh, batch) == 2
    got = rows(wh.read("dim_product"), "product_id", "avg_price")
    assert got == sorted(expected + [("p3", Decimal("99.00"))])
    assert expected == [("p1", Decimal("10.01")), ("p2", Decimal("5.00"))]


def test_run_pipeline_needs_both_dates_or_neither(spark, scratch):
    from ordermill.sources.warehouse import Warehouse

    with pytest.raises(ValueError, match="both"):
        runs.run_pipeline(Warehouse(spark, scratch), spark.createDataFrame([], schemas.LAKE), start="2026-01-01")


def test_money_label(spark):
    from ordermill.functions import money_label

    df = spark.createDataFrame([(Decimal("1234.5"),), (None,)], "x decimal(12,2)")
    assert [r[0] for r in df.select(money_label(F.col("x"))).collect()] == ["$1,234.50", None]


def test_quality_gate_reports_before_it_stops(spark, data_root, caplog):
    from ordermill import jobs

    folder = f"{data_root}/odd"
    report = jobs.quality_gate(spark, folder, "2025-06-30", stop=False).collect()
    assert [r.check_name for r in report if r.severity == "error" and not r.passed]
    with caplog.at_level("INFO"), pytest.raises(quality.QualityGateError) as stopped:
        jobs.quality_gate(spark, folder, "2025-06-30")
    assert stopped.value.report == report
    assert all(any(f"check {r.check_name}: observed {r.observed}" in line for line in caplog.messages) for r in report)


def test_first_order_ties_prefer_a_known_country(spark):
    # Made-up rows for the test: the same order twice, once without a country.
    rows = [
        ("o1", "c1", "p1", "2026-01-03T09:00:00", Decimal("1.00"), 1, "paypal", None, D("2026-01-03")),
        ("o1", "c1", "p1", "2026-01-03T09:00:00", Decimal("1.00"), 1, "paypal", "FR", D("2026-01-03")),
    ]
    got = star.new_customers(spark.createDataFrame(rows, schemas.STAGING), schemas.empty(spark, schemas.DIM_CUSTOMER))
    assert [tuple(r) for r in got.collect()] == [("c1", "FR", D("2026-01-03"))]
