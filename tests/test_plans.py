"""The physical plans: pushed filters, pruned columns, top-k, and no Python in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermill import jobs
from ordermill.operators import metrics, quality, star
from ordermill.sources import lake as lake_ops


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_no_python_udfs(spark, folder):
    for name in ["daily_sales_metrics", "customer_lifetime_value", "order_facts", "check_foreign_keys",
                 "replayed_orders", "revenue_by_country", "landed_value_variants", "quality_gate"]:
        fn = getattr(jobs, name)
        p = plan(fn(spark, folder) if name != "quality_gate" else fn(spark, folder, "2025-06-30", stop=False))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_top_k_is_take_ordered(spark, folder):
    facts = jobs._facts(spark, folder)
    assert "TakeOrderedAndProject" in plan(metrics.top_products(facts, 10))
    assert "TakeOrderedAndProject" in plan(metrics.product_performance(facts, 20))


def test_lake_day_filter_prunes_partitions(spark, scratch, folder):
    path = f"{scratch}/lake"
    lake_ops.land_orders(jobs._lake(spark, folder).where(F.col("date") <= dt.date(2025, 7, 10)), path)
    df = lake_ops.read_lake(spark, path).where(F.col("date") > F.lit(dt.date(2025, 7, 5)))
    p = plan(df)
    assert "PartitionFilters: [isnotnull(date" in p and "2025-07-05" in p


def test_fact_anti_join_reads_only_the_id_column(spark, folder):
    facts = jobs._facts(spark, folder)
    p = plan(star.new_facts(jobs._staged(spark, folder), facts))
    scans = [line for line in p.split("\n") if "stored_facts" in line]
    assert scans and all("ReadSchema: struct<order_id:string>" in s for s in scans)


def test_flat_lake_filters_are_pushed(spark, folder):
    p = plan(jobs._lake(spark, folder).where(F.col("date") == dt.date(2026, 9, 12)))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2026-09-12)]" in p


def test_quality_report_is_one_aggregation_pass(spark, folder):
    p = plan(quality.quality_report(jobs._facts(spark, folder), "2025-06-30"))
    assert p.count("FileScan parquet") == 1


def test_skew_split_lookup_matches_a_plain_left_join(spark):
    from ordermill.operators.joins import skew_split_lookup

    # Made-up rows for the test: key "hot" holds most rows, one row has no key.
    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("a", 1), ("b", 2), (None, 3)], "k string, v int")
    lookup = spark.createDataFrame([("hot", 50, "H"), ("a", 1, "A"), ("c", 0, "C")], "k string, n long, label string")
    got = sorted(skew_split_lookup(big, lookup, "k", "n", hot_share=0.2).collect(), key=lambda r: (str(r["k"]), r["v"]))
    want = sorted(big.join(lookup, "k", "left").collect(), key=lambda r: (str(r["k"]), r["v"]))
    assert [tuple(sorted(r.asDict().items())) for r in got] == [tuple(sorted(r.asDict().items())) for r in want]
    plan = skew_split_lookup(big, lookup, "k", "n", hot_share=0.2)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_a_hot_day_is_written_by_several_tasks(spark, scratch, folder):
    # A third of the rows moved onto one day; AQE may split that day's partition across tasks.
    hot = jobs._lake(spark, folder).repartition(8).withColumn(
        "date", F.when(F.pmod(F.hash("order_id"), F.lit(3)) == 0, F.lit(dt.date(2026, 1, 1))).otherwise(F.col("date"))
    )
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "8k")
    try:
        lake_ops.land_orders(hot, f"{scratch}/lake")
    finally:
        spark.conf.set(key, before)
    files = [f for f in lake_ops.read_lake(spark, f"{scratch}/lake").inputFiles() if "date=2026-01-01" in f]
    assert len(files) > 1
    assert lake_ops.read_lake(spark, f"{scratch}/lake").count() == hot.count()


@pytest.mark.parametrize("name", ["order_facts", "partition_date_mismatch", "run_duration_summary", "calendar_attributes"])
def test_results_do_not_depend_on_the_session_time_zone(spark, folder, name):
    from ordermill.operators.sql import oracle_statements
    from ordermill.testing import diff, duckdb_rows

    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "America/New_York")
    try:
        got = getattr(jobs, name)(spark, folder).collect()
    finally:
        spark.conf.set(key, before)
    _, ref = duckdb_rows(folder, oracle_statements()[name])
    assert not diff(got, ref), diff(got, ref)
