"""Job entry points: each reads the order tables from a data folder and runs one job.

Every function takes the session and the folder holding the tables
(`<data_dir>/<table>.parquet`), plus the job's own parameters. Read-only reports
return a lazy DataFrame. Jobs that write (loads, the star build, pipeline runs,
streams) write to a fresh folder under the session's shared checkpoint folder
and return the table read back. The data folder's tables are read in place, so a
job's cost follows the rows that it adds and not those that are there already.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermill import schemas
from ordermill.operators import audits, baskets, history, metrics, models, monitoring, quality, sketches, star
from ordermill.plans import closing, dashboard, repairs, runs
from ordermill.sources import lake as lake_ops
from ordermill.sources.tables import read_table, register_views
from ordermill.sources.warehouse import Warehouse
from ordermill.sources.workspace import materialize, new_workspace
from ordermill.streaming import ingest

log = logging.getLogger(__name__)

# Which data-folder table seeds each warehouse table when a job starts from the folder.
WAREHOUSE_SEEDS = {
    "staging_orders": "staged_orders",
    "fact_orders": "stored_facts",
    "dim_customer": "known_customers",
    "dim_product": "known_products",
    "dim_date": "known_dates",
    "pipeline_runs": "run_log",
}


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_facts")


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_orders")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_orders")


def open_warehouse(spark: SparkSession, data_dir: str, job: str, tables: list[str]) -> Warehouse:
    """A new warehouse for one job run, in which `tables` start with the data folder's rows.

    Every other warehouse table starts empty.
    """
    given = {name: read_table(spark, data_dir, WAREHOUSE_SEEDS[name]) for name in tables}
    return Warehouse(spark, new_workspace(spark, job) + "/warehouse", given)


def lake_copy(spark: SparkSession, orders: DataFrame, job: str) -> str:
    """Land `orders` into a new date-partitioned lake folder for one job run; returns its path."""
    path = new_workspace(spark, job) + "/lake"
    lake_ops.land_orders(orders, path)
    return path


# --- fact checks -------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_facts(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_facts(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return quality.check_freshness(_facts(spark, data_dir), as_of or runs.utc_now().date())


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_positive(_facts(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, stop: bool = True) -> DataFrame:
    """The quality report over the stored facts.

    With `stop`, a failed error-level check raises `QualityGateError` once the
    report is logged; the error carries its rows too.
    """
    report = quality.quality_report(_facts(spark, data_dir), as_of or runs.utc_now().date())
    if not stop:
        return report
    rows = report.collect()
    quality.enforce_gate(rows)
    return spark.createDataFrame(rows, report.schema)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = [
        ("stored_facts", "order_id"),
        ("known_customers", "customer_id"),
        ("known_products", "product_id"),
        ("known_dates", "date_key"),
        ("run_log", "run_id"),
    ]
    return quality.check_primary_keys([(t, read_table(spark, data_dir, t), k) for t, k in keyed])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(
        _facts(spark, data_dir),
        read_table(spark, data_dir, "known_customers"),
        read_table(spark, data_dir, "known_products"),
        read_table(spark, data_dir, "known_dates"),
    )


def revenue_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_consistency_check(_facts(spark, data_dir))


# --- lake and staging audits ------------------------------------------------------


def quarantine_invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed orders into rows fit to load and rows set aside with a reason.

    One pass writes all rows to `orders/` in a new folder under the shared
    location, partitioned by reason; those fit to load have none. Their number
    per reason is logged and written to `counts/`. Returns the rows set aside.
    """
    root = new_workspace(spark, "quarantine")
    audits.quarantine_reason(_lake(spark, data_dir)).write.partitionBy("reason").parquet(f"{root}/orders")
    orders = spark.read.schema(StructType(schemas.LAKE.fields + [StructField("reason", StringType(), True)])).parquet(f"{root}/orders")
    # Only folder names and row counts of the files are read here.
    counts = materialize(orders.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).coalesce(1), f"{root}/counts")
    for r in counts.collect():  # one row per rule
        log.info("%d landed rows: %s", r["rows"], r["reason"] or "fit to load")
    return orders.where(F.col("reason").isNotNull())


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that would be set aside, counted per reason (the quarantine report)."""
    tagged = audits.quarantine_reason(_lake(spark, data_dir)).where(F.col("reason").isNotNull())
    return tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def partition_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.partition_date_mismatch(_lake(spark, data_dir))


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.customer_country_conflicts(_lake(spark, data_dir))


def landed_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.landed_value_variants(_lake(spark, data_dir))


def lake_partition_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_ops.available_partitions(_lake(spark, data_dir))


def staging_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir).agg(F.max("date").alias("mark"))


def missing_lake_days(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    return lake_ops.missing_days(_lake(spark, data_dir), start, end)


def skipped_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    mark = staged.agg(F.max("date").alias("m")).first()["m"]
    return audits.skipped_late_partitions(_lake(spark, data_dir), staged, mark)


def lake_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.lake_staging_reconciliation(_lake(spark, data_dir), _staged(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrival_profile(_lake(spark, data_dir))


def first_seen_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.first_seen_drift(_facts(spark, data_dir), read_table(spark, data_dir, "known_customers"))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.customer_country_history(_lake(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.product_price_history(_lake(spark, data_dir))


def fact_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fact_month_rollup(_facts(spark, data_dir))


def orphan_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_fill_candidates(
        _facts(spark, data_dir),
        read_table(spark, data_dir, "known_customers"),
        read_table(spark, data_dir, "known_products"),
        _staged(spark, data_dir),
    )


def replayed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.replayed_orders(_staged(spark, data_dir), _facts(spark, data_dir))


# --- reports ----------------------------------------------------------------------


def daily_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_sales_metrics(_facts(spark, data_dir))


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_sales_series(_facts(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_trend(_facts(spark, data_dir))


def revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_running_total(_facts(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_lifetime_value(_facts(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    return metrics.product_performance(_facts(spark, data_dir), limit)


def top_products(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return metrics.top_products(_facts(spark, data_dir), limit)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi_summary(metrics.daily_sales_metrics(_facts(spark, data_dir)))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.repeat_customers(_facts(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.payment_method_mix(_facts(spark, data_dir))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.product_daily_sales(_facts(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_by_country(_facts(spark, data_dir), read_table(spark, data_dir, "known_customers"))


def revenue_by_calendar_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_by_calendar_period(_facts(spark, data_dir), read_table(spark, data_dir, "known_dates"))


def weekend_vs_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekend_vs_weekday_sales(_facts(spark, data_dir), read_table(spark, data_dir, "known_dates"))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.new_vs_returning_daily(_facts(spark, data_dir), read_table(spark, data_dir, "known_customers"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_cohort_retention(_facts(spark, data_dir), read_table(spark, data_dir, "known_customers"))


def lapsed_customers(spark: SparkSession, data_dir: str, as_of, days: int = 60) -> DataFrame:
    return metrics.lapsed_customers(_facts(spark, data_dir), as_of, days)


def product_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.product_price_drift(_facts(spark, data_dir), read_table(spark, data_dir, "known_products"))


def run_history(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return metrics.run_history(read_table(spark, data_dir, "run_log"), limit)


def run_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.run_duration_summary(read_table(spark, data_dir, "run_log"))


def run_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    log, days = read_table(spark, data_dir, "run_log"), read_table(spark, data_dir, "run_days")
    return monitoring.run_sla_report(log, days, _lake(spark, data_dir), runs.DAILY_JOB)


def payment_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.payment_mix_shift(_lake(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str, top_k: int = 10) -> DataFrame:
    """The dashboard's three result sets in one long (panel, key, measure, value) table."""
    return dashboard.dashboard_rows(dashboard.dashboard_refresh(_facts(spark, data_dir), top_k))


def warehouse_sql(spark: SparkSession, data_dir: str, statement: str, args: dict | None = None) -> DataFrame:
    """Run a user's SQL statement over the data folder's tables, exposed as views by name."""
    register_views(spark, data_dir)
    return spark.sql(statement, args=args or {})


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sales_cube(_facts(spark, data_dir), read_table(spark, data_dir, "known_customers"))


# --- orders over time ----------------------------------------------------------------


def customer_baskets(spark: SparkSession, data_dir: str, gap_seconds: int = 1_800) -> DataFrame:
    return baskets.customer_baskets(_lake(spark, data_dir), gap_seconds)


def products_bought_together(spark: SparkSession, data_dir: str, min_customers: int = 2, gap_seconds: int = 1_800) -> DataFrame:
    items = baskets.basket_items(_lake(spark, data_dir), gap_seconds)
    return baskets.products_bought_together(materialize(items, new_workspace(spark, "bought_together")), min_customers)


def double_submitted_orders(spark: SparkSession, data_dir: str, window_seconds: int = 120) -> DataFrame:
    return baskets.double_submitted_orders(_lake(spark, data_dir), window_seconds)


def order_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged order with its customer's country on that day; the countries' periods are written beside the result."""
    root = new_workspace(spark, "order_country")
    staged = _staged(spark, data_dir)
    by_day = materialize(history.customer_countries_by_day(staged, read_table(spark, data_dir, "known_customers")), f"{root}/by_day")
    history.country_periods(by_day).write.parquet(f"{root}/periods")
    return history.order_country_as_of(staged, by_day)


def active_customers_any_range(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (7, 28, 90)) -> DataFrame:
    """Store a summary of the customers of every order date, then ask for the ranges that end on each of these dates."""
    root = new_workspace(spark, "active_customers")
    sketches.add_to_summaries(_lake(spark, data_dir), f"{root}/summaries", root)
    summaries = spark.read.schema(sketches.CUSTOMER_SUMMARIES).parquet(f"{root}/summaries")
    asked = F.broadcast(summaries.select(F.col("order_date").alias("end_date")))  # one row per calendar day
    return sketches.active_customers(summaries, lengths).join(asked, "end_date", "left_semi")


# --- sketches and models ------------------------------------------------------------


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_customers(_facts(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(_facts(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_products(_lake(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return models.customer_segments(_facts(spark, data_dir), k)


def daily_revenue_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    return models.daily_revenue_forecast(_facts(spark, data_dir), horizon_days)


def repeat_purchase_propensity(spark: SparkSession, data_dir: str, horizon_days: int = 60) -> DataFrame:
    return models.repeat_purchase_propensity(
        _facts(spark, data_dir), read_table(spark, data_dir, "known_customers"), horizon_days
    )


def order_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.order_anomaly_flags(_facts(spark, data_dir))


# --- star-schema transforms ------------------------------------------------------------


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.order_facts(_staged(spark, data_dir))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.calendar_attributes(_staged(spark, data_dir))


def _append_and_return(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Append `rows` to a table that this run has not written to yet; returns them read back."""
    wh.append(table, rows)
    return wh.read_written(table)


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen customers of staging to the customer dimension; returns the rows appended."""
    wh = open_warehouse(spark, data_dir, "load_dim_customer", ["dim_customer"])
    return _append_and_return(wh, "dim_customer", star.new_customers(_staged(spark, data_dir), wh.read("dim_customer")))


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen products of staging to the product dimension; returns the rows appended."""
    wh = open_warehouse(spark, data_dir, "load_dim_product", ["dim_product"])
    return _append_and_return(wh, "dim_product", star.new_products(_staged(spark, data_dir), wh.read("dim_product")))


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen order dates of staging to the date dimension; returns the rows appended."""
    wh = open_warehouse(spark, data_dir, "load_dim_date", ["dim_date"])
    return _append_and_return(wh, "dim_date", star.new_dates(_staged(spark, data_dir), wh.read("dim_date")))


def load_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staging orders with unseen ids to the fact table; returns the rows appended."""
    wh = open_warehouse(spark, data_dir, "load_fact_orders", ["fact_orders"])
    return _append_and_return(wh, "fact_orders", star.new_facts(_staged(spark, data_dir), wh.read("fact_orders")))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the star from all of staging; returns the rows each table gained."""
    wh = open_warehouse(spark, data_dir, "build_star", ["fact_orders", "dim_customer", "dim_product", "dim_date"])
    result = runs.build_star(wh, _staged(spark, data_dir))
    return runs.star_counts(spark, result)


def recover_interrupted_run(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Finish an interrupted run in an existing warehouse; returns the fact rows the restart appended."""
    result = runs.recover_star(Warehouse(spark, warehouse_root))
    return result.appended_facts


def day_by_day_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products a day-by-day catch-up of staging adds to the product dimension, with their first day.

    Returns the rows added.
    """
    wh = open_warehouse(spark, data_dir, "day_by_day_replay", ["dim_product"])
    # The first day is not a column of the dimension, so the rows are kept beside it.
    added = wh.materialize(star.first_appearance_products(_staged(spark, data_dir), wh.read("dim_product")), "added")
    wh.append("dim_product", added)
    return added


# --- loads and runs ---------------------------------------------------------------------


def load_lake_day(spark: SparkSession, data_dir: str, day) -> DataFrame:
    """Append one lake day to staging; returns staging afterwards."""
    wh = open_warehouse(spark, data_dir, "load_lake_day", ["staging_orders"])
    runs.load_partition(wh, _lake(spark, data_dir), day)
    return wh.read("staging_orders")


def incremental_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append lake days after the staging mark to staging; logs their count and returns the rows appended."""
    wh = open_warehouse(spark, data_dir, "incremental_load", ["staging_orders"])
    loaded, mark = runs.incremental_load(wh, _lake(spark, data_dir))
    log.info("Loaded %d rows that landed after %s", loaded, mark)
    return wh.read_written("staging_orders")


def backfill_staging(spark: SparkSession, data_dir: str, start, end, allow_missing: bool = False) -> DataFrame:
    """Replace staging with a day range of the lake; returns staging afterwards."""
    wh = open_warehouse(spark, data_dir, "backfill", ["staging_orders"])
    runs.backfill(wh, _lake(spark, data_dir), start, end, allow_missing)
    return wh.read("staging_orders")


def refresh_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily metrics table from the facts; returns the table."""
    wh = open_warehouse(spark, data_dir, "refresh_metrics", ["fact_orders"])
    runs.refresh_daily_metrics(wh)
    return wh.read("daily_sales_metrics")


def upsert_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging's new facts into daily metrics built from the stored facts; returns the table."""
    wh = open_warehouse(spark, data_dir, "upsert_metrics", ["fact_orders"])
    runs.refresh_daily_metrics(wh)
    batch = _append_and_return(wh, "fact_orders", star.new_facts(_staged(spark, data_dir), wh.read("fact_orders")))
    runs.upsert_daily_metrics(wh, batch)
    return wh.read("daily_sales_metrics")


def log_run(
    spark: SparkSession,
    data_dir: str,
    run_id: str,
    dag_name: str,
    start_time: dt.datetime,
    end_time: dt.datetime | None,
    rows_processed: int | None,
    status: str,
) -> DataFrame:
    """Append one audit row to the run log; returns the log afterwards."""
    wh = open_warehouse(spark, data_dir, "log_run", ["pipeline_runs"])
    runs.log_run(wh, run_id, dag_name, start_time, end_time, rows_processed, status)
    return wh.read("pipeline_runs")


_RUN_TABLES = ["staging_orders", "fact_orders", "dim_customer", "dim_product", "dim_date", "pipeline_runs"]


def daily_incremental_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The scheduled daily run over the warehouse; returns the fact table afterwards.

    A run whose quality gate fails is logged as failed; the fact rows it
    appended before the gate stay, as they would in production.
    """
    wh = open_warehouse(spark, data_dir, "daily_run", _RUN_TABLES)
    try:
        runs.run_daily(wh, _lake(spark, data_dir), as_of)
    except quality.QualityGateError:
        pass
    return wh.read("fact_orders")


def backfill_run(spark: SparkSession, data_dir: str, start, end, allow_missing: bool = False) -> DataFrame:
    """The backfill run over the warehouse; returns staging afterwards."""
    wh = open_warehouse(spark, data_dir, "backfill_run", _RUN_TABLES)
    try:
        runs.run_backfill(wh, _lake(spark, data_dir), start, end, allow_missing)
    except quality.QualityGateError:
        pass
    return wh.read("staging_orders")


def repair_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring staging in line with the lake up to its mark; returns one row per day replaced."""
    wh = open_warehouse(spark, data_dir, "repair_staging", ["staging_orders"])
    return repairs.repair_staging(wh, _lake(spark, data_dir))


def repair_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave one fact row per order id; returns the repaired facts."""
    wh = open_warehouse(spark, data_dir, "repair_facts", ["fact_orders"])
    return repairs.repair_fact_table(wh)[0]


def fill_missing_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the dimension rows that the facts refer to; returns the rows added."""
    wh = open_warehouse(spark, data_dir, "fill_dimensions", _RUN_TABLES)
    return repairs.fill_missing_dimension_rows(wh)


def month_end_close(spark: SparkSession, data_dir: str, close_days: int = 1) -> DataFrame:
    """Book the landed orders by month and write the closed months; returns the books of all months."""
    wh = open_warehouse(spark, data_dir, "month_end", ["fact_orders"])
    return closing.close_months(wh, _lake(spark, data_dir), close_days)


def land_order_batch(spark: SparkSession, lake_path: str, batch: DataFrame) -> DataFrame:
    """Write a batch into an existing lake, replacing only its days; returns the lake read back."""
    lake_ops.land_orders(batch, lake_path)
    return lake_ops.read_lake(spark, lake_path)


def publish_lake_day(spark: SparkSession, lake_path: str, rows: DataFrame, day) -> DataFrame:
    """File rows in an existing lake under `day`; returns that day read back."""
    lake_ops.publish_partition(rows, day, lake_path)
    return lake_ops.read_lake(spark, lake_path, [day])


def compact_lake_partitions(spark: SparkSession, lake_path: str, file_bytes: int = 128 * 2**20) -> DataFrame:
    """Compact an existing lake's day folders; returns the lake read back."""
    lake_ops.compact_partitions(spark, lake_path, file_bytes)
    return lake_ops.read_lake(spark, lake_path)


# --- streams ---------------------------------------------------------------------------


def _stream_workspace(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    root = new_workspace(spark, job)
    lake_path = f"{root}/lake"
    lake_ops.land_orders(_lake(spark, data_dir), lake_path)
    return root, lake_path


def stream_landed_orders_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed orders, laid out as a lake, into staging; returns staging."""
    root, lake_path = _stream_workspace(spark, data_dir, "stream_staging")
    ingest.stream_to_staging(spark, lake_path, f"{root}/staging", f"{root}/checkpoint").awaitTermination()
    return ingest.read_staging_sink(spark, f"{root}/staging")


def stream_daily_metrics(spark: SparkSession, data_dir: str, max_lag_days: int = 7) -> DataFrame:
    """Stream daily metrics from the landed orders laid out as a lake; returns the final table."""
    root, lake_path = _stream_workspace(spark, data_dir, "stream_metrics")
    ingest.stream_daily_metrics(
        spark, lake_path, f"{root}/metrics", f"{root}/checkpoint", max_lag_days
    ).awaitTermination()
    return ingest.read_daily_metrics_sink(spark, f"{root}/metrics")


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one fact row per order id from the landed orders laid out as a lake; returns them with their copies."""
    root, lake_path = _stream_workspace(spark, data_dir, "stream_dedup")
    ingest.stream_dedup_orders(spark, lake_path, f"{root}/orders", f"{root}/checkpoint").awaitTermination()
    return ingest.read_copies(spark, f"{root}/orders").join(ingest.read_feed(spark, f"{root}/orders"), "order_id")
