"""Sales metrics over the fact table and its dimensions.

Conventions shared by every report:
- Keys compare as exact text; a NULL key forms its own group.
- Order counts count non-null order ids; revenue sums non-null amounts and is
  NULL when there are none; means are sum over count in cents, rounded half
  away from zero.
- Reports that join facts to a dimension aggregate the facts to the join key
  first, so the shuffle carries one row per key and a hot customer or day costs
  one row, not a third of the table.
- Rankings break ties by key ascending and put NULL measures and keys last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import money_mean, months_between_calendar
from ordermill.functions.money import ratio_cents


def daily_sales_metrics(fact: DataFrame) -> DataFrame:
    """Per order date: orders, revenue and mean order value. Days without rows are absent."""
    return fact.groupBy(F.col("order_date").alias("metric_date")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        money_mean("total_amount").alias("avg_order_value"),
    )


def daily_sales_series(fact: DataFrame) -> DataFrame:
    """The daily metrics in date order, a NULL date last."""
    return daily_sales_metrics(fact).orderBy(F.asc_nulls_last("metric_date"))


def revenue_trend(fact: DataFrame) -> DataFrame:
    """Date and revenue of each day, in date order."""
    return daily_sales_series(fact).select("metric_date", "revenue")


def revenue_running_total(fact: DataFrame) -> DataFrame:
    """Cumulative revenue by day; a day without revenue adds 0.

    The window runs over the daily table (one row per calendar day), whose size
    is bounded by the number of days, not by the number of orders.
    """
    daily = daily_sales_metrics(fact).where(F.col("metric_date").isNotNull())
    w = Window.orderBy("metric_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)"))).over(w)
    return daily.select("metric_date", "revenue", running.cast("decimal(38,2)").alias("running_revenue"))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer: orders, total and mean spend, first and last order date, repeat or one-time."""
    n_orders = F.count("order_id")
    return (
        fact.groupBy("customer_id")
        .agg(
            n_orders.alias("total_orders"),
            F.sum("total_amount").cast("decimal(22,2)").alias("lifetime_value"),
            money_mean("total_amount").alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn(
            "customer_type", F.when(F.col("total_orders") > 1, F.lit("repeat")).otherwise(F.lit("one-time"))
        )
        .orderBy(F.desc_nulls_last("lifetime_value"), F.asc_nulls_last("customer_id"))
    )


def _product_groups(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
        money_mean("total_amount").alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
    )


def product_performance(fact: DataFrame, limit: int = 20) -> DataFrame:
    """The `limit` products with the highest revenue, with orders, mean order value and units."""
    return (
        _product_groups(fact)
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_id"))
        .limit(limit)
    )


def top_products(fact: DataFrame, limit: int = 10) -> DataFrame:
    """The dashboard's top `limit` products by revenue."""
    return (
        fact.groupBy("product_id")
        .agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_id"))
        .limit(limit)
    )


def kpi_summary(daily: DataFrame) -> DataFrame:
    """Headline figures over the daily table (one row per day, a NULL day included).

    `avg_order_value` is the unweighted mean of the daily means;
    `weighted_avg_order_value` is revenue per order over all days.
    """
    total_revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)")
    total_orders = F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint")
    agg = daily.agg(
        total_revenue.alias("total_revenue"),
        total_orders.alias("total_orders"),
        money_mean("avg_order_value").alias("avg_order_value"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.select(
        "total_revenue",
        "total_orders",
        "avg_order_value",
        ratio_cents(F.col("total_revenue"), F.col("total_orders")).alias("weighted_avg_order_value"),
        "days",
    )


def repeat_customers(fact: DataFrame) -> DataFrame:
    """Customers with more than one fact row (any row counts), most orders first."""
    return (
        fact.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") > 1)
        .orderBy(F.desc("orders"), F.asc_nulls_last("customer_id"))
    )


def payment_method_mix(fact: DataFrame) -> DataFrame:
    """Orders, revenue and share of all revenue per payment method (exact text)."""
    groups = fact.groupBy("payment_method").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
    )
    # The grand total comes from the few groups, not from another scan of the facts.
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return groups.select("payment_method", "total_orders", "revenue", share.alias("revenue_share"))


def product_daily_sales(fact: DataFrame) -> DataFrame:
    """Per product and day with sales: orders, units and revenue."""
    return (
        fact.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        )
    )


def _per_customer(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
    )


def revenue_by_country(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers, orders and revenue per customer country from the customer dimension.

    Facts whose customer is unknown, or whose country is NULL, fall into one NULL
    group. Facts are reduced to one row per customer before the join.
    """
    per_customer = _per_customer(fact)
    countries = dim_customer.select("customer_id", "country")
    joined = per_customer.join(countries, "customer_id", "left")
    return joined.groupBy("country").agg(
        F.count("customer_id").alias("customers"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def _per_day(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("amounts"),
    )


def _with_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    # The date dimension holds one row per calendar day: bounded, safe to broadcast.
    dates = F.broadcast(dim_date.withColumnRenamed("date_key", "order_date"))
    return _per_day(fact).join(dates, "order_date")


def revenue_by_calendar_period(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly orders, revenue and mean order value through the date dimension."""
    per_month = _with_calendar(fact, dim_date).groupBy("year", "month", "quarter").agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("amounts").alias("amounts"),
    )
    return per_month.select(
        "year", "month", "quarter", "total_orders", "revenue",
        ratio_cents(F.col("revenue"), F.col("amounts")).alias("avg_order_value"),
    )


def weekend_vs_weekday_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Days, orders, revenue and mean daily revenue on weekend versus weekday dates."""
    per_flag = _with_calendar(fact, dim_date).groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    return per_flag.select(
        "is_weekend", "days", "total_orders", "revenue",
        ratio_cents(F.col("revenue"), F.col("days"), "decimal(22,2)").alias("avg_daily_revenue"),
    )


def new_vs_returning_daily(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per day, orders from customers first seen that day, returning customers, and the rest."""
    per_cust_day = (
        fact.where(F.col("order_date").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("order_date", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    seen = dim_customer.select("customer_id", "first_seen_date")
    j = per_cust_day.join(seen, "customer_id", "left")
    fs, od = F.col("first_seen_date"), F.col("order_date")
    return j.groupBy(od.alias("metric_date")).agg(
        F.sum(F.when(fs == od, F.col("n")).otherwise(0)).cast("bigint").alias("new_orders"),
        F.sum(F.when(fs < od, F.col("n")).otherwise(0)).cast("bigint").alias("returning_orders"),
        F.sum(F.when(fs.isNull() | (fs > od), F.col("n")).otherwise(0)).cast("bigint").alias("unknown_orders"),
    )


def customer_cohort_retention(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per monthly cohort of first-seen customers: active customers in each later month.

    Facts are reduced to distinct (customer, month) pairs before the join.
    """
    cohorts = dim_customer.where(F.col("first_seen_date").isNotNull()).select(
        "customer_id", F.trunc("first_seen_date", "month").alias("cohort_month")
    )
    active = (
        fact.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("active_month"))
        .distinct()
    )
    months = months_between_calendar(F.col("active_month"), F.col("cohort_month"))
    counts = (
        active.join(cohorts, "customer_id")
        .select("cohort_month", months.alias("months_since"))
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def lapsed_customers(fact: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Customers whose last dated order is more than `days` days before `as_of`."""
    as_of_d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    last = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    since = F.date_diff(F.lit(as_of_d), F.col("last_order_date")).cast("int")
    return last.select("customer_id", "last_order_date", since.alias("days_since")).where(
        F.col("days_since") > days
    )


def product_price_drift(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Products whose stored dimension price differs from their mean fact price."""
    observed = (
        fact.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(money_mean("price").alias("observed_avg_price"))
    )
    dim = dim_product.where(F.col("avg_price").isNotNull()).select(
        "product_id", F.col("avg_price").alias("dim_avg_price")
    )
    return (
        observed.join(dim, "product_id")
        .where(F.col("observed_avg_price") != F.col("dim_avg_price"))
        .select(
            "product_id",
            "dim_avg_price",
            "observed_avg_price",
            (F.col("observed_avg_price") - F.col("dim_avg_price")).cast("decimal(11,2)").alias("diff"),
        )
    )


def revenue_consistency_check(fact: DataFrame) -> DataFrame:
    """Total revenue summed four ways: over facts, days, customers and products.

    All four routes must agree; a disagreement means a report drops or double
    counts rows. Each route is one aggregation of the facts.
    """
    direct = fact.agg(F.sum("total_amount").cast("decimal(38,2)").alias("t"))
    daily = daily_sales_metrics(fact).agg(F.sum("revenue").alias("t"))
    customer = customer_lifetime_value(fact).agg(F.sum("lifetime_value").alias("t"))
    product = _product_groups(fact).agg(F.sum("total_revenue").alias("t"))
    routes = (
        direct.select(F.lit("fact").alias("route"), "t")
        .unionByName(daily.select(F.lit("daily").alias("route"), "t"))
        .unionByName(customer.select(F.lit("customer").alias("route"), "t"))
        .unionByName(product.select(F.lit("product").alias("route"), "t"))
    )
    total = F.col("t").cast("decimal(38,2)")
    expected = F.max(F.when(F.col("route") == "fact", total)).over(Window.partitionBy())  # over four rows
    return routes.select("route", total.alias("total"), total.eqNullSafe(expected).alias("agrees"))


def run_history(run_log: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` latest runs, newest first; ties by run id."""
    return run_log.orderBy(F.desc_nulls_last("start_time"), F.asc_nulls_last("run_id")).limit(limit)


def run_duration_summary(run_log: DataFrame) -> DataFrame:
    """Per job name and status: runs, finished runs, mean and longest duration, rows loaded."""
    secs = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")).cast("double") / 1e6
    return run_log.groupBy("dag_name", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("end_time").alias("finished"),
        F.avg(secs).alias("mean_seconds"),
        F.max(secs).alias("max_seconds"),
        F.sum("rows_processed").cast("bigint").alias("rows_processed"),
    )


def first_seen_drift(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers whose dimension first-seen date differs from their earliest dated fact.

    A dimension row is written from the batch a customer first appears in; a
    difference points at a late or partial batch, or at facts corrected later.
    `days_diff` is the first fact date minus the first-seen date.
    """
    first_fact = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_fact_date"))
    )
    seen = dim_customer.where(F.col("first_seen_date").isNotNull()).select("customer_id", "first_seen_date")
    return (
        first_fact.join(seen, "customer_id")
        .where(F.col("first_fact_date") != F.col("first_seen_date"))
        .select(
            "customer_id",
            "first_seen_date",
            "first_fact_date",
            F.date_diff("first_fact_date", "first_seen_date").cast("int").alias("days_diff"),
        )
    )


def fact_month_rollup(fact: DataFrame) -> DataFrame:
    """Per order month and payment method: orders, distinct customers, revenue and mean order value.

    The monthly table behind finance reporting. Rows without an order date are
    left out; payment methods are grouped as written (NULL forms a group).
    """
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month_start"), "payment_method")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
            money_mean("total_amount").alias("avg_order_value"),
        )
    )


def sales_cube(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders, customers and revenue by country, month and payment method, with every subtotal.

    `all_countries`, `all_months` and `all_methods` are true where a row totals
    over that dimension, which tells a subtotal from the group of a missing
    value. A customer counts once in every group, so groups can add up to more
    than their total.

    The facts are read once and reduced to one row per customer, month and
    method; only those rows meet the dimension and are copied for each subtotal.
    """
    month = F.trunc("order_date", "month").alias("month")
    reduced = fact.groupBy("customer_id", month, "payment_method").agg(
        F.count("order_id").alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue")
    )
    rows = reduced.join(dim_customer.select("customer_id", "country"), "customer_id", "left")
    totals = rows.cube("country", "month", "payment_method").agg(
        *((F.grouping(c) == 1).alias(f"all_{name}") for c, name in (("country", "countries"), ("month", "months"), ("payment_method", "methods"))),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    return totals
