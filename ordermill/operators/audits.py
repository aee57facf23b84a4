"""Audits of the landed and staged orders: what arrived, where, and how it is spelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import canonical_country, canonical_payment_method, money_mean, order_date_of
from ordermill.operators.star import order_facts


def partition_date_mismatch(lake: DataFrame) -> DataFrame:
    """Landed rows whose own order date differs from the day they were filed under.

    `lag_days` is landing day minus order date: positive for late arrivals and
    replays, negative when the order is dated after its landing day.
    """
    od = order_date_of("order_timestamp")
    return (
        lake.select("order_id", "date", od.alias("order_date"))
        .where(F.col("order_date").isNotNull() & (F.col("order_date") != F.col("date")))
        .select("order_id", "date", "order_date", F.date_diff("date", "order_date").cast("int").alias("lag_days"))
    )


def customer_country_conflicts(lake: DataFrame) -> DataFrame:
    """Customers whose orders carry more than one country (exact text).

    Counted in two aggregation steps, (customer, country) then customer, so a
    customer with a large share of the orders is reduced on every task first.
    """
    pairs = (
        lake.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("countries"), F.sum("n").cast("bigint").alias("orders"))
        .where(F.col("countries") > 1)
    )


def landed_value_variants(lake: DataFrame) -> DataFrame:
    """Each exact payment method and country value with its row count and canonical form."""
    pm = lake.groupBy(F.col("payment_method").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("payment_method").alias("column_name"), "value", "rows",
        canonical_payment_method(F.col("value")).alias("canonical"),
    )
    ct = lake.groupBy(F.col("country").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("country").alias("column_name"), "value", "rows", canonical_country(F.col("value")).alias("canonical"),
    )
    return pm.unionByName(ct)


def lake_staging_reconciliation(lake: DataFrame, staging: DataFrame) -> DataFrame:
    """Per day, lake and staging row counts and whether staging matches the lake."""
    lake_days = lake.groupBy("date").agg(F.count(F.lit(1)).alias("lake_rows"))
    staged_days = staging.groupBy("date").agg(F.count(F.lit(1)).alias("staged_rows"))
    j = lake_days.join(staged_days, "date", "full_outer").select(
        "date",
        F.coalesce("lake_rows", F.lit(0)).cast("bigint").alias("lake_rows"),
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
    )
    lr, sr = F.col("lake_rows"), F.col("staged_rows")
    status = (
        F.when(sr == 0, "missing")
        .when(lr == 0, "not_in_lake")
        .when(sr == lr, "match")
        .when((sr % lr == 0) & (sr > lr), "duplicated")
        .otherwise("differs")
    )
    return j.withColumn("status", status)


def skipped_late_partitions(lake: DataFrame, staging: DataFrame, mark) -> DataFrame:
    """Lake days at or before the staging mark that staging never received.

    `mark` is the latest staged day (see `sources.lake` and the load jobs);
    nothing is skipped when staging is empty (`mark` is None).
    """
    if mark is None:
        return lake.sparkSession.createDataFrame([], "date date, lake_rows bigint")
    lake_days = lake.where(F.col("date") <= F.lit(mark)).groupBy("date").agg(F.count(F.lit(1)).alias("lake_rows"))
    staged = staging.where(F.col("date") <= F.lit(mark)).select("date").distinct()
    return lake_days.join(staged, "date", "left_anti")


def replayed_orders(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged order ids already stored in the fact table, and whether every replay matches.

    `same_values` is true when each staged row, as a fact row, equals some stored
    row with its id in all eight fact columns (NULL equal to NULL).
    """
    staged = order_facts(staging).where(F.col("order_id").isNotNull())
    staged_n = staged.groupBy("order_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    # Only stored rows whose id is staged matter: cut the (much larger) fact table down first.
    stored = fact.where(F.col("order_id").isNotNull()).join(staged_n.select("order_id"), "order_id", "left_semi")
    stored_n = stored.groupBy("order_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    both = staged_n.join(stored_n, "order_id")
    cols = fact.columns
    replayed = staged.join(stored_n.select("order_id"), "order_id", "left_semi")
    s, t = replayed.distinct().alias("s"), stored.select(*cols).distinct().alias("t")
    cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in cols]
    unmatched = s.join(t, cond, "left_anti").select("order_id").distinct().withColumn("differs", F.lit(True))
    return both.join(unmatched, "order_id", "left").select(
        "order_id", "staged_rows", "stored_rows", F.col("differs").isNull().alias("same_values")
    )


def quarantine_reason(lake: DataFrame) -> DataFrame:
    """The lake rows with a `reason` column: why a row is set aside, NULL when it is fit to load.

    Rules in order, the first failing one naming the reason: a NULL order id; an
    order timestamp without a valid leading date; a NULL price or quantity; a
    line total at or below zero.
    """
    reason = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(order_date_of("order_timestamp").isNull(), "bad_timestamp")
        .when(F.col("price").isNull() | F.col("quantity").isNull(), "missing_amount")
        .when(F.col("price") * F.col("quantity") <= 0, "non_positive_amount")
    )
    return lake.withColumn("reason", reason)


def late_arrival_profile(lake: DataFrame) -> DataFrame:
    """Per landing day: rows by how late they landed relative to their own order date.

    Buckets: order date unreadable, dated after the landing day, same day,
    1-4 days late, 5-7 days late, more than 7 days late. The spread of lags is
    what a streaming lateness bound must cover; the long tail is replays.
    """
    lag = F.date_diff(F.col("date"), order_date_of("order_timestamp"))

    def bucket(cond):
        return F.count_if(cond).cast("bigint")

    return lake.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        bucket(lag.isNull()).alias("unreadable"),
        bucket(lag < 0).alias("dated_after"),
        bucket(lag == 0).alias("same_day"),
        bucket(lag.between(1, 4)).alias("lag_1_to_4"),
        bucket(lag.between(5, 7)).alias("lag_5_to_7"),
        bucket(lag > 7).alias("lag_over_7"),
    )


def customer_country_history(lake: DataFrame) -> DataFrame:
    """Per customer and country (exact text): landed rows and first and last landing day.

    Shows whether a customer's country changes over time, which the insert-only
    customer dimension (country of the first order) cannot represent.
    """
    return (
        lake.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )


def product_price_history(lake: DataFrame) -> DataFrame:
    """Per product and landing month: landed rows with a price, and their mean, lowest and highest price.

    The frozen dimension price is set from a product's first batch; this shows
    how far the landed prices move away from it month by month.
    """
    price = F.col("price").cast("decimal(10,2)")
    return (
        lake.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("priced_rows"),
            money_mean(price).alias("avg_price"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
    )
