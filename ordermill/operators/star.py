"""Star-schema transforms: staging rows into fact rows and new dimension rows.

Dimensions are insert-only: a key already present is never updated. Each
loader returns the rows to append; `plans.runs.build_star` writes them.
The three dimension loaders aggregate before they join, so a customer or
product holding a large share of the orders is reduced to one row by partial
(map-side) aggregation before any shuffle keyed on it. The fact loader keys on
the order id, which is spread evenly; its NULL ids are kept out of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import calendar_columns, line_total, money_mean, order_date_of


def order_facts(staging: DataFrame) -> DataFrame:
    """One fact row per staged row.

    The order date is the calendar day at the start of the order timestamp (NULL
    when there is none); the line total is price times quantity. Country and the
    time of day are dropped.
    """
    return staging.select(
        "order_id",
        "customer_id",
        "product_id",
        order_date_of("order_timestamp").alias("order_date"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        line_total(F.col("price").cast("decimal(10,2)"), F.col("quantity").cast("int")).alias("total_amount"),
        "payment_method",
    )


def calendar_attributes(staging: DataFrame) -> DataFrame:
    """Calendar attributes of each distinct non-null order date of the staged rows."""
    dates = (
        staging.select(order_date_of("order_timestamp").alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    return dates.select(*calendar_columns(F.col("d")))


def new_customers(batch: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per customer of the batch not yet in the customer dimension.

    Country and first-seen date come from the customer's first order: smallest
    order date, then order timestamp text, then order id, NULLs last in each.
    The first order is found with a `min` over a struct, aggregated partially on
    every task, so a customer's rows are never gathered into one task.
    """
    d = order_date_of("order_timestamp")
    first = F.min(
        F.struct(
            d.isNull().alias("no_date"),
            d.alias("order_date"),
            F.col("order_timestamp").isNull().alias("no_ts"),
            F.col("order_timestamp").alias("ts"),
            F.col("order_id").isNull().alias("no_id"),
            F.col("order_id").alias("order_id"),
            F.col("country").isNull().alias("no_country"),
            F.col("country").alias("country"),
        )
    )
    firsts = (
        batch.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(first.alias("f"))
        .select("customer_id", F.col("f.country").alias("country"), F.col("f.order_date").alias("first_seen_date"))
    )
    return firsts.join(dim_customer.select("customer_id"), "customer_id", "left_anti")


def new_products(batch: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per product of the batch not yet in the product dimension.

    `avg_price` is the unweighted mean of the product's non-null batch prices in
    cents (NULL when all are NULL). A stored product keeps its price.
    """
    means = (
        batch.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(money_mean(F.col("price").cast("decimal(10,2)")).alias("avg_price"))
    )
    return means.join(dim_product.select("product_id"), "product_id", "left_anti")


def new_dates(batch: DataFrame, dim_date: DataFrame) -> DataFrame:
    """A calendar row for each order date of the batch the date dimension lacks.

    The date dimension holds one row per calendar day, so its size is bounded by
    the span of the business and it is broadcast.
    """
    known = F.broadcast(dim_date.select(F.col("date_key")).where(F.col("date_key").isNotNull()))
    return calendar_attributes(batch).join(known, "date_key", "left_anti")


def new_facts(batch: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows of the batch whose order id the fact table does not hold yet.

    Only the stored id column is read. Rows with a NULL id never match and are
    appended on every run; repeats inside the batch are all kept, so the
    uniqueness check can see them. A stored order is never corrected.

    The stored ids are first cut down to the ones the batch carries (a semi
    join whose small side is the batch, which adaptive execution broadcasts when
    it measures small, so the stored ids are filtered where they lie instead of
    being shuffled); the batch is then anti-joined against that small set.
    """
    facts = order_facts(batch)
    with_id = facts.where(F.col("order_id").isNotNull())
    stored_ids = fact.select("order_id").where(F.col("order_id").isNotNull())
    # Distinct batch ids: an id with many copies is one row before any shuffle.
    replayed = stored_ids.join(with_id.select("order_id").distinct(), "order_id", "left_semi")
    # NULL ids never match and would all hash to one shuffle partition: keep them out of the join.
    no_id = facts.where(F.col("order_id").isNull())
    return with_id.join(replayed, "order_id", "left_anti").unionByName(no_id)


def first_appearance_products(batch: DataFrame, dim_product: DataFrame, batch_column: str = "date") -> DataFrame:
    """Products added by loading `batch` one `batch_column` value at a time, in ascending order.

    Loading day by day against an insert-only dimension adds a product in the
    first batch that contains it, priced by that batch alone. That equals: per
    product, its earliest batch, the mean of its non-null prices within that
    batch, excluding products already in the dimension.
    """
    rows = batch.where(F.col("product_id").isNotNull() & F.col(batch_column).isNotNull())
    per_batch = rows.groupBy("product_id", F.col(batch_column).alias("first_batch_date")).agg(
        F.sum(F.col("price").cast("decimal(10,2)")).alias("s"), F.count("price").alias("n")
    )
    earliest = per_batch.groupBy("product_id").agg(
        F.min(F.struct("first_batch_date", "s", "n")).alias("m")
    )
    out = earliest.select(
        "product_id",
        F.col("m.first_batch_date").alias("first_batch_date"),
        F.when(F.col("m.n") > 0, F.round(F.col("m.s") / F.col("m.n"), 2)).cast("decimal(10,2)").alias("avg_price"),
    )
    return out.join(dim_product.select("product_id"), "product_id", "left_anti")
