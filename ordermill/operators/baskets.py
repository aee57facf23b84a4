"""Orders placed close together in time: baskets, products bought together, double submissions.

An order holds one product, so what a customer bought in one go is spread over
several orders. Orders count by what they say, however often and under whichever
days they were filed: rows equal in every column but the landing day are one.

Nothing here gathers a customer's orders in one task. Orders are compared within
a customer's hour (or shorter stretch), and stretches are then linked by one row
each, so a customer with a third of all orders is work for many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import exact_amount, order_time_of, seconds_of

STRETCH_SECONDS = 3_600


def timed_orders(lake: DataFrame) -> DataFrame:
    """Each order with a customer and a readable time, once, with `order_time` and `second` (since 1970)."""
    times = lake.withColumn("order_time", order_time_of("order_timestamp"))
    orders = times.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()).drop("date").distinct()
    return orders.withColumn("second", seconds_of(F.col("order_time")))


def with_baskets(orders: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Number each customer's baskets: adds `basket` to the rows of `timed_orders`.

    An order joins the basket of the order before it if it comes at most
    `gap_seconds` later. A basket may span midnight and last for any time.
    """
    stretch = Window.partitionBy("customer_id", "stretch").orderBy("second")
    waited = F.col("second") - F.lag("second").over(stretch) > gap_seconds
    rows = (
        orders.withColumn("stretch", F.floor(F.col("second") / STRETCH_SECONDS))
        .withColumn("starts", F.coalesce(waited, F.lit(False)).cast("int"))
        .withColumn("within", F.sum("starts").over(stretch.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # One row per customer and hour with orders: bounded by the calendar, whatever the number of orders.
    stretches = rows.groupBy("customer_id", "stretch").agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.sum("starts").alias("later")
    )
    customer = Window.partitionBy("customer_id").orderBy("stretch")
    opens = F.coalesce(F.col("first") - F.lag("last").over(customer) > gap_seconds, F.lit(False)).cast("int")
    before = stretches.withColumn("opens", opens).select(
        "customer_id",
        "stretch",
        (F.sum(F.col("opens") + F.col("later")).over(customer.rowsBetween(Window.unboundedPreceding, 0)) - F.col("later")).alias("before"),
    )
    numbered = rows.join(before, ["customer_id", "stretch"]).withColumn("basket", F.col("before") + F.col("within"))
    return numbered.drop("stretch", "starts", "within", "before")


def customer_baskets(lake: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """One row per basket: when it began and ended, its orders, different products and amount.

    Orders without a product or an amount count as orders; the amount is NULL if no order has one.
    """
    rows = with_baskets(timed_orders(lake), gap_seconds).withColumn("amount", exact_amount(F.col("price"), F.col("quantity")))
    found = rows.groupBy("customer_id", "basket").agg(
        F.min("order_time").alias("basket_start"),
        F.max("order_time").alias("basket_end"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("product_id").alias("products"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )
    return found.drop("basket")


def basket_items(lake: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """The different products of every basket: `customer_id`, `basket`, `product_id`."""
    rows = with_baskets(timed_orders(lake), gap_seconds)
    return rows.where(F.col("product_id").isNotNull()).select("customer_id", "basket", "product_id").distinct()


def _pairs(items: DataFrame) -> DataFrame:
    """Every two products of one basket, the smaller text first."""
    basket = ["customer_id", "basket"]
    first = items.select(*basket, F.col("product_id").alias("product_a"))
    second = items.select(*basket, F.col("product_id").alias("product_b"))
    return first.join(second, basket).where("product_a < product_b")


def products_bought_together(items: DataFrame, min_customers: int = 2, large_basket: int = 500) -> DataFrame:
    """Pairs of products that baskets of at least `min_customers` (2 or more) customers hold, with their lift.

    `items` are `basket_items`, best read from a written table, as they are used
    several times. `lift` is how much more often than chance a basket holds both.

    A basket with more than `large_basket` products, such as a reseller's, holds
    too many pairs to list, most of them its customer's alone. Of those baskets
    only pairs are looked at that a smaller basket holds too, or whose products
    both occur in large baskets of several customers. No other pair can reach
    two customers, so the result is the same for any `large_basket`.
    """
    if min_customers < 2:
        raise ValueError("min_customers must be at least 2")
    basket = ["customer_id", "basket"]
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("size"))
    large = items.join(sizes.where(F.col("size") > large_basket), basket, "left_semi")
    listed = _pairs(items.join(sizes.where(F.col("size").between(2, large_basket)), basket, "left_semi"))

    shared = large.groupBy("product_id").agg(F.count_distinct("customer_id").alias("customers")).where("customers > 1")
    between_large = _pairs(large.join(shared, "product_id", "left_semi"))
    known = listed.select("product_a", "product_b").distinct()
    held = known.join(large.withColumnRenamed("product_id", "product_a"), "product_a").join(
        large.withColumnRenamed("product_id", "product_b"), [*basket, "product_b"]
    )
    pairs = listed.unionByName(between_large.unionByName(held).distinct())

    per_customer = pairs.groupBy("product_a", "product_b", "customer_id").agg(F.count(F.lit(1)).alias("baskets"))
    together = per_customer.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"), F.sum("baskets").alias("baskets"))
    together = together.where(F.col("customers") >= min_customers)
    single = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.count(F.lit(1)).alias("total"))  # one row
    counted = (
        together.join(single.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(single.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .join(F.broadcast(total))
    )
    lift = F.col("baskets").cast("double") * F.col("total") / F.col("n_a") / F.col("n_b")
    return counted.select("product_a", "product_b", "customers", "baskets", lift.alias("lift"))


def double_submitted_orders(lake: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Pairs of orders of one customer for one product with different ids, at most `window_seconds` apart.

    Ids count in lower case. The earlier order is first; at equal times, the one
    with the smaller id. Rows without an id, customer, product or readable time
    take no part.

    Orders meet by stretches of time as long as the window: partners lie in the
    same stretch or the next, so this is a join on equal keys and no comparison
    of all orders of a customer.
    """
    orders = (
        lake.select(F.lower("order_id").alias("order_id"), "customer_id", "product_id", order_time_of("order_timestamp").alias("time"))
        .na.drop()
        .distinct()
        .withColumn("second", seconds_of(F.col("time")))
        .withColumn("stretch", F.floor(F.col("second") / max(1, window_seconds)))
    )
    key = ["customer_id", "product_id", "stretch"]
    first = orders.select(
        "customer_id", "product_id", F.explode(F.array("stretch", F.col("stretch") + 1)).alias("stretch"),
        F.col("order_id").alias("first_order_id"), F.col("time").alias("first_time"), F.col("second").alias("first_second"),
    )
    second = orders.select(*key, F.col("order_id").alias("second_order_id"), F.col("time").alias("second_time"), "second")
    follows = (F.col("second") > F.col("first_second")) | (
        (F.col("second") == F.col("first_second")) & (F.col("second_order_id") > F.col("first_order_id"))
    )
    close = F.col("second") - F.col("first_second") <= window_seconds
    return (
        first.join(second, key)
        .where(follows & close & (F.col("first_order_id") != F.col("second_order_id")))
        .select("customer_id", "product_id", "first_order_id", "first_time", "second_order_id", "second_time")
    )
