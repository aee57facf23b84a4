"""What was known on the day: customers' countries over time, and orders seen as of their date.

The customer dimension keeps only the country of a customer's first order. Here
every day on which a customer ordered says which country held from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import canonical_country, order_date_of
from ordermill.operators.star import order_facts


def customer_countries_by_day(staging: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The country each customer was known under on every day with one of its orders, and since when.

    Returns `customer_id`, `day`, `known_country` and `known_since`, the first
    day from which that country held without a break; both NULL if none is known
    yet. A day's country comes from the last of its orders that has one
    (greatest timestamp text, then id, then country). On a customer's first-seen
    day the dimension fills in if no order does.

    A customer has at most one row per calendar day before it is put in order.
    """
    country = canonical_country(F.col("country"))
    rows = staging.select("customer_id", order_date_of("order_timestamp").alias("day"), country.alias("country"), "order_timestamp", "order_id")
    latest = F.max(F.when(F.col("country").isNotNull(), F.struct("order_timestamp", "order_id", "country")))
    ordered = rows.na.drop(subset=["customer_id", "day"]).groupBy("customer_id", "day").agg(latest.getField("country").alias("ordered"))
    first = dim_customer.select("customer_id", F.col("first_seen_date").alias("day"), country.alias("stored")).na.drop()
    days = ordered.join(first, ["customer_id", "day"], "full_outer").withColumn("country", F.coalesce("ordered", "stored"))

    until = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = until.rowsBetween(Window.unboundedPreceding, -1)
    changed = F.col("country").isNotNull() & ~F.col("country").eqNullSafe(F.last("country", ignorenulls=True).over(before))
    return days.withColumn("since", F.when(changed, F.col("day"))).select(
        "customer_id",
        "day",
        F.last("country", ignorenulls=True).over(until).alias("known_country"),
        F.last("since", ignorenulls=True).over(until).alias("known_since"),
    )


def country_periods(by_day: DataFrame) -> DataFrame:
    """Each customer's countries with the days from and to which they held; `to_day` is NULL for the current one."""
    known = by_day.where(F.col("known_since").isNotNull()).groupBy("customer_id", "known_since").agg(F.min("known_country").alias("country"))
    following = F.lead("known_since").over(Window.partitionBy("customer_id").orderBy("known_since"))
    return known.select("customer_id", "country", F.col("known_since").alias("from_day"), F.date_sub(following, 1).alias("to_day"))


def order_country_as_of(staging: DataFrame, by_day: DataFrame) -> DataFrame:
    """Every staged order with the country its customer was known under on the order's date.

    `by_day` is `customer_countries_by_day` of the same orders. It has a row for
    each day with an order, so this is a join on equal keys that no customer's
    orders weigh down. Orders without a customer or a date skip it.
    """
    orders = order_facts(staging).select("order_id", "customer_id", "order_date", "total_amount")
    placed = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    found = orders.where(placed).join(by_day.withColumnRenamed("day", "order_date"), ["customer_id", "order_date"], "left")
    columns = ["order_id", "customer_id", "order_date", "total_amount", "known_country", "known_since"]
    unplaced = orders.where(~placed).withColumns({"known_country": F.lit(None).cast("string"), "known_since": F.lit(None).cast("date")})
    return found.select(*columns).unionByName(unplaced)
