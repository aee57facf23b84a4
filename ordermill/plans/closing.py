"""Month-end closing: revenue by the month it is booked in, which never changes once the month is closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import exact_amount, order_date_of
from ordermill.sources.warehouse import Warehouse


def earliest_open_month(day: Column, close_days: int) -> Column:
    """First day of the earliest month still open on `day`; a month stays open through day `close_days` of the next."""
    return F.trunc(F.date_sub(day, close_days), "month")


def month_books(lake: DataFrame, fact: DataFrame, close_days: int = 1) -> DataFrame:
    """Orders and revenue by the month they are booked in and the month they were placed in.

    An order lands on the first day it was filed under, however often it is
    replayed, and is booked in its own month unless that is closed by then;
    otherwise in the earliest open month, where it shows as an adjustment. Orders
    without a date, and those the facts held before, are left out.
    """
    dated = lake.withColumn("order_date", order_date_of("order_timestamp")).where(F.col("order_date").isNotNull())
    known = fact.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    # Rows without an id match nothing and would all meet in one task of the join.
    new = dated.where(F.col("order_id").isNotNull()).join(known, "order_id", "left_anti").unionByName(dated.where(F.col("order_id").isNull()))
    orders = new.groupBy(*(c for c in new.columns if c != "date")).agg(F.min("date").alias("landed"))
    order_month = F.trunc("order_date", "month")
    return orders.groupBy(
        F.greatest(order_month, earliest_open_month(F.col("landed"), close_days)).alias("booked_month"), order_month.alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(exact_amount(F.col("price"), F.col("quantity"))), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def close_months(wh: Warehouse, lake: DataFrame, close_days: int = 1) -> DataFrame:
    """Write the months that have closed by the latest landing day, each once; returns the books of all months.

    Closed months come from what was written when they closed, open ones from
    the orders landed so far.
    """
    latest = lake.agg(F.max("date")).first()[0]
    if latest is None:
        return wh.read("closed_months")
    books = wh.materialize(month_books(lake, wh.read("fact_orders"), close_days), "month-books")
    open_from = earliest_open_month(F.lit(latest), close_days)
    written = F.broadcast(wh.read("closed_months").select("booked_month").distinct())  # one row per month
    wh.append("closed_months", books.where(F.col("booked_month") < open_from).join(written, "booked_month", "left_anti"))
    return wh.read("closed_months").unionByName(books.where(F.col("booked_month") >= open_from))
