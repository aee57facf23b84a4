"""Deterministic order batches for trying the pipeline without real orders.

Each field of each order is drawn from a hash of (seed, day, row, field name)
rather than a random generator, so a batch is the same however Spark
partitions the work, and re-landing a day reproduces it exactly instead of
adding a second set of orders. Fields are independent and uniform over the
domains below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.sources.lake import DateLike, as_date

# Value domains of generated orders: payment methods and countries, in this order.
PAYMENT_METHODS = ["credit_card", "paypal", "debit_card", "stripe", "apple_pay"]
COUNTRIES = ["US", "UK", "CA", "DE", "FR", "AU", "IN", "BR", "SG", "MX"]
# Customer ids run cust_00001..cust_02000 and product ids prod_0001..prod_0500.
NUM_CUSTOMERS = 2000
NUM_PRODUCTS = 500
# Unit prices from 5.00 to 500.00 and quantities from 1 to 10.
MIN_PRICE_CENTS, MAX_PRICE_CENTS = 500, 50000
MAX_QUANTITY = 10


def _draw(seed: int, field: str) -> Column:
    """A non-negative 60-bit integer from the md5 of (seed, day, row, field)."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col("day_no").cast("string"), F.col("row_no").cast("string"), F.lit(field))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def _uniform(seed: int, field: str, n: int) -> Column:
    return F.pmod(_draw(seed, field), F.lit(n))


def _choice(seed: int, field: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_uniform(seed, field, len(values)) + 1).cast("int"))


def synthetic_orders(spark: SparkSession, start: DateLike, end: DateLike, per_day: int = 1000, seed: int = 0) -> DataFrame:
    """`per_day` orders for every day from `start` to `end` inclusive, in the lake's schema."""
    s, e = as_date(start), as_date(end)
    days = max((e - s).days + 1, 0)
    ids = spark.range(days * per_day).select(
        (F.col("id") / per_day).cast("bigint").alias("day_no"), F.pmod(F.col("id"), F.lit(per_day)).alias("row_no")
    )
    day = F.date_add(F.lit(s), F.col("day_no").cast("int"))
    hex_id = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("day_no").cast("string"), F.col("row_no").cast("string"), F.lit("order_id")))
    order_id = F.concat_ws(
        "-", *[F.substring(hex_id, a, n) for a, n in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]]
    )
    seconds = _uniform(seed, "second", 86400).cast("int")
    ts = F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))
    cents = _uniform(seed, "price", MAX_PRICE_CENTS - MIN_PRICE_CENTS + 1) + MIN_PRICE_CENTS
    out = ids.select(
        order_id.alias("order_id"),
        F.format_string("cust_%05d", _uniform(seed, "customer", NUM_CUSTOMERS) + 1).alias("customer_id"),
        F.format_string("prod_%04d", _uniform(seed, "product", NUM_PRODUCTS) + 1).alias("product_id"),
        # ISO text without a zone; cast to text rather than date_format, which follows the session zone.
        F.replace(ts.cast("string"), F.lit(" "), F.lit("T")).alias("order_timestamp"),
        (cents / 100.0).alias("price"),
        (_uniform(seed, "quantity", MAX_QUANTITY) + 1).alias("quantity"),
        _choice(seed, "payment_method", PAYMENT_METHODS).alias("payment_method"),
        _choice(seed, "country", COUNTRIES).alias("country"),
        day.alias("date"),
    )
    return schemas.conform(out, schemas.LAKE)
