"""Declared schemas of the order lake and the warehouse tables.

Every table is read with its declared schema rather than an inferred one, so a
missing or retyped column fails loudly at the scan instead of deep inside a job.
All columns are nullable: dirty rows must reach the quality checks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE[name]


def columns(spec: str) -> StructType:
    """A schema of nullable columns from `"name type, name type, ..."` (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, typ = part.split()
        fields.append(StructField(name, _type(typ), True))
    return StructType(fields)


# Raw orders as landed in the lake, one folder per landing day (`date`).
LAKE = columns(
    "order_id string, customer_id string, product_id string, order_timestamp string, "
    "price double, quantity bigint, payment_method string, country string, date date"
)

# Staging: the lake's columns with warehouse money and count types, still keyed by landing day.
STAGING = columns(
    "order_id string, customer_id string, product_id string, order_timestamp string, "
    "price decimal(10,2), quantity int, payment_method string, country string, date date"
)

FACT = columns(
    "order_id string, customer_id string, product_id string, order_date date, "
    "quantity int, price decimal(10,2), total_amount decimal(12,2), payment_method string"
)

DIM_CUSTOMER = columns("customer_id string, country string, first_seen_date date")

DIM_PRODUCT = columns("product_id string, avg_price decimal(10,2)")

DIM_DATE = columns(
    "date_key date, day_of_week int, month int, quarter int, year int, is_weekend boolean"
)

DAILY_METRICS = columns(
    "metric_date date, total_orders bigint, revenue decimal(22,2), avg_order_value decimal(10,2)"
)

MONTH_BOOKS = columns("booked_month date, order_month date, orders bigint, revenue decimal(38,2)")

RUN_DAYS = columns("run_id string, date date")
RUN_LOG = columns(
    "run_id string, dag_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "rows_processed bigint, status string"
)

# Names the warehouse tables go by, with their schema and declared primary key.
WAREHOUSE_TABLES: dict[str, tuple[StructType, str | None]] = {
    "staging_orders": (STAGING, None),
    "dim_customer": (DIM_CUSTOMER, "customer_id"),
    "dim_product": (DIM_PRODUCT, "product_id"),
    "dim_date": (DIM_DATE, "date_key"),
    "fact_orders": (FACT, "order_id"),
    "daily_sales_metrics": (DAILY_METRICS, "metric_date"),
    "pipeline_runs": (RUN_LOG, "run_id"),
    "closed_months": (MONTH_BOOKS, None),
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    Columns are matched by name, never by position, and extra columns are dropped.
    Under ANSI mode a value that does not fit (a price too large for decimal(10,2),
    a quantity beyond int) raises instead of silently turning into NULL.
    """
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def empty(spark, schema: StructType) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)
