"""Reading the order tables from a folder that holds one Parquet dataset per table.

The folder layout is `<data_dir>/<table>.parquet`. Each table is read with its
declared schema, so column pruning and filters reach the Parquet scan and a
drifted file fails at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import schemas

# The tables a data folder may hold, under the names jobs and SQL refer to them by.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "landed_orders": schemas.LAKE,
    "staged_orders": schemas.STAGING,
    "stored_facts": schemas.FACT,
    "known_customers": schemas.DIM_CUSTOMER,
    "known_products": schemas.DIM_PRODUCT,
    "known_dates": schemas.DIM_DATE,
    "run_log": schemas.RUN_LOG,
    "run_days": schemas.RUN_DAYS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Expose the data folder's tables as temporary views named after them."""
    names = names or list(SOURCE_SCHEMAS)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
