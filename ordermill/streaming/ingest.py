"""Structured Streaming jobs over the order lake.

The lake is read as a file stream with its declared schema; progress (which
files were read, and any aggregation state) lives in a checkpoint folder, so a
stopped query restarts where it left off. Sinks are exactly-once: the Parquet
file sink commits each micro-batch through its own metadata log, and the
`foreachBatch` sinks below overwrite a folder named after the batch id, so a
batch replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill import schemas
from ordermill.functions import line_total, order_date_of


def lake_stream(spark: SparkSession, lake_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lake's day folders as a stream of landed rows."""
    reader = spark.readStream.schema(schemas.LAKE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(lake_path)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def stream_to_staging(
    spark: SparkSession,
    lake_path: str,
    staging_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest newly landed lake files into staging exactly once.

    Unlike the incremental batch load, a file that lands late in an old day
    folder is picked up too. Staging rows are cast to staging types and kept
    partitioned by landing day. Read the result with `read_staging_sink`.
    """
    rows = schemas.conform(lake_stream(spark, lake_path, max_files_per_trigger), schemas.STAGING)
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("date")
    return _start(writer, checkpoint, available_now, processing_time).start(staging_path)


def read_staging_sink(spark: SparkSession, staging_path: str) -> DataFrame:
    """Staging as written by `stream_to_staging` (committed files only)."""
    return spark.read.schema(schemas.STAGING).parquet(staging_path)


def _versioned_sink(out_path: str, *partitions: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch id is carried by the folder name and read back as a partition column.
        batch.write.mode("overwrite").partitionBy(*partitions).parquet(f"{out_path}/batch_id={batch_id}")

    return write


def _latest_per_key(spark: SparkSession, out_path: str, key: str, schema: str) -> DataFrame:
    """The latest version of each key across the batch folders of a versioned sink."""
    versions = spark.read.schema(schemas.columns(f"{schema}, batch_id bigint")).parquet(out_path)
    cols = schemas.columns(schema).fieldNames()
    value_cols = [c for c in cols if c != key]
    latest = versions.groupBy(key).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in value_cols])


DAILY_STREAM_SCHEMA = "order_date date, total_orders bigint, revenue decimal(38,2)"


def stream_daily_metrics(
    spark: SparkSession,
    lake_path: str,
    out_path: str,
    checkpoint: str,
    max_lag_days: int = 7,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily order counts and revenue by order date, kept current from the landing stream.

    A row is dropped when its order date is NULL or it landed more than
    `max_lag_days` days after its order date. That rule alone decides, so the
    result does not depend on how rows fall into micro-batches. The state is one
    row per order date, small enough to keep for good. Each micro-batch writes
    the days it changed; read the current table with `read_daily_metrics_sink`.
    """
    rows = lake_stream(spark, lake_path, max_files_per_trigger)
    od = order_date_of("order_timestamp")
    kept = rows.select(
        od.alias("order_date"),
        F.col("order_id"),
        F.col("date"),
        line_total(F.col("price").cast("decimal(10,2)"), F.col("quantity")).alias("amount"),
    ).where(F.col("order_date").isNotNull() & (F.date_diff("date", "order_date") <= max_lag_days))
    agg = (
        kept.groupBy("order_date")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        )
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(_versioned_sink(out_path))
    return _start(writer, checkpoint, available_now, processing_time).start()


def read_daily_metrics_sink(spark: SparkSession, out_path: str) -> DataFrame:
    return _latest_per_key(spark, out_path, "order_date", DAILY_STREAM_SCHEMA)


FEED_SCHEMA = (
    "order_id string, customer_id string, product_id string, order_date date, quantity int, price decimal(10,2), "
    "total_amount decimal(12,2), payment_method string"
)
COPIES_SCHEMA = "order_id string, first_landed_date date, copies bigint"
# A micro-batch writes the ids it brings for the first time and the ones it changes to separate folders.
_FIRST = "first boolean"


def stream_dedup_orders(
    spark: SparkSession,
    lake_path: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One fact row per order id from the landing stream, and how many copies of it landed.

    This keeps two outputs. The feed is append-only: an id's row, from its
    earliest landing day so far, is written in the micro-batch in which the id
    first appears and never again. The table of copies gets a new version of an
    id whenever replays arrive. Read them with `read_feed` and `read_copies`.
    What is known of each id lives in the checkpoint's state store and survives
    restarts; a micro-batch that runs again replaces its own files. Rows with a
    NULL order id are dropped.
    """
    rows = lake_stream(spark, lake_path, max_files_per_trigger).where(F.col("order_id").isNotNull())
    price = F.col("price").cast("decimal(10,2)")
    qty = F.col("quantity").cast("int")
    fact = F.struct(
        F.col("customer_id").alias("customer_id"),
        F.col("product_id").alias("product_id"),
        order_date_of("order_timestamp").alias("order_date"),
        qty.alias("quantity"),
        price.alias("price"),
        line_total(price, qty).alias("total_amount"),
        F.col("payment_method").alias("payment_method"),
    )
    # The current time is that of the micro-batch, also when it runs again after a stop.
    ids = rows.withColumn("now", F.current_timestamp()).groupBy("order_id").agg(
        F.min("date").alias("first_landed_date"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by(fact, "date").alias("fact"),
        F.min("now").alias("first_batch"),
        F.max("now").alias("this_batch"),
    )
    changed = ids.select(
        "order_id", "first_landed_date", "copies", "fact.*", (F.col("first_batch") == F.col("this_batch")).alias("first")
    )
    writer = changed.writeStream.outputMode("update").foreachBatch(_versioned_sink(out_path, "first"))
    return _start(writer, checkpoint, available_now, processing_time).start()


def read_feed(spark: SparkSession, out_path: str) -> DataFrame:
    """The append-only feed: one fact row per order id."""
    rows = spark.read.schema(schemas.columns(f"{FEED_SCHEMA}, {_FIRST}")).parquet(out_path)
    return rows.where("first").select(*schemas.columns(FEED_SCHEMA).fieldNames())


def read_copies(spark: SparkSession, out_path: str) -> DataFrame:
    """Each order id's first landing day and number of copies as of the last micro-batch."""
    return _latest_per_key(spark, out_path, "order_id", COPIES_SCHEMA)
