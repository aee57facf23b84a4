"""The order lake: raw orders stored as Parquet, one folder per landing day.

Layout: `<lake>/date=YYYY-MM-DD/part-*.parquet`. The landing day lives in the
folder name, so a filter on `date` prunes whole folders before any file is
opened. A flat Parquet dataset that carries `date` as a column reads the same
way; its filters then skip row groups instead of folders.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.sources.workspace import materialize, remove_own_folder

DateLike = dt.date | str


def as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def read_lake(spark: SparkSession, lake_path: str, days: list[DateLike] | None = None) -> DataFrame:
    """Read the lake with its declared schema.

    With `days`, only those day folders are listed and opened (the lake root is
    kept as `basePath` so `date` is still read from the folder names).
    """
    reader = spark.read.schema(schemas.LAKE)
    if days is None:
        return reader.parquet(lake_path)
    folders = [f"{lake_path.rstrip('/')}/date={as_date(d).isoformat()}" for d in days]
    return reader.option("basePath", lake_path).parquet(*folders)


def land_orders(orders: DataFrame, lake_path: str) -> None:
    """Write orders into the lake, replacing only the days the batch contains.

    Dynamic partition overwrite: a day present in `orders` is replaced whole,
    every other day is left untouched. Rows are rebalanced by day first so each
    day is written by few tasks (few, larger files); AQE splits an unusually
    large day across several tasks instead of funnelling it through one.
    """
    (
        schemas.conform(orders, schemas.LAKE)
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(lake_path)
    )


def publish_partition(rows: DataFrame, day: DateLike, lake_path: str) -> None:
    """File existing order rows in the lake under `day`, whatever dates they carry.

    Any `date` column in `rows` is replaced by `day`. Afterwards the day holds
    exactly these rows, so none if `rows` is empty; no other day changes.
    """
    dated = schemas.conform(rows.drop("date").withColumn("date", F.lit(as_date(day))), schemas.LAKE)
    folder = f"{lake_path.rstrip('/')}/date={as_date(day).isoformat()}"
    dated.drop("date").hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def available_partitions(lake: DataFrame) -> DataFrame:
    """Days that hold at least one row, ascending. An empty day counts as absent."""
    return lake.select("date").where(F.col("date").isNotNull()).distinct().orderBy("date")


def date_range(spark: SparkSession, start: DateLike, end: DateLike, name: str = "day") -> DataFrame:
    """Every calendar day from `start` to `end` inclusive; empty when start is after end."""
    s, e = as_date(start), as_date(end)
    n = (e - s).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def missing_days(lake: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Days of the inclusive range on which the lake has no row, ascending.

    A start after the end is an error, not an empty answer.
    """
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    present = lake.select(F.col("date").alias("day")).where(F.col("date").between(s, e)).distinct()
    days = date_range(lake.sparkSession, s, e)
    # The range holds one row per calendar day, so both sides are bounded by its length.
    return days.join(F.broadcast(present), "day", "left_anti").orderBy("day")


def check_backfill_range(lake: DataFrame, start: DateLike, end: DateLike, allow_missing: bool = False) -> None:
    """Validate a backfill before anything is written.

    Raises when start is after end, or, unless `allow_missing`, when a day of the
    range has no lake rows; the message names those days.
    """
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"backfill range is reversed: start {s} is after end {e}")
    if not allow_missing:
        gaps = [r["day"].isoformat() for r in missing_days(lake, s, e).collect()]
        if gaps:
            raise ValueError(f"lake has no rows for {len(gaps)} day(s) of the range: {', '.join(gaps)}")


def lake_rows_between(lake: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Lake rows of an inclusive day range, as a pruned scan."""
    return lake.where(F.col("date").between(as_date(start), as_date(end)))


def lake_files_per_day(lake: DataFrame) -> DataFrame:
    """Number (`files`) and total size (`bytes`) of each day's data files; no column of the files is read."""
    files = lake.select("date", "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy("date").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact_partitions(spark: SparkSession, lake_path: str, file_bytes: int = 128 * 2**20) -> list[dt.date]:
    """Rewrite each day that has more files than its size needs at `file_bytes` each.

    A rewritten day has at most the needed number of files, so a large day is not
    rewritten again on the next run. Rows and values are kept exactly. The rows
    are first copied to a hidden folder inside the lake, which cuts the plan's
    link to the files being replaced, and then replace their days' folders. Run
    it while nothing reads those days: a folder is missing for the moment
    between its removal and the move of the new one into its place.
    Returns the days rewritten.
    """
    needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)).cast("int")
    crowded = lake_files_per_day(read_lake(spark, lake_path)).withColumn("needed", needed).where("files > needed").collect()
    days = sorted(r.date for r in crowded)
    if not days:
        return []
    # A hidden folder (leading underscore) inside the lake: readers of the lake skip it.
    copy = f"{lake_path.rstrip('/')}/_compaction-{uuid.uuid4().hex}"
    rows = materialize(read_lake(spark, lake_path, days), copy)
    counts = spark.createDataFrame([(r.date, r.needed) for r in crowded], "date date, needed int")
    dealt = rows.join(F.broadcast(counts), "date").withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.col("needed")))
    (
        dealt.repartition("date", "part").select(*schemas.LAKE.fieldNames())
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(lake_path)
    )
    remove_own_folder(spark, copy)
    return days
