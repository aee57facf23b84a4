"""Reports for whoever runs the daily load: was it in time and complete, and did its input change?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import canonical_payment_method


def run_sla_report(
    run_log: DataFrame, run_days: DataFrame, lake: DataFrame, job: str, deadline: dt.time = dt.time(7)
) -> DataFrame:
    """Per calendar day: did a successful run of `job` end by `deadline`, and did it load all rows of its days?

    A day's run is its successful one that ended first. `row_gap` is what the
    run reported as loaded minus the lake's rows of the days it loaded. Days
    between the first and last run that have no successful one are late.
    """
    runs = run_log.where((F.col("dag_name") == job) & F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    days = runs.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    done = (
        runs.where("status = 'success' AND end_time IS NOT NULL").groupBy("day")
        .agg(F.min(F.struct("end_time", "run_id", "rows_processed")).alias("run"))
        .select("day", "run.run_id", F.col("run.end_time").alias("finished_at"), F.col("run.rows_processed").alias("rows_loaded"))
    )
    per_day = lake.groupBy("date").agg(F.count("*").alias("n"))
    loaded = (
        run_days.where("date IS NOT NULL").distinct().join(per_day, "date", "left").groupBy("run_id")
        .agg(F.count("date").alias("days"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    )
    limit = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(deadline.hour), F.lit(deadline.minute), F.lit(deadline.second)
    )
    found = F.col("finished_at").isNotNull()
    return days.join(done, "day", "left").join(loaded, "run_id", "left").select(
        "day", "run_id", "finished_at",
        F.coalesce(F.col("finished_at") <= limit, F.lit(False)).alias("on_time"),
        "rows_loaded",
        F.when(found, F.coalesce("days", F.lit(0))).alias("days_loaded"),
        F.when(found, F.coalesce("n", F.lit(0))).alias("lake_rows"),
        F.when(found, F.col("rows_loaded") - F.coalesce("n", F.lit(0))).alias("row_gap"),
    )


def payment_mix_shift(lake: DataFrame, window_days: int = 28) -> DataFrame:
    """Each payment method's share of a landing day's rows against its share over the days before.

    Methods are compared without surrounding white space and in lower case. A
    method that has vanished still shows for `window_days`. Rows are counted
    once per day and method; only those counts are spread over later days.
    """
    method = canonical_payment_method(F.col("payment_method"))
    counts = lake.where("date IS NOT NULL").groupBy("date", method.alias("payment_method")).agg(F.count("*").alias("n"))
    spread = counts.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(window_days)))).groupBy(
        F.date_add("date", F.col("lag")).alias("date"), "payment_method"
    ).agg(
        F.sum(F.when(F.col("lag") == 0, F.col("n")).otherwise(0)).alias("day_rows"),
        F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)).alias("prior_rows"),
    )
    on_day = Window.partitionBy("date")
    totals = spread.withColumn("day_total", F.sum("day_rows").over(on_day)).withColumn("prior_total", F.sum("prior_rows").over(on_day))
    shares = totals.where("day_total > 0").withColumn("day_share", F.col("day_rows") / F.col("day_total")).withColumn(
        "prior_share", F.when(F.col("prior_total") > 0, F.col("prior_rows") / F.col("prior_total"))
    )
    return shares.select("date", "payment_method", "day_rows", "day_share", "prior_share", (F.col("day_share") - F.col("prior_share")).alias("shift"))
