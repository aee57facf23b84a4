"""The daily order pipeline: load staging, extend the star, check, refresh metrics, log.

A run is a sequence of Spark jobs over one `Warehouse`. Every step is
repeatable: loads append only days past the staging mark, the star loaders
insert only unseen keys, and the metrics refresh replaces its table whole, so
a run stopped midway is finished by running it again (see `recover_star`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.operators import quality, star
from ordermill.operators.metrics import daily_sales_metrics
from ordermill.sources import lake as lake_ops
from ordermill.sources.warehouse import Warehouse

DAILY_JOB = "shop_orders_daily"
BACKFILL_JOB = "shop_orders_backfill"


def utc_now() -> dt.datetime:
    """The current UTC time without a zone, as the run log stores it."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# --- staging loads -----------------------------------------------------------


def high_water_mark(wh: Warehouse) -> dt.date | None:
    """The latest landing day held in staging; None when staging is empty. Reads no other column."""
    return wh.read("staging_orders").agg(F.max("date")).first()[0]


def load_partition(wh: Warehouse, lake: DataFrame, day: dt.date | str) -> int:
    """Append one lake day to staging, cast to staging types. Returns rows loaded.

    Staging is not checked for the day already being there: loading a day twice
    duplicates its rows.
    """
    rows = lake.where(F.col("date") == F.lit(lake_ops.as_date(day)))
    return wh.append("staging_orders", rows)


def incremental_load(wh: Warehouse, lake: DataFrame) -> tuple[int, dt.date | None]:
    """Append every lake row dated after the staging mark (all rows when staging is empty).

    The mark is read first and applied as a literal, so the lake scan is pruned
    to the newer days. Days at or before the mark that staging lacks are not
    loaded (a repair or backfill picks them up). All days arrive at once, so a
    load that stops halfway leaves the mark where it was and is simply run again.
    Returns (rows loaded, mark used).
    """
    mark = high_water_mark(wh)
    rows = lake if mark is None else lake.where(F.col("date") > F.lit(mark))
    return wh.append("staging_orders", rows), mark


def backfill(wh: Warehouse, lake: DataFrame, start, end, allow_missing: bool = False) -> int:
    """Replace all of staging with the lake rows of an inclusive day range.

    The range is validated before anything is written: a reversed range always
    fails and, unless `allow_missing`, so does a day without lake rows (the
    error names the days). Returns rows loaded.
    """
    lake_ops.check_backfill_range(lake, start, end, allow_missing)
    return wh.overwrite("staging_orders", lake_ops.lake_rows_between(lake, start, end))


# --- star schema ---------------------------------------------------------------


@dataclass
class StarResult:
    rows_added: dict[str, int]
    appended_facts: DataFrame | None = None


def build_star(wh: Warehouse, batch: DataFrame, keep_appended_facts: bool = False) -> StarResult:
    """Extend the dimensions, then the fact table, from a staging batch.

    Customers, products and dates are appended first (concurrently, as they are
    independent) and the facts last, once all three are written; each table is
    written once, from the batch columns that it needs. Only unseen keys are
    inserted, so a second run over the same batch adds nothing but the NULL-id
    fact rows again. With `keep_appended_facts`, the fact rows are materialized
    before they are appended and returned, which lets a caller inspect exactly
    what this run added.
    """
    # The three dimension appends are independent of one another: run them as concurrent jobs.
    added = wh.append_all(
        {
            "dim_customer": star.new_customers(batch, wh.read("dim_customer")),
            "dim_product": star.new_products(batch, wh.read("dim_product")),
            "dim_date": star.new_dates(batch, wh.read("dim_date")),
        }
    )
    facts = star.new_facts(batch, wh.read("fact_orders"))
    if keep_appended_facts:
        facts = wh.materialize(facts, "appended_facts")
    added["fact_orders"] = wh.append("fact_orders", facts)
    return StarResult(added, facts if keep_appended_facts else None)


def replay_products_by_day(wh: Warehouse, batch: DataFrame, batch_column: str = "date") -> int:
    """Catch up the product dimension one batch day at a time, in ascending order.

    Each day's rows run the product loader against the dimension as the earlier
    days left it, so a product is priced by the first day it appears in. The
    day list is collected (one value per calendar day); each day is one pruned
    read and one append. `star.first_appearance_products` gives the same rows in
    a single job. Returns the rows added.
    """
    days = [
        r[0]
        for r in batch.select(batch_column).where(F.col(batch_column).isNotNull()).distinct().orderBy(batch_column).collect()
    ]
    added = 0
    for day in days:
        rows = batch.where(F.col(batch_column) == F.lit(day))
        added += wh.append("dim_product", star.new_products(rows, wh.read("dim_product")))
    return added


def star_counts(spark, result: StarResult) -> DataFrame:
    """The rows each table gained, as (table_name, rows_added)."""
    return spark.createDataFrame(list(result.rows_added.items()), "table_name string, rows_added bigint")


def recover_star(wh: Warehouse) -> StarResult:
    """Finish a run that stopped midway by rerunning the transform over all of staging.

    The staging mark has already moved past the interrupted batch, so the
    rerun must read all of staging, not only the newest days. Dimension rows
    written before the stop are seen and not added again.
    """
    return build_star(wh, wh.read("staging_orders"), keep_appended_facts=True)


# --- metrics ---------------------------------------------------------------------


def refresh_daily_metrics(wh: Warehouse) -> int:
    """Rebuild the daily metrics table from the whole fact table, replacing it."""
    return wh.overwrite("daily_sales_metrics", daily_sales_metrics(wh.read("fact_orders")))


def upsert_daily_metrics(wh: Warehouse, batch_facts: DataFrame) -> int:
    """Merge a fact batch into the stored daily metrics, recomputing only its dates.

    `batch_facts` must already be in the fact table. The dates it touches (NULL
    included) are recomputed from the fact table and written by dynamic
    partition overwrite: the metrics table is partitioned by date, so exactly the
    touched dates are replaced and every other stored day keeps its files.
    """
    # At most one row per calendar day plus NULL: bounded, so it is broadcast.
    touched = batch_facts.select(F.col("order_date").alias("touched_date")).distinct()
    fact = wh.read("fact_orders")
    fresh = daily_sales_metrics(
        fact.join(F.broadcast(touched), F.col("order_date").eqNullSafe(F.col("touched_date")), "left_semi")
    )
    return wh.overwrite_partitions("daily_sales_metrics", fresh)


# --- run log ---------------------------------------------------------------------


def log_run(
    wh: Warehouse,
    run_id: str,
    dag_name: str,
    start_time: dt.datetime,
    end_time: dt.datetime | None,
    rows_processed: int | None,
    status: str,
) -> None:
    """Append one audit row with exactly the given values."""
    row = [(run_id, dag_name, start_time, end_time, rows_processed, status)]
    wh.append("pipeline_runs", wh.spark.createDataFrame(row, schemas.RUN_LOG))


@dataclass
class RunResult:
    run_id: str
    status: str
    rows_loaded: int
    report: list = field(default_factory=list)
    star: StarResult | None = None


def _run(
    wh: Warehouse,
    dag_name: str,
    load,
    as_of: dt.date,
    run_id: str | None,
    clock,
    new_days_only: bool = False,
) -> RunResult:
    run_id = run_id or str(uuid.uuid4())
    start = clock()
    result = RunResult(run_id, "failed", 0)
    try:
        result.rows_loaded = load()
        new = wh.unbuilt_loads()
        result.star = build_star(wh, wh.read_written("staging_orders", new) if new_days_only else wh.read("staging_orders"))
        wh.note_built(new)
        report = quality.quality_report(wh.read("fact_orders"), as_of).collect()
        result.report = report
        quality.enforce_gate(report)
        refresh_daily_metrics(wh)
        result.status = "success"
    except BaseException:
        log_run(wh, run_id, dag_name, start, clock(), result.rows_loaded, "failed")
        raise
    log_run(wh, run_id, dag_name, start, clock(), result.rows_loaded, "success")
    return result


def run_daily(
    wh: Warehouse,
    lake: DataFrame,
    as_of: dt.date | str | None = None,
    run_id: str | None = None,
    clock=utc_now,
    new_days_only: bool = False,
) -> RunResult:
    """The scheduled daily run.

    Loads lake days newer than the staging mark, extends the star from all of
    staging, runs the quality gate for `as_of` (default: today, UTC), refreshes
    the daily metrics only when the gate passes, and logs the run as success or
    failed (the error is raised again after logging). Safe to rerun after a stop.

    With `new_days_only`, the star is extended only from what was loaded into
    staging, by whatever job, since the last run that finished its star: the same
    result, at a cost that follows the new orders rather than the whole history.
    Staging rows that the warehouse was given count as built.
    """
    day = lake_ops.as_date(as_of) if as_of else clock().date()
    load = lambda: incremental_load(wh, lake)[0]
    return _run(wh, DAILY_JOB, load, day, run_id, clock, new_days_only)


def run_backfill(
    wh: Warehouse,
    lake: DataFrame,
    start,
    end,
    allow_missing: bool = False,
    run_id: str | None = None,
    clock=utc_now,
) -> RunResult:
    """The operator-triggered backfill run.

    Validates the range before writing, replaces staging with the range's lake
    rows, then continues as the daily run with `as_of` set to the end date.
    """
    s, e = lake_ops.as_date(start), lake_ops.as_date(end)
    lake_ops.check_backfill_range(lake, s, e, allow_missing)
    return _run(wh, BACKFILL_JOB, lambda: backfill(wh, lake, s, e, allow_missing=True), e, run_id, clock)


def run_pipeline(
    wh: Warehouse,
    lake: DataFrame,
    start=None,
    end=None,
    allow_missing: bool = False,
    as_of=None,
    run_id: str | None = None,
    clock=utc_now,
    new_days_only: bool = False,
) -> RunResult:
    """One run: a backfill when both `start` and `end` are given, else the daily run.

    Giving only one of the two dates is an error rather than a silent switch to
    the incremental load.
    """
    if (start is None) != (end is None):
        raise ValueError("give both start and end for a backfill, or neither for the daily run")
    if start is None:
        return run_daily(wh, lake, as_of, run_id, clock, new_days_only)
    return run_backfill(wh, lake, start, end, allow_missing, run_id, clock)
