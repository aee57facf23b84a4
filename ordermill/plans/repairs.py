"""Repairs of the warehouse that regular runs don't make: wrong days, broken keys, missing rows, erasure requests.

Each repair works out what differs, writes it, and only then lets it replace
stored rows. A repair that stops halfway leaves its table as it was, and running
any of them again finishes the work or finds nothing left to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions import calendar_columns, money_mean, strip_space
from ordermill.operators import quality, star
from ordermill.plans import runs
from ordermill.sources import lake as lake_ops
from ordermill.sources.warehouse import Warehouse


class RepairError(RuntimeError):
    """Raised when a repaired table fails its checks; the stored table is left as it was."""


# --- staging -----------------------------------------------------------------------


def _day_digests(rows: DataFrame, name: str) -> DataFrame:
    """Per day, the number of rows and two sums of their hashes, the same for any order of the rows."""
    values = [F.col(c) for c in schemas.STAGING.fieldNames()]
    # The hash skips NULLs, so it also takes which values are NULL.
    digest = F.xxhash64(*values, *(v.isNull() for v in values))
    halves = F.sum(F.shiftrightunsigned(digest, 32)), F.sum(digest.bitwiseAND(F.lit(2**32 - 1)))
    return rows.groupBy("date").agg(F.struct(F.count(F.lit(1)), *halves).alias(name))


def staging_differences(lake: DataFrame, staging: DataFrame, mark: dt.date) -> DataFrame:
    """Lake days up to `mark` whose rows staging doesn't hold exactly, with the rows that are missing and surplus.

    Rows are compared in all columns, with repeats. A digest per day finds the
    days that differ without moving any rows; only those days are compared row
    by row.
    """
    landed, staged = (schemas.conform(t, schemas.STAGING).where(F.col("date") <= F.lit(mark)) for t in (lake, staging))
    digests = _day_digests(landed, "landed").join(_day_digests(staged, "staged"), "date", "left")
    differing = F.broadcast(digests.where(~F.col("landed").eqNullSafe(F.col("staged"))).select("date"))  # at most one row per calendar day

    both = landed.withColumns({"landed": F.lit(1), "staged": F.lit(0)}).unionAll(staged.withColumns({"landed": F.lit(0), "staged": F.lit(1)}))
    values = both.join(differing, "date", "left_semi").groupBy(*schemas.STAGING.fieldNames())
    counts = values.agg(F.sum("landed").alias("landed"), F.sum("staged").alias("staged"))
    more = F.col("landed") - F.col("staged")
    days = counts.groupBy("date").agg(
        F.sum("staged").alias("rows_before"),
        F.sum("landed").alias("rows_after"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("surplus_rows"),
    )
    return days.where("missing_rows + surplus_rows > 0")


def repair_staging(wh: Warehouse, lake: DataFrame) -> DataFrame:
    """Replace the staged days that differ from the lake's, up to the staging mark; returns `staging_differences`.

    All days are replaced at once. Days that the lake lacks stay as they are, and
    later days are left to the next load. A run over new days takes the replaced
    days into the star.
    """
    mark = runs.high_water_mark(wh)
    if mark is None:
        return wh.spark.createDataFrame([], "date date, rows_before long, rows_after long, missing_rows long, surplus_rows long")
    found = wh.materialize(staging_differences(lake, wh.read("staging_orders"), mark), "staging-differences")
    days = [r["date"] for r in found.select("date").collect()]  # at most one per calendar day
    if days:
        wh.overwrite_partitions("staging_orders", lake.where(F.col("date").isin(days)))
    return found


# --- facts ---------------------------------------------------------------------------


def split_facts(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row for every order id that stands for one order, and the rows set aside with their `reason`.

    Rows equal in every column are copies, of which one is kept. Set aside are
    rows without an id (`null_id`) and ids with rows that differ
    (`conflicting_id`), as nothing tells which of them is right.
    """
    row = F.struct(*fact.columns)
    with_id = fact.where(F.col("order_id").isNotNull())
    # The least and the greatest row of an id are equal only if all of its rows are.
    ids = with_id.groupBy("order_id").agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    clean = ids.where(F.col("least") == F.col("greatest")).select("least.*")
    conflicting = with_id.join(ids.where(F.col("least") != F.col("greatest")).select("order_id"), "order_id", "left_semi")
    aside = conflicting.distinct().withColumn("reason", F.lit("conflicting_id")).unionByName(
        fact.where(F.col("order_id").isNull()).distinct().withColumn("reason", F.lit("null_id"))
    )
    return clean, aside


def repair_fact_table(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Give every order id of the facts exactly one row, then refresh the daily metrics.

    Returns the repaired table and the rows that were set aside. The new table is
    written and checked before it replaces the old one; `RepairError` is raised
    if a check fails.
    """
    fact = wh.read("fact_orders")
    clean, aside = split_facts(fact)
    clean, aside = wh.materialize(clean, "repaired-facts"), wh.materialize(aside, "facts-set-aside")
    keys = quality.key_check(clean, "fact_orders", "order_id").first()
    kept = clean.count() + aside.where("reason = 'conflicting_id'").select("order_id").distinct().count()
    stored = fact.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    if not keys["passed"] or kept != stored:
        raise RepairError(f"repaired facts: {keys['null_keys']} null and {keys['repeated_keys']} repeated ids, {kept} of {stored} ids kept")
    wh.overwrite("fact_orders", clean)
    runs.refresh_daily_metrics(wh)
    return wh.read("fact_orders"), aside


def correct_orders(wh: Warehouse, landed_again: DataFrame) -> DataFrame:
    """Carry lake rows that were landed again with other values through to the facts and daily metrics.

    Returns one row per order id of these rows: `outcome`, `fact_rows` (how many
    the facts hold of it) and `revenue_change`. An id is `corrected` if a fact
    row of it differs from the landed one; all of its fact rows then take the
    landed values. It is `unchanged` if none does, `not_stored` if there are no
    fact rows, and in `conflict` if its landed rows differ from each other, so
    that nothing tells which is right.
    """
    facts = star.order_facts(schemas.conform(landed_again, schemas.STAGING))
    row = F.struct(*schemas.FACT.fieldNames())
    news = facts.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min(row).alias("right"), F.max(row).alias("other"))
    fact = wh.read("fact_orders")
    stored = fact.join(news.select("order_id", "right"), "order_id").select(row.alias("stored"), "order_id", "right")
    held = stored.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.max(F.col("stored") != F.col("right")).alias("differs"),
        F.sum(F.coalesce("right.total_amount", F.lit(0)) - F.coalesce("stored.total_amount", F.lit(0))).alias("change"),
    )
    outcome = (
        F.when(F.col("right") != F.col("other"), "conflict").when(F.col("fact_rows").isNull(), "not_stored").when(F.col("differs"), "corrected")
    )
    judged = wh.materialize(news.join(held, "order_id", "left").withColumn("outcome", F.coalesce(outcome, F.lit("unchanged"))), "corrections")
    corrected = judged.where("outcome = 'corrected'").select("order_id", "right")
    if not corrected.isEmpty():
        with_id, without = fact.where(F.col("order_id").isNotNull()), fact.where(F.col("order_id").isNull())
        merged = with_id.select("order_id", row.alias("stored")).join(corrected, "order_id", "left").select(F.coalesce("right", "stored").alias("fact"))
        wh.overwrite("fact_orders", merged.select("fact.*").unionByName(without))
    # Also when nothing is left to correct: an earlier run may have stopped right here.
    runs.refresh_daily_metrics(wh)
    change = F.when(F.col("outcome") == "corrected", F.col("change")).otherwise(F.lit(0)).cast("decimal(38,2)")
    return judged.select("order_id", "outcome", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"), change.alias("revenue_change"))


# --- dimensions ------------------------------------------------------------------------


def missing_dimension_rows(wh: Warehouse) -> dict[str, DataFrame]:
    """The rows that the facts refer to but the dimensions lack, by table.

    A customer's first day comes from the facts and its country from the first
    staged order, if there is one. A product costs the mean of its fact rows'
    prices. Facts are reduced to one row per key before anything is joined.
    """
    fact = wh.read("fact_orders")

    def missing(key: str, table: str, *values) -> DataFrame:
        own = schemas.WAREHOUSE_TABLES[table][1]
        keys = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(own))
        found = keys.agg(*values) if values else keys.agg(F.count(F.lit(1)))
        return found.join(wh.read(table).select(own), own, "left_anti")

    customers = missing("customer_id", "dim_customer", F.min("order_date").alias("first_seen_date"))
    staged = star.new_customers(wh.read("staging_orders"), wh.read("dim_customer")).select("customer_id", "country")
    return {
        "dim_customer": customers.join(staged, "customer_id", "left"),
        "dim_product": missing("product_id", "dim_product", money_mean("price").alias("avg_price")),
        "dim_date": missing("order_date", "dim_date").select(*calendar_columns(F.col("date_key"))),
    }


def fill_missing_dimension_rows(wh: Warehouse) -> DataFrame:
    """Add the missing dimension rows and check that every reference of the facts holds then.

    Returns one row per row added: `table_name`, `key` (dates as text),
    `country`, `first_seen_date` and `avg_price`.
    """
    rows = {name: wh.materialize(df, f"missing-{name}") for name, df in missing_dimension_rows(wh).items()}
    wh.append_all(rows)
    orphans = quality.check_foreign_keys(*(wh.read(t) for t in ("fact_orders", "dim_customer", "dim_product", "dim_date")))
    if left := [r["fact_column"] for r in orphans.where("NOT passed").collect()]:
        raise RepairError(f"facts still refer to missing rows: {', '.join(left)}")
    added = None
    for name, df in rows.items():
        values = {"country": "string", "first_seen_date": "date", "avg_price": "decimal(10,2)"}
        one = df.select(
            F.lit(name).alias("table_name"),
            F.col(schemas.WAREHOUSE_TABLES[name][1]).cast("string").alias("key"),
            *((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in values.items()),
        )
        added = one if added is None else added.unionByName(one)
    return added


def _unified() -> Column:
    return F.lower(strip_space(F.col("customer_id")))


def unify_customer_ids(wh: Warehouse) -> DataFrame:
    """Give each customer one id, without white space around it and in lower case, in staging, facts and dimension.

    Dimension rows that share an id become one, with the country and date of the
    one seen first. Returns the dimension with `merged_rows`, how many rows each
    one was before, and `fact_rows`, how many facts carry its id. The dimension
    is done last, so a run after a stop still sees what there is to merge.
    """
    differs = ~F.col("customer_id").eqNullSafe(_unified())
    measures = F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue")
    staging, fact = wh.read("staging_orders"), wh.read("fact_orders")
    days = [r["date"] for r in staging.where(differs).select("date").distinct().collect()]  # at most one per calendar day
    if days:
        rows = staging.where(F.col("date").isin(days))
        before = rows.count()
        written = wh.overwrite_partitions("staging_orders", rows.withColumn("customer_id", _unified()))
        if written != before:
            raise RepairError(f"staging had {before} rows on the days written, now {written}")
    if not fact.where(differs).isEmpty():
        unified = wh.materialize(fact.withColumn("customer_id", _unified()), "unified-facts")
        if unified.agg(*measures).first() != fact.agg(*measures).first():
            raise RepairError("unified facts differ in their rows or revenue")
        wh.overwrite("fact_orders", unified)

    seen = F.struct(F.col("first_seen_date").isNull().alias("unseen"), "first_seen_date", "customer_id", "country")
    merged = wh.read("dim_customer").groupBy(_unified().alias("unified")).agg(F.min(seen).alias("first"), F.count(F.lit(1)).alias("merged_rows"))
    merged = wh.materialize(merged.select(F.col("unified").alias("customer_id"), "first.country", "first.first_seen_date", "merged_rows"), "unified-customers")
    wh.overwrite("dim_customer", merged)
    carried = wh.read("fact_orders").where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return merged.join(carried, "customer_id", "left").withColumn("fact_rows", F.coalesce("fact_rows", F.lit(0)))


# --- erasure -----------------------------------------------------------------------------


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add `listed`: whether the row's customer is one of `ids` in any spelling (case and white space around it)."""
    wanted = ids.select(_unified().alias("spelling")).na.drop().distinct().withColumn("listed", F.lit(True))
    known = F.col("customer_id").isNotNull()
    # Rows without a customer would all meet in one task of the join.
    found = rows.where(known).withColumn("spelling", _unified()).join(wanted, "spelling", "left").drop("spelling")
    return found.withColumn("listed", F.coalesce("listed", F.lit(False))).unionByName(rows.where(~known).withColumn("listed", F.lit(False)))


def _erased(marked: DataFrame) -> DataFrame:
    return marked.withColumn("customer_id", F.when(~F.col("listed"), F.col("customer_id"))).drop("listed")


def erase_customers(wh: Warehouse, lake_path: str, ids: DataFrame) -> DataFrame:
    """Remove customers from the lake, staging, facts and customer dimension; `ids` has `customer_id`.

    Orders stay, without their customer, so that counts and revenue don't
    change; dimension rows go. Of the lake and staging only days with such
    orders are written. Returns `table_name`, `rows_erased` and `rows_left` per
    table. The tables are done one after the other: after a stop, run it again,
    and tables that were finished report 0 erased rows.

    Earlier versions of the warehouse tables still hold the customers.
    `Warehouse.earlier_versions` lists their folders, to be removed when nobody
    reads them any more.
    """
    spark, report = wh.spark, []

    def days_of(rows: DataFrame) -> dict[dt.date, int]:
        """Rows to erase on each day that has any; at most one entry per calendar day."""
        return {r["date"]: r["count"] for r in _marked(rows, ids).where("listed").groupBy("date").count().collect()}

    lake = lake_ops.read_lake(spark, lake_path)
    if days := days_of(lake):
        lake_ops.land_orders(wh.materialize(_erased(_marked(lake.where(F.col("date").isin(list(days))), ids)), "erased-lake"), lake_path)
    report.append(("landed_orders", sum(days.values()), lake_ops.read_lake(spark, lake_path)))

    staging = wh.read("staging_orders")
    if days := days_of(staging):
        wh.overwrite_partitions("staging_orders", _erased(_marked(staging.where(F.col("date").isin(list(days))), ids)))
    report.append(("staged_orders", sum(days.values()), wh.read("staging_orders")))

    for table, name in (("fact_orders", "stored_facts"), ("dim_customer", "known_customers")):
        marked = _marked(wh.read(table), ids)
        if erased := marked.where("listed").count():
            wh.overwrite(table, _erased(marked) if table == "fact_orders" else marked.where("NOT listed").drop("listed"))
        report.append((name, erased, wh.read(table)))

    rows = [(name, erased, left.count()) for name, erased, left in report]
    if remaining := [name for name, _, left in report if not _marked(left.select("customer_id"), ids).where("listed").isEmpty()]:
        raise RepairError(f"erased customers are still in {', '.join(remaining)}")
    return spark.createDataFrame(rows, "table_name string, rows_erased long, rows_left long")
