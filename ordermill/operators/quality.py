"""Data-quality checks on the fact table and the warehouse keys.

Each check returns a DataFrame with a `passed` column; only `enforce_gate`
raises. Checks count with aggregates (`count_if`, grouped counts) so nothing is
collected but the final few numbers.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when an error-level check of the quality gate fails; `report` holds the rows of all checks."""

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


def _as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def check_not_null(fact: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows whose key is NULL (empty text is not NULL); fails above 0."""
    return fact.where(F.col(key).isNull()).agg(F.count("*").alias("null_order_id_count")).withColumn(
        "passed", F.col("null_order_id_count") == 0
    )


def check_unique(fact: DataFrame, key: str = "order_id") -> DataFrame:
    """Key values found on more than one row, most frequent first; NULL keys form one group."""
    return (
        fact.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .orderBy(F.desc("occurrences"), F.asc_nulls_last(key))
    )


def check_freshness(fact: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows dated on the as-of day; fails at 0."""
    day = _as_date(as_of)
    return fact.where(F.col("order_date") == F.lit(day)).agg(F.count("*").alias("rows_on_day")).select(
        F.lit(day).alias("as_of"), "rows_on_day", (F.col("rows_on_day") > 0).alias("passed")
    )


def check_positive(fact: DataFrame) -> DataFrame:
    """Rows with an amount at or below 0 (NULL amounts not counted); only ever warns."""
    return fact.where(F.col("total_amount") <= 0).agg(F.count("*").alias("non_positive_count")).withColumn(
        "passed", F.col("non_positive_count") == 0
    )


def quality_report(fact: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The four fact checks as one report of (check_name, severity, observed, passed).

    One pass over the facts: rows are grouped by order id (which the uniqueness
    check needs anyway) with per-group counts for the other checks, then the
    groups are summed. Partial aggregation keeps the large NULL-id group cheap.
    """
    day = _as_date(as_of)
    per_id = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_date") == F.lit(day)).alias("fresh"),
        F.count_if(F.col("total_amount") <= 0).alias("non_positive"),
    )
    totals = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("not_null"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("unique"),
        F.coalesce(F.sum("fresh"), F.lit(0)).cast("bigint").alias("freshness"),
        F.coalesce(F.sum("non_positive"), F.lit(0)).cast("bigint").alias("positive"),
    )
    def row(name: str, severity: str, passed):
        return F.struct(
            F.lit(name).alias("check_name"),
            F.lit(severity).alias("severity"),
            F.col(name).alias("observed"),
            passed.alias("passed"),
        )

    rows = F.array(
        row("not_null", "error", F.col("not_null") == 0),
        row("unique", "error", F.col("unique") == 0),
        row("freshness", "error", F.col("freshness") > 0),
        row("positive", "warning", F.col("positive") == 0),
    )
    return totals.select(F.inline(rows))


def enforce_gate(report_rows: list) -> None:
    """Log a collected report, then raise `QualityGateError` if an error-level check failed.

    Warnings never stop a run.
    """
    for r in report_rows:
        level = logging.INFO if r["passed"] else logging.WARNING
        log.log(level, "%s check %s: observed %d, %s", r["severity"], r["check_name"], r["observed"], "passed" if r["passed"] else "failed")
    failed = [r["check_name"] for r in report_rows if r["severity"] == "error" and not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check_name']}={r['observed']}" for r in report_rows if r["check_name"] in failed)
        raise QualityGateError(f"quality gate failed: {detail}", report_rows)


def key_check(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """NULL keys and repeated key values (NULL counting as one value) of one table."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "null_keys",
        "repeated_keys",
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed"),
    )


def check_primary_keys(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """`key_check` over several (table name, table, key column) triples, one row each."""
    out = None
    for name, df, key in tables:
        one = key_check(df, name, key)
        out = one if out is None else out.unionByName(one)
    return out


def orphan_check(fact: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows (and distinct values) whose non-null `column` has no row in the dimension.

    Facts are reduced to one row per value before the anti join, so a value
    carried by a large share of the facts is one row in the shuffle.
    """
    values = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = dim.select(F.col(dim_key).alias(column)).where(F.col(column).isNotNull())
    orphans = values.join(keys, column, "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    ).select(
        F.lit(column).alias("fact_column"), "orphan_rows", "orphan_values", (F.col("orphan_rows") == 0).alias("passed")
    )


def check_foreign_keys(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Orphan counts for the fact's customer, product and date references."""
    return (
        orphan_check(fact, "customer_id", customers, "customer_id")
        .unionByName(orphan_check(fact, "product_id", products, "product_id"))
        .unionByName(orphan_check(fact, "order_date", dates, "date_key"))
    )


def orphan_fill_candidates(
    fact: DataFrame, customers: DataFrame, products: DataFrame, staging: DataFrame
) -> DataFrame:
    """Orphan customer and product keys of the facts, with how many staged rows carry each.

    One row per non-null key value missing from its dimension: the fact rows
    that reference it and the staged rows (exact text) that could supply the
    missing dimension row on the next star build (0 when staging has none).
    Every side is reduced to one row per key before it is joined.
    """
    out = None
    for column, dim in (("customer_id", customers), ("product_id", products)):
        used = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("fact_rows"))
        orphans = used.join(dim.select(column).where(F.col(column).isNotNull()), column, "left_anti")
        staged = staging.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("staged_rows"))
        rows = orphans.join(staged, column, "left").select(
            F.lit(column).alias("key_column"),
            F.col(column).alias("key_value"),
            "fact_rows",
            F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
