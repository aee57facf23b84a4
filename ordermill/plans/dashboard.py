"""The three result sets behind the sales dashboard, produced in one refresh."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators import metrics
from ordermill.sources.workspace import materialize, new_workspace


@dataclass
class DashboardData:
    daily_series: DataFrame
    top_products: DataFrame
    headline: DataFrame


def dashboard_refresh(fact: DataFrame, top_k: int = 10) -> DashboardData:
    """Daily series, top products and headline figures from one read of the facts.

    The daily table is computed once and written to the shared folder; the series and the
    headline figures both come from it, and the top products from the facts.
    """
    daily = materialize(metrics.daily_sales_metrics(fact), new_workspace(fact.sparkSession, "dashboard") + "/daily")
    return DashboardData(
        daily_series=daily.orderBy(F.asc_nulls_last("metric_date")),
        top_products=metrics.top_products(fact, top_k),
        headline=metrics.kpi_summary(daily),
    )


def _measure(col: str):
    return F.struct(F.lit(col).alias("measure"), F.col(col).cast("decimal(38,2)").alias("value"))


def dashboard_rows(data: DashboardData) -> DataFrame:
    """The three result sets as one long table of (panel, key, measure, value).

    `panel` names the result set; `key` is the day or product; each measure of
    a row becomes one output row, so the sets fit a single schema.
    """
    daily = data.daily_series.select(
        F.lit("daily_series").alias("panel"),
        F.col("metric_date").cast("string").alias("key"),
        F.inline(
            F.array(
                _measure("total_orders"),
                _measure("revenue"),
                _measure("avg_order_value"),
            )
        ),
    )
    top = data.top_products.select(
        F.lit("top_products").alias("panel"),
        F.col("product_id").alias("key"),
        F.lit("total_revenue").alias("measure"),
        F.col("total_revenue").cast("decimal(38,2)").alias("value"),
    )
    head = data.headline.select(
        F.lit("headline").alias("panel"),
        F.lit(None).cast("string").alias("key"),
        F.inline(
            F.array(
                *[
                    _measure(c)
                    for c in ("total_revenue", "total_orders", "avg_order_value", "weighted_avg_order_value", "days")
                ]
            )
        ),
    )
    return daily.unionByName(top).unionByName(head)
