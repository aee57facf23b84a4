"""Each job against its reference SQL in DuckDB, on the smallest folder and the odd-rows folder."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermill import jobs
from ordermill.operators.sql import oracle_statements
from ordermill.testing import diff, duckdb_rows

# The parameters the reference SQL files are written for.
CALLS = {
    "check_freshness": lambda s, d: jobs.check_freshness(s, d, as_of="2025-06-30"),
    "quality_gate": lambda s, d: jobs.quality_gate(s, d, as_of="2025-06-30", stop=False),
    "lapsed_customers": lambda s, d: jobs.lapsed_customers(s, d, as_of="2025-06-30", days=60),
    "missing_lake_days": lambda s, d: jobs.missing_lake_days(s, d, "2025-07-01", "2026-12-31"),
    "load_lake_day": lambda s, d: jobs.load_lake_day(s, d, day="2026-09-12"),
    "backfill_staging": lambda s, d: jobs.backfill_staging(s, d, "2025-10-01", "2025-10-31", allow_missing=True),
    "backfill_run": lambda s, d: jobs.backfill_run(s, d, "2026-09-01", "2026-10-15", allow_missing=True),
    "daily_incremental_run": lambda s, d: jobs.daily_incremental_run(s, d, as_of="2026-12-31"),
}

SQL = oracle_statements()
FOLDERS = ["sf0.001", "odd"]


def run(name, spark, data_dir):
    fn = CALLS.get(name) or getattr(jobs, name)
    return fn(spark, data_dir)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = run(name, spark, data_dir).collect()
    _, ref = duckdb_rows(data_dir, SQL[name])
    assert not diff(got, ref), diff(got, ref)


@pytest.mark.parametrize(
    "name,key",
    [
        ("daily_sales_series", "metric_date"),
        ("revenue_trend", "metric_date"),
    ],
)
def test_series_in_date_order_null_last(spark, data_root, name, key):
    rows = run(name, spark, f"{data_root}/odd").collect()
    dates = [r[key] for r in rows]
    dated = [d for d in dates if d is not None]
    assert dated == sorted(dated)
    assert None not in dates or dates[-1] is None


def test_rankings_are_ordered(spark, data_root):
    d = f"{data_root}/odd"
    clv = jobs.customer_lifetime_value(spark, d).collect()
    values = [r["lifetime_value"] for r in clv if r["lifetime_value"] is not None]
    assert values == sorted(values, reverse=True)
    assert all(r["lifetime_value"] is not None for r in clv[: len(values)])
    uniq = jobs.check_unique(spark, d).collect()
    occ = [r["occurrences"] for r in uniq]
    assert occ == sorted(occ, reverse=True)
    hist = jobs.run_history(spark, d).collect()
    starts = [r["start_time"] for r in hist]
    assert starts == sorted(starts, reverse=True) and len(hist) == 10
    assert isinstance(starts[0], dt.datetime)
