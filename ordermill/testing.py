"""Helpers for comparing a Spark result with reference rows (used by the tests).

Rows are compared as multisets of normalised tuples: decimals and integers
exactly by value, floats to 12 significant digits, dates and times as such,
NULLs as NULLs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

_SOURCE_TABLES = ["landed_orders", "staged_orders", "stored_facts", "known_customers", "known_products", "known_dates", "run_log", "run_days"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int)):
        return ("num", decimal.Decimal(v).normalize())
    if isinstance(v, float):
        return ("float", v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _round(t, float_digits: int):
    out = []
    for v in t:
        if isinstance(v, tuple) and v and v[0] == "float":
            out.append(("float", float(f"{v[1]:.{float_digits}g}")))
        else:
            out.append(v)
    return tuple(out)


def normalise(rows, float_digits: int = 12) -> Counter:
    return Counter(_round(tuple(_norm(v) for v in r), float_digits) for r in rows)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB with the data folder's tables registered as views under their names."""
    import duckdb

    con = duckdb.connect()
    for t in _SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, ref_rows, float_digits: int = 12, limit: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description of the difference."""
    a, b = normalise(spark_rows, float_digits), normalise(ref_rows, float_digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nreference-only {sum((b - a).values())}: {only_b}"
