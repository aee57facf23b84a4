"""Property tests: Spark expressions against plain-Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.functions import money_mean, order_date_of

cents = st.integers(min_value=-10**9, max_value=10**9).map(lambda c: Decimal(c) / 100)
groups = st.lists(st.lists(st.one_of(st.none(), cents), min_size=1, max_size=12), min_size=1, max_size=25)


def python_mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    return (sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=12, deadline=None)
@given(groups)
def test_money_mean_matches_half_away_from_zero(spark, data):
    rows = [(i, v) for i, g in enumerate(data) for v in g]
    df = spark.createDataFrame(rows, "g int, x decimal(12,2)")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(money_mean("x", "decimal(14,2)").alias("m")).collect()}
    assert got == {i: python_mean(g) for i, g in enumerate(data)}


def python_order_date(ts):
    if ts is None:
        return None
    head = ts[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        d = dt.date.fromisoformat(head)
    except ValueError:
        return None
    return d if d.year >= 1 else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
stamps = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, rest: f"{y:04d}-{m:02d}-{d:02d}{rest}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", "T10:00:00", " 10:00:00", "T23:59:59Z", "T01:02:03+02:00", "T04:05:06.789"])),
    st.builds(lambda a, b, c: f"{a}/{b}/{c} 08:51", digits, digits, digits),
    st.text(max_size=14),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(stamps, min_size=1, max_size=40))
def test_order_date_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, ts string")
    got = {r["i"]: r["d"] for r in df.select("i", order_date_of("ts").alias("d")).collect()}
    assert got == {i: python_order_date(v) for i, v in enumerate(values)}
