"""Countries as of a day and customers in any range of days. All orders are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from ordermill import schemas
from ordermill.operators import history

D = dt.date


def staged(spark, rows):
    return schemas.conform(spark.createDataFrame([(o, c, "p", t, 1.0, 1, "x", country, D(2026, 1, 9)) for o, c, t, country in rows], schemas.LAKE), schemas.STAGING)


def test_country_on_each_day_matches_a_plain_loop(spark, scratch):
    rng = random.Random(3)
    rows = [
        (f"o{i}", rng.choice(["hot", "hot", "hot", "a", "b", None]), f"2026-01-{rng.randrange(1, 25):02d}T0{rng.randrange(3)}:00:00", rng.choice(["US", " us", "DE", None, None]))
        for i in range(150)
    ] + [("x", "a", "no date", "US"), (None, "b", "2026-01-03T01:00:00", "FR")]
    first = {"hot": (D(2025, 12, 30), "fr "), "a": (D(2026, 1, 1), "ES"), "b": (None, "ES")}
    customers = spark.createDataFrame([(c, country, day) for c, (day, country) in first.items()], schemas.DIM_CUSTOMER)
    tidy = lambda c: c and c.strip().upper()
    day_of = lambda t: D.fromisoformat(t[:10]) if t[:4] == "2026" else None

    def known(customer, day):
        if not customer or not day:
            return None, None
        by_day = {first[customer][0]: tidy(first[customer][1])} if first[customer][0] else {}
        for order_id, c, t, country in sorted(rows, key=lambda r: (r[2], r[0] or "", tidy(r[3]) or "")):
            if c == customer and country and day_of(t):
                by_day[day_of(t)] = tidy(country)
        country = since = None
        for d in sorted(by_day):
            if d <= day and by_day[d] != country:
                country, since = by_day[d], d
        return country, since

    orders = staged(spark, rows)
    by_day = history.customer_countries_by_day(orders, customers).cache()
    got = history.order_country_as_of(orders, by_day).collect()
    expected = [(o, c, day_of(t), *known(c, day_of(t))) for o, c, t, _ in rows]
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.order_id, r.customer_id, r.order_date, r.known_country, r.known_since) for r in got), key=key) == sorted(expected, key=key)

    periods = history.country_periods(by_day).where("customer_id = 'hot'").orderBy("from_day").collect()
    assert periods[0].from_day == D(2025, 12, 30) and periods[0].country == "FR" and periods[-1].to_day is None
    assert all(a.to_day + dt.timedelta(days=1) == b.from_day and a.country != b.country for a, b in zip(periods, periods[1:]))
