"""Monitoring reports on small made-up logs and orders, with their expected rows."""

from __future__ import annotations

import datetime as dt

from ordermill.operators.monitoring import payment_mix_shift, run_sla_report

D, T = dt.date.fromisoformat, dt.datetime.fromisoformat


def test_run_sla_report(spark):
    log = spark.createDataFrame(
        [
            ("a", "daily", T("2026-01-01T06:00"), T("2026-01-01T07:00"), 3, "success"),
            ("b", "daily", T("2026-01-01T06:00"), T("2026-01-01T07:30"), 9, "success"),
            ("c", "daily", T("2026-01-03T06:00"), T("2026-01-03T07:00:01"), None, "success"),
            ("d", "daily", T("2026-01-04T06:00"), T("2026-01-04T06:01"), 0, "failed"),
            ("e", "other", T("2026-01-09T06:00"), T("2026-01-09T06:01"), 1, "success"),
        ],
        "run_id string, dag_name string, start_time timestamp_ntz, end_time timestamp_ntz, rows_processed long, status string",
    )
    days = spark.createDataFrame([("a", D("2025-12-31")), ("a", D("2025-12-31")), ("a", D("2025-12-30")), ("a", None)], "run_id string, date date")
    lake = spark.createDataFrame([(D("2025-12-31"),)] * 4, "date date")
    got = run_sla_report(log, days, lake, "daily").orderBy("day").collect()
    assert [tuple(r) for r in got] == [
        (D("2026-01-01"), "a", T("2026-01-01T07:00"), True, 3, 2, 4, -1),
        (D("2026-01-02"), None, None, False, None, None, None, None),
        (D("2026-01-03"), "c", T("2026-01-03T07:00:01"), False, None, 0, 0, None),
        (D("2026-01-04"), None, None, False, None, None, None, None),
    ]


def test_payment_mix_shift(spark):
    rows = [("2026-01-01", "Paypal "), ("2026-01-01", "card"), ("2026-01-29", "paypal"), ("2026-01-30", None)]
    lake = spark.createDataFrame([(D(d), m) for d, m in rows], "date date, payment_method string")
    got = {(r.date.isoformat(), r.payment_method): tuple(r)[2:] for r in payment_mix_shift(lake).collect()}
    assert got == {
        ("2026-01-01", "paypal"): (1, 0.5, None, None),
        ("2026-01-01", "card"): (1, 0.5, None, None),
        ("2026-01-29", "paypal"): (1, 1.0, 0.5, 0.5),
        ("2026-01-29", "card"): (0, 0.0, 0.5, -0.5),
        ("2026-01-30", "paypal"): (0, 0.0, 1.0, -1.0),
        ("2026-01-30", None): (1, 1.0, 0.0, 1.0),
    }
