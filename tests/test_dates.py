"""Calendar arithmetic: boundaries crossed, not elapsed periods; month shifts
clamp to the end of shorter months."""

from __future__ import annotations

import datetime as dt

from shoplens.functions.dates import add_months, days_between, hours_between, months_between_calendar, ts_lit


def test_add_months_clamps_and_keeps_time():
    assert add_months("2024-03-31 10:30:00", -1) == dt.datetime(2024, 2, 29, 10, 30)
    assert add_months("2026-02-17 00:00:00", -12) == dt.datetime(2025, 2, 17)
    assert add_months("2025-01-31", 13) == dt.datetime(2026, 2, 28)


def test_boundaries_crossed(spark):
    rows = spark.range(1).select(
        days_between(ts_lit("2024-01-01 23:30:00"), ts_lit("2024-01-02 00:10:00")).alias("d"),
        hours_between(ts_lit("2024-01-01 23:59:00"), ts_lit("2024-01-02 00:01:00")).alias("h"),
        hours_between(ts_lit("2024-01-01 10:00:00"), ts_lit("2024-01-01 10:59:59")).alias("h0"),
        months_between_calendar(ts_lit("2023-12-31 23:00:00"), ts_lit("2024-01-01 01:00:00")).alias("m"),
        days_between(ts_lit("2024-03-01 00:00:00"), ts_lit("2024-02-28 12:00:00")).alias("neg"),
    ).first()
    assert (rows["d"], rows["h"], rows["h0"], rows["m"], rows["neg"]) == (1, 1, 0, 1, -2)
