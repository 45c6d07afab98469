"""Loading raw vendor files and checking daily bars against weekly and monthly ones. All files are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickwise.plans.reconciliation import compare_periods, period_figures

FILES = "payload_id long, file_name string, fetched_at timestamp_ntz, body string"
PRICES = "A.B_TIME_SERIES_DAILY_ADJUSTED.json"


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def prices(days: dict[str, str], series: str = "Time Series (Daily)", volume: str = "10") -> str:
    return json.dumps({"Meta Data": {"2. Symbol": "A.B"},
                       series: {d: {"4. close": c, "6. volume": volume} for d, c in days.items()}})


def test_periods_are_compared_with_their_days(spark):
    # Monday 1 January to Wednesday 10 January 2024, without Thursday the 4th.
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 5, 8, 9, 10)]
    h = spark.createDataFrame([("A.B", d, float(d.day), None if d.day == 2 else 10) for d in days],
                              "symbol string, date date, close double, volume long")
    weekly, monthly = "A.B_TIME_SERIES_WEEKLY_ADJUSTED.json", "A.B_TIME_SERIES_MONTHLY_ADJUSTED.json"
    files = spark.createDataFrame([
        (1, weekly, at(1), prices({"2024-01-05": "99"}, "Weekly")),
        (2, weekly, at(2), prices({"2024-01-12": "9", "2024-01-10": "10.5", "2024-01-05": "5", "2024-01-04": "4",
                                   "2023-12-29": "1"}, "Weekly", "30")),
        (3, weekly, at(3), '{"Information": "Please slow down."}'),
        (4, monthly, at(1), prices({"2024-01-10": "None"}, "Monthly", "x")),
        (5, "Z_TIME_SERIES_WEEKLY_ADJUSTED.json", at(1), prices({"2024-01-05": "1"}, "Weekly")),
    ], FILES)
    found = {(r["period"], r["date"].day): tuple(r)[3:] for r in compare_periods(h, period_figures(files)).collect()}
    assert found == {
        ("weekly", 10): (3, 0.5, 0, False),
        ("weekly", 5): (4, 0.0, 0, True),
        ("weekly", 4): (3, None, 10, False),
        ("monthly", 10): (7, None, None, False),
    }
