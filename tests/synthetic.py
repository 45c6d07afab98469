"""Small price histories built inside tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.tables import SCHEMAS

FETCHED = dt.datetime(2024, 12, 31, 18, 0, 0)


def trading_days(n: int, start: str = "2000-01-03") -> list[dt.date]:
    return [d.date() for d in pd.bdate_range(start, periods=n)]


def history(symbol: str, prices, volumes=None, start: str = "2000-01-03",
            fetched_at: dt.datetime = FETCHED) -> list[tuple]:
    """Rows shaped like landed daily bars; open/high/low/close follow the adjusted close."""
    prices = list(prices)
    volumes = list(volumes) if volumes is not None else [200] * len(prices)
    days = trading_days(len(prices), start)
    return [(symbol, fetched_at, d, float(p), float(p), float(p), float(p), float(p), v, 0.0, 1.0)
            for d, p, v in zip(days, prices, volumes)]


def bars_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS["daily_bars"])


def by_row(df: DataFrame, order: str = "date") -> list:
    return df.orderBy(order).collect()
