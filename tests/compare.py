"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_normalise(v) for v in value)
    if isinstance(value, np.generic):
        return value.item()
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normalise(v) for v in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime):
            return str(a)[:10] == str(b)[:10]
        return a == b
    return a == b


def _sort_key(row: tuple):
    out = []
    for v in row:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((v is None, "", round(float(v), 6)))
        elif isinstance(v, datetime.date):
            text = str(v)
            out.append((False, text[:10] if text.endswith("00:00:00") or len(text) == 10 else text, 0.0))
        else:
            out.append((v is None, str(v), 0.0))
    return tuple(out)


def assert_matches(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str,
                   tol: float = 1e-9, columns: list[str] | None = None) -> int:
    """Rows of result equal the rows of sql as multisets, floats within tol. Returns row count."""
    got = result.toPandas()
    want = con.execute(sql).df()
    cols = columns or list(got.columns)
    assert list(want.columns)[: len(cols)] == cols or set(cols) <= set(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}")
    g = sorted(_rows(got, cols), key=_sort_key)
    w = sorted(_rows(want, cols), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} duckdb {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
