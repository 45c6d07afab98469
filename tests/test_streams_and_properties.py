"""Streams across many micro-batches and restarts; properties that must hold on any input."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_matches
from synthetic import bars_frame, history
from tickwise.operators import indicators as ind
from tickwise.plans.datasets import window_rows
from tickwise.sources.bars import clean_history, resample_bars
from tickwise.sources.tables import SCHEMAS
from tickwise.streaming.payload_counts import STREAM_PAYLOAD_STATUS_SQL, stream_payload_status


def _split_table(table: pa.Table, key: str, folder: Path, name: str, newest_first: bool) -> list[Path]:
    """Write one file per distinct key value; returns the files in landing order."""
    values = sorted(set(table.column(key).to_pylist()), reverse=newest_first)
    folder.mkdir(parents=True, exist_ok=True)
    files = []
    for i, v in enumerate(values):
        part = table.filter(pa.compute.equal(table.column(key), pa.scalar(v, table.schema.field(key).type)))
        path = folder / f"part-{i:04d}-{name}.parquet"
        files.append((path, part))
    return files


def _land(files, upto: int) -> None:
    for path, part in files[:upto]:
        if not path.exists():
            pq.write_table(part, path)


def test_payload_counts_count_each_file_once(spark, mid_dir):
    log = pq.read_table(f"{mid_dir}/payload_log.parquet")
    root = Path(tempfile.mkdtemp(prefix="tickwise-stream-"))
    landing = root / "payload_log.parquet"
    landing.mkdir()
    ids = log.column("payload_id").to_pylist()
    random.Random(3).shuffle(ids)
    halves = [set(ids[: len(ids) // 2]), set(ids[len(ids) // 3:])]  # overlapping deliveries
    for i, keep in enumerate(halves):
        mask = pa.array([p in keep for p in log.column("payload_id").to_pylist()])
        pq.write_table(log.filter(mask), landing / f"part-{i}.parquet")
        stream_payload_status(spark, str(root))
    result = stream_payload_status(spark, str(root))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payload_log AS SELECT * FROM read_parquet('{mid_dir}/payload_log.parquet')")
    assert_matches(result, con, STREAM_PAYLOAD_STATUS_SQL)


def _rows(spec):
    out = []
    for sym, prices in spec:
        out += history(sym, prices)
    return out


prices_strategy = st.lists(st.floats(min_value=1, max_value=500, allow_nan=False, allow_infinity=False),
                           min_size=40, max_size=80)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=prices_strategy, b=prices_strategy, seed=st.integers(0, 1000), parts=st.integers(1, 6))
def test_order_partitioning_and_other_symbols_do_not_matter(spark, a, b, seed, parts):
    rows = _rows([("AAA", a), ("BBB", b)])
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)

    def indicators(data):
        h = clean_history(bars_frame(spark, data).repartition(parts))
        cols = ["symbol", "date", "sma", "vwma", "bb_upper", "rsi", "macd", "macd_signal"]
        return sorted(tuple(r) for r in ind.with_all_indicators(h).select(*cols).collect())

    together = indicators(shuffled)
    alone = sorted(indicators(_rows([("AAA", a)])) + indicators(_rows([("BBB", b)])))
    assert len(together) == len(alone)
    for x, y in zip(together, alone):
        assert x[:2] == y[:2]
        assert all((u is None and v is None) or u == pytest.approx(v, rel=1e-9, abs=1e-9)
                   for u, v in zip(x[2:], y[2:]))


def test_test_period_prices_never_change_train_windows(spark):
    n = 1900
    base = [50 + 10 * ((i * 37) % 17) / 17 + i * 0.01 for i in range(n)]
    rows = history("AAA", base, start="2008-01-02")
    days = [r[2] for r in rows]
    changed = [list(r) for r in rows]
    for r in changed:
        if r[2] > dt.date(2015, 1, 1):
            r[3:8] = [v * 3 for v in r[3:8]]
    first = window_rows(clean_history(bars_frame(spark, rows)))
    second = window_rows(clean_history(bars_frame(spark, [tuple(r) for r in changed])))
    cols = ["symbol", "date", "rsi", "sma", "bb_upper", "macd", "high_52w", "adjusted_close", "labels"]
    one = sorted(tuple(r) for r in first.filter("split = 'train'").select(*cols).collect())
    two = sorted(tuple(r) for r in second.filter("split = 'train'").select(*cols).collect())
    assert one and one == two
    assert max(days) > dt.date(2015, 1, 1)


def test_weekly_bars_match_a_brute_force_resample(spark):
    prices = [10 + (i % 9) for i in range(40)]
    h = clean_history(bars_frame(spark, history("AAA", prices, [100 + i for i in range(40)])))
    got = {r["period_start"]: r for r in resample_bars(h, "week").collect()}
    import pandas as pd
    df = pd.DataFrame([r.asDict() for r in h.collect()])
    df["week"] = pd.to_datetime(df["date"]).dt.to_period("W-SUN").dt.start_time.dt.date
    for week, g in df.sort_values("date").groupby("week"):
        r = got[week]
        assert r["open"] == g["open"].iloc[0] and r["adjusted_close"] == g["adjusted_close"].iloc[-1]
        assert r["high"] == g["high"].max() and r["low"] == g["low"].min()
        assert r["volume"] == g["volume"].sum() and r["trading_days"] == len(g)
    assert set(got) == set(df["week"])


def test_declared_schemas_match_the_tables(spark, small_dir):
    for name, schema in SCHEMAS.items():
        found = spark.read.parquet(f"{small_dir}/{name}.parquet").schema
        assert [f.name for f in found.fields] == [f.name for f in schema.fields], name
