"""The bucketed bars: each landed file is taken in once and rewrites only the buckets of its symbols."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from synthetic import FETCHED, bars_frame, history
from tickwise.sources import bars, buckets, store
from tickwise.sources.bars import clean_history, current_version, land_daily_bars, load_clean_history
from tickwise.sources.tables import read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _landing() -> tuple[str, str]:
    data_dir = tempfile.mkdtemp(prefix="tickwise-landing-")
    return data_dir, str(Path(data_dir) / "daily_bars.parquet")


def test_a_new_fetch_touches_only_its_bucket(spark, monkeypatch):
    data_dir, landing = _landing()
    first = [row for s in ("AAA", "BBB", "CCC", "DDD", "EEE") for row in history(s, range(1, 41))]
    bars_frame(spark, first).write.parquet(landing)
    assert load_clean_history(spark, data_dir).count() == 200
    before = current_version(spark, data_dir)
    assert current_version(spark, data_dir) == before

    # A newer fetch of AAA (a shorter, rewritten history) lands.
    newer = FETCHED + dt.timedelta(days=1)
    bars_frame(spark, history("AAA", range(101, 131), fetched_at=newer)).coalesce(1).write.mode("append").parquet(landing)
    read, take_in = [], bars.take_in
    monkeypatch.setattr(bars, "take_in", lambda spark, root, new, *rest, **named: read.extend(new.inputFiles())
                        or take_in(spark, root, new, *rest, **named))
    after = current_version(spark, data_dir)
    assert len(read) == 1
    own = spark.range(1).select(buckets.bucket_of(bars.F.lit("AAA"), before.buckets)).first()[0]
    assert {b for b in after.folders if after.folders[b] != before.folders.get(b)} == {own}
    assert _sorted(load_clean_history(spark, data_dir)) == _sorted(clean_history(read_table(spark, data_dir, "daily_bars")))
    # The earlier version still reads as it was.
    assert buckets.open_version(spark, before, bars.STORED).where("symbol = 'AAA'").count() == 40


def test_later_rows_of_a_fetch_join_it_and_older_fetches_change_nothing(spark):
    data_dir, landing = _landing()
    rows = history("AAA", range(1, 21))
    bars_frame(spark, rows[:15]).write.parquet(landing)
    load_clean_history(spark, data_dir)
    # Made-up defects: the rest of the fetch brings a copy and a second, different row for one date.
    conflict = rows[3][:7] + (rows[3][7] + 1.0,) + rows[3][8:]
    old = history("AAA", [9.0] * 30, fetched_at=FETCHED - dt.timedelta(days=9))
    for part in ([*rows[15:], rows[0], conflict], old):
        bars_frame(spark, part).write.mode("append").parquet(landing)
        direct = read_table(spark, data_dir, "daily_bars")
        assert _sorted(load_clean_history(spark, data_dir)) == _sorted(clean_history(direct))
        held = buckets.open_version(spark, current_version(spark, data_dir), bars.STORED)
        assert _sorted(bars.quarantine_rows(held)) == _sorted(bars.quarantine(direct))
    assert load_clean_history(spark, data_dir).count() == 19


def test_a_rewritten_landing_folder_is_taken_in_anew(spark):
    data_dir, landing = _landing()
    bars_frame(spark, history("AAA", range(1, 11))).write.parquet(landing)
    assert load_clean_history(spark, data_dir).count() == 10
    bars_frame(spark, history("BBB", range(1, 6))).write.mode("overwrite").parquet(landing)
    assert {r["symbol"] for r in load_clean_history(spark, data_dir).collect()} == {"BBB"}


def test_landing_sets_rejected_rows_aside(spark):
    data_dir, landing = _landing()
    rows = history("CCC", range(1, 21))
    # Made-up defects: a repeated copy, a second differing row for one date and a missing price.
    conflict = rows[3][:7] + (rows[3][7] + 1.0,) + rows[3][8:]
    missing = rows[5][:7] + (None,) + rows[5][8:]
    bars_frame(spark, [*rows[:5], *rows[6:], rows[0], conflict, missing]).write.parquet(landing)
    landed = land_daily_bars(spark, data_dir)
    assert _sorted(landed) == _sorted(clean_history(read_table(spark, data_dir, "daily_bars")))
    assert landed.count() == 18
    aside = spark.read.parquet(store.latest_version(spark, store.table_root(spark, "bars_quarantine")))
    assert sorted(r["reason"] for r in aside.collect()) == ["conflict", "conflict", "missing_price"]


def test_an_empty_landing_folder_gives_an_empty_history(spark):
    data_dir, landing = _landing()
    bars_frame(spark, []).write.parquet(landing)
    assert load_clean_history(spark, data_dir).count() == 0
    assert load_clean_history(spark, data_dir).count() == 0


def test_buckets_grow_in_number_with_the_landed_bytes(spark):
    root = f"{_landing()[0]}/bars"
    version = bars.take_in(spark, root, bars_frame(spark, history("AAA", range(1, 21))), None, 200 << 20)
    assert version.buckets == 25
    held = buckets.open_version(spark, version, bars.STORED)
    assert held.count() == 20 and held.where("variants = 1 AND repeats = 1").count() == 20
