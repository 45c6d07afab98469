"""Boundary cases worked out by hand on synthetic histories (made up for the tests)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from synthetic import bars_frame, by_row, history
from tickwise.config import INDICATORS
from tickwise.operators import indicators as ind
from tickwise.operators import labels as lab
from tickwise.operators import periods, sequences
from tickwise.plans.datasets import feature_rows_compat
from tickwise.plans.features import feature_table
from tickwise.sources.bars import clean_history

RAMP = list(range(1, 1101))


@pytest.fixture(scope="module")
def ramp(spark):
    return clean_history(bars_frame(spark, history("RAMP", RAMP)))


@pytest.fixture(scope="module")
def ramp_rows(ramp):
    df = ind.with_all_indicators(ramp, extra={"fa": ind.future_average(30)})
    return by_row(df)


def test_sma_vwma_start_at_row_30(ramp_rows):
    assert ramp_rows[28]["sma"] is None and ramp_rows[28]["vwma"] is None
    assert ramp_rows[29]["sma"] == pytest.approx(15.5)
    assert ramp_rows[29]["vwma"] == pytest.approx(15.5)


def test_bands_at_row_5(ramp_rows):
    assert ramp_rows[3]["bb_middle"] is None
    r = ramp_rows[4]
    assert r["bb_middle"] == pytest.approx(3.0)
    assert r["bb_upper"] == pytest.approx(3 + 2 * math.sqrt(2))
    assert r["bb_lower"] == pytest.approx(3 - 2 * math.sqrt(2))


def test_rsi_of_a_rising_series(ramp_rows):
    assert all(r["rsi"] is None for r in ramp_rows[:14])
    assert all(r["rsi"] == pytest.approx(100.0) for r in ramp_rows[14:])


def test_macd_starts_at_row_26_with_zero_histogram(ramp_rows):
    assert all(r["macd"] is None and r["macd_hist"] is None for r in ramp_rows[:25])
    assert ramp_rows[25]["macd_hist"] == pytest.approx(0.0, abs=1e-12)
    assert ramp_rows[25]["macd_signal"] == pytest.approx(ramp_rows[25]["macd"])


def test_52_week_range_excludes_today(ramp_rows):
    assert ramp_rows[251]["high_52w"] is None
    assert ramp_rows[252]["high_52w"] == 252 and ramp_rows[252]["low_52w"] == 1


def test_future_average_of_a_ramp(ramp_rows):
    for r in ramp_rows[:-30]:
        assert r["fa"] == pytest.approx(r["adjusted_close"] + 2015 / 105, rel=1e-12)
    assert all(r["fa"] is None for r in ramp_rows[-30:])


def test_fall_threshold_sign_and_missing_future(spark, ramp):
    df = ind.with_row_number(ramp).withColumn("fa", ind.future_average(30))
    df = df.withColumns({
        "fixed": lab.threshold_label(F.col("fa"), F.col("adjusted_close"), -5.0),
        "compat": lab.threshold_label(F.col("fa"), F.col("adjusted_close"), -5.0, compat=True),
    })
    rows = by_row(df)
    assert rows[999]["fixed"] == 0 and rows[999]["compat"] == 1
    assert all(r["fixed"] is None and r["compat"] == 0 for r in rows[-30:])


def test_compat_windows_of_a_ramp(spark, ramp):
    rows = feature_rows_compat(ramp)
    assert rows.count() == 848
    windows = sequences.tumbling_compat(rows, 240).collect()
    assert len(windows) == 3
    label_dates = sorted(w["label_date"] for w in windows)
    ranked = {r["date"]: i + 1 for i, r in enumerate(by_row(ramp))}
    assert [ranked[d] for d in label_dates] == [381, 621, 861]
    for w in windows:
        first, last = w["x"][0], w["x"][-1]
        assert first[3] > last[3], "compat windows run newest row first"


def test_constant_price(spark):
    h = clean_history(bars_frame(spark, history("FLAT", [50.0] * 400)))
    rows = by_row(ind.with_all_indicators(h))
    assert all(r["rsi"] is None for r in rows)
    r = rows[10]
    assert r["bb_lower"] == r["bb_middle"] == r["bb_upper"] == 50.0
    assert feature_table(h).count() == 0, "a series flat since its start has no RSI, so no complete rows"


def test_zero_scale_gives_zero(spark):
    from tickwise.config import FEATURES
    from tickwise.operators import scaling
    rows = spark.createDataFrame([("AAA", float(i), *([7.0] * (len(FEATURES) - 1))) for i in range(5)],
                                 ["symbol", FEATURES[0], *FEATURES[1:]])
    out = scaling.apply_scalers(rows, scaling.fit_scalers(rows)).collect()
    assert all(r[FEATURES[1]] == 0.0 for r in out)
    assert sorted(r[FEATURES[0]] for r in out) == pytest.approx([-math.sqrt(2), -math.sqrt(2) / 2, 0.0,
                                                                 math.sqrt(2) / 2, math.sqrt(2)])


def test_zero_volume_makes_vwma_equal_sma(spark):
    prices = [10 + (i % 7) * 0.5 for i in range(60)]
    h = ind.with_row_number(clean_history(bars_frame(spark, history("ZERO", prices, [0] * 60))))
    rows = by_row(h.select("date", ind.sma(30).alias("s"), ind.vwma(30).alias("v")))
    assert all(r["s"] == pytest.approx(r["v"]) for r in rows[29:])


def test_eligibility_boundaries(spark):
    rows = (history("EXACT", [10.0] * 1000, [500] * 1000)
            + history("LONG", [10.0] * 1001, [500] * 1001)
            + history("THIN", [10.0] * 1001, [100] * 1001)
            + history("NULLV", [10.0] * 1001, [None] + [200] * 1000))
    gate = {r["symbol"]: r for r in periods.eligibility(clean_history(bars_frame(spark, rows))).collect()}
    assert not gate["EXACT"]["eligible"]
    assert gate["LONG"]["eligible"]
    assert not gate["THIN"]["eligible"], "a mean volume of exactly 100 is not enough"
    assert gate["NULLV"]["volume_sum"] == 200 * 1000 and gate["NULLV"]["eligible"]


def test_split_day_is_train_only_by_default(spark):
    rows = history("SPLT", [10.0] * 3, start="2014-12-31")
    h = clean_history(bars_frame(spark, rows))
    default = {r["date"].isoformat(): r["s"] for r in h.select("date", periods.period_of().alias("s")).collect()}
    assert default["2015-01-01"] == "train" and default["2015-01-02"] == "test"
    compat = h.select("date", F.explode(periods.periods_compat()).alias("s")).collect()
    assert sorted(r["s"] for r in compat if r["date"].isoformat() == "2015-01-01") == ["test", "train"]


def test_landing_rules(spark):
    import datetime as dt
    old = dt.datetime(2024, 7, 1)
    new = dt.datetime(2024, 9, 1)
    rows = history("AAA", [1.0, 2.0, 3.0], fetched_at=old) + history("AAA", [5.0, 6.0], fetched_at=new)
    rows += history("AAA", [5.0, 6.0], fetched_at=new)  # the newest fetch landed twice
    conflict = list(history("AAA", [5.0], fetched_at=new)[0])
    conflict[8] = 999  # same date, different volume
    rows.append(tuple(conflict))
    missing = list(history("AAA", [0.0, 0.0, 7.0], fetched_at=new)[2])
    missing[7] = None  # no adjusted close
    rows.append(tuple(missing))
    h = clean_history(bars_frame(spark, rows)).collect()
    assert [r["adjusted_close"] for r in h] == [6.0]
    assert all(r["fetched_at"] == new for r in h)


VERDICT_CASES = [
    # probabilities in threshold order 0, 1, -1, 3, -3, 5, -5, 10, -10 (made up for the tests)
    ([.9995, .9972, .0021, .9637, .0771, .6476, .3554, .0621, .9693], True, 5.0, 10.0, 6, 1),
    ([.1, .1, .9, .1, .9, .1, .1, .1, .1], False, -3.0, -5.0, 7, 0),
    ([.9, .9, .1, .9, .1, .9, .1, .9, .1], True, 10.0, None, 8, 0),
    ([.9, .1, .1, .9, .1, .1, .1, .1, .1], True, 3.0, 1.0, 7, 0),
    ([.5] * 9, False, 0.0, None, 0, 8),
]


def test_settings_are_the_documented_defaults():
    assert (INDICATORS.rsi_period, INDICATORS.sma_period, INDICATORS.bb_period, INDICATORS.range_period) == (
        14, 30, 5, 252)


def test_compat_features_recompute_each_slice_alone(spark):
    """Per-slice features equal the default pass run on that slice's rows only (split day in both)."""
    from tickwise.config import FEATURES
    from tickwise.operators import features as feat
    from tickwise.operators import scaling
    prices = [50 + 10 * ((i * 37) % 17) / 17 + i * 0.01 for i in range(3000)]
    h = clean_history(bars_frame(spark, history("AAA", prices, start="2008-01-02")))
    compat = {(r["split"], r["date"]): r for r in feature_rows_compat(h).collect()}
    for side, cond in (("train", F.col("date") <= "2015-01-01"), ("test", F.col("date") >= "2015-01-01")):
        rows = feat.raw_features(h.filter(cond)).filter(F.col("complete"))
        alone = scaling.scale_in_place(scaling.with_fitted_scalers(rows, F.lit(True))).collect()
        assert alone
        for r in alone:
            c = compat[(side, r["date"])]
            assert all(c[f] == pytest.approx(r[f], rel=1e-9, abs=1e-12) for f in FEATURES)
        assert sum(1 for k in compat if k[0] == side) == len(alone)


def test_a_flat_price_is_its_own_future_average(spark):
    prices = {103.27, *np.random.default_rng(8).uniform(0.5, 3000, 1000).round(2).tolist()}
    flat = spark.createDataFrame([(float(p),) for p in prices], "adjusted_close double").select(
        F.col("adjusted_close").cast("string").alias("symbol"), "adjusted_close",
        F.explode(F.sequence(F.lit(1), F.lit(150))).alias("date"))
    # Late rows too, as row numbers enter the sums.
    rows = ind.with_row_number(flat).withColumn("rn", F.col("rn") + 9000)
    for lookahead in (30, 60, 120):
        found = rows.withColumn("fa", ind.future_average(lookahead)).where("fa is not null")
        assert found.count() == len(prices) * (150 - lookahead)
        assert found.where("fa <> adjusted_close").count() == 0
