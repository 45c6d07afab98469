"""Indicator reports over the clean history of every symbol.

Each job reads the landed daily bars, builds the clean history and returns one
row per symbol and date. Periods count rows, never calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import INDICATORS, LOOKAHEADS
from tickwise.operators import indicators as ind
from tickwise.sources.bars import CLEAN_HISTORY_SQL, load_clean_history


def row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading-day positions: rn oldest first from 1, pos newest first from 0, and n_rows."""
    h = load_clean_history(spark, data_dir)
    return ind.with_positions(h).select(
        "symbol", "date", F.col("rn").cast("int").alias("rn"), F.col("pos").cast("int").alias("pos"),
        "n_rows",
    )


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row change of the adjusted close; NULL on each symbol's first row."""
    h = load_clean_history(spark, data_dir)
    return h.select("symbol", "date", ind.price_change().alias("diff"))


def sma_vwma(spark: SparkSession, data_dir: str, n: int = INDICATORS.sma_period) -> DataFrame:
    """30-row simple and volume-weighted moving averages of the adjusted close."""
    h = ind.with_row_number(load_clean_history(spark, data_dir))
    return h.select("symbol", "date", ind.sma(n).alias("sma"), ind.vwma(n).alias("vwma"))


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row Bollinger bands (mean and mean +/- 2 population standard deviations)."""
    h = ind.with_row_number(load_clean_history(spark, data_dir))
    bands = ind.bollinger_bands(INDICATORS.bb_period, INDICATORS.bb_width)
    return h.select("symbol", "date", *[bands[c].alias(c) for c in ("bb_lower", "bb_middle", "bb_upper")])


def range_52w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest adjusted close of the previous 252 rows, today excluded."""
    h = ind.with_row_number(load_clean_history(spark, data_dir))
    return ind.with_range_high_low(h, INDICATORS.range_period).select("symbol", "date", "high_52w", "low_52w")


def trailing_weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of the previous 30 closes, 6 on the oldest down to 1 on yesterday."""
    h = ind.with_row_number(load_clean_history(spark, data_dir))
    return h.select("symbol", "date",
                    ind.trailing_average(INDICATORS.trailing_period).alias("trailing_avg"))


def future_avg(spark: SparkSession, data_dir: str, lookaheads: tuple[int, ...] = LOOKAHEADS) -> DataFrame:
    """Forward weighted mean of the next L closes for each horizon L, one row per horizon."""
    h = ind.with_row_number(load_clean_history(spark, data_dir))
    wide = h.select("symbol", "date", *[ind.future_average(L).alias(f"fa_{L}") for L in lookaheads])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(L).alias("lookahead"), F.col(f"fa_{L}").alias("future_avg"))
        for L in lookaheads
    ]))
    return wide.select("symbol", "date", stacked.alias("s")).select(
        "symbol", "date", "s.lookahead", "s.future_avg")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-row Wilder relative strength index."""
    h = load_clean_history(spark, data_dir).select("symbol", "date", "adjusted_close")
    return ind.with_recursive_indicators(h).select("symbol", "date", "rsi")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD (12, 26, 9) line, signal and histogram."""
    h = load_clean_history(spark, data_dir).select("symbol", "date", "adjusted_close")
    return ind.with_recursive_indicators(h).select("symbol", "date", "macd", "macd_signal", "macd_hist")


def rsi_zone(rsi_col: str = "rsi"):
    r = F.col(rsi_col)
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r > 70, "overbought").when(r < 30, "oversold").otherwise("neutral"))


def indicator_slice(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                    end: str = "2023-12-31") -> DataFrame:
    """Chart data for every symbol over an inclusive date range.

    Indicators are computed on the whole history first, so the first rows of the
    range are not warm-up rows; only then is the range cut.
    """
    h = load_clean_history(spark, data_dir).select("symbol", "date", "adjusted_close", "volume")
    feats = ind.with_all_indicators(h)
    cut = feats.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return cut.select(
        "symbol", "date", F.col("adjusted_close").alias("price"), "rsi", "sma", "vwma",
        "bb_lower", "bb_middle", "bb_upper", rsi_zone().alias("zone"),
    )


# DuckDB statements of the same reports over the landed table daily_bars.
_NUMBERED = f"""
h AS ({CLEAN_HISTORY_SQL}),
r AS (SELECT *, adjusted_close AS p,
             row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM h)
"""

ROW_POSITIONS_SQL = f"""
WITH {_NUMBERED}
SELECT symbol, date, CAST(rn AS INT) AS rn,
       CAST(count(*) OVER (PARTITION BY symbol) - rn AS INT) AS pos,
       CAST(count(*) OVER (PARTITION BY symbol) AS INT) AS n_rows
FROM r
"""

PRICE_DIFF_SQL = f"""
WITH {_NUMBERED}
SELECT symbol, date, p - lag(p) OVER (PARTITION BY symbol ORDER BY date) AS diff FROM r
"""

SMA_VWMA_SQL = f"""
WITH {_NUMBERED}
SELECT symbol, date,
  CASE WHEN rn >= 30 THEN avg(p) OVER w END AS sma,
  CASE WHEN rn >= 30 AND count(volume) OVER w = 30
       THEN sum(p * (CAST(volume AS DOUBLE) + 1)) OVER w / sum(CAST(volume AS DOUBLE) + 1) OVER w END AS vwma
FROM r
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

BOLLINGER_SQL = f"""
WITH {_NUMBERED}
SELECT symbol, date,
  CASE WHEN rn >= 5 THEN avg(p) OVER w - 2 * stddev_pop(p) OVER w END AS bb_lower,
  CASE WHEN rn >= 5 THEN avg(p) OVER w END AS bb_middle,
  CASE WHEN rn >= 5 THEN avg(p) OVER w + 2 * stddev_pop(p) OVER w END AS bb_upper
FROM r
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

RANGE_52W_SQL = f"""
WITH {_NUMBERED}
SELECT symbol, date,
  CASE WHEN rn >= 253 THEN max(p) OVER w END AS high_52w,
  CASE WHEN rn >= 253 THEN min(p) OVER w END AS low_52w
FROM r
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
"""

TRAILING_WEIGHTED_AVG_SQL = f"""
WITH {_NUMBERED}
SELECT a.symbol, a.date,
  CASE WHEN a.rn >= 31 THEN sum(b.p * (1 + (a.rn - b.rn - 1) * 5.0 / 29)) / 105 END AS trailing_avg
FROM r a LEFT JOIN r b ON b.symbol = a.symbol AND b.rn BETWEEN a.rn - 30 AND a.rn - 1
GROUP BY a.symbol, a.date, a.rn
"""

FUTURE_AVG_SQL = f"""
WITH {_NUMBERED},
looks AS (SELECT * FROM (VALUES (30), (60), (120)) t(lookahead))
SELECT a.symbol, a.date, l.lookahead,
  CASE WHEN count(b.p) = l.lookahead THEN
    sum(b.p * (1 + (b.rn - a.rn - 1) * (l.lookahead / 5.0 - 1) / (l.lookahead - 1)))
      / (l.lookahead * (l.lookahead / 5.0 + 1) / 2) END AS future_avg
FROM r a CROSS JOIN looks l
LEFT JOIN r b ON b.symbol = a.symbol AND b.rn BETWEEN a.rn + 1 AND a.rn + l.lookahead
GROUP BY a.symbol, a.date, a.rn, l.lookahead
"""

RSI_SQL = f"""
WITH RECURSIVE {_NUMBERED},
g AS (SELECT symbol, rn, date,
             greatest(p - lag(p) OVER (PARTITION BY symbol ORDER BY rn), 0) AS gain,
             greatest(lag(p) OVER (PARTITION BY symbol ORDER BY rn) - p, 0) AS loss FROM r),
seed AS (SELECT symbol, 15 AS rn, avg(gain) AS u, avg(loss) AS d FROM g
         WHERE rn BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14),
rec(symbol, rn, u, d) AS (
  SELECT symbol, rn, u, d FROM seed
  UNION ALL
  SELECT rec.symbol, g.rn, rec.u + (g.gain - rec.u) / 14, rec.d + (g.loss - rec.d) / 14
  FROM rec JOIN g ON g.symbol = rec.symbol AND g.rn = rec.rn + 1
)
SELECT g.symbol, g.date, CASE WHEN rec.u + rec.d > 0 THEN 100 * rec.u / (rec.u + rec.d) END AS rsi
FROM g LEFT JOIN rec ON rec.symbol = g.symbol AND rec.rn = g.rn
"""

MACD_SQL = f"""
WITH RECURSIVE {_NUMBERED},
ema(symbol, rn, fast, slow) AS (
  SELECT symbol, rn, p, p FROM r WHERE rn = 1
  UNION ALL
  SELECT ema.symbol, r.rn, ema.fast + 0.15 * (r.p - ema.fast), ema.slow + 0.075 * (r.p - ema.slow)
  FROM ema JOIN r ON r.symbol = ema.symbol AND r.rn = ema.rn + 1
),
line AS (SELECT symbol, rn, fast - slow AS m FROM ema),
sig(symbol, rn, s) AS (
  SELECT symbol, rn, m FROM line WHERE rn = 26
  UNION ALL
  SELECT sig.symbol, line.rn, sig.s + 0.2 * (line.m - sig.s)
  FROM sig JOIN line ON line.symbol = sig.symbol AND line.rn = sig.rn + 1
)
SELECT r.symbol, r.date,
  CASE WHEN r.rn >= 26 THEN line.m END AS macd,
  sig.s AS macd_signal,
  CASE WHEN r.rn >= 26 THEN line.m - sig.s END AS macd_hist
FROM r JOIN line ON line.symbol = r.symbol AND line.rn = r.rn
LEFT JOIN sig ON sig.symbol = r.symbol AND sig.rn = r.rn
"""

INDICATOR_SLICE_SQL = f"""
WITH s AS ({SMA_VWMA_SQL}), b AS ({BOLLINGER_SQL}), x AS ({RSI_SQL}), h AS ({CLEAN_HISTORY_SQL})
SELECT h.symbol, h.date, h.adjusted_close AS price, x.rsi, s.sma, s.vwma,
       b.bb_lower, b.bb_middle, b.bb_upper,
       CASE WHEN x.rsi IS NULL THEN NULL WHEN x.rsi > 70 THEN 'overbought'
            WHEN x.rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone
FROM h JOIN s USING (symbol, date) JOIN b USING (symbol, date) JOIN x USING (symbol, date)
WHERE h.date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""
