"""Labels, periods, scaler statistics and the scaled feature table.

Default behaviour: features and labels are computed on each symbol's whole
history, incomplete rows are dropped, scalers are fitted on train rows only
and reused for test rows. The compat variants reproduce the legacy
pipeline, which splits first, recomputes everything inside each slice, refits
scalers on each slice and labels rows without a future as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import (
    ELIGIBILITY, FEATURES, INDICATORS, LOOKAHEADS, SPLIT_DATE, THRESHOLDS, IndicatorSettings,
)
from tickwise.operators import features as feat
from tickwise.operators import indicators as ind
from tickwise.operators import labels as lab
from tickwise.operators import periods
from tickwise.operators import scaling
from tickwise.sources import store
from tickwise.plans.indicators import BOLLINGER_SQL, MACD_SQL, RANGE_52W_SQL, RSI_SQL, SMA_VWMA_SQL
from tickwise.sources.bars import CLEAN_HISTORY_SQL, load_clean_history


def labelled_rows(h: DataFrame, lookaheads: tuple[int, ...] = (30,),
                  thresholds: tuple[float, ...] = THRESHOLDS, compat: bool = False,
                  keys: tuple[str, ...] = ("symbol",),
                  settings: IndicatorSettings = INDICATORS) -> DataFrame:
    """Raw features plus labels_L: array<int> of labels in threshold order, per horizon."""
    rows = feat.raw_features(h, lookaheads, settings, keys)
    return rows.withColumns({
        f"labels_{L}": lab.label_array(F.col(f"fa_{L}"), F.col("price"), thresholds, compat)
        for L in lookaheads
    })


def fitted_scalers(rows: DataFrame, split: str = SPLIT_DATE) -> DataFrame:
    """Wide per-symbol statistics fitted on complete train rows."""
    fit = rows.filter(F.col("complete") & (F.col("date") <= periods.split_day(split)))
    return scaling.fit_scalers(fit)


def with_symbol_summaries(rows: DataFrame, split: str = SPLIT_DATE,
                          rate_lookahead: int | None = None) -> DataFrame:
    """Per-symbol scaler statistics, liquidity gate and (optionally) label rates as window columns.

    The rows arrive partitioned by symbol, so these whole-series aggregates
    reuse that partitioning: one pass over the history, no join back.
    n_train / volume_train / eligible follow the liquidity gate; rate_L holds
    the share of positive labels per threshold over all labelled rows.
    """
    day = periods.split_day(split)
    train = F.col("date") <= day
    fit = F.col("complete") & train
    w = Window.partitionBy("symbol")
    out = scaling.with_fitted_scalers(rows, fit)
    n_train = F.count_if(train).over(w)
    v_train = F.sum(F.when(train, F.coalesce(F.col("raw_volume"), F.lit(0))).otherwise(F.lit(0))).over(w)
    out = out.withColumns({"n_train": n_train, "volume_train": v_train})
    out = out.withColumn("eligible", (F.col("n_train") > ELIGIBILITY.min_rows) & (
        F.col("volume_train") > ELIGIBILITY.min_mean_volume * F.col("n_train")))
    if rate_lookahead is not None:
        labels = F.col(f"labels_{rate_lookahead}")
        n = len(THRESHOLDS)
        out = out.withColumn("rates", F.array(*[F.avg(labels[i]).over(w) for i in range(n)]))
    return out


def scaled_feature_rows(h: DataFrame, split: str = SPLIT_DATE, lookaheads: tuple[int, ...] = (30,),
                        thresholds: tuple[float, ...] = THRESHOLDS,
                        rate_lookahead: int | None = None,
                        settings: IndicatorSettings = INDICATORS) -> DataFrame:
    """Complete rows of symbols with train statistics, scaled, with the unscaled price,
    labels_L and ahead_L per horizon, and the symbol's gate (and label rates) as columns."""
    rows = with_symbol_summaries(labelled_rows(h, lookaheads, thresholds, settings=settings), split, rate_lookahead)
    kept = rows.filter(F.col("complete") & (F.col("n_rows") > 0))
    return scaling.scale_in_place(kept)


FEATURE_COLUMNS = ("symbol", "date") + FEATURES


def threshold_labels(spark: SparkSession, data_dir: str, lookahead: int = 30,
                     thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """One label per bar and threshold: does the forward average clear it?"""
    return _threshold_labels(spark, data_dir, lookahead, thresholds, compat=False)


def threshold_labels_compat(spark: SparkSession, data_dir: str, lookahead: int = 30,
                            thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """The legacy labels: fall thresholds tested with the wrong sign, 0 without a future."""
    return _threshold_labels(spark, data_dir, lookahead, thresholds, compat=True)


def _threshold_labels(spark, data_dir, lookahead, thresholds, compat):
    h = ind.with_row_number(load_clean_history(spark, data_dir)).withColumn(
        "fa", ind.future_average(lookahead))
    labels = lab.label_array(F.col("fa"), F.col("adjusted_close"), thresholds, compat)
    return h.select("symbol", "date", F.explode(lab.stack_thresholds(labels, thresholds)).alias("t")) \
        .select("symbol", "date", F.col("t.threshold").alias("threshold"), F.col("t.label").alias("label"))


def label_base_rates(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE,
                     lookaheads: tuple[int, ...] = LOOKAHEADS,
                     thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Share of positive labels per period, horizon and threshold (rows without a label left out)."""
    h = ind.with_row_number(load_clean_history(spark, data_dir)).withColumns(
        {f"fa_{L}": ind.future_average(L) for L in lookaheads})
    entries = []
    for L in lookaheads:
        fa = F.col(f"fa_{L}")
        for k in thresholds:
            entries.append(F.struct(F.lit(L).alias("lookahead"), F.lit(float(k)).alias("threshold"),
                                    lab.threshold_label(fa, F.col("adjusted_close"), k).alias("label")))
    exploded = h.select(periods.period_of(split).alias("split"), F.explode(F.array(*entries)).alias("e"))
    return exploded.filter(F.col("e.label").isNotNull()).groupBy(
        "split", F.col("e.lookahead").alias("lookahead"), F.col("e.threshold").alias("threshold")
    ).agg(F.count("*").alias("n"), F.sum("e.label").cast("bigint").alias("positives")).withColumn(
        "rate", F.col("positives") / F.col("n"))


def split_by_date(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """Each bar's period: train up to and including the split day, test after it."""
    h = load_clean_history(spark, data_dir)
    return h.select("symbol", "date", periods.period_of(split).alias("split"))


def split_by_date_compat(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """The legacy split: a bar on the split day is in both periods."""
    h = load_clean_history(spark, data_dir)
    return h.select("symbol", "date", F.explode(periods.periods_compat(split)).alias("split"))


def eligible_symbols(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """Length and liquidity gate on each symbol's train rows."""
    return periods.eligibility(load_clean_history(spark, data_dir), split)


def eligible_symbols_compat(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """The legacy gate, applied to each side of the split separately."""
    return periods.eligibility_compat(load_clean_history(spark, data_dir), split)


def scaler_statistics(h: DataFrame, split: str = SPLIT_DATE) -> DataFrame:
    return scaling.stats_long(fitted_scalers(feat.raw_features(h), split))


def scaler_stats(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """Per-symbol center and scale of each of the sixteen features, fitted on train rows."""
    return scaler_statistics(load_clean_history(spark, data_dir), split)


def feature_table(h: DataFrame, split: str = SPLIT_DATE) -> DataFrame:
    """Scaled features and the direction label of every complete bar."""
    rows = scaled_feature_rows(h, split, (30,), (0.0,))
    return rows.select(*FEATURE_COLUMNS, F.col("labels_30")[0].alias("label"))


def build_features(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """Write the scaler statistics and the scaled feature table; return the table as written.

    The unscaled rows are kept while the statistics, one row per symbol, are taken
    from them and joined back, so the features are computed once.
    """
    h = load_clean_history(spark, data_dir)
    rows = labelled_rows(h, (30,), (0.0,)).filter("complete").select(
        *FEATURE_COLUMNS, "complete", F.col("labels_30")[0].alias("label")).persist()
    try:
        stats = fitted_scalers(rows, split)
        store.write_version(scaling.stats_long(stats), store.table_root(spark, "scaler_stats"))
        path = store.write_version(scaling.apply_scalers(rows, stats).select(*FEATURE_COLUMNS, "label"),
                                   store.table_root(spark, "features"),
                                   cluster_by=("symbol",), sort_by=("symbol", "date"))
    finally:
        rows.unpersist()
    return spark.read.parquet(path)


def compat_slices(h: DataFrame, split: str = SPLIT_DATE) -> DataFrame:
    """h with a split column, the split day copied into both slices."""
    return h.withColumn("split", F.explode(periods.periods_compat(split)))


def feature_table_compat(h: DataFrame, split: str = SPLIT_DATE) -> DataFrame:
    """The legacy feature table: every slice processed alone, scalers refit per slice."""
    keys = ("symbol", "split")
    rows = feat.raw_features(compat_slices(h, split), (30,), keys=keys)
    rows = rows.withColumn("label", lab.threshold_label(F.col("fa_30"), F.col("price"), 0.0, compat=True))
    complete = rows.filter(F.col("complete"))
    fitted = scaling.with_fitted_scalers(complete, F.lit(True), keys)
    return scaling.scale_in_place(fitted).select("symbol", "split", "date", *FEATURES, "label")


def build_features_compat(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """Reproduce the legacy feature table, with scalers refit on each slice and zero end labels."""
    return feature_table_compat(load_clean_history(spark, data_dir), split)


# DuckDB statements over the landed tables.
_H = f"h AS ({CLEAN_HISTORY_SQL})"

SPLIT_BY_DATE_SQL = f"""
WITH {_H}
SELECT symbol, date, CASE WHEN date <= DATE '2015-01-01' THEN 'train' ELSE 'test' END AS split FROM h
"""

SPLIT_BY_DATE_COMPAT_SQL = f"""
WITH {_H}
SELECT symbol, date, 'train' AS split FROM h WHERE date <= DATE '2015-01-01'
UNION ALL
SELECT symbol, date, 'test' FROM h WHERE date >= DATE '2015-01-01'
"""

ELIGIBLE_SYMBOLS_SQL = f"""
WITH {_H}
SELECT symbol, CAST(count(*) FILTER (WHERE date <= DATE '2015-01-01') AS BIGINT) AS n_rows,
       CAST(coalesce(sum(coalesce(volume, 0)) FILTER (WHERE date <= DATE '2015-01-01'), 0) AS BIGINT) AS volume_sum,
       count(*) FILTER (WHERE date <= DATE '2015-01-01') > 1000
         AND coalesce(sum(coalesce(volume, 0)) FILTER (WHERE date <= DATE '2015-01-01'), 0)
             > 100 * count(*) FILTER (WHERE date <= DATE '2015-01-01') AS eligible
FROM h GROUP BY symbol
"""

ELIGIBLE_SYMBOLS_COMPAT_SQL = f"""
WITH {_H}, sides AS (SELECT * FROM (VALUES ('train'), ('test')) t(split)),
agg AS (
  SELECT h.symbol, s.split,
    count(*) FILTER (WHERE (s.split = 'train' AND h.date <= DATE '2015-01-01')
                        OR (s.split = 'test' AND h.date >= DATE '2015-01-01')) AS n,
    coalesce(sum(coalesce(h.volume, 0)) FILTER (WHERE (s.split = 'train' AND h.date <= DATE '2015-01-01')
                        OR (s.split = 'test' AND h.date >= DATE '2015-01-01')), 0) AS v
  FROM h CROSS JOIN sides s GROUP BY h.symbol, s.split
)
SELECT symbol, split, CAST(n AS BIGINT) AS n_rows, CAST(v AS BIGINT) AS volume_sum,
       n > 1000 AND v > 100 * n AS eligible FROM agg
"""


def _future_sql(lookahead: int) -> str:
    return f"""
    SELECT a.symbol, a.date, a.p,
      CASE WHEN count(b.p) = {lookahead} THEN
        sum(b.p * (1 + (b.rn - a.rn - 1) * ({lookahead} / 5.0 - 1) / ({lookahead} - 1)))
          / ({lookahead} * ({lookahead} / 5.0 + 1) / 2) END AS fa
    FROM r a LEFT JOIN r b ON b.symbol = a.symbol AND b.rn BETWEEN a.rn + 1 AND a.rn + {lookahead}
    GROUP BY a.symbol, a.date, a.rn, a.p"""


_R = f"""{_H}, r AS (SELECT *, adjusted_close AS p,
                     row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM h)"""

_KS = "(VALUES (0.0), (1.0), (-1.0), (3.0), (-3.0), (5.0), (-5.0), (10.0), (-10.0)) t(k)"

THRESHOLD_LABELS_SQL = f"""
WITH {_R}, f AS ({_future_sql(30)})
SELECT symbol, date, k AS threshold,
  CASE WHEN fa IS NULL THEN NULL
       WHEN k = 0 THEN CAST(round(fa - p, 9) > 0 AS INT)
       WHEN k > 0 THEN CAST(round(fa - p * (1 + k / 100), 9) > 0 AS INT)
       ELSE CAST(round(fa - p * (1 + k / 100), 9) < 0 AS INT) END AS label
FROM f CROSS JOIN {_KS}
"""

THRESHOLD_LABELS_COMPAT_SQL = f"""
WITH {_R}, f AS ({_future_sql(30)})
SELECT symbol, date, k AS threshold,
  CASE WHEN fa IS NULL THEN 0
       WHEN k = 0 THEN CAST(round(fa - p, 9) > 0 AS INT)
       WHEN k > 0 THEN CAST(round(fa - p * (1 + k / 100), 9) > 0 AS INT)
       ELSE CAST(round(fa - p * (1 - k / 100), 9) < 0 AS INT) END AS label
FROM f CROSS JOIN {_KS}
"""

LABEL_BASE_RATES_SQL = f"""
WITH {_R},
f AS (SELECT 30 AS lookahead, * FROM ({_future_sql(30)})
      UNION ALL SELECT 60, * FROM ({_future_sql(60)})
      UNION ALL SELECT 120, * FROM ({_future_sql(120)})),
l AS (
  SELECT CASE WHEN date <= DATE '2015-01-01' THEN 'train' ELSE 'test' END AS split, lookahead,
    k AS threshold,
    CASE WHEN fa IS NULL THEN NULL
       WHEN k = 0 THEN CAST(round(fa - p, 9) > 0 AS INT)
       WHEN k > 0 THEN CAST(round(fa - p * (1 + k / 100), 9) > 0 AS INT)
       ELSE CAST(round(fa - p * (1 + k / 100), 9) < 0 AS INT) END AS label
  FROM f CROSS JOIN {_KS}
)
SELECT split, lookahead, threshold, count(*) AS n, CAST(sum(label) AS BIGINT) AS positives,
       sum(label) / count(*) AS rate
FROM l WHERE label IS NOT NULL GROUP BY ALL
"""

RAW_FEATURES_SQL = f"""
WITH {_R}, f AS ({_future_sql(30)}),
s AS ({SMA_VWMA_SQL}), b AS ({BOLLINGER_SQL}), g AS ({RANGE_52W_SQL}), x AS ({RSI_SQL}), m AS ({MACD_SQL})
SELECT r.symbol, r.date, r.open, r.high, r.low, r.adjusted_close, CAST(r.volume AS DOUBLE) + 1 AS volume,
       x.rsi, s.sma, s.vwma, b.bb_lower, b.bb_middle, b.bb_upper, m.macd, m.macd_signal, m.macd_hist,
       g.high_52w, g.low_52w, r.p, f.fa
FROM r JOIN f USING (symbol, date) JOIN s USING (symbol, date) JOIN b USING (symbol, date)
JOIN g USING (symbol, date) JOIN x USING (symbol, date) JOIN m USING (symbol, date)
"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
_STANDARD_SQL = ("open", "high", "low", "adjusted_close", "volume")

SCALER_STATS_SQL = f"""
WITH raw AS ({RAW_FEATURES_SQL}),
fit AS (SELECT * FROM raw WHERE date <= DATE '2015-01-01' AND {_COMPLETE}),
long AS (UNPIVOT fit ON {", ".join(FEATURES)} INTO NAME feature VALUE x)
SELECT symbol, feature,
  CASE WHEN feature IN ({", ".join(repr(c) for c in _STANDARD_SQL)}) THEN 'standard' ELSE 'minmax' END AS kind,
  CASE WHEN feature IN ({", ".join(repr(c) for c in _STANDARD_SQL)}) THEN avg(x) ELSE min(x) END AS center,
  CASE WHEN feature IN ({", ".join(repr(c) for c in _STANDARD_SQL)}) THEN stddev_pop(x) ELSE max(x) - min(x) END AS scale,
  CAST(count(*) AS BIGINT) AS n_rows
FROM long GROUP BY symbol, feature
"""

SCALED_ROWS_SQL = f"""
WITH raw AS ({RAW_FEATURES_SQL}),
fit AS (SELECT * FROM raw WHERE date <= DATE '2015-01-01' AND {_COMPLETE}),
st AS (SELECT symbol, {", ".join(
    f"{'avg' if c in _STANDARD_SQL else 'min'}({c}) AS c_{c}, "
    f"{'stddev_pop(' + c + ')' if c in _STANDARD_SQL else 'max(' + c + ') - min(' + c + ')'} AS s_{c}"
    for c in FEATURES)} FROM fit GROUP BY symbol)
SELECT raw.symbol, raw.date, {", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (raw.{c} - c_{c}) / s_{c} END AS {c}" for c in FEATURES)},
  raw.p AS price, raw.fa,
  CASE WHEN fa IS NULL THEN NULL ELSE CAST(round(fa - p, 9) > 0 AS INT) END AS label
FROM raw JOIN st USING (symbol) WHERE {_COMPLETE.replace("rsi", "raw.rsi")}
"""

BUILD_FEATURES_SQL = f"""
SELECT symbol, date, {", ".join(FEATURES)}, label FROM ({SCALED_ROWS_SQL})
"""


def labels_list_sql(fa: str = "fa", p: str = "price") -> str:
    """DuckDB list of the nine labels in threshold order."""
    parts = []
    for k in THRESHOLDS:
        if k == 0:
            parts.append(f"CAST(round({fa} - {p}, 9) > 0 AS INT)")
        elif k > 0:
            parts.append(f"CAST(round({fa} - {p} * (1 + {k} / 100), 9) > 0 AS INT)")
        else:
            parts.append(f"CAST(round({fa} - {p} * (1 + {k} / 100), 9) < 0 AS INT)")
    return "[" + ", ".join(parts) + "]"
