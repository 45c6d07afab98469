"""Sequence windows and the keyed training/test dataset.

Default windows are cut from labelled feature rows, oldest row first and
labelled at their newest row, so the input never contains the days the label
looks at. Train rows also need their whole label horizon inside the train
period. The compat variants reproduce the legacy windows: newest row first
and labelled by their oldest row.

The dataset is written once per key (every parameter plus the identity of the
input files) and reused when that key was already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import (
    DEFAULT_TIMESTEP, ELIGIBILITY, FEATURES, INDICATORS, SPLIT_DATE, THRESHOLDS, IndicatorSettings,
)
from tickwise.operators import features as feat
from tickwise.operators import labels as lab
from tickwise.operators import periods, scaling, sequences
from tickwise.plans.features import (
    ELIGIBLE_SYMBOLS_SQL, SCALED_ROWS_SQL, compat_slices, labels_list_sql, scaled_feature_rows,
)
from tickwise.sources import store
from tickwise.sources.bars import CLEAN_HISTORY_SQL, load_clean_history
from tickwise.sources.listings import USABLE_LISTINGS_CTE, usable_listings
from tickwise.sources.tables import read_table, table_path


def window_rows(h: DataFrame, split: str = SPLIT_DATE, lookahead: int = 30,
                thresholds: tuple[float, ...] = (0.0,),
                settings: IndicatorSettings = INDICATORS) -> DataFrame:
    """Labelled feature rows with their period.

    train: date <= split and the lookahead-th next row of the history also
    <= split; test: date > split. Rows whose horizon crosses the split are left
    out of both. labels holds the labels in threshold order; label is the first.
    """
    return rows_in_period(scaled_feature_rows(h, split, (lookahead,), thresholds, settings=settings), split, lookahead)


def rows_in_period(rows: DataFrame, split: str, lookahead: int) -> DataFrame:
    """The labelled rows of one horizon with their period, from feature rows that may serve several."""
    labels = F.col(f"labels_{lookahead}")
    day = periods.split_day(split)
    period = (F.when((F.col("date") <= day) & (F.col(f"ahead_{lookahead}") <= day), F.lit("train"))
              .when(F.col("date") > day, F.lit("test")))
    return rows.filter(labels[0].isNotNull()).select(
        "symbol", "date", *FEATURES, "price", labels.alias("labels"), labels[0].alias("label"),
        period.alias("split"), "eligible",
    ).filter(F.col("split").isNotNull())


def tumbling_windows(spark: SparkSession, data_dir: str, timestep: int = DEFAULT_TIMESTEP,
                     split: str = SPLIT_DATE) -> DataFrame:
    """Non-overlapping T-row windows per symbol and period, labelled at their newest row."""
    rows = window_rows(load_clean_history(spark, data_dir), split)
    return sequences.tumbling(rows, timestep).select(
        "symbol", "split", "start_date", "end_date", "label", "x")


def sliding_windows(spark: SparkSession, data_dir: str, timestep: int = DEFAULT_TIMESTEP,
                    split: str = SPLIT_DATE) -> DataFrame:
    """Stride-one T-row windows ending at every labelled feature row."""
    rows = scaled_feature_rows(load_clean_history(spark, data_dir), split, (30,), (0.0,))
    labelled = rows.select("symbol", "date", *FEATURES, F.col("labels_30")[0].alias("label")).filter(
        F.col("label").isNotNull())
    return sequences.sliding(labelled, timestep)


def latest_feature_windows(h: DataFrame, timestep: int = DEFAULT_TIMESTEP, split: str = SPLIT_DATE,
                           settings: IndicatorSettings = INDICATORS) -> DataFrame:
    rows = scaled_feature_rows(h, split, (30,), (0.0,), settings=settings)
    return sequences.latest(rows, timestep)


def latest_window(spark: SparkSession, data_dir: str, timestep: int = DEFAULT_TIMESTEP,
                  split: str = SPLIT_DATE) -> DataFrame:
    """Each symbol's newest T complete feature rows, for scoring today."""
    return latest_feature_windows(load_clean_history(spark, data_dir), timestep, split)


def feature_rows_compat(h: DataFrame, split: str = SPLIT_DATE,
                        thresholds: tuple[float, ...] = (0.0,)) -> DataFrame:
    """The legacy per-slice feature rows with labels in threshold order."""
    return feature_rows_compat_sliced(compat_slices(h, split), thresholds)


def feature_rows_compat_sliced(sliced: DataFrame, thresholds: tuple[float, ...] = (0.0,)) -> DataFrame:
    """Per-slice features of rows that already carry their split column."""
    keys = ("symbol", "split")
    rows = feat.raw_features(sliced, (30,), keys=keys)
    rows = rows.withColumn("labels", lab.label_array(F.col("fa_30"), F.col("price"), thresholds, compat=True))
    complete = rows.filter(F.col("complete"))
    fitted = scaling.with_fitted_scalers(complete, F.lit(True), keys)
    return scaling.scale_in_place(fitted).withColumn("label", F.col("labels")[0])


def tumbling_windows_compat(spark: SparkSession, data_dir: str, timestep: int = DEFAULT_TIMESTEP,
                            split: str = SPLIT_DATE) -> DataFrame:
    """The legacy windows: newest row first, labelled by the block's oldest row."""
    rows = feature_rows_compat(load_clean_history(spark, data_dir), split)
    return sequences.tumbling_compat(rows, timestep).select(
        "symbol", "split", "start_date", "end_date", "label_date", "label", "x")


def dataset_windows(h: DataFrame, listings: DataFrame, split: str = SPLIT_DATE,
                    timestep: int = DEFAULT_TIMESTEP, lookahead: int = 30,
                    thresholds: tuple[float, ...] = THRESHOLDS,
                    settings: IndicatorSettings = INDICATORS) -> DataFrame:
    """Windows of every eligible, usably listed symbol with the newest row's labels for every threshold.

    The listing filter is a semi join against the (small) listing table before
    any feature work; the liquidity gate is a column of the feature pass.
    """
    listed = h.join(usable_listings(listings).select("symbol"), "symbol", "left_semi")
    return eligible_windows(window_rows(listed, split, lookahead, thresholds, settings), timestep)


def eligible_windows(rows: DataFrame, timestep: int) -> DataFrame:
    """Windows of the rows whose symbol passes the liquidity gate."""
    return sequences.tumbling(rows.filter(F.col("eligible")), timestep, carry=("labels",)).select(
        "symbol", "split", "start_date", "end_date", "labels", "x")


def dataset_key(spark: SparkSession, data_dir: str, **params) -> str:
    """Key of a dataset: every parameter and the identity of the input files."""
    snapshot = store.input_fingerprint(
        spark, [table_path(data_dir, "daily_bars"), table_path(data_dir, "listings")])
    return store.stable_key(sorted(params.items()), snapshot)


# Columns of a written dataset; one without any window has no file to tell them.
DATASET_SCHEMA = ("symbol string, start_date date, end_date date, labels array<int>, x array<array<float>>, "
                  "split string")


def materialize(spark: SparkSession, key: str, build, schema: str = DATASET_SCHEMA) -> DataFrame:
    """Read the newest dataset committed under key, writing it first (partitioned by split) if there is none.

    Each write is a version of its own, so an interrupted or simultaneous one is no obstacle.
    """
    root = dataset_root(spark, key)
    path = store.latest_version(spark, root) or store.write_version(build(), root, partition_cols=("split",))
    return spark.read.schema(schema).parquet(path)


def dataset_root(spark: SparkSession, key: str) -> str:
    return f"{store.table_root(spark, 'datasets')}/dataset_key={key}"


def build_datasets(spark: SparkSession, data_dir: str, lookaheads: tuple[int, ...], split: str = SPLIT_DATE,
                   timestep: int = DEFAULT_TIMESTEP, thresholds: tuple[float, ...] = THRESHOLDS) -> None:
    """Write the datasets of several horizons that are not there yet, from one pass over the features.

    Only labels and horizon dates differ between horizons, so the feature rows are
    written once with those of every missing horizon and each dataset is cut from them.
    """
    keys = {L: dataset_key(spark, data_dir, kind="default", split=split, timestep=timestep, lookahead=L,
                           thresholds=tuple(thresholds)) for L in lookaheads}
    missing = tuple(L for L, key in keys.items() if store.latest_version(spark, dataset_root(spark, key)) is None)
    if not missing:
        return
    usable = usable_listings(read_table(spark, data_dir, "listings")).select("symbol")
    listed = load_clean_history(spark, data_dir).join(usable, "symbol", "left_semi")
    rows = scaled_feature_rows(listed, split, missing, thresholds).filter(F.col("eligible")).select(
        "symbol", "date", *FEATURES, "price", "eligible",
        *[f"{name}_{L}" for L in missing for name in ("labels", "ahead")])
    written = spark.read.parquet(store.write_version(rows, store.table_root(spark, "labelled_features")))
    for L in missing:
        materialize(spark, keys[L], lambda: eligible_windows(rows_in_period(written, split, L), timestep))


def build_dataset(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE,
                  timestep: int = DEFAULT_TIMESTEP, lookahead: int = 30,
                  thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Train and test windows of every eligible symbol, labelled for every threshold."""
    key = dataset_key(spark, data_dir, kind="default", split=split, timestep=timestep,
                      lookahead=lookahead, thresholds=tuple(thresholds))

    def build() -> DataFrame:
        h = load_clean_history(spark, data_dir)
        return dataset_windows(h, read_table(spark, data_dir, "listings"), split, timestep,
                               lookahead, thresholds)

    return materialize(spark, key, build).select(
        "symbol", "split", "start_date", "end_date", "labels", "x")


def dataset_windows_compat(h: DataFrame, listings: DataFrame, split: str = SPLIT_DATE,
                           timestep: int = DEFAULT_TIMESTEP,
                           thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """The legacy dataset: per-side gate, per-slice features, newest-first windows."""
    listed = compat_slices(h.join(usable_listings(listings).select("symbol"), "symbol", "left_semi"), split)
    side = Window.partitionBy("symbol", "split")
    n = F.count("*").over(side)
    v = F.sum(F.coalesce(F.col("volume"), F.lit(0))).over(side)
    gated = listed.withColumns({"n_side": n, "v_side": v}).filter(
        (F.col("n_side") > ELIGIBILITY.min_rows) & (F.col("v_side") > ELIGIBILITY.min_mean_volume * F.col("n_side")))
    rows = feature_rows_compat_sliced(gated, thresholds)
    return sequences.tumbling_compat(rows, timestep, carry=("labels",)).select(
        "symbol", "split", "start_date", "end_date", "labels", "x")


def build_dataset_compat(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE,
                         timestep: int = DEFAULT_TIMESTEP,
                         thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Reproduce the legacy dataset; written and reused under its own key."""
    key = dataset_key(spark, data_dir, kind="compat", split=split, timestep=timestep,
                      thresholds=tuple(thresholds))

    def build() -> DataFrame:
        return dataset_windows_compat(load_clean_history(spark, data_dir),
                                      read_table(spark, data_dir, "listings"), split, timestep, thresholds)

    return materialize(spark, key, build).select(
        "symbol", "split", "start_date", "end_date", "labels", "x")


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows per period and symbol in the default dataset."""
    return build_dataset(spark, data_dir).groupBy("split", "symbol").agg(F.count("*").alias("n_windows"))


def sample_symbols(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """n distinct test symbols drawn without replacement; the seed fixes the draw.

    Ordering by a hash of (seed, symbol) makes every candidate equally likely
    and is a distributed top-k rather than a sort of all candidates.
    """
    candidates = build_dataset(spark, data_dir).filter(F.col("split") == "test").select("symbol").distinct()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("symbol")), 256)
    return candidates.orderBy(draw, "symbol").limit(n).select("symbol")


# DuckDB statements over the landed tables.
_VEC = "[" + ", ".join(FEATURES) + "]::FLOAT[]"

_WINDOW_ROWS = f"""
s AS ({SCALED_ROWS_SQL}),
hist AS (SELECT symbol, date, lead(date, 30) OVER (PARTITION BY symbol ORDER BY date) AS ahead
         FROM ({CLEAN_HISTORY_SQL})),
r AS (
  SELECT s.*, {_VEC} AS v,
    CASE WHEN s.date <= DATE '2015-01-01' AND hist.ahead <= DATE '2015-01-01' THEN 'train'
         WHEN s.date > DATE '2015-01-01' THEN 'test' END AS split
  FROM s JOIN hist USING (symbol, date) WHERE s.label IS NOT NULL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, split ORDER BY date DESC) - 1 AS pos,
         count(*) OVER (PARTITION BY symbol, split) AS cnt
  FROM r WHERE split IS NOT NULL)"""

TUMBLING_WINDOWS_SQL = f"""
WITH {_WINDOW_ROWS}
SELECT symbol, split, min(date) AS start_date, max(date) AS end_date, arg_max(label, date) AS label,
       list(v ORDER BY date) AS x
FROM n WHERE pos < cnt - cnt % 30 GROUP BY symbol, split, pos // 30
"""

BUILD_DATASET_SQL = f"""
WITH {_WINDOW_ROWS}, e AS ({ELIGIBLE_SYMBOLS_SQL}), {USABLE_LISTINGS_CTE}
SELECT symbol, split, min(date) AS start_date, max(date) AS end_date,
       arg_max({labels_list_sql()}, date) AS labels, list(v ORDER BY date) AS x
FROM n WHERE pos < cnt - cnt % 30
  AND symbol IN (SELECT symbol FROM e WHERE eligible) AND symbol IN (SELECT symbol FROM usable)
GROUP BY symbol, split, pos // 30
"""

SAMPLE_COUNTS_SQL = f"""
SELECT split, symbol, count(*) AS n_windows FROM ({BUILD_DATASET_SQL}) GROUP BY ALL
"""

SLIDING_WINDOWS_SQL = f"""
WITH s AS ({SCALED_ROWS_SQL}),
w AS (
  SELECT symbol, date, label,
    list({_VEC}) OVER f AS x, first(date) OVER f AS start_date, count(*) OVER f AS n
  FROM s WHERE label IS NOT NULL
  WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT symbol, start_date, date AS end_date, label, x FROM w WHERE n = 30
"""

LATEST_WINDOW_SQL = f"""
WITH s AS ({SCALED_ROWS_SQL}),
t AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS k FROM s)
SELECT symbol, max(date) AS end_date, arg_max(price, date) AS last_price,
  list(date ORDER BY date) AS dates, list(price ORDER BY date) AS prices, list({_VEC} ORDER BY date) AS x
FROM t WHERE k <= 30 GROUP BY symbol HAVING count(*) = 30
"""
