"""Per-symbol feature scaling, fitted on training rows and reused everywhere else.

Two equivalent forms. fit_scalers is a partial aggregate per symbol (a few
numbers per feature), for publishing the statistics. with_fitted_scalers
computes the same statistics as whole-series window aggregates on rows that
are already partitioned by symbol, so scaling needs neither a second pass over
the input nor a join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import FEATURES, MINMAX_FEATURES, STANDARD_FEATURES


def fit_scalers(rows: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Wide statistics per key: center and scale of every feature, and n_rows.

    standard features: center = mean, scale = population standard deviation.
    minmax features: center = minimum, scale = maximum - minimum.
    """
    aggs = [F.count("*").alias("n_rows")]
    for f in STANDARD_FEATURES:
        aggs += [F.avg(f).alias(f"{f}__center"), F.stddev_pop(f).alias(f"{f}__scale")]
    for f in MINMAX_FEATURES:
        aggs += [F.min(f).alias(f"{f}__center"), (F.max(f) - F.min(f)).alias(f"{f}__scale")]
    return rows.groupBy(*keys).agg(*aggs)


def stats_long(wide: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """One row per key and feature: feature, kind, center, scale, n_rows."""
    entries = [
        F.struct(F.lit(f).alias("feature"),
                 F.lit("standard" if f in STANDARD_FEATURES else "minmax").alias("kind"),
                 F.col(f"{f}__center").alias("center"), F.col(f"{f}__scale").alias("scale"))
        for f in FEATURES
    ]
    return wide.select(*keys, "n_rows", F.explode(F.array(*entries)).alias("e")).select(
        *keys, "e.feature", "e.kind", "e.center", "e.scale", F.col("n_rows").cast("bigint"))


def scaled(f: str) -> Column:
    """(x - center) / scale, with a zero scale giving 0."""
    scale = F.col(f"{f}__scale")
    return F.when(scale == 0, F.lit(0.0)).otherwise((F.col(f) - F.col(f"{f}__center")) / scale)


def apply_scalers(rows: DataFrame, wide: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Scale every feature with its key's statistics; keys without statistics drop out."""
    joined = rows.join(wide, list(keys), "inner")
    stat_cols = [c for c in wide.columns if "__" in c] + ["n_rows"]
    return joined.withColumns({f: scaled(f) for f in FEATURES}).drop(*stat_cols)


def with_fitted_scalers(rows: DataFrame, fit: Column, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """rows plus center, scale and fit-row count per key, fitted on the rows where fit holds."""
    w = Window.partitionBy(*keys)
    cols = {"n_rows": F.count_if(fit).over(w)}
    for f in STANDARD_FEATURES:
        x = F.when(fit, F.col(f))
        cols[f"{f}__center"] = F.avg(x).over(w)
        cols[f"{f}__scale"] = F.stddev_pop(x).over(w)
    for f in MINMAX_FEATURES:
        x = F.when(fit, F.col(f))
        cols[f"{f}__center"] = F.min(x).over(w)
        cols[f"{f}__scale"] = F.max(x).over(w) - F.min(x).over(w)
    return rows.withColumns(cols)


def scale_in_place(rows: DataFrame) -> DataFrame:
    """Replace every feature by its scaled value using the statistics columns, then drop them."""
    stat_cols = [c for c in rows.columns if "__" in c] + ["n_rows"]
    return rows.withColumns({f: scaled(f) for f in FEATURES}).drop(*stat_cols)
