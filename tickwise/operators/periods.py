"""Train/test periods and the liquidity gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.config import ELIGIBILITY, SPLIT_DATE, EligibilityRule


def split_day(split: str = SPLIT_DATE) -> Column:
    return F.lit(split).cast("date")


def period_of(split: str = SPLIT_DATE) -> Column:
    """'train' when date <= split, 'test' when date > split; the split day is train only."""
    return F.when(F.col("date") <= split_day(split), F.lit("train")).otherwise(F.lit("test"))


def periods_compat(split: str = SPLIT_DATE) -> Column:
    """Sides of a row where the split day lands in both: array of 'train' and/or 'test'."""
    d = F.col("date")
    return F.array_compact(F.array(
        F.when(d <= split_day(split), F.lit("train")),
        F.when(d >= split_day(split), F.lit("test")),
    ))


def _eligible(n_rows: Column, volume_sum: Column, rule: EligibilityRule) -> Column:
    return (n_rows > rule.min_rows) & (volume_sum > F.lit(rule.min_mean_volume) * n_rows)


def eligibility(h: DataFrame, split: str = SPLIT_DATE, rule: EligibilityRule = ELIGIBILITY) -> DataFrame:
    """Per symbol of h: train rows, their summed raw volume (NULL as 0) and the gate.

    One partial aggregate; symbols without train rows stay with n_rows 0.
    """
    train = F.col("date") <= split_day(split)
    agg = h.groupBy("symbol").agg(
        F.count_if(train).alias("n_rows"),
        F.sum(F.when(train, F.coalesce(F.col("volume"), F.lit(0))).otherwise(F.lit(0))).alias("volume_sum"),
    )
    return agg.select(
        "symbol", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("volume_sum").cast("bigint").alias("volume_sum"),
        _eligible(F.col("n_rows"), F.col("volume_sum"), rule).alias("eligible"),
    )


def eligibility_compat(h: DataFrame, split: str = SPLIT_DATE,
                       rule: EligibilityRule = ELIGIBILITY) -> DataFrame:
    """The gate applied separately to each side, the split day counting on both sides."""
    d = F.col("date")
    vol = F.coalesce(F.col("volume"), F.lit(0))
    agg = h.groupBy("symbol").agg(
        F.count_if(d <= split_day(split)).alias("train_n"),
        F.sum(F.when(d <= split_day(split), vol).otherwise(0)).alias("train_v"),
        F.count_if(d >= split_day(split)).alias("test_n"),
        F.sum(F.when(d >= split_day(split), vol).otherwise(0)).alias("test_v"),
    )
    sides = F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train_n").alias("n"), F.col("train_v").alias("v")),
        F.struct(F.lit("test").alias("split"), F.col("test_n").alias("n"), F.col("test_v").alias("v")),
    ))
    return agg.select("symbol", sides.alias("s")).select(
        "symbol", "s.split", F.col("s.n").cast("bigint").alias("n_rows"),
        F.col("s.v").cast("bigint").alias("volume_sum"),
        _eligible(F.col("s.n"), F.col("s.v"), rule).alias("eligible"),
    )
