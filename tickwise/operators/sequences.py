"""Fixed-length sequences of feature rows.

Every window is assembled by a group-by on (series keys, window number), so a
group holds exactly T rows; rows are collected as structs that lead with the
date and then sorted, because collect_list after a shuffle has no order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import FEATURES


def feature_vector(cols: tuple[str, ...] = FEATURES) -> Column:
    """The sixteen features of a row as array<float>, in model order."""
    return F.array(*[F.col(c) for c in cols]).cast("array<float>")


def tumbling(rows: DataFrame, timestep: int, keys: tuple[str, ...] = ("symbol", "split"),
             carry: tuple[str, ...] = ("label",)) -> DataFrame:
    """Non-overlapping windows of T rows anchored at each series' newest row.

    The newest T rows form one window, the T before them the next, and so on;
    the oldest n mod T rows are dropped. x runs oldest row first; every column
    in carry is taken from the newest row.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    numbered = rows.select(
        *keys, "date", feature_vector().alias("v"), *carry,
        (F.row_number().over(newest_first) - 1).alias("pos"),
        F.count("*").over(Window.partitionBy(*keys)).alias("n"),
    )
    full = numbered.filter(F.col("pos") < F.col("n") - F.col("n") % timestep)
    grouped = full.groupBy(*keys, F.floor(F.col("pos") / timestep).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("date", "v"))).alias("rows"),
        *[F.max_by(c, "date").alias(c) for c in carry],
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )
    return grouped.select(*keys, "start_date", "end_date", *carry,
                          F.transform("rows", lambda r: r["v"]).alias("x"))


def tumbling_compat(rows: DataFrame, timestep: int, keys: tuple[str, ...] = ("symbol", "split"),
                    carry: tuple[str, ...] = ("label",)) -> DataFrame:
    """The legacy windows: rows newest first, labelled by each block's oldest row.

    Blocks of T rows are cut from the newest row and the oldest n mod T rows
    are dropped; x runs newest row first and every column in carry comes from
    the block's oldest row, whose date is label_date.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    numbered = rows.select(
        *keys, "date", *carry, feature_vector().alias("v"),
        (F.row_number().over(newest_first) - 1).alias("pos"),
        F.count("*").over(Window.partitionBy(*keys)).alias("n"),
    )
    full = numbered.filter(F.col("pos") < F.col("n") - F.col("n") % timestep)
    grouped = full.groupBy(*keys, F.floor(F.col("pos") / timestep).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("date", "v")), asc=False).alias("rows"),
        *[F.min_by(c, "date").alias(c) for c in carry],
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )
    return grouped.select(*keys, "start_date", "end_date", F.col("start_date").alias("label_date"),
                          *carry, F.transform("rows", lambda r: r["v"]).alias("x"))


def sliding(rows: DataFrame, timestep: int, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Stride-one windows of T rows ending at every row with T-1 earlier rows; oldest first."""
    frame = Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - timestep, 0)
    out = rows.select(
        *keys, "date", "label",
        F.collect_list(feature_vector()).over(frame).alias("x"),
        F.first("date").over(frame).alias("start_date"),
        F.count("*").over(frame).alias("n"),
    )
    return out.filter(F.col("n") == timestep).select(
        *keys, "start_date", F.col("date").alias("end_date"), "label", "x")


def latest(rows: DataFrame, timestep: int, price: str = "price", carry: tuple[str, ...] = ()) -> DataFrame:
    """Each symbol's newest T rows, oldest first; symbols with fewer rows are left out.

    The row_number filter is planned as a per-partition group limit, so only T
    rows per symbol reach the collecting aggregate. carry names per-symbol
    constant columns to keep.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    top = rows.select("symbol", "date", F.col(price).alias("price"), feature_vector().alias("v"), *carry,
                      F.row_number().over(newest_first).alias("k")).filter(F.col("k") <= timestep)
    grouped = top.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("date", "price", "v"))).alias("rows"),
        F.count("*").alias("n"),
        *[F.first(c).alias(c) for c in carry],
    )
    return grouped.filter(F.col("n") == timestep).select(
        "symbol", *carry,
        F.element_at("rows", -1)["date"].alias("end_date"),
        F.element_at("rows", -1)["price"].alias("last_price"),
        F.transform("rows", lambda r: r["date"]).alias("dates"),
        F.transform("rows", lambda r: r["price"]).alias("prices"),
        F.transform("rows", lambda r: r["v"]).alias("x"),
    )
