"""Labels equal the sign of the difference rounded to nine decimals, right at the rounding edges."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwise.operators.indicators import PRICE, future_average
from tickwise.operators.labels import threshold_label

SCHEMA = StructType([StructField("future", DoubleType()), StructField("price", DoubleType())])


def _edge_rows() -> list[tuple]:
    """Differences on, just above and just below the half-unit edges, plus ties, NaN and NULL."""
    rows = [(None, 10.0), (float("nan"), 10.0), (10.0, 10.0), (0.1 + 0.2, 0.3), (float("inf"), 1.0)]
    for edge in (5e-10, -5e-10, 1.5e-9, -1.5e-9):
        x = edge
        for _ in range(3):
            x = math.nextafter(x, -math.inf)
        for _ in range(7):
            rows.append((x, 0.0))
            x = math.nextafter(x, math.inf)
    for price in (1.0, 37.25, 1234.5):
        for k in (1.0, -1.0, 3.0, -3.0, 10.0, -10.0):
            tie = price * (1.0 + k / 100.0)
            rows += [(tie, price), (tie + 5e-10, price), (tie - 5e-10, price), (tie + 1e-9, price)]
    return rows


def test_labels_match_rounded_sign(spark):
    df = spark.createDataFrame(_edge_rows(), SCHEMA)
    fut, p = F.col("future"), F.col("price")
    for k in (0.0, 1.0, -1.0, 3.0, -3.0, 10.0, -10.0):
        for compat in (False, True):
            if k == 0:
                want = (F.round(fut - p, 9) > 0).cast("int")
            elif k > 0:
                want = (F.round(fut - p * F.lit(1.0 + k / 100.0), 9) > 0).cast("int")
            else:
                factor = 1.0 - k / 100.0 if compat else 1.0 + k / 100.0
                want = (F.round(fut - p * F.lit(factor), 9) < 0).cast("int")
            if compat:
                want = F.coalesce(want, F.lit(0))
            got = threshold_label(fut, p, k, compat)
            assert df.filter(~got.eqNullSafe(want)).count() == 0, (k, compat)


def test_ties_late_in_long_series_give_no_rise(spark):
    """Flat series, and series that step up by 1% once, in 3,000 rows at low and high prices."""
    parts = []
    for price in (50.0, 12000.37, 450000.1):
        for step in (1.0, 1.01):
            parts += [(f"{price}-{step}", i, i, price * (step if i > 1500 else 1.0)) for i in range(1, 3001)]
    bars = spark.createDataFrame(parts, f"symbol string, date int, rn int, {PRICE} double")
    for lookahead in (30, 60, 120):
        future = bars.withColumn("future", future_average(lookahead))
        flat = future.filter(F.col("symbol").endswith("-1.0"))
        assert flat.filter(threshold_label(F.col("future"), F.col(PRICE), 0) == 1).count() == 0
        at_step = future.filter(F.col("symbol").endswith("-1.01") & (F.col("rn") == 1500))
        assert at_step.filter(threshold_label(F.col("future"), F.col(PRICE), 1) == 0).count() == 3
