"""The block-based 52-week range equals a direct sliding-frame max/min on any series."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tickwise.operators import indicators as ind

SCHEMA = StructType([StructField("symbol", StringType()), StructField("date", IntegerType()),
                     StructField("adjusted_close", DoubleType())])


def _series(seed: int) -> list[tuple]:
    """Made-up series: lengths on and around block edges, repeated values and missing prices."""
    rnd = random.Random(seed)
    rows = []
    for i, length in enumerate((1, 3, 4, 7, 8, 9, 20, 41)):
        for d in range(length):
            value = None if rnd.random() < 0.1 else float(rnd.choice([1, 2, 2, 3, rnd.randint(-50, 50)]))
            rows.append((f"S{i}", d, value))
    return rows


@pytest.mark.parametrize("n", [1, 2, 4, 8])
def test_block_range_matches_sliding_frame(spark, n):
    df = ind.with_row_number(spark.createDataFrame(_series(n), SCHEMA))
    frame = ind.by_date().rowsBetween(-n, -1)
    ready = F.col("rn") >= n + 1
    want = df.select("symbol", "date",
                     F.when(ready, F.max("adjusted_close").over(frame)).alias("high_52w"),
                     F.when(ready, F.min("adjusted_close").over(frame)).alias("low_52w"))
    got = ind.with_range_high_low(df, n).select("symbol", "date", "high_52w", "low_52w")
    assert sorted(got.collect()) == sorted(want.collect())
