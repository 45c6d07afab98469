"""Forward-looking labels: does the forward weighted average clear a price-change threshold?

Differences are rounded to 9 decimals (half up) before their sign is tested,
so an exact tie is 0 whatever the floating-point path that produced it. The
rounded difference is positive exactly when the difference is at least half
a unit of the ninth decimal (5e-10), and negative exactly when it is at most
-5e-10, so the labels compare against those bounds: Spark rounds a double
through an arbitrary-precision decimal, which costs far more than a compare
when every bar is labelled for every threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.config import THRESHOLDS

# Half a unit of the ninth decimal: the smallest difference that rounds away from zero.
HALF_NANO = 5e-10


def threshold_label(future: Column, price: Column, k: float, compat: bool = False) -> Column:
    """1 when the forward average clears threshold k (percent), else 0; NULL without a future.

    k = 0: future > price. k > 0: future > price * (1 + k/100). k < 0:
    future < price * (1 + k/100). compat reproduces the legacy behaviour: for
    k < 0 it tests future < price * (1 - k/100), and a missing future gives 0.
    """
    if k == 0:
        cond = (future - price) >= F.lit(HALF_NANO)
    elif k > 0:
        cond = (future - price * F.lit(1.0 + k / 100.0)) >= F.lit(HALF_NANO)
    else:
        factor = 1.0 - k / 100.0 if compat else 1.0 + k / 100.0
        cond = (future - price * F.lit(factor)) <= F.lit(-HALF_NANO)
    label = cond.cast("int")
    return F.coalesce(label, F.lit(0)) if compat else label


def label_array(future: Column, price: Column, thresholds: tuple[float, ...] = THRESHOLDS,
                compat: bool = False) -> Column:
    """Labels for every threshold, in the given order, as array<int>."""
    return F.array(*[threshold_label(future, price, k, compat) for k in thresholds])


def stack_thresholds(labels: Column, thresholds: tuple[float, ...] = THRESHOLDS) -> Column:
    """array<int> of labels to an array of (threshold, label) structs, for explode."""
    return F.arrays_zip(F.array(*[F.lit(float(k)) for k in thresholds]).alias("threshold"),
                        labels.alias("label"))
