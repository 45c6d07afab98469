"""The sixteen model features, forward averages and horizon dates in one pass.

Order of work per symbol: the grouped pass for the recursive indicators over the
landed columns, then one window pass for the rolling indicators, the forward
averages and the horizon dates. Whatever is computed per series later reuses the
partitioning of that window pass. Volume becomes volume + 1 only after the weighted average used
the raw column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.config import FEATURES, INDICATORS, IndicatorSettings
from tickwise.operators import indicators as ind

INPUT_COLUMNS = ("symbol", "date", "open", "high", "low", "adjusted_close", "volume")


def all_present(cols: tuple[str, ...] = FEATURES) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def raw_features(h: DataFrame, lookaheads: tuple[int, ...] = (30,),
                 settings: IndicatorSettings = INDICATORS,
                 keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """h plus the sixteen unscaled features, price, rn, fa_L and ahead_L per horizon.

    price is the unscaled adjusted close; fa_L the forward weighted average over
    L rows; ahead_L the date of the L-th next row; complete is true when all
    sixteen features are present; raw_volume keeps the landed volume.
    """
    extra: dict[str, Column] = {}
    for L in lookaheads:
        extra[f"fa_{L}"] = ind.future_average(L, keys=keys)
        extra[f"ahead_{L}"] = ind.date_ahead(L, keys)
    base = h.select(*dict.fromkeys(keys + INPUT_COLUMNS))
    df = ind.with_all_indicators(base, settings, keys, extra)
    return df.withColumns({
        "price": F.col("adjusted_close"),
        "raw_volume": F.col("volume"),
        "volume": F.col("volume").cast("double") + F.lit(1.0),
    }).withColumn("complete", all_present())
