"""Technical indicators over each symbol's daily history, all symbols at once.

Rows are ordered by date within a symbol and every period counts rows. All
rolling frames share one window specification, so Spark plans them as one
exchange on symbol, one sort and one Window operator. The two recursive
indicators (Wilder RSI, MACD) depend on every earlier row; they are exponential
means that run along the same partitioning, so bars that are stored by symbol
get all their features without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
# The exponential mean of the pandas API on Spark; plain functions have none.
from pyspark.sql.internal import InternalFunction

from tickwise.config import INDICATORS, IndicatorSettings

PRICE = "adjusted_close"


KEYS = ("symbol",)


def by_date(keys: tuple[str, ...] = KEYS):
    """Rows of one series (by default one symbol) in date order."""
    return Window.partitionBy(*keys).orderBy("date")


def _frame(lo: int, hi: int, keys: tuple[str, ...] = KEYS):
    return by_date(keys).rowsBetween(lo, hi)


def _so_far(keys: tuple[str, ...] = KEYS):
    """Rows of one series up to the present one."""
    return by_date(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_row_number(df: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """rn: 1-based position by date within the series."""
    return df.withColumn("rn", F.row_number().over(by_date(keys)))


def with_positions(df: DataFrame) -> DataFrame:
    """rn (1-based, oldest first), pos (0-based, newest first) and n_rows per symbol."""
    return (
        with_row_number(df)
        .withColumn("n_rows", F.count("*").over(Window.partitionBy("symbol")).cast("int"))
        .withColumn("pos", F.col("n_rows") - F.col("rn"))
    )


def weighted_value() -> Column:
    """Volume weight of a bar: volume + 1, so a zero-volume day still weighs."""
    return F.col("volume").cast("double") + F.lit(1.0)


def sma(n: int, price: str = PRICE, keys: tuple[str, ...] = KEYS) -> Column:
    return F.when(F.col("rn") >= n, F.avg(price).over(_frame(1 - n, 0, keys)))


def vwma(n: int, price: str = PRICE, keys: tuple[str, ...] = KEYS) -> Column:
    v = weighted_value()
    frame = _frame(1 - n, 0, keys)
    return F.when(
        (F.col("rn") >= n) & (F.count(v).over(frame) == n),
        F.try_divide(F.sum(F.col(price) * v).over(frame), F.sum(v).over(frame)),
    )


def bollinger_bands(n: int, width: float, price: str = PRICE,
                    keys: tuple[str, ...] = KEYS) -> dict[str, Column]:
    frame = _frame(1 - n, 0, keys)
    ready = F.col("rn") >= n
    mid = F.avg(price).over(frame)
    sd = F.stddev_pop(price).over(frame)
    return {
        "bb_lower": F.when(ready, mid - F.lit(width) * sd),
        "bb_middle": F.when(ready, mid),
        "bb_upper": F.when(ready, mid + F.lit(width) * sd),
    }


def with_range_high_low(df: DataFrame, n: int, price: str = PRICE,
                        keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Adds high_52w and low_52w, the extremes of the previous n rows, today excluded; needs rn.

    A sliding frame makes Spark re-scan all n rows for every row. Instead the
    rows are cut into blocks of n (van Herk / Gil-Werman): a frame of n rows is
    the tail of one block and the head of the next, so its extreme is the
    greater of a running extreme taken from the block's end (read n rows back)
    and one taken from the block's start (read one row back). Extremes are
    exact, so this equals the sliding frame at O(1) work per row; the block
    windows keep the partitioning on the series keys, adding sorts but no
    exchange.
    """
    block = Window.partitionBy(*keys, "_block")
    head = block.orderBy("rn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tail = block.orderBy(F.col("rn").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumn("_block", F.floor((F.col("rn") - 1) / n)).withColumns({
        "_hi_head": F.max(price).over(head), "_lo_head": F.min(price).over(head),
        "_hi_tail": F.max(price).over(tail), "_lo_tail": F.min(price).over(tail),
    })
    w = by_date(keys)
    ready = F.col("rn") >= n + 1
    return staged.withColumns({
        "high_52w": F.when(ready, F.greatest(F.lag("_hi_tail", n).over(w), F.lag("_hi_head", 1).over(w))),
        "low_52w": F.when(ready, F.least(F.lag("_lo_tail", n).over(w), F.lag("_lo_head", 1).over(w))),
    }).drop("_block", "_hi_head", "_lo_head", "_hi_tail", "_lo_tail")


def future_average(lookahead: int, price: str = PRICE, keys: tuple[str, ...] = KEYS) -> Column:
    """Linearly weighted mean of the next L prices, today excluded; NULL unless all L exist.

    Row t+j weighs 1 + (j-1)(L/5-1)/(L-1), which times 5(L-1) is the whole number
    5(L-1) + (j-1)(L-5). What is averaged is how far prices lie from today's, so a
    price that stays the same is its own average, to the last bit. The sums take
    frame sums rather than L offset lookups. Prices are summed in two parts:
    multiples of 1/1024, whose products with whole numbers add up exactly, and
    the small rest.
    """
    L = lookahead
    if L < 1:
        raise ValueError("lookahead must be at least 1")
    if L == 1:
        return F.lead(price, 1).over(by_date(keys))
    frame = _frame(1, L, keys)
    total = L * (L - 1) * (L + 5) // 2
    coarse = F.floor(F.col(price) * 1024) / 1024

    def away(part: Column) -> Column:
        s0 = F.sum(part).over(frame)
        s1 = F.sum(F.col("rn") * part).over(frame)
        return F.lit(5.0 * (L - 1)) * s0 + F.lit(L - 5.0) * (s1 - (F.col("rn") + 1) * s0) - F.lit(float(total)) * part

    change = (away(coarse) + away(F.col(price) - coarse)) / F.lit(float(total))
    return F.when(F.count(price).over(frame) == L, F.col(price) + change)


def trailing_average(n: int, price: str = PRICE, keys: tuple[str, ...] = KEYS) -> Column:
    """Weighted mean of the previous n prices: weight n/5 on the oldest down to 1 on yesterday."""
    frame = _frame(-n, -1, keys)
    s0 = F.sum(price).over(frame)
    s1 = F.sum(F.col("rn") * F.col(price)).over(frame)
    slope = (n / 5.0 - 1.0) / (n - 1.0)
    total = n * (n / 5.0 + 1.0) / 2.0
    weighted = s0 + F.lit(slope) * ((F.col("rn") - 1) * s0 - s1)
    return F.when(F.col("rn") >= n + 1, weighted / F.lit(total))


def price_change(price: str = PRICE, keys: tuple[str, ...] = KEYS) -> Column:
    return F.col(price) - F.lag(price, 1).over(by_date(keys))


def date_ahead(n: int, keys: tuple[str, ...] = KEYS) -> Column:
    """Date of the n-th next row of the series, NULL near its end."""
    return F.lead("date", n).over(by_date(keys))


def with_rolling_indicators(h: DataFrame, settings: IndicatorSettings = INDICATORS,
                            keys: tuple[str, ...] = KEYS,
                            extra: dict[str, Column] | None = None) -> DataFrame:
    """Adds rn, sma, vwma, the three bands and the 252-row range in one window pass.

    extra adds more columns over the same window specification (forward
    averages, horizon dates), so they share the exchange and the sort.
    """
    df = with_range_high_low(with_row_number(h, keys), settings.range_period, keys=keys)
    return df.withColumns({
        "sma": sma(settings.sma_period, keys=keys),
        "vwma": vwma(settings.vwma_period, keys=keys),
        **bollinger_bands(settings.bb_period, settings.bb_width, keys=keys),
        **(extra or {}),
    })


RECURSIVE_COLUMNS = ("rsi", "macd", "macd_signal", "macd_hist")


def _smoothed(first: Column, later: Column, n_later: Column, alpha: float, keys: tuple[str, ...]) -> Column:
    """e[0] = first; e[t] = e[t-1] + alpha * (x[t] - e[t-1]) over the later values, which are NULL until they begin.

    Spark's own exponential mean weighs the later values alone; the first one keeps what
    weight is left after n_later of them.
    """
    rest = F.pow(F.lit(1.0 - alpha), n_later)
    mean = InternalFunction.ewm(later, alpha, True).over(_so_far(keys))
    return first * rest + F.coalesce(mean, F.lit(0.0)) * (1 - rest)


def with_recursive_indicators(df: DataFrame, settings: IndicatorSettings = INDICATORS,
                              price: str = PRICE, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Adds rsi, macd, macd_signal and macd_hist, NULL until enough rows stand before a bar.

    RSI is Wilder's, seeded with the plain means of the first gains and losses.
    """
    seed, start, so_far = settings.rsi_period + 1, settings.macd_start, _so_far(keys)
    rn, move = F.col("_rn"), F.col("_move")
    staged = df.withColumns({
        "_rn": F.row_number().over(by_date(keys)),
        "_move": price_change(price, keys),
        # Averages of the way from the first price: a price that never moves has a MACD of exactly 0.
        "_away": F.col(price) - F.first(price).over(so_far),
    })

    def wilder(change: Column) -> Column:
        size = F.when(change > 0, change).otherwise(0.0)
        return _smoothed(F.avg(F.when(rn.between(2, seed), size)).over(so_far), F.when(rn > seed, size),
                         F.greatest(rn - seed, F.lit(0)), 1.0 / settings.rsi_period, keys)

    def price_mean(alpha: float) -> Column:
        return _smoothed(F.lit(0.0), F.when(rn > 1, F.col("_away")), rn - 1, alpha, keys)

    staged = staged.withColumns({
        "_up": wilder(move), "_down": wilder(-move),
        "macd": F.when(rn >= start, price_mean(settings.macd_fast_alpha) - price_mean(settings.macd_slow_alpha)),
    })
    total = F.col("_up") + F.col("_down")
    return staged.withColumns({
        "rsi": F.when((rn >= seed) & (total > 0), 100.0 * F.col("_up") / total),
        "macd_signal": F.when(rn >= start, _smoothed(
            F.first("macd", ignorenulls=True).over(so_far), F.when(rn > start, F.col("macd")),
            F.greatest(rn - start, F.lit(0)), settings.macd_signal_alpha, keys)),
    }).withColumn("macd_hist", F.col("macd") - F.col("macd_signal")).select(*df.columns, *RECURSIVE_COLUMNS)


def with_all_indicators(h: DataFrame, settings: IndicatorSettings = INDICATORS,
                        keys: tuple[str, ...] = KEYS,
                        extra: dict[str, Column] | None = None) -> DataFrame:
    """The eleven indicator features plus rn; all are windows over one partitioning by series."""
    return with_rolling_indicators(with_recursive_indicators(h, settings, keys=keys), settings, keys, extra)
