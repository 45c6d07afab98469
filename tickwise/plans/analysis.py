"""Market studies over the clean history: breakouts and RSI zones against the forward average,
and price reactions to earnings reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import ELIGIBILITY, INDICATORS, SPLIT_DATE
from tickwise.operators import indicators as ind
from tickwise.operators import periods
from tickwise.plans.indicators import RANGE_52W_SQL, RSI_SQL, rsi_zone
from tickwise.plans.features import ELIGIBLE_SYMBOLS_SQL, _R, _future_sql
from tickwise.sources.bars import CLEAN_HISTORY_SQL, load_clean_history
from tickwise.sources.fundamentals import SCAN_QUARTERLY_EARNINGS_SQL, scan_quarterly_earnings


def breakout_follow_through(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE,
                            lookahead: int = 30) -> DataFrame:
    """For each liquid symbol: closes above the 52-week high, and how often the forward average rose.

    The gate and the breakout counts are one aggregate per symbol over one
    window pass; symbols without a breakout are kept with a NULL rate.
    """
    h = ind.with_row_number(load_clean_history(spark, data_dir))
    rows = ind.with_range_high_low(h, INDICATORS.range_period).withColumn("fa", ind.future_average(lookahead))
    p, hi, fa = F.col("adjusted_close"), F.col("high_52w"), F.col("fa")
    breakout = hi.isNotNull() & (p > hi)
    train = F.col("date") <= periods.split_day(split)
    agg = rows.groupBy("symbol").agg(
        F.count_if(train).alias("n_train"),
        F.sum(F.when(train, F.coalesce(F.col("volume"), F.lit(0))).otherwise(0)).alias("v_train"),
        F.count_if(breakout).alias("breakouts"),
        F.count_if(breakout & fa.isNotNull() & (fa > p)).alias("followed"),
        F.count_if(breakout & fa.isNotNull()).alias("with_future"),
    )
    liquid = (F.col("n_train") > ELIGIBILITY.min_rows) & (
        F.col("v_train") > ELIGIBILITY.min_mean_volume * F.col("n_train"))
    return agg.filter(liquid).select(
        "symbol", F.col("breakouts").cast("bigint"), F.col("followed").cast("bigint"),
        F.when(F.col("with_future") > 0, F.col("followed") / F.col("with_future")).alias("rate"))


def rsi_zone_outcomes(spark: SparkSession, data_dir: str, lookahead: int = 30) -> DataFrame:
    """Per symbol and RSI zone: bars, bars followed by a higher forward average, mean change."""
    h = ind.with_row_number(load_clean_history(spark, data_dir)).select(
        "symbol", "date", "adjusted_close", "rn")
    rows = ind.with_recursive_indicators(h.withColumn("fa", ind.future_average(lookahead)))
    kept = rows.filter(F.col("rsi").isNotNull() & F.col("fa").isNotNull())
    p, fa = F.col("adjusted_close"), F.col("fa")
    return kept.groupBy("symbol", rsi_zone().alias("zone")).agg(
        F.count("*").alias("n"),
        F.count_if(fa > p).alias("ups"),
        F.avg(fa / p - 1).alias("mean_change"),
    )


def earnings_reaction(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Price reaction to each quarterly earnings report.

    entry is the last close strictly before the report date, exit the close
    `horizon` trading rows after the entry row; reaction = exit / entry - 1
    (NULL when either is missing). The as-of lookup interleaves report events
    with the bars of their symbol in one date-ordered window and carries the
    last bar forward, so no range join is needed; the exit is an equi-join on
    (symbol, row number). A symbol's group holds its trading days plus a few
    reports a year.
    """
    h = ind.with_row_number(load_clean_history(spark, data_dir)).select(
        "symbol", "date", "rn", F.col("adjusted_close").alias("p"))
    reports = scan_quarterly_earnings(spark, data_dir).filter(F.col("date").isNotNull()).select(
        "symbol", "fiscal_date_ending", F.col("date").alias("report_date"), "surprise_percentage")
    bars = h.select("symbol", "date", F.lit(1).alias("kind"), "rn", "p",
                    F.lit(None).cast("date").alias("fiscal_date_ending"),
                    F.lit(None).cast("double").alias("surprise_percentage"))
    events = reports.select("symbol", F.col("report_date").alias("date"), F.lit(0).alias("kind"),
                            F.lit(None).cast("int").alias("rn"), F.lit(None).cast("double").alias("p"),
                            "fiscal_date_ending", "surprise_percentage")
    before = Window.partitionBy("symbol").orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, -1)
    aligned = bars.unionByName(events).select(
        "symbol", "date", "kind", "fiscal_date_ending", "surprise_percentage",
        F.last("rn", ignorenulls=True).over(before).alias("entry_rn"),
        F.last("p", ignorenulls=True).over(before).alias("entry_price"),
        F.last(F.when(F.col("kind") == 1, F.col("date")), ignorenulls=True).over(before).alias("entry_date"),
    ).filter(F.col("kind") == 0)
    exits = h.select("symbol", F.col("rn").alias("exit_rn"), F.col("date").alias("exit_date"),
                     F.col("p").alias("exit_price"))
    joined = aligned.withColumn("exit_rn", F.col("entry_rn") + horizon).join(exits, ["symbol", "exit_rn"], "left")
    return joined.select(
        "symbol", "fiscal_date_ending", F.col("date").alias("report_date"), "surprise_percentage",
        "entry_date", "entry_price", "exit_date", "exit_price",
        (F.col("exit_price") / F.col("entry_price") - 1).alias("reaction"))


BREAKOUT_FOLLOW_THROUGH_SQL = f"""
WITH {_R}, f AS ({_future_sql(30)}), g AS ({RANGE_52W_SQL}), e AS ({ELIGIBLE_SYMBOLS_SQL})
SELECT e.symbol,
  CAST(count(*) FILTER (WHERE g.high_52w IS NOT NULL AND f.p > g.high_52w) AS BIGINT) AS breakouts,
  CAST(count(*) FILTER (WHERE g.high_52w IS NOT NULL AND f.p > g.high_52w AND f.fa > f.p) AS BIGINT) AS followed,
  count(*) FILTER (WHERE g.high_52w IS NOT NULL AND f.p > g.high_52w AND f.fa > f.p)
    / nullif(count(*) FILTER (WHERE g.high_52w IS NOT NULL AND f.p > g.high_52w AND f.fa IS NOT NULL), 0) AS rate
FROM e JOIN f ON f.symbol = e.symbol JOIN g ON g.symbol = f.symbol AND g.date = f.date
WHERE e.eligible GROUP BY e.symbol
"""

RSI_ZONE_OUTCOMES_SQL = f"""
WITH {_R}, f AS ({_future_sql(30)}), x AS ({RSI_SQL})
SELECT f.symbol,
  CASE WHEN x.rsi > 70 THEN 'overbought' WHEN x.rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone,
  count(*) AS n, count(*) FILTER (WHERE f.fa > f.p) AS ups, avg(f.fa / f.p - 1) AS mean_change
FROM f JOIN x USING (symbol, date)
WHERE x.rsi IS NOT NULL AND f.fa IS NOT NULL GROUP BY ALL
"""

EARNINGS_REACTION_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
r AS (SELECT symbol, date, adjusted_close AS p, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM h),
q AS (SELECT * FROM ({SCAN_QUARTERLY_EARNINGS_SQL}) WHERE date IS NOT NULL),
e AS (
  SELECT q.symbol, q.fiscal_date_ending, q.date AS report_date, q.surprise_percentage,
         r.date AS entry_date, r.p AS entry_price, r.rn AS entry_rn
  FROM q ASOF LEFT JOIN r ON q.symbol = r.symbol AND q.date > r.date)
SELECT e.symbol, e.fiscal_date_ending, e.report_date, e.surprise_percentage, e.entry_date, e.entry_price,
       x.date AS exit_date, x.p AS exit_price, x.p / e.entry_price - 1 AS reaction
FROM e LEFT JOIN r x ON x.symbol = e.symbol AND x.rn = e.entry_rn + 5
"""
