"""Daily bars joined with the company and economic figures that were public on each day.

Reports become public on their report date and count from the next day. An
economic figure counts once its period is over. Bars and events of a symbol
are put in one date order and the last event is carried forward, so the as-of
match is one shuffle on symbol and one sort, with no pairing by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.parse import parse_date, parse_number
from tickwise.sources.bars import CLEAN_HISTORY_SQL, load_clean_history
from tickwise.sources.fundamentals import scan_quarterly_earnings
from tickwise.sources.tables import read_table

# Series, its column in the panel, and the months that one of its periods lasts.
MACRO_FIGURES = (("real_gdp_quarterly", "real_gdp", 3), ("consumer_sentiment", "consumer_sentiment", 1))


def quarterly_reports(earnings: DataFrame, statements: DataFrame) -> DataFrame:
    """Per symbol and report date the newest fiscal quarter: figures with revenue and equity.

    earnings are typed quarterly rows; repeated ones count once. Figures not found are NULL.
    """
    figures = F.struct("fiscal_date_ending", "reported_eps", "surprise_percentage")
    reports = earnings.filter(F.col("date").isNotNull()).groupBy("symbol", "date").agg(
        F.max(figures).alias("r")).select("symbol", "date", "r.*")

    def item(statement: str, name: str):
        return F.max(F.when(F.col("statement") == statement, parse_number(F.col("items")[name])))

    amounts = statements.filter(F.col("period") == "quarterly").groupBy(
        "symbol", parse_date("fiscal_date_ending").alias("fiscal_date_ending")).agg(
        item("income_statement", "totalRevenue").alias("total_revenue"),
        item("balance_sheet", "totalShareholderEquity").alias("total_equity"))
    return reports.join(amounts, ["symbol", "fiscal_date_ending"], "left")


def economy_by_day(days: DataFrame, macro: DataFrame) -> DataFrame:
    """Each date of days with the latest figure of every series whose period is over.

    Both inputs are bounded by the calendar.
    """
    known = None
    for series, name, months in MACRO_FIGURES:
        value = parse_number("value")
        rows = macro.filter((F.col("series") == series) & value.isNotNull()).select(
            F.lit(name).alias("name"), F.add_months(parse_date("date"), months).alias("date"),
            value.alias("value"), F.lit(False).alias("is_day"))
        known = rows if known is None else known.unionByName(rows)
    names = F.array(*[F.lit(name) for _, name, _ in MACRO_FIGURES])
    asked = days.select(F.explode(names).alias("name"), "date", F.lit(None).cast("double").alias("value"),
                        F.lit(True).alias("is_day"))
    so_far = Window.partitionBy("name").orderBy("date", "is_day")
    filled = known.filter(F.col("date").isNotNull()).unionByName(asked).withColumn(
        "value", F.last("value", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    return filled.filter("is_day").groupBy("date").agg(
        *[F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for _, name, _ in MACRO_FIGURES])


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily bar with the newest report and economic figures already public that day."""
    bars = load_clean_history(spark, data_dir).select("symbol", "date", "adjusted_close")
    reports = quarterly_reports(scan_quarterly_earnings(spark, data_dir),
                                read_table(spark, data_dir, "financial_statements"))
    fields = ("fiscal_date_ending", "reported_eps", "surprise_percentage", "total_revenue", "total_equity")
    events = reports.select("symbol", "date", F.struct(*fields).alias("report"), F.lit(True).alias("is_report"))
    # On its own date a report sorts after the bar, so the bar does not see it yet.
    so_far = Window.partitionBy("symbol").orderBy("date", "is_report").rowsBetween(Window.unboundedPreceding, 0)
    matched = bars.withColumn("is_report", F.lit(False)).unionByName(events, allowMissingColumns=True).withColumn(
        "report", F.last("report", ignorenulls=True).over(so_far)).filter(~F.col("is_report"))
    economy = economy_by_day(bars.select("date").distinct(), read_table(spark, data_dir, "macro_series"))
    return matched.join(economy, "date", "left").select(
        "symbol", "date", "adjusted_close", *[F.col("report")[c].alias(c) for c in fields],
        *[name for _, name, _ in MACRO_FIGURES])


# DuckDB statement over the landed tables.
POINT_IN_TIME_PANEL_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
e AS (
  SELECT DISTINCT symbol, TRY_CAST(fiscal_date_ending AS DATE) AS fiscal_date_ending,
    TRY_CAST(reported_date AS DATE) AS reported, TRY_CAST(reported_eps AS DOUBLE) AS reported_eps,
    TRY_CAST(surprise_percentage AS DOUBLE) AS surprise_percentage
  FROM earnings WHERE period = 'quarterly'),
r AS (
  SELECT * FROM e WHERE reported IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, reported ORDER BY fiscal_date_ending DESC NULLS LAST) = 1),
f AS (
  SELECT symbol, TRY_CAST(fiscal_date_ending AS DATE) AS fiscal_date_ending,
    max(TRY_CAST(items['totalRevenue'] AS DOUBLE)) FILTER (WHERE statement = 'income_statement') AS total_revenue,
    max(TRY_CAST(items['totalShareholderEquity'] AS DOUBLE)) FILTER (WHERE statement = 'balance_sheet') AS total_equity
  FROM financial_statements WHERE period = 'quarterly' GROUP BY ALL),
g AS (
  SELECT TRY_CAST(date AS DATE) + INTERVAL 3 MONTH AS known, TRY_CAST(value AS DOUBLE) AS real_gdp
  FROM macro_series WHERE series = 'real_gdp_quarterly' AND TRY_CAST(value AS DOUBLE) IS NOT NULL),
c AS (
  SELECT TRY_CAST(date AS DATE) + INTERVAL 1 MONTH AS known, TRY_CAST(value AS DOUBLE) AS consumer_sentiment
  FROM macro_series WHERE series = 'consumer_sentiment' AND TRY_CAST(value AS DOUBLE) IS NOT NULL)
SELECT h.symbol, h.date, h.adjusted_close, r.fiscal_date_ending, r.reported_eps, r.surprise_percentage,
  f.total_revenue, f.total_equity, g.real_gdp, c.consumer_sentiment
FROM h ASOF LEFT JOIN r ON h.symbol = r.symbol AND h.date > r.reported
LEFT JOIN f ON f.symbol = r.symbol AND f.fiscal_date_ending = r.fiscal_date_ending
ASOF LEFT JOIN g ON h.date >= g.known ASOF LEFT JOIN c ON h.date >= c.known
"""
