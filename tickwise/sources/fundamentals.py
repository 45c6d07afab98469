"""Earnings, financial statements, company profiles and macro series as typed rows.

The vendor sends every number as text; 'None', '.' and other non-numbers
become NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parse import parse_date, parse_integer, parse_number
from tickwise.sources.tables import read_table


def _earnings(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    return read_table(spark, data_dir, "earnings").filter(F.col("period") == period)


def scan_annual_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual earnings per share, one row per symbol and fiscal year end."""
    rows = _earnings(spark, data_dir, "annual").select(
        "symbol", parse_date("fiscal_date_ending").alias("fiscal_date_ending"),
        parse_number("reported_eps").alias("reported_eps"))
    return rows.distinct()


def scan_quarterly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly earnings with estimates and surprises, dated by the report date."""
    rows = _earnings(spark, data_dir, "quarterly").select(
        "symbol", parse_date("fiscal_date_ending").alias("fiscal_date_ending"),
        parse_date("reported_date").alias("date"),
        *[parse_number(c).alias(c) for c in ("reported_eps", "estimated_eps", "surprise",
                                             "surprise_percentage")])
    return rows.distinct()


def statement_items(statements: DataFrame, statement: str) -> DataFrame:
    """One typed row per report and line item of one statement kind."""
    rows = statements.filter(F.col("statement") == statement)
    return rows.select(
        "symbol", "period", parse_date("fiscal_date_ending").alias("fiscal_date_ending"),
        "reported_currency", F.explode("items").alias("item", "text"),
    ).select("symbol", "period", "fiscal_date_ending", "reported_currency", "item",
             parse_number("text").alias("amount"))


def scan_income_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income statements flattened to one typed row per report line item."""
    return statement_items(read_table(spark, data_dir, "financial_statements"), "income_statement")


def scan_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance sheets flattened to one typed row per report line item."""
    return statement_items(read_table(spark, data_dir, "financial_statements"), "balance_sheet")


def scan_company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company profiles as typed columns; sector title-cased, description kept whole."""
    p = read_table(spark, data_dir, "company_profiles").filter(F.size("attributes") > 0)
    a = F.col("attributes")
    return p.select(
        "symbol", a["Name"].alias("name"), F.initcap(a["Sector"]).alias("sector"),
        a["Exchange"].alias("exchange"), a["Currency"].alias("currency"), a["Country"].alias("country"),
        parse_integer(a["SharesOutstanding"]).alias("shares_outstanding"),
        parse_integer(a["MarketCapitalization"]).alias("market_cap"),
        parse_number(a["PERatio"]).alias("pe_ratio"),
        parse_number(a["DividendYield"]).alias("dividend_yield"),
        a["Description"].alias("description"),
    )


def scan_real_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real GDP, quarterly and annual, as dated numbers."""
    m = read_table(spark, data_dir, "macro_series").filter(
        F.col("series").isin("real_gdp_quarterly", "real_gdp_annual"))
    return m.select(F.regexp_extract("series", "^real_gdp_(.*)$", 1).alias("interval"),
                    parse_date("date").alias("date"), parse_number("value").alias("gdp"))


def scan_consumer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly consumer sentiment series as dated numbers."""
    m = read_table(spark, data_dir, "macro_series").filter(F.col("series") == "consumer_sentiment")
    return m.select(parse_date("date").alias("date"), parse_number("value").alias("consumer_sentiment"))


# DuckDB statements over the landed tables. Numbers follow the same rule as
# parse_number: plain decimal or scientific text, anything else is NULL.
_NUM = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_DATE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}) AS BIGINT) END"


def _dt(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DATE}) THEN TRY_CAST({c} AS DATE) END"


SCAN_ANNUAL_EARNINGS_SQL = f"""
SELECT DISTINCT symbol, {_dt('fiscal_date_ending')} AS fiscal_date_ending, {_num('reported_eps')} AS reported_eps
FROM earnings WHERE period = 'annual'
"""

SCAN_QUARTERLY_EARNINGS_SQL = f"""
SELECT DISTINCT symbol, {_dt('fiscal_date_ending')} AS fiscal_date_ending, {_dt('reported_date')} AS date,
  {_num('reported_eps')} AS reported_eps, {_num('estimated_eps')} AS estimated_eps,
  {_num('surprise')} AS surprise, {_num('surprise_percentage')} AS surprise_percentage
FROM earnings WHERE period = 'quarterly'
"""


def _statement_sql(kind: str) -> str:
    return f"""
SELECT symbol, period, {_dt('fiscal_date_ending')} AS fiscal_date_ending, reported_currency,
  e.key AS item, {_num('e.value')} AS amount
FROM (SELECT *, unnest(map_entries(items)) AS e FROM financial_statements WHERE statement = '{kind}')
"""


SCAN_INCOME_STATEMENTS_SQL = _statement_sql("income_statement")
SCAN_BALANCE_SHEETS_SQL = _statement_sql("balance_sheet")

SCAN_COMPANY_OVERVIEW_SQL = f"""
SELECT symbol, attributes['Name'] AS name,
  array_to_string(list_transform(string_split(attributes['Sector'], ' '),
    lambda w: upper(w[1]) || lower(w[2:])), ' ') AS sector,
  attributes['Exchange'] AS exchange, attributes['Currency'] AS currency, attributes['Country'] AS country,
  {_int("attributes['SharesOutstanding']")} AS shares_outstanding,
  {_int("attributes['MarketCapitalization']")} AS market_cap,
  {_num("attributes['PERatio']")} AS pe_ratio, {_num("attributes['DividendYield']")} AS dividend_yield,
  attributes['Description'] AS description
FROM company_profiles WHERE cardinality(attributes) > 0
"""

SCAN_REAL_GDP_SQL = f"""
SELECT regexp_extract(series, '^real_gdp_(.*)$', 1) AS interval, {_dt('date')} AS date, {_num('value')} AS gdp
FROM macro_series WHERE series IN ('real_gdp_quarterly', 'real_gdp_annual')
"""

SCAN_CONSUMER_SENTIMENT_SQL = f"""
SELECT {_dt('date')} AS date, {_num('value')} AS consumer_sentiment
FROM macro_series WHERE series = 'consumer_sentiment'
"""
