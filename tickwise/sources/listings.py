"""Listing universe, index members and symbol requests.

A request is a list of symbols; each is resolved against the listing
universe. A listing is usable when it is active, its symbol does not end in a
digit (warrants, units) and its IPO date is a real date before the cutoff.
The request list and the universe are both as long as the tradable market,
so joins on symbol are left to Spark's size-checked broadcast choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import IPO_CUTOFF, SPLIT_DATE
from tickwise.functions.parse import ends_in_digit, parse_date, squeeze_symbol, trim_text
from tickwise.operators import periods
from tickwise.sources import store
from tickwise.sources.bars import CLEAN_HISTORY_SQL, load_clean_history
from tickwise.sources.tables import read_table


def typed_listings(listings: DataFrame) -> DataFrame:
    """One row per listing entry: trimmed text, parsed dates and an active flag."""
    return listings.select(
        trim_text("symbol").alias("symbol"), trim_text("name").alias("name"), "exchange", "asset_type",
        parse_date("ipo_date").alias("ipo_date"), parse_date("delisting_date").alias("delisting_date"),
        (F.col("status") == "Active").alias("active"), "as_of",
    )


def usable_listings(listings: DataFrame, ipo_cutoff: str = IPO_CUTOFF) -> DataFrame:
    """Active, well-formed listings with an IPO before the cutoff, one per symbol.

    When several qualify, the one with the latest IPO date decides.
    """
    t = typed_listings(listings)
    ok = t.filter(
        F.col("active") & ~ends_in_digit("symbol")
        & F.col("ipo_date").isNotNull() & (F.col("ipo_date") < F.lit(ipo_cutoff).cast("date"))
    )
    return ok.groupBy("symbol").agg(F.max_by("asset_type", "ipo_date").alias("asset_type"))


def request_symbols(constituents: DataFrame) -> DataFrame:
    """Distinct requested symbols: white space removed, upper-cased."""
    return constituents.select(squeeze_symbol("symbol").alias("symbol")).distinct()


def resolve(request: DataFrame, listings: DataFrame) -> DataFrame:
    """known, asset class ('stock' or 'etf') and the reason a symbol is unknown."""
    usable = usable_listings(listings)
    joined = request.join(usable, "symbol", "left")
    known = F.col("asset_type").isNotNull()
    return joined.select(
        "symbol", known.alias("known"),
        F.when(~known, F.lit(None).cast("string"))
        .when(F.col("asset_type") == "Stock", "stock").otherwise("etf").alias("asset_class"),
        F.when(known, F.lit(None).cast("string"))
        .when(ends_in_digit("symbol"), "digit_suffix").otherwise("not_listed").alias("reason"),
    )


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing snapshot typed: dates parsed, text trimmed, every entry kept."""
    return typed_listings(read_table(spark, data_dir, "listings"))


def scan_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index member as a request entry: symbol squeezed and upper-cased, text trimmed."""
    c = read_table(spark, data_dir, "constituents")
    return c.select(squeeze_symbol("symbol").alias("symbol"), trim_text("name").alias("name"),
                    trim_text("sector").alias("sector"))


def resolved_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index members resolved against the listing universe."""
    request = request_symbols(read_table(spark, data_dir, "constituents"))
    return resolve(request, read_table(spark, data_dir, "listings"))


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the index member request and report how many symbols were requested and found.

    The counts are written as a new version of the table request_counts.
    """
    resolved = resolved_members(spark, data_dir)
    counts = resolved.agg(F.count("*").alias("requested"), F.count_if("known").alias("found"))
    store.write_version(counts, store.table_root(spark, "request_counts"))
    return resolved


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested symbols that are malformed or have no usable listing."""
    listings = read_table(spark, data_dir, "listings")
    resolved = resolved_members(spark, data_dir).filter(~F.col("known"))
    any_listing = typed_listings(listings).select("symbol").distinct().withColumn("listed_any", F.lit(True))
    return resolved.join(any_listing, "symbol", "left").select(
        "symbol", F.coalesce(F.col("listed_any"), F.lit(False)).alias("listed_any"), "reason")


def request_coverage(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """One row comparing requested, known, unknown, with-history and eligible counts."""
    resolved = resolved_members(spark, data_dir)
    gate = periods.eligibility(load_clean_history(spark, data_dir), split)
    joined = resolved.join(gate, "symbol", "left")
    known = F.col("known")
    return joined.agg(
        F.count("*").alias("requested"),
        F.count_if(known).alias("known"),
        F.count_if(~known).alias("unknown"),
        F.count_if(known & F.col("n_rows").isNotNull()).alias("with_history"),
        F.count_if(known & F.coalesce(F.col("eligible"), F.lit(False))).alias("eligible"),
    )


# DuckDB statements over the landed tables.
_REQUEST = "req AS (SELECT DISTINCT upper(regexp_replace(symbol, '\\s+', '', 'g')) AS symbol FROM constituents)"
USABLE_LISTINGS_CTE = """usable AS (
  SELECT trim(symbol) AS symbol, arg_max(asset_type, TRY_CAST(ipo_date AS DATE)) AS asset_type
  FROM listings
  WHERE status = 'Active' AND NOT regexp_matches(trim(symbol), '[0-9]$')
    AND regexp_full_match(ipo_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(ipo_date AS DATE) < DATE '2021-01-01'
  GROUP BY 1)"""

SCAN_LISTINGS_SQL = """
SELECT trim(symbol) AS symbol, trim(name) AS name, exchange, asset_type,
  CASE WHEN regexp_full_match(ipo_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ipo_date AS DATE) END AS ipo_date,
  CASE WHEN regexp_full_match(delisting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(delisting_date AS DATE) END AS delisting_date,
  status = 'Active' AS active, as_of
FROM listings
"""

SCAN_CONSTITUENTS_SQL = """
SELECT upper(regexp_replace(symbol, '\\s+', '', 'g')) AS symbol, trim(name) AS name, trim(sector) AS sector
FROM constituents
"""

RESOLVE_REQUESTS_SQL = f"""
WITH {_REQUEST}, {USABLE_LISTINGS_CTE}
SELECT r.symbol, u.symbol IS NOT NULL AS known,
  CASE WHEN u.symbol IS NULL THEN NULL WHEN u.asset_type = 'Stock' THEN 'stock' ELSE 'etf' END AS asset_class,
  CASE WHEN u.symbol IS NOT NULL THEN NULL WHEN regexp_matches(r.symbol, '[0-9]$') THEN 'digit_suffix'
       ELSE 'not_listed' END AS reason
FROM req r LEFT JOIN usable u USING (symbol)
"""

UNKNOWN_SYMBOLS_SQL = f"""
WITH {_REQUEST}, {USABLE_LISTINGS_CTE}
SELECT r.symbol, r.symbol IN (SELECT trim(symbol) FROM listings) AS listed_any,
  CASE WHEN regexp_matches(r.symbol, '[0-9]$') THEN 'digit_suffix' ELSE 'not_listed' END AS reason
FROM req r WHERE r.symbol NOT IN (SELECT symbol FROM usable)
"""

REQUEST_COVERAGE_SQL = f"""
WITH {_REQUEST}, {USABLE_LISTINGS_CTE}, h AS ({CLEAN_HISTORY_SQL}),
gate AS (
  SELECT symbol, count(*) FILTER (WHERE date <= DATE '2015-01-01') AS n,
         coalesce(sum(coalesce(volume, 0)) FILTER (WHERE date <= DATE '2015-01-01'), 0) AS v
  FROM h GROUP BY symbol)
SELECT CAST(count(*) AS BIGINT) AS requested,
  CAST(count(u.symbol) AS BIGINT) AS known,
  CAST(count(*) - count(u.symbol) AS BIGINT) AS unknown,
  CAST(count(*) FILTER (WHERE u.symbol IS NOT NULL AND g.symbol IS NOT NULL) AS BIGINT) AS with_history,
  CAST(count(*) FILTER (WHERE u.symbol IS NOT NULL AND g.n > 1000 AND g.v > 100 * g.n) AS BIGINT) AS eligible
FROM req r LEFT JOIN usable u USING (symbol) LEFT JOIN gate g ON g.symbol = r.symbol
"""
