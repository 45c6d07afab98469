"""Daily price fetches to one clean current history per symbol.

A landed fetch is a symbol's full daily history as of ``fetched_at``. The clean
history keeps only each symbol's newest fetch, collapses repeated landings,
drops dates where the fetch disagrees with itself and drops rows without an
adjusted close.

Scale notes. One symbol may be fetched again and again and hold a large share
of all rows, so nothing here windows over a symbol's raw rows. The newest fetch
time per symbol is a partial (map-side) aggregate that goes to every task, which
drops older fetches as it reads them. Only rows of newest fetches are shuffled,
once, to the bucket of their symbol, where copies are counted.

The rows of the newest fetches are kept in a table bucketed by symbol, from which
every job reads H. It remembers which files it has taken in: a new file is read
once and merged into the buckets of its symbols, and nothing else is touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.sources import buckets, store
from tickwise.sources.tables import SCHEMAS, read_table, table_path

PRICE_FIELDS = ("open", "high", "low", "close", "adjusted_close", "volume",
                "dividend_amount", "split_coefficient")
BAR_COLUMNS_ORDERED = ("symbol", "date", "fetched_at", "open", "high", "low", "close",
                       "adjusted_close", "volume", "dividend_amount", "split_coefficient")


def newest_fetch(bars: DataFrame) -> DataFrame:
    """Rows of each symbol's greatest fetched_at.

    The per-symbol maximum, one small row for each symbol, goes to every task, so
    rows of older fetches are dropped where they are read and never shuffled.
    """
    latest = bars.groupBy("symbol").agg(F.max("fetched_at").alias("fetched_at"))
    return bars.join(F.broadcast(latest), ["symbol", "fetched_at"], "left_semi")


def collapse_fetch(rows: DataFrame) -> DataFrame:
    """One row per (symbol, date) of a single fetch per symbol, with a conflict flag.

    All landings of a date are identical exactly when, for every field, the
    values are all NULL or all non-NULL with min equal to max. These are
    fixed-width hash aggregates, so copies collapse map-side and a date with two
    different rows is flagged without collecting its rows.
    """
    aggs = [F.count("*").alias("n"), F.max("fetched_at").alias("fetched_at")]
    for c in PRICE_FIELDS:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"),
                 F.count(c).alias(f"{c}__n")]
    grouped = rows.groupBy("symbol", "date").agg(*aggs)
    agree = [
        (F.col(f"{c}__n") == 0)
        | ((F.col(f"{c}__n") == F.col("n")) & (F.col(f"{c}__lo") == F.col(f"{c}__hi")))
        for c in PRICE_FIELDS
    ]
    same = agree[0]
    for cond in agree[1:]:
        same = same & cond
    return grouped.select(
        "symbol", "date", "fetched_at", (~same).alias("conflict"),
        *[F.col(f"{c}__lo").alias(c) for c in PRICE_FIELDS],
    )


def clean_history(bars: DataFrame) -> DataFrame:
    """The clean history H: one row per symbol and date of the newest fetch."""
    collapsed = collapse_fetch(newest_fetch(bars))
    return collapsed.filter(~F.col("conflict") & F.col("adjusted_close").isNotNull()).select(
        *BAR_COLUMNS_ORDERED
    )


def snapshot_rows(bars: DataFrame) -> DataFrame:
    """Newest fetch per symbol with repeated landings collapsed, before any rejection.

    Rows are dealt by symbol and date, which serves whatever is then asked of a date.
    """
    return newest_fetch(bars).repartition("symbol", "date").dropDuplicates(list(BAR_COLUMNS_ORDERED))


def _variants() -> dict[str, Column]:
    return {"variants": F.count("*").over(Window.partitionBy("symbol", "date"))}


def landed_rows(bars: DataFrame, parts: int | None = None) -> DataFrame:
    """Distinct rows of each symbol's newest fetch, with repeats, the number of identical copies landed.

    With parts they lie in so many partitions by symbol, and copies are counted there.
    """
    newest = newest_fetch(bars)
    dealt = newest.repartition(parts, "symbol") if parts else newest
    return dealt.groupBy(*BAR_COLUMNS_ORDERED).agg(F.count("*").alias("repeats"))


def distinct_fetch_rows(bars: DataFrame) -> DataFrame:
    """Distinct rows of each symbol's newest fetch, with copy and variant counts.

    repeats is how many identical copies of the row were landed; variants is
    how many different rows the fetch holds for that date. A date conflicts
    exactly when variants > 1, so this one table yields both the quarantine and
    the clean history. Copies collapse in a map-side partial aggregate, and the
    variant count is a window over (symbol, date) rather than an aggregate
    joined back, so it costs one exchange of distinct rows.
    """
    return landed_rows(bars).withColumns(_variants())


def merge_fetches(current: DataFrame, bars: DataFrame) -> DataFrame:
    """``landed_rows`` of all fetches, from those of the earlier ones and newly landed rows.

    A symbol's newer fetch replaces its whole history, an older one changes nothing,
    and more rows of the fetch that is held join those already there.
    """
    both = current.select(*BAR_COLUMNS_ORDERED, "repeats").union(landed_rows(bars)).withColumn(
        "newest", F.max("fetched_at").over(Window.partitionBy("symbol")))
    return both.where(F.col("fetched_at") == F.col("newest")).groupBy(*BAR_COLUMNS_ORDERED).agg(
        F.sum("repeats").alias("repeats"))


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Rejected or flagged rows of distinct_fetch_rows, one per reason."""
    reasons = F.array_compact(F.array(
        F.when(F.col("variants") > 1, F.lit("conflict")),
        F.when(F.col("adjusted_close").isNull(), F.lit("missing_price")),
        F.when(F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()
               | F.col("close").isNull() | F.col("volume").isNull(), F.lit("missing_field")),
        F.when(F.col("high") < F.col("low"), F.lit("inverted_range")),
    ))
    return rows.select(
        "symbol", "date", "fetched_at", F.explode(reasons).alias("reason"), "volume", "repeats"
    )


def kept_rows(rows: DataFrame) -> DataFrame:
    """H from distinct_fetch_rows: dates without a conflict that have an adjusted close."""
    return rows.filter((F.col("variants") == 1) & F.col("adjusted_close").isNotNull()).select(
        *BAR_COLUMNS_ORDERED)


def quarantine(bars: DataFrame) -> DataFrame:
    """Rows of each symbol's newest fetch that landing rejects or flags, one per reason.

    Reasons: conflict (the fetch has two or more different rows for the date;
    each distinct row is listed), missing_price, missing_field, inverted_range.
    repeats is how many identical copies of the row were landed.
    """
    return quarantine_rows(distinct_fetch_rows(bars))


STORED = ", ".join(f"{c} {SCHEMAS['daily_bars'][c].dataType.simpleString()}" for c in BAR_COLUMNS_ORDERED) \
    + ", repeats bigint, variants bigint"
# One task sorts a whole bucket, several times over with all features of its rows, so buckets are small.
BYTES_PER_BUCKET, FEWEST_BUCKETS = 8 << 20, 16


def bars_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the bucketed bars that are built from one landing folder."""
    return store.table_root(spark, f"bars/{store.stable_key(table_path(data_dir, 'daily_bars'))}")


def take_in(spark: SparkSession, root: str, bars: DataFrame, before: buckets.Version | None, size: int = 0,
            files: DataFrame | None = None) -> buckets.Version:
    """Merge landed rows into the bucketed bars under root; reads and rewrites the buckets of their symbols alone."""
    if before is None or not before.folders:
        parts = max(FEWEST_BUCKETS, -(-size // BYTES_PER_BUCKET))
        return buckets.commit(spark, root, landed_rows(bars, parts), None, parts, files, _variants())
    touched = [r[0] for r in bars.select(buckets.bucket_of(F.col("symbol"), before.buckets)).distinct().collect()]
    held = buckets.open_version(spark, before, STORED).where(F.col("bucket").isin(touched))
    return buckets.commit(spark, root, merge_fetches(held, bars), before, before.buckets, files, _variants())


def current_version(spark: SparkSession, data_dir: str) -> buckets.Version:
    """The bucketed bars with every file taken in that has landed.

    If a file that was taken in is gone or has changed, the table is built anew.
    Two jobs may take in files at the same time: the later listing counts, and
    what it lacks is taken in by the next job.
    """
    source, root = table_path(data_dir, "daily_bars"), bars_root(spark, data_dir)
    landed, before = store.landed_files(spark, source), buckets.newest_version(spark, root)
    if before is not None:
        known = buckets.taken_in(spark, before)
        changes = landed.withColumn("n", F.lit(1)).union(known.withColumn("n", F.lit(-1))).groupBy(*buckets.FILE).agg(
            F.sum("n").alias("n")).where("n <> 0").select("path", "n").collect()
        if not changes:
            return before
        if all(r["n"] > 0 for r in changes):
            new = spark.read.schema(SCHEMAS["daily_bars"]).parquet(*[r["path"] for r in changes])
            return take_in(spark, root, new, before, files=landed)
    size = landed.agg(F.sum("length")).first()[0] or 0
    return take_in(spark, root, read_table(spark, data_dir, "daily_bars"), None, size, landed)


def load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """H of the landed fetches, read from the bucketed bars after taking in what has landed since."""
    return kept_rows(buckets.open_version(spark, current_version(spark, data_dir), STORED))


def land_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the landed fetches, set rejected rows aside and return H.

    The newest fetch of every symbol is validated as it is merged; the quarantine
    table and H are then read from the bucketed bars, which keep the fetch time of
    every row.
    """
    rows = buckets.open_version(spark, current_version(spark, data_dir), STORED)
    store.write_version(quarantine_rows(rows), store.table_root(spark, "bars_quarantine"))
    return kept_rows(rows)


def bars_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each symbol's newest fetch that landing rejects or flags, with the reason."""
    return quarantine(read_table(spark, data_dir, "daily_bars"))


def prepare_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready numbers: prices as doubles and volume + 1, so zero-volume days still weigh."""
    h = load_clean_history(spark, data_dir)
    return h.select(
        "symbol", "date", "open", "high", "low", "close", "adjusted_close",
        (F.col("volume").cast("double") + 1.0).alias("volume"),
    )


def refresh_bars(spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Build the bucketed bars as of cutoff, then take in every later fetch as a new version.

    Returns one row per symbol of the final snapshot: the fetch kept, its
    distinct dates, first and last date, and whether an older fetch was replaced.
    """
    bars = read_table(spark, data_dir, "daily_bars")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    root = store.table_root(spark, f"bars_refreshed/{store.new_version_name()}")
    first = take_in(spark, root, bars.filter(F.col("fetched_at") < cut), None)
    final = take_in(spark, root, bars.filter(F.col("fetched_at") >= cut), first)
    before = buckets.open_version(spark, first, STORED).groupBy("symbol").agg(F.max("fetched_at").alias("old_at"))
    summary = buckets.open_version(spark, final, STORED).groupBy("symbol").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return summary.join(before, "symbol", "left").select(
        "symbol", "fetched_at", "n_dates", "first_date", "last_date",
        (F.col("old_at").isNotNull() & (F.col("old_at") < F.col("fetched_at"))).alias("replaced"),
    )


def resample_bars(h: DataFrame, unit: str) -> DataFrame:
    """Weekly or monthly bars from the daily clean history.

    unit is 'week' (weeks start on Monday) or 'month'. open is the first day's
    open, close and adjusted_close the last day's, high and low the extremes,
    volume and dividends the sums, split_coefficient the product of the period's
    splits. date is the last trading day of the period.
    """
    if unit not in ("week", "month"):
        raise ValueError("unit must be 'week' or 'month'")
    period = F.date_trunc(unit, F.col("date")).cast("date")
    grouped = h.withColumn("period_start", period).groupBy("symbol", "period_start").agg(
        F.max("date").alias("date"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.max_by("adjusted_close", "date").alias("adjusted_close"),
        F.sum("volume").alias("volume"),
        F.sum("dividend_amount").alias("dividend_amount"),
        F.product("split_coefficient").alias("split_coefficient"),
        F.count("*").alias("trading_days"),
    )
    return grouped.select(
        "symbol", "period_start", "date", "open", "high", "low", "close", "adjusted_close",
        "volume", "dividend_amount", "split_coefficient", "trading_days",
    )


# DuckDB statement of the clean history over the landed table daily_bars.
CLEAN_HISTORY_SQL = """
SELECT symbol, date, fetched_at, open, high, low, close, adjusted_close, volume,
       dividend_amount, split_coefficient
FROM (
  SELECT DISTINCT b.* FROM daily_bars b
  JOIN (SELECT symbol, max(fetched_at) AS fetched_at FROM daily_bars GROUP BY symbol) m
    USING (symbol, fetched_at)
) d
QUALIFY count(*) OVER (PARTITION BY symbol, date) = 1 AND adjusted_close IS NOT NULL
"""

BARS_QUARANTINE_SQL = """
WITH newest AS (
  SELECT b.* FROM daily_bars b
  JOIN (SELECT symbol, max(fetched_at) AS fetched_at FROM daily_bars GROUP BY symbol) m
    USING (symbol, fetched_at)
), d AS (
  SELECT symbol, date, fetched_at, open, high, low, close, adjusted_close, volume,
         dividend_amount, split_coefficient, count(*) AS repeats
  FROM newest GROUP BY ALL
), v AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, date) AS variants FROM d
)
SELECT symbol, date, fetched_at, 'conflict' AS reason, volume, repeats FROM v WHERE variants > 1
UNION ALL
SELECT symbol, date, fetched_at, 'missing_price', volume, repeats FROM v WHERE adjusted_close IS NULL
UNION ALL
SELECT symbol, date, fetched_at, 'missing_field', volume, repeats FROM v
  WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
UNION ALL
SELECT symbol, date, fetched_at, 'inverted_range', volume, repeats FROM v WHERE high < low
"""

PREPARE_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, adjusted_close, CAST(volume AS DOUBLE) + 1 AS volume
FROM ({CLEAN_HISTORY_SQL}) h
"""

REFRESH_SUMMARY_SQL = """
WITH pre AS (
  SELECT symbol, max(fetched_at) AS old_at FROM daily_bars
  WHERE fetched_at < TIMESTAMP '2024-10-01 00:00:00' GROUP BY symbol
), latest AS (
  SELECT symbol, max(fetched_at) AS fetched_at FROM daily_bars GROUP BY symbol
)
SELECT l.symbol, l.fetched_at, count(DISTINCT b.date) AS n_dates, min(b.date) AS first_date,
       max(b.date) AS last_date,
       coalesce(p.old_at < l.fetched_at, false) AS replaced
FROM latest l JOIN daily_bars b ON b.symbol = l.symbol AND b.fetched_at = l.fetched_at
LEFT JOIN pre p ON p.symbol = l.symbol
GROUP BY l.symbol, l.fetched_at, p.old_at
"""
