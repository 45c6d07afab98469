"""Physical plan shape: the history is aggregated once per job and scans read only what they need."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tickwise.plans import features, indicators
from tickwise.sources import fundamentals, listings
from tickwise.sources.bars import load_clean_history


def _plan(df: DataFrame) -> str:
    # Scan locations are cut to this many characters in plan text; keep whole paths.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df: DataFrame) -> int:
    return len(re.findall(r"Exchange ", _plan(df)))


def _scans_of(df: DataFrame, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", _plan(df)))


def _landed_scans(df: DataFrame) -> int:
    return len(re.findall(r"FileScan parquet spark_catalog\.default\.tickwise_v", _plan(df)))


def test_feature_pipeline_reads_the_landed_history_once(spark, mid_dir):
    table = features.feature_table(load_clean_history(spark, mid_dir))
    # the bucketed bars serve every window
    assert _exchanges(table) == 0
    assert _scans_of(table, "daily_bars") == 0
    assert _landed_scans(table) == 1


def test_windows_by_symbol_need_no_shuffle(spark, mid_dir):
    for job in (indicators.sma_vwma, indicators.bollinger, indicators.range_52w, indicators.price_diff,
                indicators.rsi, indicators.macd):
        assert _exchanges(job(spark, mid_dir)) == 0


def test_chart_data_reads_and_computes_what_it_returns(spark, mid_dir):
    plan = _plan(indicators.indicator_slice(spark, mid_dir))
    assert re.search(r"ReadSchema: struct<symbol:string,date:date,adjusted_close:double,volume:bigint,variants:bigint>", plan)
    assert "high_52w" not in plan and "_hi_tail" not in plan


def test_landing_scans_the_fetches_once(spark, mid_dir):
    from tickwise.sources.bars import distinct_fetch_rows, kept_rows, quarantine_rows
    from tickwise.sources.tables import read_table
    rows = distinct_fetch_rows(read_table(spark, mid_dir, "daily_bars"))
    # the rows and the per-symbol newest fetch time; both outputs derive from these rows
    assert _scans_of(rows, "daily_bars") == 2
    assert _scans_of(kept_rows(rows), "daily_bars") == 2
    assert _scans_of(quarantine_rows(rows), "daily_bars") == 2


def test_landing_shuffles_newest_fetches_once(spark, mid_dir):
    from tickwise.sources.bars import landed_rows
    from tickwise.sources.tables import read_table
    plan = _plan(landed_rows(read_table(spark, mid_dir, "daily_bars"), 16).repartition(16, "symbol"))
    # one exchange deals the rows; the other adds up one row for each symbol
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(dealt) == 2 and sum(d.endswith(", 16") for d in dealt) == 1


def test_filters_and_columns_reach_the_scan(spark, mid_dir):
    plan = _plan(fundamentals.scan_annual_earnings(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(period), EqualTo(period,annual)]" in plan
    assert "surprise" not in re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    plan = _plan(listings.scan_constituents(spark, mid_dir).select("symbol"))
    assert re.search(r"ReadSchema: struct<symbol:string>", plan)


def test_features_take_as_many_tasks_as_the_history(spark):
    from synthetic import bars_frame, history
    from tickwise.operators.features import raw_features

    h = bars_frame(spark, history("AAA", range(1, 41)) + history("BBB", range(1, 41))).repartition(20, "symbol")
    rows = raw_features(h)
    assert rows.rdd.getNumPartitions() == 20
    assert rows.count() == 80
