"""Check the daily history against the vendor's own weekly and monthly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parse import parse_date, parse_integer, parse_number
from tickwise.sources.bars import load_clean_history
from tickwise.sources.tables import read_table

# The calendar unit that a bar of each series covers; a week starts on Monday.
UNITS = {"weekly": "week", "monthly": "month"}
SERIES_PATTERN = r"^(.*?)_TIME_SERIES_(WEEKLY|MONTHLY).*\.json$"


def period_figures(payloads: DataFrame) -> DataFrame:
    """Close and volume of each week and month in the newest good file of every name.

    payloads has payload_id, file_name, fetched_at and body. A good file starts with its
    metadata. Only ids are compared to find the newest, so no text is shuffled.
    """
    keys = F.json_object_keys("body")
    good = payloads.where(F.col("file_name").rlike(SERIES_PATTERN) & (F.get(keys, 0) == "Meta Data"))
    newest = good.groupBy("file_name").agg(
        F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    top = F.from_json("body", "map<string,string>")
    series = F.from_json(top[F.get(keys, 1)], "map<string,map<string,string>>")
    days = payloads.join(newest, ["file_name", "payload_id"], "left_semi").select(
        F.regexp_extract("file_name", SERIES_PATTERN, 1).alias("symbol"),
        F.lower(F.regexp_extract("file_name", SERIES_PATTERN, 2)).alias("period"),
        F.explode(series).alias("day", "fields"))
    return days.select("symbol", "period", parse_date("day").alias("date"),
                       parse_number(F.col("fields")["4. close"]).alias("close"),
                       parse_integer(F.col("fields")["6. volume"]).alias("volume")).where("date IS NOT NULL")


def compare_periods(h: DataFrame, figures: DataFrame) -> DataFrame:
    """One row per week and month that the daily history spans, with its days and what differs.

    Days meet their figures by symbol and calendar period, so the work of a symbol is
    spread over its periods. A period without any day in between is reported with 0 days.
    """
    start = F.coalesce(*[F.when(F.col("period") == p, F.trunc("date", unit)) for p, unit in UNITS.items()])
    figures = figures.withColumn("start", start)
    spans = h.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    covered = figures.join(spans, "symbol").where("first <= start AND last >= date").drop("first", "last")
    days = h.select("symbol", F.col("date").alias("day"), F.col("close").alias("day_close"),
                    F.col("volume").alias("day_volume"),
                    F.explode(F.array(*[F.lit(p) for p in UNITS])).alias("period"))
    days = days.withColumn("start", F.coalesce(
        *[F.when(F.col("period") == p, F.trunc("day", unit)) for p, unit in UNITS.items()]))
    same = ["symbol", "period", "start"]
    inside = F.col("day") <= F.col("date")
    found = covered.join(days, same, "left").groupBy("symbol", "period", "date", "close", "volume").agg(
        F.count_if(inside).alias("n_days"),
        F.sum(F.when(inside, F.col("day_volume"))).alias("days_volume"),
        F.max(F.when(F.col("day") == F.col("date"), F.col("day_close"))).alias("last_close"))
    return found.select(
        "symbol", "period", "date", "n_days", F.round(F.col("close") - F.col("last_close"), 2).alias("close_diff"),
        (F.col("volume") - F.coalesce("days_volume", F.lit(0))).alias("volume_diff"),
    ).withColumn("matches", F.coalesce((F.col("close_diff") == 0) & (F.col("volume_diff") == 0), F.lit(False)))


def reconcile_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days and wrong prices of every symbol's daily history, by week and month."""
    return compare_periods(load_clean_history(spark, data_dir),
                           period_figures(read_table(spark, data_dir, "price_payloads")))
