"""Declared schemas of the landed tables and a reader that never infers types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STR = StringType()

SCHEMAS: dict[str, StructType] = {
    "daily_bars": _schema(
        ("symbol", STR), ("fetched_at", TimestampNTZType()), ("date", DateType()),
        ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
        ("close", DoubleType()), ("adjusted_close", DoubleType()), ("volume", LongType()),
        ("dividend_amount", DoubleType()), ("split_coefficient", DoubleType()),
    ),
    "payload_log": _schema(
        ("payload_id", LongType()), ("file_name", STR), ("fetched_at", TimestampNTZType()),
        ("n_bytes", LongType()), ("first_key", STR), ("meta", MapType(STR, STR)),
        ("message", STR),
    ),
    "price_payloads": _schema(
        ("payload_id", LongType()), ("file_name", STR), ("fetched_at", TimestampNTZType()), ("body", STR),
    ),
    "vendor_files": _schema(
        ("payload_id", LongType()), ("file_name", STR), ("fetched_at", TimestampNTZType()), ("body", STR),
    ),
    "listings": _schema(
        ("symbol", STR), ("name", STR), ("exchange", STR), ("asset_type", STR),
        ("ipo_date", STR), ("delisting_date", STR), ("status", STR), ("as_of", DateType()),
    ),
    "earnings": _schema(
        ("symbol", STR), ("period", STR), ("fiscal_date_ending", STR), ("reported_date", STR),
        ("reported_eps", STR), ("estimated_eps", STR), ("surprise", STR),
        ("surprise_percentage", STR),
    ),
    "financial_statements": _schema(
        ("symbol", STR), ("statement", STR), ("period", STR), ("fiscal_date_ending", STR),
        ("reported_currency", STR), ("items", MapType(STR, STR)),
    ),
    "company_profiles": _schema(("symbol", STR), ("attributes", MapType(STR, STR))),
    "constituents": _schema(("symbol", STR), ("name", STR), ("sector", STR)),
    "macro_series": _schema(("series", STR), ("date", STR), ("value", STR)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from data_dir with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
