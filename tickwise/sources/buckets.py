"""Tables bucketed by symbol whose versions share the buckets that did not change.

A version is a small listing: which folder holds each bucket, and which landed
files the table has taken in. An update writes the buckets it touches to a new
folder and then commits a new listing, so readers see all of it or nothing. Each
version is a table in Spark's catalog that is bucketed by symbol; jobs that group
or window by symbol read it without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources import store

LISTING = "path string, length long, modified timestamp, bucket int, folder string, buckets int"
FILE = ["path", "length", "modified"]


@dataclass(frozen=True)
class Version:
    """One committed state of a table; ``folders`` has one entry for each bucket with rows."""

    name: str
    path: str
    buckets: int
    folders: dict[int, str]


def bucket_of(symbol: Column, buckets: int) -> Column:
    """The bucket in which Spark puts a symbol."""
    return F.pmod(F.hash(symbol), F.lit(buckets))


def newest_version(spark: SparkSession, root: str) -> Version | None:
    path = store.latest_version(spark, f"{root}/versions")
    if path is None:
        return None
    rows = spark.read.schema(LISTING).parquet(path).where("folder is not null").collect()
    buckets = rows[0]["buckets"] if rows else 1
    return Version(path.rsplit("/", 1)[1], path, buckets, {r["bucket"]: r["folder"] for r in rows})


def taken_in(spark: SparkSession, version: Version) -> DataFrame:
    """Landed files that a version holds."""
    return spark.read.schema(LISTING).parquet(version.path).where("path is not null").select(*FILE)


def open_version(spark: SparkSession, version: Version, schema: str) -> DataFrame:
    """The rows of a version, with their ``bucket``, from its table in the catalog; named there if it is not yet."""
    name = f"tickwise_{version.name.replace('-', '_')}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}, bucket INT) USING parquet PARTITIONED BY (bucket) "
                  f"CLUSTERED BY (symbol) INTO {version.buckets} BUCKETS LOCATION '{version.path}/none'")
        if version.folders:
            places = " ".join(f"PARTITION (bucket={b}) LOCATION '{f}'" for b, f in sorted(version.folders.items()))
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {places}")
    return spark.table(name)


def commit(spark: SparkSession, root: str, rows: DataFrame, before: Version | None, buckets: int,
           files: DataFrame | None = None, added: dict[str, Column] | None = None) -> Version:
    """Write ``rows`` in place of the buckets they fall into and return the new version.

    ``files`` are the landed files that the table holds from now on. ``added`` are columns
    over windows within a symbol; they are computed in the buckets, without a shuffle.
    """
    written = store.new_version_name()
    folder, name = f"{root}/rows/{written}", f"tickwise_written_{written.replace('-', '_')}"
    placed = rows.withColumn("bucket", bucket_of(F.col("symbol"), buckets)).repartition(buckets, "symbol").withColumns(
        added or {})
    (placed.write.partitionBy("bucket").bucketBy(buckets, "symbol").sortBy("symbol", "date")
     .option("path", folder).saveAsTable(name))
    spark.sql(f"DROP TABLE {name}")  # the files stay: the table was only needed to write them in buckets
    own = {int(x.removeprefix("bucket=")): f"{folder}/{x}" for x in store.folders_in(spark, folder)
           if x.startswith("bucket=")}
    folders = (before.folders if before else {}) | own
    listing = spark.createDataFrame([(None, None, None, b, f, buckets) for b, f in folders.items()], LISTING)
    if files is not None:
        listing = listing.unionByName(files.select(*FILE), allowMissingColumns=True)
    path = store.write_version(listing, f"{root}/versions")
    return Version(path.rsplit("/", 1)[1], path, buckets, folders)
