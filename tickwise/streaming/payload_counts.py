"""Running counts of landed files by endpoint and status, read from the payload log as a stream.

Files are deduplicated on payload_id in the stream's state, so a file
delivered twice, or again after a restart, counts once. The aggregate runs in
complete mode and every micro-batch publishes the whole (small: endpoints x
statuses) count table as a version named by its batch id.

Every micro-batch opens the whole state, so batches are cut by bytes: many small
log files come in together, and their number does not multiply that cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources import store
from tickwise.sources.payloads import classify
from tickwise.sources.tables import SCHEMAS, table_path
from tickwise.streaming import sinks


def running_counts(log: DataFrame) -> DataFrame:
    files = classify(log).dropDuplicates(["payload_id"])
    return files.groupBy("endpoint", "status").agg(
        F.count("*").alias("n"), F.sum("n_bytes").alias("bytes"))


def stream_payload_status(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                          bytes_per_batch: int = 256 << 20) -> DataFrame:
    """Run the count stream over every landed log file to completion and return the counts.

    A micro-batch takes in files of about bytes_per_batch, or files_per_batch files if given.
    """
    source = table_path(data_dir, "payload_log")
    key = store.stable_key("stream_payload_status", source)
    root = store.table_root(spark, f"stream_payload_counts/{key}")
    counts_root = f"{root}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # An exchange, not coalesce(1): one task would have to open every part of the state by itself.
        sinks.write_batch(batch.repartition(1), counts_root, batch_id)

    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    stream = spark.readStream.schema(SCHEMAS["payload_log"]).option(*size).parquet(sinks.only(source))
    query = (running_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = sinks.latest(spark, counts_root)
    if latest is None:
        return spark.createDataFrame([], "endpoint string, status string, n bigint, bytes bigint")
    return spark.read.parquet(latest).select("endpoint", "status", "n", "bytes")


STREAM_PAYLOAD_STATUS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (payload_id) *,
    CASE WHEN suffix(file_name, '.json') AND regexp_extract(file_name, '^[^_]*_(.*)\\.json$', 1) <> ''
         THEN regexp_extract(file_name, '^[^_]*_(.*)\\.json$', 1) END AS endpoint,
    CASE WHEN NOT suffix(file_name, '.json') THEN 'not_payload'
         WHEN first_key = 'Information' THEN 'throttled'
         WHEN first_key IS NULL THEN 'empty'
         WHEN first_key = 'Error Message' THEN 'malformed'
         ELSE 'usable' END AS status
  FROM payload_log)
SELECT endpoint, status, count(*) AS n, sum(n_bytes) AS bytes FROM c GROUP BY ALL
"""
