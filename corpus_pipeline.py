"""Preparation of a text corpus for training, from raw documents to token ids.

Each stage takes the documents that the stage before it kept. Between stages the
documents are written to the shared folder and read again, so a lost executor
never repeats finished stages. A run starts at the first stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import byte_bpe, decontamination, quality_rules, simhash, substring_dedup
from tickwise.sources.store import table_root, write_version
from tickwise.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


# What a Python worker gets at once. Workers serve all stages and keep the size of the largest batch they had.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
                  "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def in_small_batches(stage: Stage) -> Stage:
    """Run a stage in a session of its own that hands out small batches; the caller's settings stay as they are."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = spark.newSession()
        for key, value in (spark.conf.getAll | BATCH_SETTINGS).items():
            if own.conf.isModifiable(key):
                own.conf.set(key, value)
        view = f"documents_{uuid.uuid4().hex}"
        docs.createGlobalTempView(view)
        try:
            return stage(own, own.table(f"global_temp.{view}"), sf_dir)
        finally:
            spark.catalog.dropGlobalTempView(view)
    return run_stage


@in_small_batches
def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand more than once out of the texts; every document stays."""
    found = substring_dedup.remove_repeated_passages(docs, block_bytes=4 << 20)
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text")),
               "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))}
    return found.select(*[(changed[c].cast(docs.schema[c].dataType) if c in changed else F.col("row")[c]).alias(c)
                          for c in docs.columns])


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


@in_small_batches
def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text; ``text`` is what the ids decode to."""
    found = byte_bpe.encode_documents(docs, decode=True)
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "ids")],
                        F.col("decoded").cast("string").alias("text"), "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        root = table_root(spark, f"corpus/{name.replace(' ', '_')}")
        docs = spark.read.parquet(write_version(stage(spark, docs, sf_dir), root))
    return docs
