"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger is a folder of batches. Each batch holds what it adds to the totals:
new documents count up, deleted ones down, and a revised document takes back its
old count and adds its new one. A batch is committed once under its own id, so
running it again after a failure changes nothing, and totals never need a
recount of documents that did not change.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.byte_bpe import load, portions, read_rank_file
from tickwise.sources.store import committed_versions, table_root, write_version
from tickwise.sources.tables import table_path

GROUPS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text",
                 rank_file: str | None = None) -> DataFrame:
    """``id``, ``source``, ``lang``, ``tokenizer`` (the version's name) and ``tokens`` of each document.

    A null or empty text has 0 tokens. A null source or language is a group of its own.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(docs.sparkSession, rank_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks.value)
        for batch in batches:
            for part in portions(batch, "text"):
                found = bpe.encode_texts([x or "" for x in part.column("text").to_pylist()])
                yield pa.record_batch({
                    **{c: part.column(c) for c in ("id", "source", "lang")},
                    "tokenizer": pa.array([tokenizer] * len(found), pa.string()),
                    "tokens": pa.array([len(x) // 4 for x in found], pa.int64())})

    columns = docs.select(F.col(id_column).alias("id"), F.col("source").cast("string").alias("source"),
                          F.col("lang").cast("string").alias("lang"), F.col(text).alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(count, f"id {kind}, source string, lang string, tokenizer string, tokens long")


def changes_between(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Signed changes that lead from one snapshot of document counts to the next.

    Both have the columns of ``count_tokens``; ``before`` is None for a first load.
    What stayed the same cancels out and is left away, repeated rows included.
    """
    added = after.select(*GROUPS, "id", "tokens", F.lit(1).cast("long").alias("sign"))
    if before is None:
        return added
    removed = before.select(*GROUPS, "id", "tokens", F.lit(-1).cast("long").alias("sign"))
    return (added.union(removed).groupBy(*GROUPS, "id", "tokens").agg(F.sum("sign").alias("sign"))
            .where("sign <> 0"))


def commit_batch(changes: DataFrame, ledger: str, batch_id: str) -> bool:
    """Add a batch of signed changes to a ledger; False if that batch is already there.

    An interrupted write is not committed and does not stand in the way of the next.
    """
    folder = f"{ledger}/{batch_id}"
    if committed_versions(changes.sparkSession, folder):
        return False
    sums = changes.groupBy(*GROUPS).agg(F.sum("sign").alias("documents"),
                                        F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    write_version(sums, folder)
    return True


def read_totals(spark: SparkSession, ledger: str, batch_ids: list[str]) -> DataFrame:
    """Documents and tokens of each group over the given batches; groups that are empty by now are left out.

    Should two runs have committed the same batch at the same time, the first one counts.
    """
    paths = [f"{ledger}/{b}/{versions[0]}" for b in dict.fromkeys(batch_ids)
             if (versions := committed_versions(spark, f"{ledger}/{b}"))]
    if not paths:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
    return (spark.read.parquet(*paths).groupBy(*GROUPS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0"))


def store_counts(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k") -> DataFrame:
    """Count the tokens of all ``documents`` and keep the counts, so that the next load can be compared with them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "lang", "text")
    return spark.read.parquet(write_version(count_tokens(docs, tokenizer), table_root(spark, "document_tokens")))


def update_totals(ledger: str, batch_id: str, before: DataFrame | None, after: DataFrame) -> bool:
    """Bring a ledger from one load's counts to the next one's; False if that batch was committed earlier."""
    return commit_batch(changes_between(before, after), ledger, batch_id)
