"""Quality scores of documents from statistics of their texts alone.

A gradient-boosted model learns from labelled documents and scores all others.
It is fitted on the driver from a sample of ``sample_rows`` labelled documents
(a few numbers each), and sent to the tasks as arrays of a few thousand numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.boosted_trees import fit
from tickwise.llm.text_stats import CLASSES, describe
from tickwise.llm.words import as_bytes, slices
from tickwise.sources.tables import table_path

SAMPLE_ROWS = 20_000
N_FEATURES = len(CLASSES) + 7


def text_features(texts: list[bytes]) -> np.ndarray:
    """A row for each text: length, shares of character classes, repetition and line shape. Zeros if empty."""
    found = [np.empty((0, N_FEATURES))]
    for part in slices(texts):
        s = describe(part, texts[part.first:part.first + len(part.lengths)])
        words, lines = np.maximum(s.n_words, 1), np.maximum(s.n_lines, 1)
        per_word = [s.word_chars / words, s.n_symbols / words, s.n_repeat_words / words,
                    s.classes[:, CLASSES.index("mark")] / words]
        shares = s.classes / np.maximum(s.classes.sum(axis=1, keepdims=True), 1)
        found.append(np.column_stack([np.log1p(s.n_words), *per_word, s.n_dup_lines / lines,
                                      np.log1p(s.n_words / lines), shares]))
    return np.concatenate(found)


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the input row without its text) and ``features``; a null text counts as empty."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(as_bytes(batch.column("text")))
            ends = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
            yield pa.record_batch({"row": batch.column("row"), "features": pa.ListArray.from_arrays(
                pa.array(ends), pa.array(features.ravel()))})

    packed = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))
    return packed.mapInArrow(add, f"row {packed.schema['row'].dataType.simpleString()}, features array<double>")


def score_quality(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document by a model learnt from ``labelled`` (the id column and ``label``, 0 or 1).

    Returns ``row`` (the input row without its text) and ``score``, the probability
    of label 1. At most ``sample_rows`` labels are used, chosen by a hash of the id.
    Null labels and ids are left out; a document labelled twice counts twice.
    Without any labels every score is 0.5.
    """
    sample = (labelled.where(F.col("label").isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), "label").orderBy(F.xxhash64("id"), "label").limit(sample_rows))
    known = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    rows = with_features(known).select("row.label", "features").toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(-1, N_FEATURES)
    model = docs.sparkSession.sparkContext.broadcast(fit(features, rows["label"].to_numpy(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("features")
            values = column.flatten().to_numpy().reshape(-1, N_FEATURES)
            yield pa.record_batch({"row": batch.column("row"), "score": pa.array(model.value.predict(values))})

    scored = with_features(docs, text)
    return scored.mapInArrow(score, f"row {scored.schema['row'].dataType.simpleString()}, score double")


def is_held_out(doc_id: str | Column) -> Column:
    """A fifth of all documents, by a checksum of the id, never teaches the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all ``documents``, learnt from those ``labels`` that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~is_held_out("doc_id"))
    scored = score_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select("row.doc_id", is_held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
