"""Removal of passages that occur more than once in a collection of documents.

A window is a run of ``width`` consecutive words. Every word covered by a window
whose word sequence also starts anywhere else (same document included) is removed.

Hashing every window of every document would shuffle one row a word. Instead,
shorter anchors are hashed only at places that a difference cover selects: for
any two places there is a shift below the period at which both are selected, so
two equal windows always share an aligned anchor. Windows around repeated
anchors are then extended to full width and compared by a 96-bit hash.

Documents are dealt into blocks of bounded size. A passage that a third of all
documents share is one row a block in the shuffles, never one row a copy, and
no pairs of copies are formed. The exchange that deals the documents is shared
by the three passes over them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickwise.llm.words import MULTIPLIERS, as_bytes, cover, hash_windows, member, slices
from tickwise.sources.tables import table_path

# Perfect difference sets: every shift below the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
BLOCK_BYTES = 16 << 20
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def choose_period(width: int) -> int:
    """The longest period that leaves anchors of at least two fifths of a window."""
    return max(p for p in COVERS if p == 1 or 5 * (width - p + 1) >= 2 * width)


def _anchors(part, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a slice's anchors and their hashes."""
    period = choose_period(width)
    length = width - period + 1
    hashes = hash_windows(part.hashes, length)
    n = len(hashes)
    chosen = np.isin(np.arange(period), COVERS[period])[part.position[:n] % period]
    at = np.flatnonzero(chosen & (part.left[:n] >= length) & (part.position[:n] + part.left[:n] >= width))
    return at, hashes[at]


def _texts(docs: pa.Table, column: str) -> list[bytes]:
    return as_bytes(pa.chunked_array([c.field(column) for c in docs.column("row").chunks], pa.string()))


def _counted(keys: list[np.ndarray], block: int) -> pa.Table:
    """Distinct keys of a block, with 2 for those that it holds more than once."""
    if len(keys) == 1:
        found, counts = np.unique(keys[0], return_counts=True)
        columns = [found]
    else:
        order = np.lexsort(keys[::-1])
        columns = [k[order] for k in keys]
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(order)))
        columns = [c[starts] for c in columns]
    return pa.table({"h": columns[0].view(np.int64), "g": columns[-1].astype(np.uint32).view(np.int32),
                     "block": np.full(len(counts), block, np.int32), "n": np.minimum(counts, 2).astype(np.int32)})


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (h, g), those whose key counts two or more; holds one row between batches."""
    held: pa.RecordBatch | None = None
    known: tuple[int, int] | None = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        h, g, n = (batch.column(c).to_numpy() for c in ("h", "g", "n"))
        starts = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (g[1:] != g[:-1])))
        many = np.add.reduceat(n, starts) > 1
        many[0] |= known == (h[0], g[0])
        keep = np.repeat(many, np.diff(np.append(starts, len(h))))
        held = None if many[-1] else batch.slice(batch.num_rows - 1)
        known = (h[-1], g[-1]) if many[-1] else None
        yield pa.record_batch({"block": batch.column("block").filter(pa.array(keep)),
                               "h": batch.column("h").filter(pa.array(keep))})


def remove_repeated_passages(docs: DataFrame, text: str = "text", width: int = 35,
                             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut repeated passages out of every document.

    Returns one row for each input row: ``row`` (the input row as a struct, so no
    column name can clash), ``n_words``, ``n_removed`` and ``kept`` (the text
    without the removed words; unchanged when nothing is removed).

    A null or empty text has no words and an empty ``kept``. A document of fewer
    than ``width`` words has no window and stays whole. Repeated rows count as
    separate documents, so each copy loses the shared text. An empty table gives
    an empty result. Tasks hold ``block_bytes`` of text at a time; smaller blocks
    take less memory and shuffle more.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    dealt = docs.select(F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("int").alias("block"),
                        F.struct("*").alias("row"))

    def anchors(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        found = [_anchors(part, width)[1] for part in slices(_texts(docs, text))]
        return _counted([np.concatenate(found)], key[0].as_py())

    def windows(key: tuple[pa.Scalar, ...], docs: pa.Table, shared: pa.Table) -> pa.Table:
        repeated = np.sort(shared.column("h").to_numpy().view(np.uint64))
        found: tuple[list, list] = ([np.empty(0, np.uint64)], [np.empty(0, np.uint64)])
        for part in slices(_texts(docs, text)) if len(repeated) else ():
            at, hashes = _anchors(part, width)
            at = at[member(hashes, repeated)]
            first = np.maximum(at - choose_period(width) + 1, at - part.position[at])
            last = np.minimum(at, at + part.left[at] - width)
            starts = np.flatnonzero(cover(first, last + 1, len(part.words)))
            found[0].append(hash_windows(part.hashes, width)[starts])
            found[1].append(hash_windows(part.hashes, width, MULTIPLIERS[1])[starts] >> np.uint64(32))
        return _counted([np.concatenate(x) for x in found], key[0].as_py())

    def cut(docs: pa.Table, shared: pa.Table) -> pa.Table:
        repeated = np.sort(shared.column("h").to_numpy().view(np.uint64))
        texts = _texts(docs, text)
        kept, n_words, n_removed = texts, [], []
        for part in slices(texts):
            hashes = hash_windows(part.hashes, width)
            at = np.flatnonzero(member(hashes, repeated) & (part.left[:len(hashes)] >= width))
            gone = cover(at, at + width, len(part.words))
            removed = part.per_document(gone)
            n_words.append(part.lengths)
            n_removed.append(removed)
            for i in np.flatnonzero(removed):
                start = part.starts[i]
                kept[part.first + i] = _without(texts[part.first + i], gone[start:start + part.lengths[i]])
        none = [np.empty(0, np.int64)]
        return pa.table({"row": docs.column("row"), "n_words": np.concatenate(none + n_words),
                         "n_removed": np.concatenate(none + n_removed),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    def repeats(keys: DataFrame) -> DataFrame:
        return (keys.repartition("h").sortWithinPartitions("h", "g")
                .mapInArrow(_repeated, "block int, h long"))

    keyed = "h long, g int, block int, n int"
    by_block = dealt.groupBy("block")
    shared = repeats(by_block.applyInArrow(anchors, keyed))
    shared = repeats(by_block.cogroup(shared.groupBy("block")).applyInArrow(windows, keyed))
    out = StructType([StructField("row", dealt.schema["row"].dataType), StructField("n_words", LongType()),
                      StructField("n_removed", LongType()), StructField("kept", StringType())])
    return by_block.cogroup(shared.groupBy("block")).applyInArrow(cut, out)


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """Text without the marked words; the white space between kept words stays as it was."""
    pieces, start = [], 0
    for word, drop in zip(WORD.finditer(text), gone.tolist(), strict=True):
        if drop:
            pieces.append(text[start:word.start()])
            start = word.end()
    pieces.append(text[start:])
    return b"".join(pieces).strip()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 35-word passages removed from ``documents``: word counts and a digest of what each document keeps."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return (remove_repeated_passages(docs)
            .select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")))
