"""Token ids of a corpus in packed files, in the order of document ids.

The files are a Parquet table on the shared folder, so a lost task leaves no half
file. Each row holds consecutive documents: their ids and token counts, the
packed token ids of all of them, and how many ids the same shard holds before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.byte_bpe import portions
from tickwise.llm.pieces import CachedEncoder
from tickwise.llm.simple8b import pack, unpack
from tickwise.sources.store import table_root, write_version
from tickwise.sources.tables import table_path

# Words that a task remembers; the tokenizers library takes long for each new one.
CACHE_BYTES = 120 << 20
# Byte-level vocabularies spell printable bytes as themselves and the others, in order, from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
SPELLED_SPACE = chr(SPELLING[ord(" ")])


def _spell(piece: str) -> str:
    """A piece as the vocabulary writes its bytes."""
    if piece.isascii() and piece.isprintable():
        return piece.replace(" ", SPELLED_SPACE)
    return piece.encode().decode("latin-1").translate(SPELLING)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """One tokenizer for each Python process, which gives the ids of whole texts as little-endian 32-bit integers."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenize = tokenizer.model.tokenize
    packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def encode(pieces: list[str]) -> list[bytes]:
        return [b"".join([packed[token.id] for token in tokenize(_spell(piece))]) for piece in pieces]

    cached = CachedEncoder(encode, CACHE_BYTES)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if not added:
        return cached
    holds_added = re.compile("|".join(map(re.escape, added))).search

    def encode_texts(texts: list[str]) -> list[bytes]:
        # The library cuts texts at added tokens before anything else, so such texts go to it whole.
        whole = {i: text for i, text in enumerate(texts) if holds_added(text)}
        found = cached(["" if i in whole else text for i, text in enumerate(texts)] if whole else texts)
        for i, text in whole.items():
            found[i] = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return found

    return encode_texts


def write_token_files(docs: DataFrame, id_column: str = "doc_id", text: str = "text", end_id: int = 2,
                      tokenizer_file: str | None = None) -> str:
    """Encode whole texts, close each with ``end_id`` and write them in ascending order of the id.

    ``tokenizer_file`` is a byte-level BPE tokenizer of the tokenizers library; by
    default the 50k vocabulary in the folder TOKENIZER_DIR names. The spelling of an
    added token in a text becomes that token, as the library has it; none is put in.
    A null or empty text has the end id alone. Rows with a null id come first;
    repeated ids and rows stay next to each other. An empty table gives files
    without documents. Returns the path of the files.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    with open(path, encoding="utf-8") as f:
        source = spark.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = _encoder(source.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in portions(batch, "text"):
                found = [x + end for x in encoder([x or "" for x in part.column("text").to_pylist()])]
                ids = np.frombuffer(b"".join(found), "<u4")
                words, offsets = pack(ids)
                lengths = np.array([len(x) // 4 for x in found], np.int64)
                yield pa.record_batch({
                    "shard": pa.array([shard], pa.int32()), "before": pa.array([before]), "n": pa.array([len(ids)]),
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), part.column("id")),
                    "lengths": pa.array([lengths.tobytes()], pa.binary()),
                    "words": pa.array([words.tobytes()], pa.binary()),
                    "offsets": pa.array([offsets.tobytes()], pa.binary())})
                before += len(ids)

    order = ["id", F.xxhash64("text")]
    ordered = (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    kind = ordered.schema["id"].dataType.simpleString()
    files = ordered.mapInArrow(encode, f"shard int, before long, n long, ids array<{kind}>, lengths binary, "
                               "words binary, offsets binary")
    return write_version(files, table_root(spark, "token_files"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of packed files: ``id``, ``start`` (ids of all documents before it) and ``tokens``.

    ``tokens`` are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    files = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, lengths, offsets = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), kind)
                    for c, kind in (("words", np.uint64), ("lengths", np.int64), ("offsets", np.int32)))
                tokens = unpack(words, offsets, int(lengths.sum())).astype("<u4")
                ends = np.append(0, np.cumsum(lengths))
                column = pa.Array.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(tokens)])
                yield pa.record_batch({
                    "shard": pa.array(np.full(len(lengths), batch.column("shard")[i].as_py(), np.int32)),
                    "id": batch.column("ids").slice(i, 1).flatten(),
                    "start": pa.array(batch.column("before")[i].as_py() + ends[:-1]), "tokens": column})

    kind = files.schema["ids"].dataType.elementType.simpleString()
    found = files.mapInArrow(decode, f"shard int, id {kind}, start long, tokens binary")
    # One row a shard: what all shards before it hold.
    total = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shards = files.groupBy("shard").agg(F.sum("n").alias("size")).select("shard", total.alias("shard_start"))
    return found.join(shards, "shard").select("id", (F.col("start") + F.col("shard_start")).alias("start"), "tokens")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each of the ``documents`` in packed token files, as read back from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = read_token_files(spark, write_token_files(docs))
    return found.select(F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long")
                        .alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
