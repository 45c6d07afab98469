"""Byte-level BPE encoding and decoding of whole texts with a public rank file.

New words are encoded together in NumPy: words of similar length form a matrix
of ids padded at the right. In each round every row merges its leftmost pair of
lowest rank, which removes one column, and rows without a pair left leave the
matrix. Ranks of pairs come from a hash table over (left id, right id).
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.pieces import CachedEncoder
from tickwise.llm.words import SLICE_BYTES
from tickwise.sources.tables import table_path

NONE = np.iinfo(np.int32).max
LONGEST_ROW = 512
BUCKETS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, LONGEST_ROW)


class PairTable:
    """Open-addressing hash table from (left id, right id) to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = int(4 * len(left) + 64).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        self.probes = 0
        while len(keys):
            self.probes += 1
            _, first = np.unique(slots, return_index=True)
            first = first[self.keys[slots[first]] == -1]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], merged[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, merged, slots = keys[rest], merged[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, which are also the ranks; NONE for pairs that don't merge and for padding (-1)."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        found[(left.ravel() < 0) | (right.ravel() < 0)] = NONE
        return found.reshape(left.shape)


class ByteBpe:
    """A vocabulary of byte strings in order of rank."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = dict(zip(self.ranks.values(), self.ranks, strict=True))
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.encode_texts = CachedEncoder(self.encode_pieces)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        raw = [piece.encode() for piece in pieces]
        found = [self.ranks.get(piece) for piece in raw]
        out = [b"" if rank is None else rank.to_bytes(4, "little") for rank in found]
        sizes = np.array([len(piece) if rank is None else 0 for piece, rank in zip(raw, found, strict=True)])
        for low, high in zip((0, *BUCKETS), BUCKETS, strict=False):
            own = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(own):
                padded = np.frombuffer(b"".join(raw[i].ljust(high, b"\0") for i in own), np.uint8)
                ids = self.bytes[padded].reshape(-1, high)
                ids[np.arange(high) >= sizes[own][:, None]] = -1
                self._merge(ids, own, out)
        for i in np.flatnonzero(sizes > LONGEST_ROW):
            out[i] = self._merge_long(raw[i])
        return out

    def _merge(self, ids: np.ndarray, own: np.ndarray, out: list[bytes]) -> None:
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        while len(ids):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            best = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), NONE)
            done = best == NONE
            if done.any():
                for i, row in zip(own[done].tolist(), ids[done], strict=True):
                    out[i] = row[row >= 0].astype("<u4").tobytes()
                ids, ranks, own, at, best = (x[~done] for x in (ids, ranks, own, at, best))
            if not len(ids):
                return
            row, width = np.arange(len(ids)), ids.shape[1] - 1
            ids[row, at] = best
            ids = ids[np.arange(width + 1) != at[:, None] + 1].reshape(-1, width)
            ranks = ranks[np.arange(width) != at[:, None]].reshape(-1, width - 1)
            for place in (at - 1, at):
                inside = (place >= 0) & (place < width - 1)
                r, p = row[inside], place[inside]
                ranks[r, p] = self.pairs(ids[r, p], ids[r, p + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, with a heap instead of a matrix row."""
        tokens: list[bytes | None] = [bytes([b]) for b in piece]
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        heap = [(rank, i, 2) for i in range(len(piece) - 1)
                if (rank := self.ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if tokens[i] is None or j >= len(piece) or len(tokens[i]) + len(tokens[j]) != size:
                continue
            tokens[i], tokens[j] = tokens[i] + tokens[j], None
            after[i] = after[j]
            if after[j] < len(piece):
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) < len(piece):
                    joined = tokens[a] + tokens[b]
                    if (rank := self.ranks.get(joined)) is not None:
                        heapq.heappush(heap, (rank, a, len(joined)))
        return np.array([self.ranks[t] for t in tokens if t is not None], "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load(rank_file: bytes) -> ByteBpe:
    """One vocabulary for each Python process."""
    return ByteBpe(rank_file)


def read_rank_file(spark: SparkSession, path: str | None) -> bytes:
    """Bytes of a rank file; by default that of the 50k byte-level vocabulary in the folder TOKENIZER_DIR names."""
    path = path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if path.startswith("file://"):
        with open(path.removeprefix("file://"), "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def _decoded(bpe: ByteBpe, ids: pa.ListArray) -> pa.Array:
    """The bytes that each list of ids stands for."""
    ends, values = ids.offsets.to_numpy(), ids.values.to_numpy()
    return pa.array([bpe.decode(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.binary())


def encode_documents(docs: DataFrame, text: str = "text", rank_file: str | None = None,
                     decode: bool = False) -> DataFrame:
    """``row`` (the input row without its text) and ``ids``, the token ids of its whole text.

    A null or empty text has no ids. Special tokens' spellings are ordinary text.
    With ``decode`` there is also ``decoded``, the bytes that the ids stand for. It is
    made in the same pass: a second operator would hold a second Python process,
    with a vocabulary of its own, for each task.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(docs.sparkSession, rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks.value)
        for batch in batches:
            for part in portions(batch, "text"):
                found = bpe.encode_texts([x or "" for x in part.column("text").to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in found)])
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                               pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.record_batch({"row": part.column("row"), "ids": ids}
                                      | ({"decoded": _decoded(bpe, ids)} if decode else {}))

    packed = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))
    return packed.mapInArrow(encode, f"row {packed.schema['row'].dataType.simpleString()}, ids array<int>"
                             + ", decoded binary" * decode)


def portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a portion hold about SLICE_BYTES, but one row at least."""
    sizes = batch.column(column).cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1])
    number = np.cumsum(sizes) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def decode_ids(encoded: DataFrame, ids: str = "ids", rank_file: str | None = None) -> DataFrame:
    """The columns of ``encoded`` in a struct ``row``, and ``text``: the bytes that its ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_rank_file(encoded.sparkSession, rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks.value)
        for batch in batches:
            yield pa.record_batch({"row": batch.column("row"), "text": _decoded(bpe, batch.column("row").field(ids))})

    packed = encoded.select(F.struct("*").alias("row"))
    return packed.mapInArrow(decode, f"row {packed.schema['row'].dataType.simpleString()}, text binary")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded bytes of all ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_documents(docs, decode=True).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
