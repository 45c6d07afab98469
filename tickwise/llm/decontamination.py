"""Benchmark passages found in training documents through a positional inverted index.

The index is a stored table with one row for each block of documents: the
block's terms, and for every term the ascending places where it stands. A test
phrase is looked up from its rarest term in the block: that term's places, moved
back by its offset in the phrase, are the only candidates, and each further term
in order of rarity strikes out those that its own list does not confirm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.words import as_bytes, hash_words, slices
from tickwise.sources.store import table_root, write_version
from tickwise.sources.tables import table_path

# Digits, letters and all non-ASCII bytes make words; A-Z count as a-z, the rest separates.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                for c in range(256))
# A phrase of ten words takes 80 bytes.
PHRASE_BYTES, PHRASES_PER_ROW = 64 << 20, 50_000
SPANS = "array<struct<item_id:string,start:int,length:int>>"
HITS = "array<struct<doc:int,item_id:string,start:int,length:int>>"


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def index_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Positional postings of every term: one row for each block of documents.

    ``rows`` holds the documents' other columns and ``lengths`` their word counts;
    ``terms`` are sorted 64-bit hashes, ``counts`` the lengths of their lists in
    ``places``. A null text has no terms.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            for part in slices(as_bytes(batch.column("text")), split_terms):
                order = np.argsort(part.hashes, kind="stable")
                terms, counts = np.unique(part.hashes, return_counts=True)
                own = rows.slice(part.first, len(part.lengths))
                yield pa.record_batch({
                    "rows": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                    **{name: pa.array([x.tobytes()], pa.binary()) for name, x in (
                        ("lengths", part.lengths.astype(np.int32)), ("terms", terms),
                        ("counts", counts.astype(np.int32)), ("places", order.astype(np.int32)))}})

    packed = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))
    row = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(blocks, f"rows array<{row}>, lengths binary, terms binary, counts binary, places binary")


@dataclass
class Phrases:
    """Test phrases of up to ``width`` terms; ``terms`` is padded at the right."""

    items: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray


def cut_phrases(items: DataFrame, width: int) -> DataFrame:
    """Every run of ``width`` words of each item; an item of fewer words is one phrase, one of none has no phrase.

    A row holds at most PHRASES_PER_ROW phrases of one item, so a long item has several.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id"), as_bytes(batch.column("text")), strict=True):
                hashes = hash_words(split_terms(text))
                size = min(width, len(hashes))
                runs = np.lib.stride_tricks.sliding_window_view(hashes, size) if size else hashes
                for at in range(0, len(runs), PHRASES_PER_ROW):
                    part = np.pad(runs[at:at + PHRASES_PER_ROW], ((0, 0), (0, width - size)))
                    yield pa.record_batch({"item_id": pa.array([item.as_py()], pa.string()),
                                           "size": pa.array([size], pa.int32()),
                                           "terms": pa.array([part.tobytes()], pa.binary())})

    return items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        cut, "item_id string, size int, terms binary")


def portions_of(phrases: DataFrame, width: int) -> Iterator[Phrases]:
    """Phrases in portions of about PHRASE_BYTES, at least one; the driver holds one portion at a time."""
    def portion(rows: list[Row]) -> Phrases:
        counts = [len(r["terms"]) // (8 * width) for r in rows]
        return Phrases(np.repeat(np.array([r["item_id"] for r in rows], object), counts),
                       np.frombuffer(b"".join(r["terms"] for r in rows), np.uint64).reshape(-1, width),
                       np.repeat(np.array([r["size"] for r in rows], np.int64), counts))

    rows, held = [], 0
    for row in phrases.toLocalIterator():
        if held + len(row["terms"]) > PHRASE_BYTES and rows:
            yield portion(rows)
            rows, held = [], 0
        rows.append(row)
        held += len(row["terms"])
    yield portion(rows)


def look_up(phrases: Phrases, terms: np.ndarray, counts: np.ndarray, places: np.ndarray,
            lengths: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase number, document number and start in the document of every match in one block."""
    nothing = (np.empty(0, np.int64),) * 3
    if not len(terms) or not len(phrases.sizes):
        return nothing
    real = np.arange(phrases.terms.shape[1]) < phrases.sizes[:, None]
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    known = ((terms[at] == phrases.terms) | ~real).all(axis=1)
    number = np.flatnonzero(known)
    if not len(number):
        return nothing
    at = at[number]
    rarity = np.argsort(np.where(real[number], counts[at], np.iinfo(np.int32).max), axis=1, kind="stable")
    firsts = np.cumsum(counts) - counts
    postings = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, counts) + places
    doc_ends = np.cumsum(lengths)

    row = np.arange(len(number))
    rarest = at[row, rarity[:, 0]]
    row = np.repeat(row, counts[rarest])
    ramp = np.arange(len(row)) - np.repeat(np.cumsum(counts[rarest]) - counts[rarest], counts[rarest])
    place = places[np.repeat(firsts[rarest], counts[rarest]) + ramp].astype(np.int64)
    doc = np.searchsorted(doc_ends, place, "right")
    start = place - rarity[row, 0]
    if slop:
        # The rarest word may itself be out of place, so each start it allows is tried.
        start = (start[:, None] + np.arange(-slop, slop + 1)).ravel()
        row, doc = np.repeat(row, 2 * slop + 1), np.repeat(doc, 2 * slop + 1)
    size = phrases.sizes[number[row]]
    inside = (start >= doc_ends[doc] - lengths[doc]) & (start + size <= doc_ends[doc])
    row, doc, start = row[inside], doc[inside], start[inside]
    for k in range(1, phrases.terms.shape[1]):
        offset = rarity[row, k]
        target = start + offset
        low = np.maximum(target - slop, doc_ends[doc] - lengths[doc])
        high = np.minimum(target + slop, doc_ends[doc] - 1)
        term = at[row, offset].astype(np.int64) << 32
        found = np.minimum(np.searchsorted(postings, term + low), len(postings) - 1)
        keep = (phrases.sizes[number[row]] <= k) | ((postings[found] >= term + low) & (postings[found] <= term + high))
        row, doc, start = row[keep], doc[keep], start[keep]
    if slop:
        row, doc, start = np.unique([row, doc, start], axis=1)
    return number[row], doc, start - (doc_ends[doc] - lengths[doc])


def match_portion(index: DataFrame, phrases: Phrases, slop: int, last: bool) -> DataFrame:
    """Add a portion's matches to the ``hits`` of each block; the last one returns them by document."""
    sent = index.sparkSession.sparkContext.broadcast(phrases)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1)
                terms = np.frombuffer(block.column("terms")[0].as_buffer(), np.uint64)
                lengths, counts, places = (np.frombuffer(block.column(c)[0].as_buffer(), np.int32)
                                           for c in ("lengths", "counts", "places"))
                number, doc, start = look_up(sent.value, terms, counts, places, lengths, slop)
                new = pa.StructArray.from_arrays(
                    [pa.array(doc.astype(np.int32)), pa.array(sent.value.items[number], pa.string()),
                     pa.array(start.astype(np.int32)), pa.array(sent.value.sizes[number].astype(np.int32))],
                    names=["doc", "item_id", "start", "length"])
                hits = pa.concat_arrays([block.column("hits").flatten().cast(new.type), new])
                if not last:
                    both = pa.ListArray.from_arrays(pa.array([0, len(hits)], pa.int32()), hits)
                    yield block.set_column(block.schema.get_field_index("hits"), "hits", both)
                    continue
                doc = hits.field("doc").to_numpy()
                spans = hits.take(pa.array(np.argsort(doc, kind="stable")))
                spans = pa.StructArray.from_arrays([spans.field(c) for c in ("item_id", "start", "length")],
                                                   names=["item_id", "start", "length"])
                ends = np.cumsum(np.bincount(doc, minlength=len(lengths)))
                yield pa.record_batch({
                    "row": block.column("rows").flatten(), "n_words": pa.array(lengths.astype(np.int64)),
                    "spans": pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), spans)})

    row = index.schema["rows"].dataType.elementType.simpleString()
    return index.mapInArrow(match, f"row {row}, n_words long, spans {SPANS}" if last else index.schema)


def find_phrases(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """Documents of an index with every place where a phrase of a test item occurs.

    ``items`` has ``item_id`` and ``text``. With ``slop`` 0 matches are exact; with
    a larger one, each word may stand up to that many words from its place in the
    phrase. Returns ``row``, ``n_words`` and ``spans`` (item, start, length), empty
    for documents without a match. Phrases are cut in Spark tasks and looked up in
    portions of at most PHRASE_BYTES. Each portion before the last one takes a pass
    that writes the index with the matches so far, so test items may be of any size.
    """
    spark = index.sparkSession
    index = index.withColumn("hits", F.array().cast(HITS))
    portions = portions_of(cut_phrases(items, width), width)
    phrases = next(portions)
    for following in portions:
        index = spark.read.parquet(write_version(match_portion(index, phrases, slop, False), table_root(spark, "postings")))
        phrases = following
    return match_portion(index, phrases, slop, True)


def covered_words(spans: Column) -> Column:
    """Number of words in the union of a document's spans."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].cast("long").alias("start"), (s["start"] + s["length"]).cast("long").alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(ordered, zero, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).cast("long").alias("n")),
        lambda a: a["n"])


def store_index(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """Write the index of a collection to the shared folder and return the stored table."""
    return spark.read.parquet(write_version(index_documents(docs, text), table_root(spark, "postings")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", width: int = 10) -> DataFrame:
    """Documents in which no phrase of a test item occurs; columns and other rows stay as they are.

    Null and empty texts hold no phrase and stay. Repeated rows stay or go together.
    """
    content = F.xxhash64(*docs.columns)
    index = store_index(docs.sparkSession, docs.select(content.alias("content"), F.col(text).alias("text")))
    hit = find_phrases(index, items, width).where(F.size("spans") > 0).select(F.col("row.content").alias("content"))
    rows = docs.select(F.struct("*").alias("row"), content.alias("content"))
    return rows.join(hit.distinct(), "content", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of ``benchmark`` found in each of the ``documents``, as runs of ten words."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = find_phrases(store_index(spark, docs), items)
    names = F.array_sort(F.array_distinct(F.col("spans.item_id")))
    return found.select("row.doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"),
                        F.size(names).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
