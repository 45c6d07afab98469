"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 places: 1 if that bit is set in more than
half of the hashes of the document's shingles. Documents whose fingerprints
differ in few bits are linked, and linked documents form groups.

Fingerprints are cut into blocks of bits. Two that differ in at most ``distance``
bits agree in all but ``distance`` of the blocks, so they meet under at least one
choice of agreeing blocks, and only those that meet are compared. Equal
fingerprints are one entry, a group that meets is reduced to the links of a
spanning forest where it stands, and very large groups are cut into parts whose
pairs are compared in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.words import as_bytes
from tickwise.sources.tables import table_path

GROUP_SIZE = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text, lower-cased in A-Z; a text without words has the fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``row`` (each input row as a struct) and its ``fingerprint`` as a long; a null text counts as empty."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x, shingle) for x in as_bytes(batch.column("text"))]
            yield pa.record_batch({"row": batch.column("row"), "fingerprint": pa.array(found, pa.int64())})

    rest = F.struct(*[c for c in docs.columns if c != text]) if len(docs.columns) > 1 else F.struct(F.lit(0))
    packed = docs.select(rest.alias("row"), F.col(text).alias("text"))
    return packed.mapInArrow(add, f"row {packed.schema['row'].dataType.simpleString()}, fingerprint long")


def _choices(entries: int, distance: int) -> list[int]:
    """Masks of the blocks that must agree.

    Two blocks are enough until chance alone brings more than 16 together; any
    choice finds the same links, more blocks only make for more and smaller groups.
    """
    blocks = distance + 2
    while entries > 16 * 2 ** (64 * (blocks - distance) / blocks) and blocks < distance + 5:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    signed = [sum(chosen) for chosen in combinations(masks, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def _forest(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of a spanning forest over one group's distinct fingerprints."""
    while len(prints) > 1:
        root, prints = prints[0], prints[1:]
        frontier = [root]
        while frontier and len(prints):
            near = np.bitwise_count(prints ^ frontier.pop()) <= distance
            if near.any():
                found, prints = prints[near], prints[~near]
                yield found, np.full(len(found), root)
                frontier += list(found)


def _links(distance: int):
    """Links within groups of rows sorted by (choice, agreed, part); holds one group at a time."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            keys = [table.column(c).to_numpy() for c in ("choice", "agreed", "part")]
            if not len(keys[0]):
                continue
            new = np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))
            last = int(np.flatnonzero(new)[-1])
            held = table.slice(last).combine_chunks()
            yield from linked(table.column("fingerprint").to_numpy()[:last], new[:last])
        if held is not None:
            yield from linked(held.column("fingerprint").to_numpy(), np.arange(held.num_rows) == 0)

    def linked(prints: np.ndarray, new: np.ndarray) -> Iterator[pa.RecordBatch]:
        prints = prints.view(np.uint64)
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(prints)))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
        found = [(prints[pairs], prints[pairs + 1])]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            found += _forest(prints[start:start + size], distance)
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        yield pa.record_batch({"a": a, "b": b})

    return search


def link_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one distinct long column ``fingerprint``. Not every close pair
    is returned, but every close pair is connected by the links that are.
    """
    masks = _choices(prints.count(), distance)
    choices = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks]))
    met = prints.select("fingerprint", choices.alias("choice", "agreed"))
    large = (met.groupBy("choice", "agreed").count().where(F.col("count") > GROUP_SIZE)
             .select("choice", "agreed", F.ceil(F.col("count") / (GROUP_SIZE // 2)).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    parts = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(others, lambda x: F.greatest(x, own) * F.col("parts") + F.least(x, own)))
    met = met.join(large, ["choice", "agreed"], "left").withColumn("part", F.explode(parts))
    keys = ["choice", "agreed", "part"]
    return (met.select(*keys, "fingerprint").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_links(distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each input row: ``row`` (the input row without its text),
    ``fingerprint`` and ``component_id``, the smallest id of the group. Texts
    without words share the fingerprint 0 and are linked like any others. Rows
    with a null id get a group but never name one; a group of only such rows has
    a null ``component_id``. Repeated rows fall into one group. An empty table
    gives an empty result.
    """
    marked = with_fingerprints(docs, text, shingle).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min(F.col("row")[id_column]).alias("first"))
    roots = connected_components(link_fingerprints(first.select("fingerprint"), distance))
    placed = first.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    placed = placed.withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(named, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("row", "fingerprint", "component_id")


def as_hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; columns stay as they are.

    Of repeated rows with the same id, one is kept. Rows with a null id come last,
    so one of them is kept only if its group has no other.
    """
    content = F.xxhash64(*docs.columns)
    keyed = docs.select(F.col(id_column).alias("id"), content.alias("content"), F.col(text).alias("text"))
    groups = near_duplicate_groups(keyed, "id", "text", shingle, distance)
    order = F.struct(F.col("row.id").isNull(), F.col("row.id").alias("id"), F.col("row.content").alias("content"))
    # A group is named by its smallest id, or by its fingerprint if none of its rows has an id.
    name = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    kept = groups.groupBy(name.alias("name")).agg(F.min(order).alias("kept")).select("kept.id", "kept.content")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("own_id"), content.alias("own_content"))
    return (rows.join(kept, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_content") == F.col("content")),
                      "left_semi")
            .groupBy("own_content", "own_id").agg(F.first("row").alias("row")).select("row.*"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return (near_duplicate_groups(docs)
            .select("row.doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id"))
