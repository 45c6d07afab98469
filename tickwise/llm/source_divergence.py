"""How far the word use of each source departs from the other sources and from its language.

Terms are counted where the documents stand. Only their 64-bit digests travel to
the tasks that add the counts up; the terms themselves stay in a written table.
The smallest and the largest term of each digest show whether two terms share it,
and such terms are told apart by their text. Otherwise text is read back only for
the terms that a report names.

Shares are whole numbers of a billionth and every step is whole-number arithmetic,
so the result is the same on any cluster.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.words import as_bytes, hash_words
from tickwise.sources.store import table_root, write_version
from tickwise.sources.tables import table_path

# Bytes to the same letters in lower case; whatever is neither an ASCII letter nor part of a longer character is a space.
LETTERS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x61 and not 0x7B <= c <= 0x7F else 32 for c in range(256))
# Text counted before a task hands on its counts; this bounds the terms it holds.
TEXT_BYTES = 32 << 20
ROWS_PER_BATCH = 20_000
CELLS = 1 << 20


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                digest_bits: int = 64) -> DataFrame:
    """Partial counts of each term: ``lang, digest, term, docs`` and the lists ``sources`` and ``counts``.

    A term is a run of letters; characters outside ASCII count as letters and only
    A-Z is lower-cased. Nulls count as empty. A term has one row for each task and
    ``TEXT_BYTES`` of text that it occurs in.
    """
    mask = np.uint64((1 << digest_bits) - 1)

    def flush(counts: dict[str, dict[str, Counter]], found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for own, in_docs in found.items():
            terms = list(in_docs)
            place = dict(zip(terms, range(len(terms)), strict=True))
            names = list(counts[own])
            term = np.concatenate([np.fromiter(map(place.__getitem__, counts[own][s]), np.int64) for s in names])
            n = np.concatenate([np.fromiter(counts[own][s].values(), np.int64) for s in names])
            by = np.repeat(np.arange(len(names)), [len(counts[own][s]) for s in names])
            order = np.argsort(term, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(term, minlength=len(terms)))).astype(np.int32)
            table = pa.table({
                "lang": pa.array([own] * len(terms), pa.string()),
                "digest": pa.array((hash_words(terms) & mask).view(np.int64)),
                "term": pa.array(terms, pa.binary()).cast(pa.string()),
                "docs": pa.array(np.fromiter(in_docs.values(), np.int64)),
                "sources": pa.ListArray.from_arrays(pa.array(ends), pa.array(names, pa.string()).take(pa.array(by[order]))),
                "counts": pa.ListArray.from_arrays(pa.array(ends), pa.array(n[order]))})
            yield from table.to_batches(max_chunksize=ROWS_PER_BATCH)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found, size = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter), 0
        for batch in batches:
            rows = zip(as_bytes(batch.column("text")), *(batch.column(c).to_pylist() for c in ("lang", "source")),
                       strict=True)
            for content, own, by in rows:
                terms = content.translate(LETTERS).split()
                if terms:
                    counts[own][by].update(terms)
                    found[own].update(set(terms))
                    size += len(content)
                if size > TEXT_BYTES:
                    yield from flush(counts, found)
                    counts.clear(), found.clear()
                    size = 0
        yield from flush(counts, found)

    empty = F.lit("")
    columns = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), empty).alias("lang"),
                          F.coalesce(F.col(source).cast("string"), empty).alias("source"))
    return columns.mapInArrow(count, "lang string, digest long, term string, docs long, "
                              "sources array<string>, counts array<long>")


def shared_digests(partial: DataFrame) -> DataFrame:
    """Digests (``digest``) that stand for more than one term."""
    ends = partial.groupBy("digest").agg(F.min("term").alias("first"), F.max("term").alias("last"))
    return ends.where("first <> last").select("digest")


def kept_terms(partial: DataFrame, shared: DataFrame, min_docs: int = 3) -> DataFrame:
    """Terms in at least ``min_docs`` documents of a language: ``lang, digest, split, total, uses``.

    ``uses`` lists the sources with their counts. ``split`` is the term itself where
    its digest is shared, and null otherwise.
    """
    key = ["lang", "digest", "split"]
    if shared.isEmpty():
        keyed = partial.withColumn("split", F.lit(None).cast("string"))
    else:
        marked = partial.join(shared.withColumn("shared", F.lit(True)), "digest", "left")
        keyed = marked.withColumn("split", F.when(F.col("shared"), F.col("term")))
    # One shuffle serves all three steps, as each groups by the key at least.
    frequent = keyed.withColumn("in_docs", F.sum("docs").over(Window.partitionBy(*key))).where(
        F.col("in_docs") >= min_docs)
    each = frequent.select(*key, F.explode(F.arrays_zip("sources", "counts")).alias("use"))
    added = each.groupBy(*key, F.col("use.sources").alias("source")).agg(F.sum("use.counts").alias("n"))
    return added.groupBy(*key).agg(F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("uses"))


def billionths(count: str, size: str) -> Column:
    """1 + floor(10**9 * (count + 1) / size), three digits at a time so that no product exceeds a long."""
    rest, parts = f"({count} + 1)", []
    for unit in (1_000_000, 1_000, 1):
        parts.append(f"{unit} * ({rest} * 1000 div {size})")
        rest = f"({rest} * 1000 % {size})"
    return F.expr("1 + " + " + ".join(parts))


def _billionths(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    rest, out = counts + 1, np.ones_like(counts)
    for unit in (1_000_000, 1_000, 1):
        whole, rest = np.divmod(rest * 1000, sizes)
        out += unit * whole
    return out


def _between_sources(terms: DataFrame, sizes: dict[str, dict[str, int]]) -> DataFrame:
    """Sums over all kept terms for each ordered pair of sources of a language: ``lang, source, item, value``.

    A task adds up one square table for a language, which has as many cells as the result has rows.
    """
    known = terms.sparkSession.sparkContext.broadcast(sizes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, uses = np.array(batch.column("lang").to_pylist(), object), batch.column("uses")
            for own in set(langs):
                sources = known.value[own]
                place = {s: i for i, s in enumerate(sources)}
                size = np.fromiter(sources.values(), np.int64)
                total = sums.setdefault(own, np.zeros((len(size), len(size)), np.int64))
                rows = np.flatnonzero(langs == own)
                step = max(1, CELLS // len(size))
                for part in (rows[i:i + step] for i in range(0, len(rows), step)):
                    lists = uses.take(pa.array(part))
                    flat = lists.flatten()
                    counts = np.zeros((len(part), len(size)), np.int64)
                    at = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                    counts[at, [place[s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                    shares = _billionths(counts, size)
                    for j in range(len(size)):
                        other = shares[:, j:j + 1]
                        total[:, j] += ((shares - other) ** 2 // other).sum(axis=0)
        for own, total in sums.items():
            names = list(known.value[own])
            for i, name in enumerate(names):
                yield pa.record_batch({
                    "lang": pa.array([own] * len(names), pa.string()), "source": pa.array([name] * len(names), pa.string()),
                    "item": pa.array(names, pa.string()), "value": pa.array(total[i])})

    found = terms.select("lang", "uses").mapInArrow(add, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    ranked = ranked if most is None else ranked.where(F.col("rank") <= most)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_docs: int = 3, top_terms: int = 200, digest_bits: int = 64) -> DataFrame:
    """Compare the word use of every source with the other sources of its language and with the language.

    A language keeps the terms that occur in ``min_docs`` of its documents. With p a
    source's share of a term and q that of what it is compared with, both smoothed by
    one occurrence and in billionths, the distance is floor((p - q)^2 / q). Returns
    ``lang, source, part, item, value, rank``:

    - part ``pair``: each other source, with the distances summed over all kept terms;
    - part ``term``: the ``top_terms`` terms that the source uses more than its
      language does, by distance, then by their UTF-8 bytes.

    Nulls in any of the three columns count as empty. A source without terms is
    compared like any other; if a language keeps no term, all its values are 0. A
    repeated row counts as a document of its own. A language with one source has no
    pairs, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    partial = spark.read.parquet(write_version(
        count_terms(docs, text, lang, source, digest_bits), table_root(spark, "term_counts")))
    terms = kept_terms(partial, shared_digests(partial).checkpoint(), min_docs).checkpoint()
    empty = F.lit("")
    groups = docs.select(F.coalesce(F.col(lang).cast("string"), empty).alias("lang"),
                         F.coalesce(F.col(source).cast("string"), empty).alias("source")).distinct()
    each = terms.select("lang", "digest", "split", "total", F.inline("uses"))
    used = each.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_used"))
    zero = F.lit(0).cast("long")
    # One row a source: the pairs that are returned are its square, so it is small wherever the result can be written.
    groups = groups.join(used, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", (F.coalesce("used", zero) + F.coalesce("kept", zero)).alias("size"),
        (F.coalesce("lang_used", zero) + F.coalesce("kept", zero)).alias("lang_size")).checkpoint()

    sizes: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.collect():
        sizes[row["lang"]][row["source"]] = row["size"]
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(
        _between_sources(terms, dict(sizes)), ["lang", "source", "item"], "left").withColumn(
        "value", F.coalesce("value", zero))

    shares = each.join(F.broadcast(groups), ["lang", "source"]).select(
        "lang", "source", "digest", "split", billionths("n", "size").alias("p"),
        billionths("total", "lang_size").alias("q")).where("p > q")
    scored = shares.select("lang", "source", "digest", "split", F.expr("(p - q) * (p - q) div q").alias("value"))
    # Text decides ties alone, so it is joined to what may still be among the first.
    best = scored.withColumn("place", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.col("value").desc()))).where(F.col("place") <= top_terms)
    least = best.groupBy("lang", "source").agg(F.min("value").alias("least"))
    named = scored.join(F.broadcast(least), ["lang", "source"]).where("value >= least").checkpoint()
    wanted = named.where("split is null").select("digest").distinct()
    texts = partial.select("digest", "term").join(wanted, "digest", "left_semi").distinct()
    named = named.join(texts, (named["digest"] == texts["digest"]) & named["split"].isNull(), "left").select(
        "lang", "source", F.coalesce("split", "term").alias("item"), "value")
    return _ranked(pairs, "pair").unionByName(_ranked(named, "term", top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between all sources of ``documents``, and the terms that set each one apart."""
    return audit_sources(spark.read.parquet(table_path(data_dir, "documents")).select("text", "lang", "source"))


# DuckDB statement of the same audit over the table documents.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), t AS MATERIALIZED (SELECT doc, lang, source, unnest(terms) AS term FROM d),
k AS MATERIALIZED (
  SELECT lang, term, count(*) AS total FROM t GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), c AS (SELECT lang, source, term, count(*) AS n FROM t GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
cells AS MATERIALIZED (
  SELECT g.lang, g.source, k.term, k.total, coalesce(c.n, 0) AS n
  FROM g JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)
), p AS MATERIALIZED (
  SELECT lang, source, term, n,
    1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER s + count(*) OVER s)::HUGEINT AS p,
    1 + 1000000000::HUGEINT * (total + 1) // (sum(total) OVER s + count(*) OVER s)::HUGEINT AS q
  FROM cells WINDOW s AS (PARTITION BY lang, source)
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), r AS (
  SELECT g.lang, g.source, 'pair' AS part, h.source AS item, coalesce(value, 0) AS value
  FROM g JOIN g h ON g.lang = h.lang AND g.source <> h.source
  LEFT JOIN pairs x ON x.lang = g.lang AND x.source = g.source AND x.item = h.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM r QUALIFY part = 'pair' OR rank <= 200
"""
