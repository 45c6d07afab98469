"""Quality rules: documents whose characters or common words are spread unlike their language's.

The reference of a language is what all of its documents hold together: shares of
character classes, and shares of its most common words. Words are counted in a fixed
number of hashed bins, so the counts of any number of documents add up in bounded
memory. Copies and near copies weigh about as much as one document together, or a
text that is repeated often enough would become the reference. A document's distance
is the Jensen-Shannon distance (base 2, 0 to 1) between its shares and the
reference's. Short texts stray by chance, so each distance counts only from a minimum
length on, and the limit for common words widens with the inverse square root of the
length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.text_stats import CLASSES, describe
from tickwise.llm.words import MULTIPLIERS, Slice, as_bytes, hash_windows, hash_words, slices
from tickwise.sources.tables import table_path

BINS = 1 << 14
# Near copies share the least hash of their runs of SHINGLE words under at least one of LEAST orders.
SHINGLE = 4
LEAST = 4
# Weights are whole numbers, so that sums don't depend on the order of the documents.
FULL_WEIGHT = 1 << 24


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; a text is judged by a distance only if it has that rule's minimum of words."""

    min_words: int = 20
    max_repeated_percent: int = 30
    common_words: int = 100
    max_class_distance: float = 0.3
    class_min_words: int = 80
    max_word_distance: float = 0.3
    word_noise: float = 1.6
    word_min_words: int = 40


@dataclass
class Reference:
    """Shares of classes and of common words (the rest last) in one language."""

    classes: np.ndarray
    bins: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    words: np.ndarray = field(default_factory=lambda: np.ones(1))


def _bins(words: list[bytes]) -> np.ndarray:
    return (hash_words([w.lower() for w in words]) >> np.uint64(50)).astype(np.int64)


def _copy_bins(part: Slice, texts: list[bytes]) -> np.ndarray:
    """LEAST bins for each document of a slice: copies share all of them, and near copies most likely one or more."""
    runs = hash_windows(part.hashes, SHINGLE)
    short = np.flatnonzero(part.lengths < SHINGLE)
    keys = np.append(runs[part.left[:len(runs)] >= SHINGLE], hash_words([texts[i] for i in short]))
    long = np.flatnonzero(part.lengths >= SHINGLE)
    sizes = np.append(part.lengths[long] - SHINGLE + 1, np.ones(len(short), np.int64))
    bins = np.empty((len(texts), LEAST), np.int64)
    for i in range(LEAST):
        # Each odd factor puts the runs in another order.
        factor = np.uint64(pow(MULTIPLIERS[0], 2 * i + 1, 1 << 64))
        least = np.minimum.reduceat(keys * factor, np.cumsum(sizes) - sizes)
        bins[np.append(long, short), i] = (least * np.uint64(MULTIPLIERS[1])) >> np.uint64(50)
    return bins


def _sum_by_language(docs: DataFrame, size: int,
                     count: Callable[[Slice, list[bytes], np.ndarray, list[str]], np.ndarray]) -> DataFrame:
    """``lang, bin, n``: sums of the ``size`` numbers that ``count`` gives for each language of a slice."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size, np.int64))
        for batch in batches:
            texts, langs = as_bytes(batch.column("text")), batch.column("lang").to_pylist()
            for part in slices(texts):
                own = slice(part.first, part.first + len(part.lengths))
                names, number = np.unique([x or "" for x in langs[own]], return_inverse=True)
                for name, counts in zip(names.tolist(), count(part, texts[own], number, names.tolist()), strict=True):
                    totals[name] += counts
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([name] * len(at), pa.string()),
                                   "bin": pa.array(at.astype(np.int32)), "n": pa.array(counts[at])})

    return docs.mapInArrow(add, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))


def _copy_counts(docs: DataFrame) -> dict[str, np.ndarray]:
    """How many documents of each language fall in each of the bins that copies share."""
    def count(part: Slice, texts: list[bytes], number: np.ndarray, names: list[str]) -> np.ndarray:
        at = number[:, None] * BINS + _copy_bins(part, texts)
        return np.bincount(at.ravel(), minlength=len(names) * BINS).reshape(-1, BINS)

    found = _sum_by_language(docs, BINS, count).toArrow()
    langs, bins, n = found["lang"].combine_chunks().dictionary_encode(), found["bin"].to_numpy(), found["n"].to_numpy()
    counts = np.zeros((len(langs.dictionary), BINS), np.int64)
    counts[langs.indices.to_numpy(), bins] = n
    return dict(zip(langs.dictionary.to_pylist(), counts, strict=True))


def language_references(docs: DataFrame, text: str, lang: str, common_words: int) -> dict[str, Reference]:
    """References of all languages, counted over every document.

    A document weighs one over the number of documents in its fullest bin of those
    that copies share. When a language has many more documents than there are bins,
    all weights shrink alike, and copies still weigh no more than one bin.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    copies = docs.sparkSession.sparkContext.broadcast(_copy_counts(docs))

    def count(part: Slice, texts: list[bytes], number: np.ndarray, names: list[str]) -> np.ndarray:
        alike = np.stack([copies.value[name] for name in names])[number[:, None], _copy_bins(part, texts)].max(axis=1)
        weights = np.maximum(FULL_WEIGHT // alike, 1)
        words = np.bincount(np.repeat(number, part.lengths) * BINS + _bins(part.words),
                            np.repeat(weights, part.lengths), len(names) * BINS).reshape(-1, BINS)
        classes = describe(part, texts).classes * weights[:, None]
        classes = np.stack([classes[number == i].sum(axis=0) for i in range(len(names))])
        return np.hstack([words.astype(np.int64), classes])

    counts = _sum_by_language(docs, BINS + len(CLASSES), count)
    is_class = F.col("bin") >= BINS
    by_share = Window.partitionBy("lang", is_class).orderBy(F.desc("n"), "bin")
    rows = (counts.withColumn("total", F.sum("n").over(Window.partitionBy("lang", is_class)))
            .withColumn("rank", F.row_number().over(by_share))
            .where(is_class | (F.col("rank") <= common_words)))
    references: dict[str, Reference] = defaultdict(lambda: Reference(np.zeros(len(CLASSES))))
    for row in rows.orderBy("lang", "bin").collect():
        reference = references[row["lang"]]
        share = row["n"] / row["total"]
        if row["bin"] >= BINS:
            reference.classes[row["bin"] - BINS] = share
        else:
            reference.bins = np.append(reference.bins, row["bin"])
            reference.words = np.concatenate([reference.words[:-1], [share, reference.words[-1] - share]])
    return dict(references)


def distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from the row of shares; 0 for rows without counts."""
    total = counts.sum(axis=1, keepdims=True)
    p, q = counts / np.maximum(total, 1), np.maximum(shares, 0)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.where(total[:, 0] > 0, np.sqrt(np.maximum(parts.sum(axis=1) / 2, 0)), 0)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang",
                  rules: QualityRules | None = None) -> DataFrame:
    """Judge every document by length, repetition and its distances from its language.

    Returns ``row`` (the input row as a struct), the counts behind the rules,
    ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``. A null or
    empty text has no words, so it fails. Documents without a language are one
    language of their own. Repeated rows are judged alike.
    """
    rules = rules or QualityRules()
    references = language_references(docs, text, lang, rules.common_words)
    sent = docs.sparkSession.sparkContext.broadcast(references)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("row").field(text))
            langs = np.array([x or "" for x in batch.column("row").field(lang).to_pylist()], object)
            for part in slices(texts):
                own = slice(part.first, part.first + len(part.lengths))
                stats = describe(part, texts[own])
                by_class, by_word = _distances(part.lengths, _bins(part.words), stats.classes, langs[own], sent.value)
                failed = ((stats.n_words < rules.min_words)
                          | (100 * stats.n_repeat_words > rules.max_repeated_percent * stats.n_words))
                allowed = rules.max_word_distance + rules.word_noise / np.sqrt(np.maximum(stats.n_words, 1))
                strange = (((by_class > rules.max_class_distance) & (stats.n_words >= rules.class_min_words))
                           | ((by_word > allowed) & (stats.n_words >= rules.word_min_words)))
                yield pa.record_batch({
                    "row": batch.column("row").slice(part.first, len(part.lengths)),
                    **{name: pa.array(getattr(stats, name)) for name in COUNTS},
                    "class_distance": pa.array(by_class), "word_distance": pa.array(by_word),
                    "base_failed": pa.array(failed), "kept": pa.array(~failed & ~strange)})

    packed = docs.select(F.struct("*").alias("row"))
    return packed.mapInArrow(judge, f"row {packed.schema['row'].dataType.simpleString()}, "
                             + "".join(f"{name} long, " for name in COUNTS)
                             + "class_distance double, word_distance double, base_failed boolean, kept boolean")


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _distances(lengths: np.ndarray, bins: np.ndarray, classes: np.ndarray, langs: np.ndarray,
               references: dict[str, Reference]) -> tuple[np.ndarray, np.ndarray]:
    by_class, by_word = np.zeros(len(lengths)), np.zeros(len(lengths))
    doc = np.repeat(np.arange(len(lengths)), lengths)
    for name in set(langs.tolist()):
        if name not in references:
            continue
        reference, chosen = references[name], langs == name
        size = len(reference.words)
        place = np.full(BINS, size - 1)
        place[reference.bins] = np.arange(size - 1)
        words = chosen[doc]
        number = np.cumsum(chosen) - 1
        counts = np.bincount(number[doc[words]] * size + place[bins[words]], minlength=chosen.sum() * size)
        by_class[chosen] = distance(classes[chosen], reference.classes)
        by_word[chosen] = distance(counts.reshape(-1, size), reference.words)
    return by_class, by_word


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass the quality rules, with their columns as they are."""
    return judge_quality(docs).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for all ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    return judge_quality(docs).select("row.doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance")
