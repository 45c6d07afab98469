"""Log-probabilities of texts under a hidden Markov model of words.

The model reads a text as a row of symbols. The most frequent words are symbols of
their own; the others share a symbol with those that end alike, and have their part
of it by their count. So the model has a fixed size, while every word of the corpus
keeps a probability of its own.

Training counts all words first. Each round then sends the model to the tasks, adds
up the starts, moves and symbols that they expect of its states, and makes the next
model from the sums. Counts of rarer words are joined to the texts, never broadcast.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.hidden_markov import Counts, Model, Steps, first_model, fitted
from tickwise.llm.words import as_bytes, slices
from tickwise.sources.store import table_root, write_version
from tickwise.sources.tables import table_path

# Symbols are 16-bit numbers: the end of a text, the frequent words, then the endings that rarer words share.
FREQUENT, ENDINGS, END = 61_000, 4_096, 0
TEXT_BYTES = 32 << 20
TOKENS_AT_ONCE = 1 << 20
STAY, AVERAGE_TEXT = 0.9, 300


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its number ``n`` in all texts; A-Z is lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = Counter(), 0
        for batch in batches:
            for content in as_bytes(batch.column("text")):
                found.update(_words(content))
                size += len(content)
                if size > TEXT_BYTES:
                    yield from counted(found)
                    found, size = Counter(), 0
        yield from counted(found)

    def counted(found: Counter) -> Iterator[pa.RecordBatch]:
        words = pa.array(list(found), pa.binary()).cast(pa.string())
        yield from pa.table({"word": words, "n": pa.array(list(found.values()), pa.int64())}).to_batches(20_000)

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(words: DataFrame) -> list[Row]:
    """The words with the highest counts, FREQUENT at most; words with the same count are all taken or none.

    A table of how many words have which count tells where to cut, so only the chosen words reach the driver.
    """
    sizes = words.groupBy("n").agg(F.count("*").alias("words"))
    total = F.sum("words").over(Window.orderBy(F.col("n").desc()))
    least = sizes.withColumn("total", total).where(F.col("total") <= FREQUENT).agg(F.min("n")).first()[0]
    return [] if least is None else sorted(words.where(F.col("n") >= least).collect())


class Symbols(dict):
    """Symbols of frequent words; any other word has that of its ending."""

    def __missing__(self, word: bytes) -> int:
        return 1 + FREQUENT + zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    """What tasks need to know of all words: as much for any corpus."""

    words: list[bytes]
    counts: np.ndarray  # of the learnt texts' symbols
    kinds: np.ndarray  # different words of each symbol
    tokens: int
    types: int

    @classmethod
    def of(cls, words: DataFrame, texts: int) -> Vocabulary:
        """``words`` has every learnt ``word`` with its ``n``; each of the ``texts`` ends once."""
        frequent = _frequent(words)
        own = [row["word"].encode() for row in frequent]
        counts = np.zeros(1 + FREQUENT + ENDINGS, np.int64)
        kinds = np.zeros_like(counts)
        counts[END], kinds[END] = texts, texts > 0
        counts[1:1 + len(own)], kinds[1:1 + len(own)] = [row["n"] for row in frequent], 1
        ending = F.crc32(F.expr("substring(cast(word as binary), -3, 3)")) % ENDINGS
        shared = words.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
        for row in shared.collect():
            at = 1 + FREQUENT + row["ending"]
            counts[at], kinds[at] = row["n"], row["kinds"]
        tokens, types = int(counts[1 + FREQUENT:].sum()) + texts, int(kinds[1 + FREQUENT:].sum()) + (texts > 0)
        # The endings so far count the frequent words too, which stand for themselves.
        for i, word in enumerate(own):
            at = Symbols().__missing__(word)
            counts[at] -= counts[1 + i]
            kinds[at] -= 1
        return cls(own, counts, kinds, tokens, types)

    def shares(self) -> np.ndarray:
        return (self.counts + 1) / (self.counts + 1).sum()


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``row`` (the input row without its text) with the ``symbols`` of the text and its ``rare`` words.

    ``known`` counts the tokens that are frequent words or an end seen before, ``logs``
    sums log10(count + 1) over them, and ``shared`` sums log10 of the size of each rare
    word's symbol.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        symbols = Symbols(zip(words.words, range(1, 1 + len(words.words)), strict=True))
        logs = np.log10(words.counts[:1 + FREQUENT] + 1)
        sizes = np.log10(words.counts[1 + FREQUENT:] + words.kinds[1 + FREQUENT:] + 1)
        for batch in batches:
            for part in slices(as_bytes(batch.column("text")), _words):
                found = np.fromiter(map(symbols.__getitem__, part.words), np.uint16, len(part.words))
                document = np.repeat(np.arange(len(part.lengths)), part.lengths)
                rare = found > FREQUENT
                n = len(part.lengths)
                closed = np.insert(found, np.cumsum(part.lengths), END)
                ends = np.append(0, np.cumsum(2 * (part.lengths + 1))).astype(np.int32)
                places = np.flatnonzero(rare)
                rare_ends = np.append(0, np.cumsum(np.bincount(document[rare], minlength=n))).astype(np.int32)
                yield pa.record_batch({
                    "row": batch.column("row").slice(part.first, n), "n_tokens": pa.array(part.lengths + 1),
                    "known": pa.array(np.bincount(document[~rare], minlength=n) + int(words.counts[END] > 0)),
                    "logs": pa.array(np.bincount(document[~rare], logs[found[~rare]], n) + logs[END]),
                    "shared": pa.array(np.bincount(document[rare], sizes[found[rare] - 1 - FREQUENT], n)
                                       .astype(np.float64)),
                    "symbols": pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(closed)]),
                    "rare": pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(
                        [part.words[i] for i in places.tolist()], pa.binary()).cast(pa.string()))})

    packed = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))
    return packed.mapInArrow(encode, f"row {packed.schema['row'].dataType.simpleString()}, n_tokens long, known long, "
                             "logs double, shared double, symbols binary, rare array<string>")


def _steps(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Steps]]:
    """A batch's texts by about TOKENS_AT_ONCE, laid out for the model, with the places of their rows."""
    lengths = np.array([len(x) // 2 for x in batch.column("symbols").to_pylist()], np.int64)
    group = np.cumsum(lengths) // TOKENS_AT_ONCE
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    for a, b in zip(starts, starts[1:], strict=False):
        if b > a:
            found = b"".join(batch.column("symbols").slice(a, b - a).to_pylist())
            yield a, b, Steps(np.frombuffer(found, np.uint16), lengths[a:b])


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = 8, rounds: int = 4, seed: int = 1) -> Model:
    """Baum-Welch rounds over all ``symbols``; the driver gets one row for each symbol and state."""
    context = encoded.sparkSession.sparkContext
    shares = vocabulary.shares()
    model = first_model(shares, states, STAY, seed)
    columns = [f"s{k}" for k in range(states)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts = sent.value.astype(np.float32), Counts.none(states, len(shares))
        for batch in batches:
            for _, _, steps in _steps(batch):
                steps.expect(now, counts)
        # Moves and starts follow the symbols.
        rows = np.concatenate([counts.symbols, counts.moves, counts.start[None]]).astype(np.float32)
        at = np.flatnonzero(rows.any(axis=1))
        yield pa.record_batch({"at": pa.array(at.astype(np.int32))}
                              | {c: pa.array(rows[at, k]) for k, c in enumerate(columns)})

    schema = "at int, " + ", ".join(f"{c} float" for c in columns)
    for _ in range(rounds):
        sent = context.broadcast(model)
        sums = encoded.select("symbols").mapInArrow(expect, schema).groupBy("at").agg(
            *[F.sum(c).alias(c) for c in columns]).toPandas()
        rows = np.zeros((len(shares) + states + 1, states))
        rows[sums["at"]] = sums[columns]
        model = fitted(Counts(rows[-1], rows[-1 - states:-1], rows[:len(shares)]), shares, AVERAGE_TEXT)
        sent.unpersist()
    return model


def score_texts(docs: DataFrame, learn: Column, text: str = "text", states: int = 8, rounds: int = 4,
                seed: int = 1) -> DataFrame:
    """Learn from the rows for which ``learn`` is true, then score the whole text of every row.

    A text's tokens are its words, A-Z in lower case, and one end. Returns ``row`` (the
    input row without its text) and:

    - ``n_tokens``, ``n_known`` of them in the learnt texts, and ``train_tokens``, the learnt texts' tokens;
    - ``base_score``: log10 probability by single counts, one added for each known token and one for all new ones;
    - ``score``: log10 probability under the model with ``states`` hidden states after ``rounds`` of training.

    A null or empty text is an end alone. Repeated rows are learnt and scored each. If
    there is nothing to learn from, every text gets a finite score. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    learnt = docs.where(learn)
    words = spark.read.parquet(write_version(count_words(learnt, text), table_root(spark, "word_counts")))
    vocabulary = Vocabulary.of(words, learnt.count())
    marked = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("input"),
                         F.coalesce(learn, F.lit(False)).alias("learnt"), F.col(text).alias("text"))
    # Texts of like length stand together, so few of the model's steps serve a single long text.
    encoded = encode_texts(marked, vocabulary).sortWithinPartitions("n_tokens").withColumn(
        "key", F.monotonically_increasing_id())
    encoded = spark.read.parquet(write_version(encoded, table_root(spark, "word_symbols")))
    model = spark.sparkContext.broadcast(train(encoded.where("row.learnt"), vocabulary, states, rounds, seed))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, steps in _steps(batch):
                yield pa.record_batch({"rest": batch.column("rest").slice(a, b - a),
                                       "likelihood": pa.array(steps.log10_likelihood(model.value))})

    packed = encoded.select(F.struct("key", "row", "n_tokens", "known", "logs", "shared").alias("rest"), "symbols")
    scored = packed.mapInArrow(score, f"rest {packed.schema['rest'].dataType.simpleString()}, likelihood double")
    rare = encoded.select("key", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("key").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs"))
    found = scored.select("rest.*", "likelihood").join(rare, "key", "left")
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    each = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    return found.select(
        F.col("row.input").alias("row"), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - each * F.col("n_tokens")).alias("base_score"),
        (F.col("likelihood") + rare_logs - F.col("shared")).alias("score"))


def is_held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` under a model that learns from six sevenths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return score_texts(docs, ~is_held_out("doc_id")).select(
        "row.doc_id", is_held_out("row.doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
