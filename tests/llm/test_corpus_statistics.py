"""Source audit, shared beginnings and language model against plain counts over small invented input."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches
from tests.llm.conftest import make_documents, ordered
from tickwise.llm import language_model, prefix_tree
from tickwise.llm.hidden_markov import Counts, Model, Steps, first_model, fitted
from tickwise.llm.language_model import score_texts
from tickwise.llm.source_divergence import SOURCE_DIVERGENCE_SQL, audit_sources, source_divergence

WORD = r"[^\x20\x09-\x0D]+"


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_source_audit(documents, digest_bits):
    # With 4 bits nearly every digest stands for several terms.
    con = duckdb.connect()
    rows = documents.select("text", "lang", "source").toPandas()
    con.register("documents", rows)
    assert assert_matches(audit_sources(documents, digest_bits=digest_bits), con, SOURCE_DIVERGENCE_SQL) > 50


def test_source_audit_of_a_table(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert assert_matches(source_divergence(spark, small_dir), con, SOURCE_DIVERGENCE_SQL)


def test_source_audit_without_shared_terms(spark, no_documents):
    assert audit_sources(no_documents).count() == 0
    docs = spark.createDataFrame([("one", "en", "a"), ("two", "en", "b"), (None, "en", None), ("x", None, "a")],
                                 "text string, lang string, source string")
    found = audit_sources(docs).collect()
    assert {(r["lang"], r["source"], r["item"]) for r in found} == {("en", *p) for p in itertools.permutations(("", "a", "b"), 2)}
    assert all(r["part"] == "pair" and r["value"] == 0 for r in found)


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    out = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(WORD, p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        out.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_tree_of_shared_beginnings(spark):
    # Invented turns: copies, beginnings of others, nulls, a repeated row, equal turn numbers and a conversation without turns.
    talks = {1: [("user", "hi there"), ("bot", "hello"), ("user", "a b c")], 2: [("user", "hi there"), ("bot", "hello")],
             30: [("user", "hi there"), ("bot", "hello")], 4: [("", ""), ("user", " x\ty ")], 5: [("user", "hi"), ("there", "")],
             12: [("user", "hi there"), ("bot", "hello"), ("user", "a b c")], 6: [("user", "r"), ("user", "r")], 7: []}
    rows = [(c, t if t else None, role or None, text or None, "z") for c, turns in talks.items()
            for t, (role, text) in enumerate(turns)]
    rows = [(c, 3 if c == 6 else t, *rest) for c, t, *rest in rows] + [(None, 1, "user", "lost", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(7,), (1,)], "conv_id long")
    assert ordered(prefix_tree.prefix_tree(turns, ids).collect()) == ordered(_tree(talks))
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0


def test_ends_of_a_large_node_are_hashed_in_order(spark):
    ends = spark.range(5000).select(F.lit(1).cast("long").alias("x"), F.lit(2).cast("long").alias("y"),
                                    F.col("id").alias("conv_id")).repartition(7)
    found, = prefix_tree._digest_ends(ends).collect()
    assert found["ends"] == hashlib.sha256(",".join(map(str, range(5000))).encode()).hexdigest()


def test_likelihood_sums_over_all_paths_of_states():
    rnd = np.random.default_rng(1)
    start, moves, symbols = rnd.random(3), rnd.random((3, 3)), rnd.random((4, 3))
    model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), symbols / symbols.sum(axis=0))
    texts = [[0], [1, 2, 3, 0, 1], [2, 2], [3], [0, 1, 2]]
    steps = Steps(np.concatenate(texts), np.array([len(t) for t in texts]))
    for text, found in zip(texts, steps.log10_likelihood(model), strict=True):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            chance = model.start[path[0]]
            for t, (state, symbol) in enumerate(zip(path, text, strict=True)):
                chance *= model.symbols[symbol, state] * (model.moves[path[t - 1], state] if t else 1)
            total += chance
        assert found == pytest.approx(math.log10(total))


def test_training_never_makes_the_texts_less_likely():
    rnd = np.random.default_rng(2)
    lengths = rnd.integers(1, 30, 60)
    steps = Steps(np.concatenate([rnd.integers(0, 5, n) + 5 * (i % 2) for i, n in enumerate(lengths)]), lengths)
    model, before = first_model(np.full(10, 0.1), 2, 0.9, 3), -np.inf
    for _ in range(8):
        counts = Counts.none(2, 10)
        steps.expect(model, counts)
        assert counts.symbols.sum() == pytest.approx(lengths.sum())
        assert counts.moves.sum() == pytest.approx((lengths - 1).sum())
        now = steps.log10_likelihood(model).sum()
        assert now > before - 0.5  # the average text that each state also counts may cost a little
        before = now
        model = fitted(counts, np.full(10, 0.1), 0.01)


def test_language_model_scores(documents, no_documents, monkeypatch):
    monkeypatch.setattr(language_model, "_frequent", lambda words: sorted(words.where("n > 40").collect()))
    rows = make_documents()
    texts = [[*re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), r[1] or "")), "\n"] for r in rows]
    known = Counter(w for r, t in zip(rows, texts, strict=True) if r[0] is not None and r[0] % 3 for w in t)
    total, kinds = sum(known.values()), len(known)
    expected = {(r[0], len(t), sum(known[w] > 0 for w in t), total,
                 round(sum(math.log10((known[w] + 1) / (total + kinds + 1)) for w in t), 6))
                for r, t in zip(rows, texts, strict=True)}
    found = score_texts(documents, F.col("doc_id") % 3 != 0, states=3, rounds=2).collect()
    assert len(found) == len(rows)
    assert {(r["row"]["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6))
            for r in found} == expected
    assert all(-1e6 < r["score"] < 0 for r in found)
    assert score_texts(no_documents, F.lit(True), rounds=1).count() == 0


def test_language_model_without_anything_to_learn_from(documents):
    found = score_texts(documents.limit(5), F.lit(False), states=2, rounds=1).collect()
    assert len(found) == 5
    assert all(r["n_known"] == r["train_tokens"] == r["base_score"] == 0 and math.isfinite(r["score"]) for r in found)
