"""Repeated passages, near-duplicates and benchmark passages against plain searches of all pairs of places."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import make_documents, ordered
from tickwise.llm import decontamination
from tickwise.llm.components import connected_components
from tickwise.llm.decontamination import covered_words, drop_contaminated, find_phrases, index_documents
from tickwise.llm.simhash import _forest, drop_near_duplicates, near_duplicate_groups
from tickwise.llm.substring_dedup import COVERS, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_any_shift_has_two_selected_places():
    for period, chosen in COVERS.items():
        assert {(a - b) % period for a in chosen for b in chosen} == set(range(period))


@pytest.mark.parametrize("width", [1, 5, 35])
def test_repeated_passages(documents, width):
    rows = [(r[0], r[1], WORD.findall(r[1] or "")) for r in make_documents()]
    seen = Counter(tuple(w[i:i + width]) for _, _, w in rows for i in range(len(w) - width + 1))
    expected = []
    for doc, text, words in rows:
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            if seen[tuple(words[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        expected.append((doc, len(words), sum(gone), " ".join(kept), text or "" if not any(gone) else None))
    found = remove_repeated_passages(documents, width=width).select("row.doc_id", "n_words", "n_removed", "kept")
    got = [(r[0], r[1], r[2], " ".join(WORD.findall(r[3])), r[3] if not r[2] else None) for r in found.collect()]
    assert ordered(got) == ordered(expected)


def _fingerprint(text: str | None) -> int:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(words)
    runs = [words[i:i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: list[int], distance: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("distance", [4, 14])
def test_near_duplicates(documents, distance):
    rows = make_documents()
    prints = [_fingerprint(r[1]) for r in rows]
    group = _groups(prints, distance)
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None)
                for g in group}
    expected = [(r[0], p - (p >> 63 << 64), smallest[g]) for r, p, g in zip(rows, prints, group, strict=True)]
    found = near_duplicate_groups(documents, distance=distance)
    assert ordered(found.select("row.doc_id", "fingerprint", "component_id").collect()) == ordered(expected)
    kept = drop_near_duplicates(documents, distance=distance)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


def test_forest_connects_every_close_pair():
    rnd = np.random.default_rng(3)
    centres = rnd.integers(0, 1 << 63, 4, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b))
                        for c in centres for a, b in rnd.integers(0, 64, (60, 2))])
    links = [(int(a), int(b)) for x in _forest(prints, 3) for a, b in zip(*x, strict=True)]
    assert len(links) == len(prints) - len(set(_groups([int(p) for p in prints], 3)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 120)] + [(119, 200), (300, 300), (5, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = [(i, 0) for i in range(1, 41)] + [(x, 100) for x in [*range(101, 120), 200]]
    assert ordered(found.collect()) == ordered(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_benchmark_phrases(spark, documents, no_documents, monkeypatch):
    rows = make_documents()
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r[1] or "").lower()) for r in rows]
    items = [("a", " ".join(words[2][3:20])), ("b", " ".join(words[6][:12]).upper()), ("short", "Kan,lost"),
             ("none", "?"), (None, None), ("a", "not to be found anywhere at all in these texts"), ("w", "word " * 30)]
    phrases = {}
    for item, text in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for i in range(max(len(own) - 10, 0) + 1 if own else 0):
            phrases.setdefault(tuple(own[i:i + 10]), set()).add(item)
    expected = []
    for row, own in zip(rows, words, strict=True):
        hit, names = [False] * len(own), set()
        for phrase, items_of in phrases.items():
            for i in range(len(own) - len(phrase) + 1):
                if tuple(own[i:i + len(phrase)]) == phrase:
                    names |= items_of
                    hit[i:i + len(phrase)] = [True] * len(phrase)
        expected.append((row[0], len(own), sum(hit), sorted(names)))
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = find_phrases(index_documents(documents), bench)
    got = found.select("row.doc_id", "n_words", covered_words(found["spans"]), "spans.item_id").collect()
    assert ordered((*r[:3], sorted(set(r[3]))) for r in got) == ordered(expected)
    monkeypatch.setattr(decontamination, "PHRASE_BYTES", 10 * 80)
    monkeypatch.setattr(decontamination, "PHRASES_PER_ROW", 4)
    portions = find_phrases(index_documents(documents), bench)
    assert ordered(map(str, portions.select("row.doc_id", F.array_sort("spans")).collect())) == ordered(
        map(str, found.select("row.doc_id", F.array_sort("spans")).collect()))
    clean = drop_contaminated(documents, bench)
    assert clean.columns == documents.columns
    assert clean.count() == sum(not e[2] for e in expected) > 0
    assert drop_contaminated(no_documents, bench).count() == 0
    assert drop_contaminated(documents, bench.limit(0)).count() == len(rows)


def test_phrases_with_words_out_of_place(spark):
    docs = spark.createDataFrame([(1, "a b x c d"), (2, "a b x y z c d"), (3, "d c b a"), (4, "a b"), (5, "c d")],
                                 "doc_id int, text string")
    item = spark.createDataFrame([("i", "a b c d")], "item_id string, text string")
    index = index_documents(docs)
    hits = {slop: sorted(r[0] for r in find_phrases(index, item, slop=slop).where("size(spans) > 0")
                         .select("row.doc_id").collect()) for slop in (0, 1, 3)}
    assert hits == {0: [], 1: [1], 3: [1, 2, 3]}


def test_empty_tables(no_documents):
    assert remove_repeated_passages(no_documents).count() == 0
    assert near_duplicate_groups(no_documents).count() == 0
    assert drop_near_duplicates(no_documents).count() == 0
