from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, id int, n_words int, block int"


def make_documents() -> list[tuple]:
    """Invented documents: shared passages, copies, near copies, nulls, blanks and one long text.

    The last columns carry names that the operators use themselves.
    """
    rnd = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ré", "tu") for b in ("n", "st", "r", "ß", "lle", "x", "po", "9")]
    passage = " ".join(rnd.choice(words) for _ in range(50))
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 160))) for _ in range(30)]
    texts += [f"{texts[i]}\n{passage}.  {texts[i + 1]}" for i in range(8)]
    texts += [texts[3], texts[3], texts[5] + " end", "word " * 90, " ".join(rnd.choice(words) for _ in range(20_000))]
    texts += [None, "", " \t\n", "One\u00a0two\u2003three\n\n  'll <|endoftext|>", "x" * 3000]
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", len(t or ""), "r", i, 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[4], "en", "s1", 1, None, None, None, None),
            (None, None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(make_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
