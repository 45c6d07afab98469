"""Token ids against the public tokenizer libraries, packed files and the ledger of counts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.conftest import make_documents, ordered
from tickwise.llm.byte_bpe import ByteBpe, decode_ids, encode_documents
from tickwise.llm.pieces import PATTERN
from tickwise.llm.simple8b import pack, unpack
from tickwise.llm.token_counts import changes_between, commit_batch, count_tokens, read_totals
from tickwise.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return ByteBpe(f.read())


@pytest.fixture(scope="module")
def reference(bpe):
    return tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=bpe.ranks, special_tokens={})


def test_random_and_long_texts(bpe, reference):
    rnd = random.Random(5)
    parts = [*"aabcde  \n\n\t\r\x1c\x85\u00a0\u2003'.,!sdtrelm0123é中😀", " the", "ing", "'ll", " \n ", "<|endoftext|>"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 40))) for _ in range(5000)]
    texts += ["a" * 5000, "ab" * 3000 + " " + "中" * 900, " " * 3000, "x" * 513, "thing" * 200]
    for text, found in zip(texts, bpe.encode_texts(texts), strict=True):
        ids = np.frombuffer(found, "<u4")
        assert ids.tolist() == reference.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_encoded_documents(documents, no_documents, reference):
    found = decode_ids(encode_documents(documents)).select("row.row.doc_id", "row.ids", "text").collect()
    expected = [(r[0], reference.encode_ordinary(r[1] or ""), bytearray((r[1] or "").encode()))
                for r in make_documents()]
    assert ordered(found) == ordered(expected)
    assert decode_ids(encode_documents(no_documents)).count() == 0


@pytest.mark.parametrize("high", [0, 1, 300, 50_257, 2**31, 2**60 - 1, 2**64 - 1])
def test_packing_round_trip(high):
    rnd = np.random.default_rng(1)
    for n in (0, 1, 59, 1023, 1024, 1025, 5000):
        values = rnd.integers(0, high, n, np.uint64, endpoint=True)
        values[::7] = 0
        assert (unpack(*pack(values), n) == values).all()


def test_token_files(spark, documents, no_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in make_documents()]
    rows = sorted(read_token_files(spark, write_token_files(documents)).collect(), key=lambda r: r.start)
    assert ordered((r.id, np.frombuffer(r.tokens, "<u4").tolist()) for r in rows) == ordered(expected)
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.tokens) // 4 for r in rows)])[:-1].tolist()
    ids = [r.id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert read_token_files(spark, write_token_files(no_documents)).count() == 0


def test_ledger_follows_inserts_deletes_and_revisions(spark, tmp_path, documents):
    ledger = str(tmp_path)
    first = count_tokens(documents, "v1")
    second = count_tokens(documents.where("doc_id is null or doc_id % 5 <> 0").replace({"s1": "s2"}, subset="source")
                          .union(documents.where("doc_id = 3")), "v1")

    def direct(counts):
        return ordered(counts.groupBy("source", "lang", "tokenizer").agg({"id": "count", "tokens": "sum"})
                       .selectExpr("source", "lang", "tokenizer", "`sum(tokens)`").collect())

    def totals(*batches):
        return ordered(read_totals(spark, ledger, list(batches)).drop("documents").collect())

    assert totals("load") == []
    assert commit_batch(changes_between(None, first), ledger, "load")
    assert totals("load") == direct(first)
    change = changes_between(first, second)
    (tmp_path / "revision" / "v0-interrupted").mkdir(parents=True)
    assert commit_batch(change, ledger, "revision")
    assert not commit_batch(change, ledger, "revision")
    assert totals("load", "revision", "revision") == direct(second)
    assert changes_between(second, second).count() == 0
