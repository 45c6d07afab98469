"""All stages of the corpus pipeline in turn, on the invented documents."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from tests.llm.conftest import make_documents


@pytest.fixture(scope="module")
def corpus(spark, documents) -> str:
    folder = tempfile.mkdtemp(prefix="tickwise-corpus-")
    documents.write.parquet(f"{folder}/documents.parquet")
    leaked = " ".join(make_documents()[2][1].split()[:30])
    spark.createDataFrame([("leak", leaked), (None, None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_what_the_last_one_kept(spark, documents, no_documents, corpus):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    kept, sizes = documents, []
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, corpus).count() == 0, name
        kept = stage(spark, kept, corpus).checkpoint()
        sizes.append(kept.count())
        assert set(documents.columns) <= set(kept.columns)
    assert documents.count() > sizes[0] >= sizes[1] >= sizes[2] >= sizes[3] == sizes[4] > 0
    assert spark.conf.get(setting) == before
    assert sorted(r["text"] for r in corpus_pipeline.run(spark, corpus).collect()) == sorted(
        r["text"] for r in kept.collect())
