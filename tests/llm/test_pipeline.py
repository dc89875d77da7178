"""The corpus pipeline's stages on a small made-up corpus, also when the number of cores changes between jobs."""
from __future__ import annotations

import random

import pytest

import corpus_pipeline
from admill.llm import rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _corpus(spark, folder):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 5) for _ in range(40)) for _ in range(150)]
    # Copies lie far apart, so that another cut of the files would number them otherwise.
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, *texts[:60], None, ""])]
    spark.createDataFrame(docs, SCHEMA).repartition(7, "doc_id").write.parquet(str(folder))
    return str(folder), len(texts) + 1


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates])
def test_another_number_of_cores_changes_nothing(spark, tmp_path, monkeypatch, stage):
    folder, distinct = _corpus(spark, tmp_path / "docs")
    name = "spark.sql.files.minPartitionNum"
    decide = rows.without

    def with_other_cores(docs, keys):
        spark.conf.set(name, "40")
        return decide(docs, keys)

    monkeypatch.setattr(corpus_pipeline, "without", with_other_cores)
    spark.conf.set(name, "2")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        kept = stage(spark, spark.read.parquet(folder), "").collect()
    finally:
        spark.conf.unset(name)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(kept) == distinct == len({r.text or "" for r in kept})


def test_all_stages_on_given_tables(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert out.columns == ["doc_id", "token_ids", "decoded"] and 0 < out.count() < docs.count()
    assert out.count() == out.select("decoded").distinct().count() == out.join(docs, "doc_id").count()
