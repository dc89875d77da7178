"""From raw documents to subword ids: filter, deduplicate, decontaminate, encode.

Each stage takes what its predecessor kept. All but the last return the
columns of the documents; every stage's result is written and read again, so
a lost executor repeats one stage at most.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admill.llm.decontamination import decontaminate
from admill.llm.exact_dedup import exact_duplicates
from admill.llm.jobs import MAX_BITS, SHINGLE_WORDS, table, tokenizer_path, toxicity_labels
from admill.llm.rows import ROW_KEY, stored_with_keys, without
from admill.llm.sentencepiece_bpe import encode_decode
from admill.llm.simhash import near_duplicates
from admill.llm.toxicity import drop_toxic, fit_toxicity
from admill.session import scratch_dir

#: Units that a worker remembers while it encodes: few, as it keeps them while the stages of a next run share its memory.
REMEMBERED = 100_000


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go; null and empty texts stay, and repeated rows share their fate."""
    return drop_toxic(docs, fit_toxicity(docs, toxicity_labels(spark, sf_dir)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts the one with the largest doc_id stays, and one of rows that repeat that id too; null equals empty."""
    docs = stored_with_keys(docs)
    return without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by their fingerprints one stays; those without words, null ones too, are linked with each other."""
    docs = stored_with_keys(docs)
    groups = near_duplicates(docs, SHINGLE_WORDS, MAX_BITS, id_col=ROW_KEY)
    return without(docs, groups.where("doc_id != component_id").withColumnRenamed("doc_id", ROW_KEY))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go; null and empty texts stay, and repeated rows share their fate."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as subword ids, with the text they decode to; a null text has the end id alone."""
    return encode_decode(docs, tokenizer_path(), remembered=REMEMBERED)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_documents),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stored below the session's checkpoint folder."""
    folder = scratch_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
