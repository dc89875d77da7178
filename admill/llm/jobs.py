"""The corpus operators bound to a folder with one ``<table>.parquet`` per table."""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.llm import byte_bpe
from admill.llm.chat import perspectives
from admill.llm.decontamination import contaminated
from admill.llm.exact_dedup import exact_duplicates
from admill.llm.lm_scoring import score_texts
from admill.llm.repeated_passages import remove_repeated
from admill.llm.rows import ROW_KEY
from admill.llm.secrets import BASE_KINDS, fit_strings, labelled_strings, scan_secrets
from admill.llm.sentencepiece_bpe import token_digests
from admill.llm.sharding import shard_rows
from admill.llm.simhash import near_duplicates
from admill.llm.toxicity import fit_toxicity, score_toxicity

#: Words per shingle and differing bits at which two fingerprints are linked.
SHINGLE_WORDS, MAX_BITS = 4, 4
#: Least bytes of a passage that counts as repeated.
PASSAGE_BYTES = 400
SHARDS = 24


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int):
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_path(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels a toxicity model may learn from; every fifth document is held out."""
    return table(spark, tables_dir, "labels").where(fold(5) != 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    return near_duplicates(table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of the other folds."""
    docs = table(spark, tables_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, toxicity_labels(spark, tables_dir)))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "passages", "worst_first_word", "worst_last_word")


def subword_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of subword ids of each document, with checksums of the ids and of the decoded text."""
    return token_digests(table(spark, tables_dir, "documents"), tokenizer_path())


def byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of byte-level ids of each document, with checksums of the ids and of the decoded bytes."""
    return byte_bpe.token_digests(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one that stays of all that have the same text."""
    return exact_duplicates(table(spark, tables_dir, "documents")).drop(ROW_KEY)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, one row per document and item."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without passages that also stand elsewhere, with a checksum of the rest."""
    rest = remove_repeated(table(spark, tables_dir, "documents"), PASSAGE_BYTES)
    left = F.octet_length("kept").cast("long").alias("n_kept")
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), left)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot in a reproducible shuffle; shards differ by one row at most."""
    placed = shard_rows(table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return perspectives(table(spark, tables_dir, "conversations"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts and a checksum for the known forms, and all spans."""
    docs = table(spark, tables_dir, "documents")
    found = scan_secrets(docs, fit_strings(labelled_strings(docs)))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log-probability under a model of six sevenths of the documents, beside a word-frequency baseline."""
    docs = table(spark, tables_dir, "documents")
    scores = score_texts(docs, tokenizer_path(), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
