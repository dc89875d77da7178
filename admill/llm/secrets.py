"""Secrets in texts, by patterns and by character statistics, with built-in functions only.

Known forms of credentials are found by pattern. Beyond them, long unbroken
strings are compared under two first-order Markov models of characters, one of
random strings and one of ordinary words and identifiers; where the random one
explains a string far better, it is reported as well.
"""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admill.llm.rows import ROW_KEY, keyed

#: kind: pattern, the group that holds the secret, and its least length.
BASE_KINDS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Unbroken strings that the models judge; shorter ones say too little.
STRING = r"[A-Za-z0-9+/_=-]{20,}"
#: The strings' characters lie between these codes.
LOW, WIDTH = 43, 80


@dataclass(frozen=True)
class StringModel:
    """Log-likelihood ratio (random to ordinary) of each pair of neighbouring characters."""

    ratios: tuple[float, ...]

    def ratio(self, text: Column) -> Column:
        table = F.expr("array(" + ",".join(f"{r:.4f}D" for r in self.ratios) + ")")
        code = lambda at: F.ascii(F.substring(text, at, F.lit(1))) - LOW
        return F.aggregate(
            F.sequence(F.lit(1), F.length(text) - 1), F.lit(0.0),
            lambda total, i: total + F.get(table, code(i) * WIDTH + code(i + 1)),
        )


def fit_strings(samples: DataFrame, smoothing: float = 0.5) -> StringModel:
    """Fits both models on ``samples`` (text, random boolean); only character pairs are counted.

    Characters outside the judged strings' alphabet are skipped, as are null
    texts. Without samples every ratio is zero.
    """
    pairs = samples.where("length(text) > 1").select(
        "random", "text", F.explode(F.sequence(F.lit(1), F.length("text") - 1)).alias("i")
    )
    code = lambda at: F.ascii(F.substring(F.col("text"), at, F.lit(1))) - LOW
    counted = (
        pairs.select("random", code(F.col("i")).alias("a"), code(F.col("i") + 1).alias("b"))
        .where(F.col("a").between(0, WIDTH - 1) & F.col("b").between(0, WIDTH - 1)).groupBy("random", "a", "b").count()
    )
    counts = np.full((2, WIDTH, WIDTH), 0.0)
    for r in counted.collect():  # at most two counts per pair of characters
        counts[int(bool(r.random)), r.a, r.b] = r["count"]
    used = max(int((counts.sum(axis=(0, 1)) > 0).sum()), 1)
    logs = np.log((counts + smoothing) / (counts.sum(axis=2, keepdims=True) + smoothing * used))
    return StringModel(tuple((logs[1] - logs[0]).ravel().tolist()))


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Matches of a pattern in order, each with the length of the text before it since the last one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    zipped = F.arrays_zip(found.alias("m"), values.alias("v"), F.split(text, pattern, -1).alias("gap"))
    return F.transform(
        F.filter(zipped, lambda x: x["m"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), F.length(x["m"]).alias("size"),
            x["v"].alias("value"),
        ),
    )


def found_strings(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per match of any kind, or one with nulls for a text without any: row key, doc_id, kind, i, gap, size, value."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [_matches(text, k, p, g) for k, (p, g, _) in BASE_KINDS.items()] + [_matches(text, "random", STRING, 0)]
    rows = keyed(docs).select(ROW_KEY, F.col(id_col).alias("doc_id"), F.explode_outer(F.concat(*kinds)).alias("x"))
    return rows.select(ROW_KEY, "doc_id", "x.*")


def labelled_strings(docs: DataFrame, max_texts: int = 5_000, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Samples for ``fit_strings`` from at most ``max_texts`` texts, those with the smallest hashed ids.

    Values that a base pattern finds are random strings; words of eight or more
    letters, digits and underscores with no such value in them are ordinary.
    """
    chosen = docs.select(F.col(id_col).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(max_texts)
    texts = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"), "left_semi")
    least = F.create_map(*[F.lit(x) for k, (_, _, n) in BASE_KINDS.items() for x in (k, n)])
    secret = found_strings(texts, id_col, text_col).where("kind != 'random'").where(F.length("value") >= least[F.col("kind")])
    bare = F.col(text_col)
    for pattern, *_ in BASE_KINDS.values():
        bare = F.regexp_replace(bare, pattern, " ")
    words = texts.select(F.explode(F.regexp_extract_all(bare, F.lit(r"[A-Za-z0-9_]{8,}"), F.lit(0))).alias("text"))
    return secret.select(F.col("value").alias("text"), F.lit(True).alias("random")).distinct().unionAll(
        words.select("text", F.lit(False))
    )


def scan_secrets(
    docs: DataFrame, model: StringModel, least_ratio: float = 10.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, found (kind, start, end by start, then kind) and the row key.

    Kinds are those of ``BASE_KINDS`` and ``random``, a string whose log-likelihood
    ratio is ``least_ratio`` or more; a string may be found as several kinds.
    Positions count characters, and ends are exclusive. Matches of a pattern do
    not overlap; those that are too short are dropped, but still end a search.
    Null and empty texts have no finds, and repeated rows stay repeated.
    """
    rows = found_strings(docs, id_col, text_col).repartition(ROW_KEY)
    order = "PARTITION BY {0}, kind ORDER BY i".format(ROW_KEY)
    placed = rows.withColumn("end", F.expr(f"sum(gap + size) OVER ({order})"))
    long_enough = F.lit(False)
    for kind, (_, _, least) in BASE_KINDS.items():
        long_enough = F.when(F.col("kind") == kind, F.length("value") >= least).otherwise(long_enough)
    random = F.when(F.col("kind") == "random", model.ratio(F.col("value")) >= least_ratio).otherwise(False)
    rank = F.array_position(F.array(*map(F.lit, [*BASE_KINDS, "random"])), F.col("kind"))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), rank.alias("rank"), "kind", "end")
    spans = F.sort_array(F.collect_list(F.when(long_enough | random, span)))
    return placed.groupBy(ROW_KEY, "doc_id").agg(spans.alias("spans")).select(
        "doc_id", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("found"),
        ROW_KEY,
    )
