"""Toxic passages: maximum-scoring segments of token log-odds, judged by extreme-value statistics.

The model is a short table of tokens and stems with their log-odds between toxic and
clean texts under a Dirichlet prior. One pass over a text finds every maximal
segment in which the toxic tokens outweigh the others. How likely a clean text
of that length would hold such a segment follows an extreme-value law, and the
significant segments' surprise adds up to the text's score.
"""
from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admill.session import cut_lineage

_PUNCTUATION = bytes.maketrans(*(lambda marks: (marks, b" " * len(marks)))(
    bytes(c for c in range(128) if not (chr(c).isalnum() or chr(c).isspace()))
))


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words; ASCII punctuation separates them."""
    return text.decode("utf-8", "replace").lower().encode().translate(_PUNCTUATION).split()


def stem(word: bytes) -> bytes:
    """What inflected forms of a longer word share: its first four bytes, marked as a stem."""
    return word[:4] + b"*" if len(word) > 4 else word


class _Lookup(dict):
    """Scores of the words met so far; bounded, since texts bring ever new words."""

    def __init__(self, weights: dict[bytes, float], other: float):
        super().__init__(weights)
        self.weights, self.other = weights, other

    def __missing__(self, word: bytes) -> float:
        if len(self) > len(self.weights) + 500_000:
            self.clear()
            self.update(self.weights)
        self[word] = score = self.weights.get(stem(word), self.other)
        return score


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in linear time.

    They are the best contiguous segment, the best ones left and right of it,
    and so on, as long as scores are positive. A segment in which a shorter
    part scores as much is not extended.
    """
    total = np.cumsum(scores, dtype=np.float64)
    found: list[list] = []  # start, end, sum before, sum after, nearest earlier segment with a smaller sum before
    for at in np.flatnonzero(scores > 0).tolist():
        after = float(total[at])
        start, end, before = at, at + 1, float(total[at - 1]) if at else 0.0
        near = len(found) - 1
        while True:
            while near >= 0 and found[near][2] >= before:
                near = found[near][4]
            if near < 0 or found[near][3] >= after:
                break
            start, before, near = found[near][0], found[near][2], _cut(found, near)
        found.append([start, end, before, after, near])
    return [(s, e, after - before) for s, e, before, after, _ in found]


def _cut(found: list[list], at: int) -> int:
    """Drops the segments from ``at`` on, which a longer one replaces; gives where to look on."""
    near = found[at][4]
    del found[at:]
    return near


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of tokens and stems (``other``: any token not listed), extreme-value constants and the logistic scale."""

    weights: dict[bytes, float]
    other: float
    decay: float
    rate: float
    offset: float = -1.0
    slope: float = 1.0

    @cached_property
    def lookup(self) -> _Lookup:
        return _Lookup(self.weights, self.other)

    def passages(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of tokens, and the significant segments as (start, end, surprise in nats)."""
        words = tokens(text)
        scores = np.fromiter(map(self.lookup.__getitem__, words), np.float64, len(words))
        level = np.log(max(self.rate * len(words), 1e-300))
        spans = ((s, e, self.decay * score - level) for s, e, score in segments(scores))
        return len(words), [(s, e, x) for s, e, x in spans if x > 0]

    def score(self, surprise: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log1p(surprise), -50, 50))))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_texts: int = 20_000,
    prior_share: float = 0.01, least_z: float = 3.0,
) -> ToxicityModel:
    """Fits the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    Of the labelled documents at most ``max_texts`` are used, those with the
    smallest hashed ids; identical texts count once. The model lists the tokens
    of these texts whose log-odds lie ``least_z`` standard errors or more above
    zero. Null labels are left out. Without labels of both kinds
    every text gets the score that the share of toxic labels gives.
    """
    chosen = (
        labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    )
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = cut_lineage(sample.dropDuplicates(["text"]).select("text", "toxic"))
    counts = texts.mapInArrow(_token_counts, "token binary, toxic long, clean long").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts = cut_lineage(counts)
    n_toxic, n_clean = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not n_toxic or not n_clean:
        share = texts.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel({}, -1.0, 1.0, 1.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))), 0.0)
    # The prior is the sample's own token distribution, weighing ``prior_share`` of its counts.
    prior_tokens = prior_share * (n_toxic + n_clean)
    prior = (F.col("toxic") + F.col("clean")) * prior_share
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (n_toxic + prior_tokens - a)) - F.log(b / (n_clean + prior_tokens - b))
    listed = (
        counts.withColumn("odds", odds).withColumn("z", odds / F.sqrt(1 / a + 1 / b)).where(F.col("z") >= least_z)
        .orderBy(F.desc("z"), "token").select("token", "odds", "toxic", "clean").collect()
    )
    weights = {bytes(r.token): float(r.odds) for r in listed}
    toxic_rest = 1 - sum(r.toxic for r in listed) / n_toxic
    clean_share = [(r.clean + 0.5) / (n_clean + 1) for r in listed]
    other = float(min(np.log(max(toxic_rest, 1e-9) / max(1 - sum(clean_share), 1e-9)), -1e-3))
    decay = _decay(np.array([*weights.values(), other]), np.array([*clean_share, 1 - sum(clean_share)]))
    raw = ToxicityModel(weights, other, decay, 1.0)
    best = _measure(texts, raw)
    clean = best[best[:, 0] == 0]
    # With e = tokens * exp(-decay * best score), rate * e of clean texts is exponential with mean 1.
    rate = len(clean) / max(float(np.exp(-clean[:, 2]).sum()), 1e-9) if len(clean) else 1.0
    model = ToxicityModel(weights, other, decay, rate)
    found = _measure(texts, model)
    offset, slope = _logistic(np.log1p(found[:, 1]), found[:, 0])
    return ToxicityModel(weights, other, decay, rate, offset, slope)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each token or stem occurs; a line repeated within one text says little."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1)):
            words = set(tokens(text.as_py() or b""))
            counts[bool(toxic.as_py())].update(words | set(map(stem, words)))
        words = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts[::-1])]
        yield pa.record_batch(columns, ["token", "toxic", "clean"])


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive solution of sum(share * exp(x * score)) = 1, at which clean text's segment scores thin out."""
    low, high = 1e-6, 1.0
    total = lambda x: float((shares * np.exp(np.minimum(x * scores, 700))).sum())
    while total(high) < 1 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if total(mid) < 1 else (low, mid)
    return high


def _measure(texts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Label, summed surprise and log of exp(decay * best) / tokens of each sampled text, at most ``max_texts`` rows."""

    def run(batches):
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column(0), batch.column(1)):
                n, found = model.passages(text.as_py() or b"")
                rows.append((toxic.as_py(), sum(x for *_, x in found), max((x for *_, x in found), default=0.0)))
            yield pa.record_batch([pa.array(c, pa.float64()) for c in zip(*rows)] if rows else [pa.array([], pa.float64())] * 3, ["y", "x", "best"])

    table = texts.mapInArrow(run, "y double, x double, best double").toPandas()
    return table.to_numpy(dtype=float).reshape(-1, 3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a lightly regularised logistic fit by Newton steps."""
    design, beta = np.c_[np.ones_like(x), x], np.array([-1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (p - y) + 1e-3 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), max(float(beta[1]), 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 from a score of 0.5), passages and worst passage.

    The worst passage is given by its first and last word (both from 0), null
    where no passage is significant. Null and empty texts have no passage and
    get the lowest score; repeated rows stay repeated.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                _, found = model.passages(text.as_py() or b"")
                worst = max(found, key=lambda s: s[2], default=None)
                rows.append((
                    model.score(sum(x for *_, x in found)), len(found),
                    worst and worst[0], worst and worst[1] - 1,
                ))
            score, n, first, last = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch([
                batch.column(0), pa.array(score, pa.float64()), pa.array([int(s >= 0.5) for s in score], pa.int32()),
                pa.array(n, pa.int32()), pa.array(first, pa.int64()), pa.array(last, pa.int64()),
            ], ["doc_id", "score", "predicted", "passages", "worst_first_word", "worst_last_word"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, score double, predicted int, passages int, worst_first_word long, worst_last_word long"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that ``score_toxicity`` predicts to be toxic; all columns stay."""
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            found = (model.passages((t or "").encode())[1] for t in batch.column(at).to_pylist())
            yield batch.filter(pa.array([model.score(sum(x for *_, x in f)) < 0.5 for f in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
