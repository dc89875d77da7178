"""Periodic runs against a search that tries every start and period."""
from __future__ import annotations

import hashlib
import random

import numpy as np

from admill.llm import periodic_runs as pr
from admill.llm.periodic_runs import find_runs, periodic_runs

SCHEMA = "doc_id long, text string, start string, period int"


def slow_runs(words):
    """Every stretch of 12 words or more whose smallest period fits in twice and that cannot grow."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        a = 0
        while a + q < len(words):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            if b + q - a >= max(12, 2 * q) and not any((s, e) == (a, b + q) for s, e, _ in found):
                found[a, b + q, q] = True
            a = b + 1
    return sorted((s, e - s, q) for s, e, q in found)


def _random_words(rng):
    words = []
    while len(words) < rng.randint(0, 120):
        part = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 12))
        words += part * rng.choice([1, 1, 2, 3, 7]) + part[: rng.randint(0, len(part))]
        if rng.random() < 0.2:
            words += words
    return words


def test_runs_match_brute_force():
    rng = random.Random(6)
    texts = [_random_words(rng) for _ in range(600)] + [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 300, list("ab") * 90]
    flat = np.array([ord(w) for t in texts for w in t])
    of = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    starts = np.cumsum([0, *map(len, texts)])
    got = {}
    for a, b, q in find_runs(flat, of).tolist():
        got.setdefault(int(of[a]), []).append((a - int(starts[of[a]]), b - a, q))
    for i, words in enumerate(texts):
        assert got.get(i, []) == slow_runs(words), words


def _expected(doc_id, text):
    words = (text or "").encode().split()
    runs = slow_runs(words)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
    kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
    digest = lambda of: hashlib.sha256(of).hexdigest()
    return (
        doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
        digest("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()), digest(kept), kept.decode(),
    )


def test_table_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(pr, "WORDS_AT_ONCE", 200)
    monkeypatch.setattr(pr, "ASK_AT_ONCE", 7)
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "É e é " * 9, "x " * 500, " a\tb\r\n" * 8, "a b " * 12]
    texts += [" ".join(_random_words(rng)) for _ in range(40)]
    rows = [(i // 2, t, "clash", i) for i, t in enumerate(texts)] * 2
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=order) == sorted((_expected(i, t) for i, t, *_ in rows), key=order)


def test_a_very_long_text_is_one_run(spark):
    row = periodic_runs(spark.createDataFrame([(1, "la li lu " * 300_000, "", 0)], SCHEMA)).first()
    assert (row.n_runs, row.start, row.length, row.period, row.collapsed) == (1, 0, 900_000, 3, "la li lu")


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
