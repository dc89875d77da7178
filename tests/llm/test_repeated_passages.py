"""Removal of repeated passages against a count of every substring."""
from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

import admill.llm.repeated_passages as passages
from admill.llm.repeated_passages import Chunk, difference_cover, remove_repeated
from admill.llm.rows import ROW_KEY

SCHEMA = "doc_id long, text string, kept int, chunk string"


def slow(texts: list[bytes], length: int) -> list[tuple[int, int, int, bytes]]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [9, 20, 100, 400])
def test_every_difference_is_covered(length):
    period, cover = difference_cover(length)
    assert period <= length and {(int(a) - int(b)) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("length", [9, 24])
def test_matches_counting_all_substrings(spark, monkeypatch, length):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 600)
    monkeypatch.setattr(passages, "TASK_PREFIXES", 100)
    rng = random.Random(length)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [word(n) for n in (length - 1, length, length + 1, 2 * length, 5 * length)]
    texts = [None, "", "a", "a" * (length + 3), word(length), "xyz" * length]
    for i in range(60):
        parts = [word(rng.randint(0, 3 * length)) for _ in range(rng.randint(1, 4))]
        texts.append("".join(p + rng.choice([*shared, "", ""]) for p in parts))
    texts += [texts[9]] * 12 + [texts[10][1:], texts[10][:-1], texts[11] + "tail"]
    for _ in range(8):
        edited = list(texts[12] or "x")
        edited[rng.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated(frame, length).collect()}
    want = slow([(t or "").encode() for t in texts], length)
    assert [got[i] for i in range(len(texts))] == want


def test_empty_table_and_repeated_rows(spark):
    assert remove_repeated(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = remove_repeated(spark.createDataFrame([(1, "m" * 3 + "n" * 500, 1, "x")] * 2, SCHEMA), 400).collect()
    assert [(r.n_removed, r.n_spans) for r in rows] == [(503, 1)] * 2


def test_common_header_before_different_texts(spark, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 1500)
    monkeypatch.setattr(passages, "TASK_PREFIXES", 50)
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    header, tail = word(70), word(40)
    texts = [word(rng.randint(0, 90)) if i % 3 else header + word(rng.randint(0, 60)) + tail for i in range(150)]
    texts += [texts[0], texts[3], texts[1], header, header[5:] + "!"]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated(frame, 24).collect()}
    assert [got[i] for i in range(len(texts))] == slow([t.encode() for t in texts], 24)


def test_common_header_is_spread_over_comparing_tasks():
    rng = random.Random(4)
    header = bytes(rng.randbytes(400))
    texts = [header + rng.randbytes(400) for _ in range(2000)]
    table = pa.table({ROW_KEY: range(len(texts)), "_text": pa.array(texts, pa.binary())})
    sizes = [len(marks) for *_, marks in Chunk(table, 400, 4).sampled.questions()]
    assert len(sizes) == 16 and max(sizes) < 1.2 * sum(sizes) / 16
