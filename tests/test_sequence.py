"""Consecutive row numbers in a global order, checked against Python's sort."""
from __future__ import annotations

import random

from admill.operators.sequence import number_rows


def test_numbers_follow_the_order_across_partitions(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcé,\" ") for _ in range(rng.randint(0, 6))) for _ in range(3000)]
    words += ["same"] * 50
    df = spark.createDataFrame([(w,) for w in words], "line string").repartition(13)
    got = number_rows(df, ["line"], name="n", start=4).collect()
    ordered = sorted(got, key=lambda r: r.n)
    assert [r.n for r in ordered] == list(range(4, 4 + len(words)))
    assert [r.line for r in ordered] == sorted(words, key=lambda s: s.encode("utf-8"))


def test_no_rows(spark):
    assert number_rows(spark.createDataFrame([], "line string"), ["line"]).count() == 0
