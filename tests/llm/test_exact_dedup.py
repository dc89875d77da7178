"""Exact duplicates against grouping by the text itself."""
from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from admill.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, keep_id int, name string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (d, max(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for d, t, *_ in rows
    )


def test_groups_match_the_texts(spark):
    rng = random.Random(3)
    texts = [None, "", "", " ", "a", "a", "é" * 9, "é" * 9 + "x"]
    for n in (15, 16, 17, 32, 33, 400, 401):
        text = "".join(rng.choice("ab") for _ in range(n))
        texts += [text, text, text[:-1] + "c", "c" + text[1:], text + "a"]
    texts += ["ab" * 8] * 40
    rows = [(i, t, i, "clash") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), block_bytes=16).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_one_of_repeated_rows_stays(spark):
    rows = [(5, "same", 1, "x")] * 3 + [(4, "same", 1, "x")]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.kept for r in got) == 1 and {r.group_size for r in got} == {4} and {r.keep_id for r in got} == {5}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
