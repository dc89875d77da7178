"""SimHash near duplicates against brute force over all pairs."""
from __future__ import annotations

import random

import numpy as np
import xxhash

from admill.llm.simhash import fingerprint, fingerprint_links, near_duplicates

SCHEMA = "doc_id long, text string, fp string, root long"


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(codes: dict[int, int], max_bits: int) -> dict[int, int]:
    root = dict.fromkeys(codes)
    for start in sorted(codes):
        if root[start] is None:
            todo = [start]
            while todo:
                at = todo.pop()
                if root[at] is None:
                    root[at] = start
                    todo += [k for k in codes if root[k] is None and (codes[k] ^ codes[at]).bit_count() <= max_bits]
    return root


def test_fingerprint_counts_every_shingle():
    words = ["Alpha", "beta", "GAMMA", "ünder", "É", "x"]
    rng = random.Random(5)
    for n in (0, 1, 3, 4, 5, 40, 400):
        text = "\t ".join(rng.choice(words) for _ in range(n))
        assert fingerprint(text.encode()) == slow_fingerprint(text)
    assert fingerprint(b" \n\x0b") == 0


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(60)) for _ in range(30)]
    texts = [None, "", " ", "one", "one", "x " * 3000]
    for text in base:
        for _ in range(rng.randint(1, 8)):
            words = text.split()
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(60)] = "edit"
            texts.append(" ".join(words))
    rows = [(i * 3 + 1, t, None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    codes = {i: slow_fingerprint(t or "") for i, t, *_ in rows}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == codes
    assert {k: r.component_id for k, r in got.items()} == slow_components(codes, 4)
    assert all(len(r.fingerprint) == 16 for r in got.values())


def test_links_connect_dense_and_far_fingerprints(spark):
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(codes)[:6]:
        for _ in range(60):
            code = centre
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                code ^= 1 << bit
            codes.add(code)
    signed = np.array(sorted(codes), np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(c,) for c in signed], "fp long"), 4).collect()
    root = {c: c for c in signed}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a, b in links:
        root[find(a)] = find(b)
    want = slow_components({c: c & (2**64 - 1) for c in signed}, 4)
    groups = {}
    for c in signed:
        groups.setdefault(find(c), set()).add(want[c])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.values()))


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(7, "a b", "x", 1)] * 2, SCHEMA)).collect()
    assert [(r.doc_id, r.component_id) for r in rows] == [(7, 7)] * 2
