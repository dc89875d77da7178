"""Merkle manifests against trees built one hash at a time."""
from __future__ import annotations

import hashlib
import random

import pytest

from admill.llm.merkle import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, seen int, node string, tree int, total string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fan_out):
    """The last node, and each node's siblings by level as (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for path, i in zip(paths, at):
            run, j = runs[i // fan_out], i % fan_out
            path.append(("".join(run[:j]), "".join(run[j + 1 :])))
        nodes, at = [digest(*run) for run in runs], [i // fan_out for i in at]
    return nodes[0], paths


def expected(rows, fan_out):
    groups = {}
    for row in rows:
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    first = lambda row: (row[0] is not None, row[0] or 0, leaf(row[:5]), leaf([*row[:3], row[5], row[4]]))
    trees = {g: sorted(of, key=first) for g, of in sorted(groups.items())}
    grown = {g: climb([leaf(row[:5]) for row in of], fan_out) for g, of in trees.items()}
    root, uppers = climb([subroot for subroot, _ in grown.values()], fan_out)
    out = []
    for (g, of), upper in zip(trees.items(), uppers):
        subroot, paths = grown[g]
        for row, path in zip(of, paths):
            folded = leaf([*row[:3], row[5], row[4]])
            for left, right in [*path, *upper]:
                folded = digest(left, folded, right)
            proof = digest(*(s for step in [*path, *upper] for s in step))
            out.append((row[0], leaf(row[:5]), subroot, root, proof, folded, folded == root))
    return out


def key(row):
    return tuple((v is not None, str(v)) for v in row)


@pytest.mark.parametrize("fan_out, levels", [(2, 2), (3, 1), (2, 10)])
def test_matches_trees_built_one_hash_at_a_time(spark, fan_out, levels):
    rng = random.Random(8)
    rows = []
    for i, (lang, n) in enumerate([("en", 37), ("ß", 1), (None, 4), ("", 5), ("z", 2), ("=", 8)]):
        for j in range(n):
            chars = rng.choice([None, 5, 60])
            seen = chars if chars is None or rng.random() < 0.7 else chars + 1
            rows.append((1000 * i + j, rng.choice([None, "web"]), lang, chars, rng.choice([None, "", "é 1:2", "x" * 5000]), seen, "c", 1, "c"))
    rows += [rows[3]] * 3 + [(None, None, "en", None, None, None, "c", 1, "c")] * 2
    rng.shuffle(rows)
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, "lang", received={"n_chars": "seen"}, fan_out=fan_out, levels=levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(rows, fan_out), key=key)


def test_one_row_is_its_own_root(spark):
    row = (7, "web", "en", 1, "x", 1, "", 0, "")
    got = merkle_manifest(spark.createDataFrame([row], SCHEMA), COLUMNS, "lang").first()
    assert got.leaf == got.subroot == got.root == got.folded_root and got.verified and got.proof_sha256 == digest("")


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), COLUMNS, "lang").collect() == []
