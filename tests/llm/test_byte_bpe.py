"""Byte-level BPE: ids equal the library's for the whole text, and decode to the text's bytes."""
from __future__ import annotations

import base64
import hashlib
import os
import random
import struct

import pytest
import tiktoken

from admill.llm import byte_bpe
from admill.llm.byte_bpe import SPLIT_PATTERN, ByteCodec, encode_decode, safe_parts, token_digests

SCHEMA = "doc_id long, text string, token_ids int, decoded string"


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    rng = random.Random(5)
    pieces = ["'s", "'", "n't", "ab", "É", "٣", "7", " ", "  ", "\n", " ", "　", "\x1c", "漢字", "。", "!", "🙂", "<|endoftext|>", "\r\n"]
    return [None, "", " ", "\x00", "🙂"] + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(300)]


def test_cut_texts_keep_their_ids(rank_path, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LONG_WHITE", 1)
    monkeypatch.setattr(byte_bpe, "_LONG_RUN", byte_bpe.re.compile(f"[{byte_bpe.WHITE}]{{3,}}"))
    monkeypatch.setattr(safe_parts, "__defaults__", (4,))
    codec = ByteCodec(open(rank_path, "rb").read())
    for text in filter(None, _texts()):
        assert "".join(part for part, _ in safe_parts(text)) == text
        assert codec.encode(text) == library.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_table_of_odd_texts(spark, rank_path, library):
    rows = [(i // 2, t, 0, "x") for i, t in enumerate(_texts() + ["same", "same"])]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = sorted((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows)
    got = encode_decode(docs, rank_path).collect()
    assert sorted((r.doc_id, list(r.token_ids), bytes(r.decoded)) for r in got) == want
    digest = lambda of: hashlib.sha256(of).hexdigest()
    assert sorted(map(tuple, token_digests(docs, rank_path).collect())) == sorted(
        (i, len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(text)) for i, ids, text in want)


def test_very_long_texts(rank_path, library):
    codec = ByteCodec(open(rank_path, "rb").read())
    words = "Some words, 12 of them; it's long.\n" * 100_000
    assert codec.encode(words) == library.encode_ordinary(words)
    for text in (" " * 3_000_000 + "x", "x" + "\n \t" * 1_000_000, "ab" * 1_500_000):
        assert codec.decode(codec.encode(text)) == text.encode()


def test_empty_table(spark, rank_path):
    assert encode_decode(spark.createDataFrame([], SCHEMA), rank_path).collect() == []
