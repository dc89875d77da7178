"""Subword ids and decoded texts against the sentencepiece library."""
from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

import admill.llm.sentencepiece_bpe as sp
from admill.llm.sentencepiece_bpe import encode_decode, token_digests

SCHEMA = "doc_id long, text string, token_ids string, decoded int"


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_text_match_the_library(spark, sf0001, model_path):
    rng = random.Random(6)
    texts = [None, "", " ", "  ", "\n", "a\n b", "▁", "a▁ b", "\x00", "é漢🙂  x", " lead", "trail ", "</s>", "<0x0A>", "x" * 5000, "\r\n\t"]
    texts += ["".join(rng.choice("ab  \n▁é漢.,7<>/s") for _ in range(rng.randint(1, 60))) for _ in range(400)]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in encode_decode(frame, model_path).collect()}
    digests = {r.doc_id: r for r in token_digests(frame, model_path).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        assert got[i].token_ids == want and got[i].decoded == library.decode(want)
        assert digests[i].n_tokens == len(want)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(want).encode()).hexdigest()


def test_empty_table(spark, model_path):
    assert encode_decode(spark.createDataFrame([], SCHEMA), model_path).collect() == []


def test_forgotten_units_change_nothing(monkeypatch, model_path):
    monkeypatch.setattr(sp, "REMEMBERED", 3)
    codec = sp.BpeCodec(open(model_path, "rb").read())
    texts = ["the old house", "the \u2581 new house.", "a b\u0301 c d e", "the old house!", "the \u2581 new house."] * 3
    for text in texts:
        ids = codec.library.encode(text, add_eos=True)
        assert list(codec.encode_batch([text])) == [(" ".join(map(str, ids)), codec.library.decode(ids))]


def test_results_are_handed_on_in_parts(monkeypatch, model_path):
    monkeypatch.setattr(sp, "AT_ONCE", 20)
    codec = sp.BpeCodec(open(model_path, "rb").read())
    texts = ["the old house", None, "by the river", "", "a", "the new house by the old river", "end"]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["doc_id", "text"])
    parts = list(sp._in_parts(batch, codec, "ids string, decoded string", lambda ids, text: (ids, text)))
    assert [len(p) for p in parts] == [3, 3, 1]
    rows = [r for p in parts for r in p.to_pylist()]
    ids = [codec.library.encode(t or "", add_eos=True) for t in texts]
    assert rows == [{"doc_id": i, "ids": " ".join(map(str, of)), "decoded": codec.library.decode(of)} for i, of in enumerate(ids)]


def test_a_codec_remembers_no_more_than_it_may(model_path):
    codec = sp.BpeCodec(open(model_path, "rb").read(), remembered=10)
    for i in range(100):
        text = f"the house{i} by{i}"
        ids = codec.library.encode(text, add_eos=True)
        assert list(codec.encode_batch([text])) == [(" ".join(map(str, ids)), codec.library.decode(ids))]
        assert len(codec.seen) + len(codec.older) <= 2 * (10 + 3)
