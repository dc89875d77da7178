"""Byte-level BPE encoding and decoding with the tiktoken library and a local file of merge ranks.

A long text is cut before it is encoded, at places where the split pattern
always ends a match, so that the ids are those of the whole text while the
library sees bounded pieces. Ids are decoded to raw bytes, which joins
characters whose bytes lie in different ids.
"""
from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How these vocabularies split a text; every match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the library's patterns know it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters given to the library at once; white space of this length is encoded as the one match it is.
PART_CHARS, LONG_WHITE = 1 << 20, 10_000

#: No match goes from other characters on to white space, or from these letters and digits on to a mark.
_BOUNDARY = re.compile(
    f"(?<=[^{WHITE}])(?=[{WHITE}])|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥가-힣])(?=[!-/:-@\\[-`{{-~、。！，：；？])"
)
_LONG_RUN = re.compile(f"[{WHITE}]{{{LONG_WHITE},}}")


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """The text in parts of about ``size`` characters, and whether a part is one single match of the split pattern.

    A part is longer where the text has no safe boundary for a while.
    """
    at = 0
    for run in _LONG_RUN.finditer(text) if len(text) >= LONG_WHITE else ():
        yield from _cut(text, at, run.start(), size)
        # The last white space before another character belongs to the next match.
        at = run.end() - (run.end() < len(text))
        yield text[run.start() : at], True
    yield from _cut(text, at, len(text), size)


def _cut(text: str, at: int, end: int, size: int) -> Iterator[tuple[str, bool]]:
    while end - at > size and (found := _BOUNDARY.search(text, at + size, end)):
        yield text[at : found.start()], False
        at = found.start()
    if at < end:
        yield text[at:end], False


class ByteCodec:
    """Encodes and decodes with the ranks of a tiktoken file, without special tokens."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        build = lambda name, split: tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self.by_pattern, self.as_one = build("by pattern", pattern), build("as one", r"(?s:.+)")

    def encode(self, text: str) -> list[int]:
        """The ids of the whole text."""
        if len(text) < LONG_WHITE:
            return self.by_pattern.encode_ordinary(text)
        parts = ((self.as_one if single else self.by_pattern).encode_ordinary(part) for part, single in safe_parts(text))
        return [i for ids in parts for i in ids]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for, whether or not they are valid text."""
        return self.by_pattern.decode_bytes(ids)


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str) -> ByteCodec:
    """One codec per Python worker."""
    return ByteCodec(rank_file, pattern)


def encode_decode(
    docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, token_ids and the decoded bytes.

    A null or empty text has no ids; bytes that are no UTF-8 count as
    replacement characters. Repeated rows stay repeated, other columns are not
    used, and an empty table gives an empty result.
    """
    return _per_text(
        docs, rank_path, pattern, id_col, text_col, [("token_ids", "array<int>", pa.list_(pa.int32())), ("decoded", "binary", pa.binary())],
        lambda ids, decoded: (np.array(ids, np.int32), decoded),
    )


def token_digests(
    docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Like ``encode_decode``, but with n_tokens and the SHA-256 of the ids (little-endian, 32 bits each) and of the decoded bytes."""
    digest = lambda of: hashlib.sha256(of).hexdigest()
    return _per_text(
        docs, rank_path, pattern, id_col, text_col,
        [("n_tokens", "long", pa.int64()), ("ids_sha256", "string", pa.string()), ("decoded_sha256", "string", pa.string())],
        lambda ids, decoded: (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded)),
    )


def _per_text(
    docs: DataFrame, rank_path: str, pattern: str, id_col: str, text_col: str, fields: list[tuple[str, str, pa.DataType]], result: Callable
) -> DataFrame:
    with open(rank_path, "rb") as file:
        ranks = file.read()  # under 1 MB; the tasks get the ranks with their code
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(name for name, _, _ in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few texts at a time, so that long ones do not add up.
            for at in range(0, batch.num_rows, 256):
                part, found = batch.slice(at, 256), []
                for text in part.column(1):
                    ids = codec(ranks, pattern).encode((text.as_py() or b"").decode("utf-8", "replace"))
                    found.append(result(ids, codec(ranks, pattern).decode(ids)))
                yield pa.record_batch([part.column(0), *map(pa.array, zip(*found), (t for _, _, t in fields))], names)

    return rows.mapInArrow(run, ", ".join([f"doc_id {kind}", *(f"{name} {ddl}" for name, ddl, _ in fields)]))
