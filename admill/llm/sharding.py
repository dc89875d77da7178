"""Reproducible shuffles into shards by a Feistel permutation of global row numbers.

The permutation is computed, not stored: a row's shard and slot follow from its
number, and the row that fills a slot follows from the shard and the slot.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admill.operators.sequence import number_rows

_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Permutation:
    """A keyed one-to-one mapping of the numbers below ``size`` onto themselves."""

    size: int
    seed: int = 0
    rounds: int = 6

    @property
    def half_bits(self) -> int:
        return max(1, -(-max(self.size - 1, 1).bit_length() // 2))

    def _scrambled(self, half: np.ndarray, round_: int) -> np.ndarray:
        key = np.uint64((self.seed * 0x9E3779B97F4A7C15 + round_ * 0x94D049BB133111EB + 1) % 2**64)
        mixed = (half ^ key) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
        return (mixed >> np.uint64(32)) & np.uint64((1 << self.half_bits) - 1)

    def _pass(self, numbers: np.ndarray, rounds: range, back: bool) -> np.ndarray:
        bits = np.uint64(self.half_bits)
        left, right = numbers >> bits, numbers & np.uint64((1 << self.half_bits) - 1)
        for r in rounds:
            if back:
                left, right = right ^ self._scrambled(left, r), left
            else:
                left, right = right, left ^ self._scrambled(right, r)
        return (left << bits) | right

    def _walk(self, numbers: np.ndarray, rounds: range, back: bool) -> np.ndarray:
        """Permutes the next larger power of four, and goes on from results beyond ``size`` until they fall below it."""
        out = self._pass(np.atleast_1d(numbers).astype(np.uint64), rounds, back)
        while (beyond := out >= np.uint64(self.size)).any():
            out[beyond] = self._pass(out[beyond], rounds, back)
        return out.astype(np.int64)

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, range(self.rounds), False)

    def invert(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, range(self.rounds - 1, -1, -1), True)


def row_at(order: Permutation, shards: int, shard: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """The row number that fills a slot of a shard."""
    return order.invert(np.asarray(slot) * shards + np.asarray(shard))


def shard_rows(
    docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, row number, shard and slot.

    Rows are numbered by doc_id, then checksum and size, so that neither file
    layout nor cluster size changes the result; rows equal in all three are
    interchangeable. Shards differ by one row at most, and their slots run from
    0 without gaps. ``size`` is the text's bytes plus 8, and a null text has
    none. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    numbered = number_rows(rows, ["doc_id", "text_crc32", "size"], "row_number", start=0)
    order = Permutation(docs.count(), seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = order.apply(batch.column("row_number").to_numpy(zero_copy_only=False))
            yield pa.record_batch(
                [*batch.columns, pa.array((place % shards).astype(np.int32)), pa.array(place // shards)],
                [*batch.schema.names, "shard", "slot"],
            )

    fields = ", ".join(f"`{c}` {t}" for c, t in numbered.dtypes)
    return numbered.mapInArrow(run, f"{fields}, shard int, slot long")
