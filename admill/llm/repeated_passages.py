"""Passages that repeat within or across documents, found through a difference cover of suffix positions.

Only suffixes whose place in their text falls into a difference cover are
compared at first: of any two places some common shift takes both into the
cover, so equal passages always have a sampled pair in common. The sampled
suffixes are named by their first bytes and by all the bytes in which a passage
around them can lie. Equal surroundings settle a whole run of suffixes at once.
The remaining suffixes next to a sampled one that occurs in several
surroundings are then merged in and compared by their own prefixes.

Texts are dealt into chunks. A chunk asks about each distinct prefix once, so
that copies which fill a third of a table cost little more than one. A prefix
that a chunk knows in several surroundings, such as a header before ever new
texts, is spread over tasks by its surroundings. Prefixes are compared by 64-bit
hashes.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admill.llm.rows import ROW_KEY, keyed

#: Bytes of text per chunk, and prefixes that one comparing task gets, on average.
CHUNK_BYTES, TASK_PREFIXES = 4 << 20, 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
REPEATED, COMPARE = 1, 2
#: What a chunk knows of a question: its pair stands in several places; its prefix has other surroundings too.
SEVERAL, MIXED = 1, 2


@lru_cache
def difference_cover(length: int) -> tuple[int, np.ndarray]:
    """The largest period up to three quarters of ``length`` (7 at least), and a cover of all differences in it.

    For a prime q, the zeros of a maximal recurrence of order 3 modulo q lie at
    q + 1 places of the period q * q + q + 1, and each difference occurs once.
    """
    primes = [q for q in range(2, 200) if all(q % d for d in range(2, q))]
    q = max([2, *(q for q in primes if 4 * (q * q + q + 1) <= 3.2 * length)])
    period = q * q + q + 1
    for a, b, c in product(range(q), range(q), range(1, q)):
        x, zeros = (0, 0, 1), []
        for i in range(period):
            if x[0] == 0:
                zeros.append(i)
            x = (x[1], x[2], (a * x[2] + b * x[1] + c * x[0]) % q)
        if len(zeros) == q + 1 and len({(i - j) % period for i in zeros for j in zeros}) == period:
            return period, np.array(zeros)
    raise AssertionError("every prime has such a recurrence")


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    step = lambda by: np.r_[np.uint64(1), np.full(size, by)].cumprod(dtype=np.uint64)
    return step(_BASE), step(inverse)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _planes(sorted_: np.ndarray) -> bytes:
    """Sorted numbers with all their highest bytes first, then the next ones: these hardly change and compress well."""
    return sorted_.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


class Distinct:
    """Distinct (prefix, surrounding) pairs in order, with the places that have them, and who compares them.

    The first bits of a prefix say which part compares it. Where a prefix has
    several surroundings in this chunk, those of each surrounding do, and one
    further question tells the prefix's own part that it has others.
    """

    def __init__(self, prefix: np.ndarray, around: np.ndarray, bits: int):
        self.order = np.lexsort((around, prefix))
        prefix, around = prefix[self.order], around[self.order]
        new = np.r_[True, (prefix[1:] != prefix[:-1]) | (around[1:] != around[:-1])][: len(prefix)]
        self.first = np.flatnonzero(new)
        self.of = new.cumsum() - 1
        several = np.diff(np.r_[self.first, len(prefix)]) > 1
        prefix, around = prefix[self.first], around[self.first]
        new_prefix = np.r_[True, prefix[1:] != prefix[:-1]][: len(prefix)]
        class_of = new_prefix.cumsum() - 1
        mixed = np.bincount(class_of)[class_of] > 1
        tell = np.flatnonzero(new_prefix & mixed)
        by = np.r_[np.where(mixed, around, prefix), prefix[tell]]
        part = by >> np.uint64(64 - bits) if bits else np.zeros_like(by)
        self.prefix, self.around = np.r_[prefix, prefix[tell]], np.r_[around, np.zeros_like(tell, np.uint64)]
        self.marks = np.r_[several * np.uint8(SEVERAL) | mixed * np.uint8(MIXED), np.full(len(tell), MIXED, np.uint8)]
        self.asked = np.lexsort((self.prefix, part)) if len(tell) else np.arange(len(part))
        self.cuts = np.searchsorted(part[self.asked], np.arange((1 << bits) + 1, dtype=np.uint64))

    def questions(self) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """The pairs by the part that compares them."""
        for part, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            if a < b:
                rows = self.asked[a:b]
                yield part, _planes(self.prefix[rows]), self.around[rows].tobytes(), self.marks[rows].tobytes()

    def with_flag(self, answers: np.ndarray, flag: int) -> np.ndarray:
        """Which pairs have the flag in the answers, which come in the order of the questions."""
        out = np.empty(len(self.asked), bool)
        out[self.asked] = (answers & flag) > 0
        return out[: len(self.first)]


def compare(prefix: np.ndarray, around: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For each question: whether its pair occurs again, and whether its places need comparing by prefix.

    They do if the prefix has other surroundings too; one place speaks for all
    that have the same.
    """
    order = np.lexsort((around, prefix))
    p, a, m = prefix[order], around[order], marks[order]
    new_prefix = np.r_[True, p[1:] != p[:-1]]
    new = new_prefix | np.r_[True, a[1:] != a[:-1]]
    first = np.flatnonzero(new)
    again = np.add.reduceat(1 + (m & SEVERAL).astype(np.int64), first) > 1
    class_of = new_prefix[first].cumsum() - 1
    mixed = (np.bincount(class_of) > 1) | ((np.bitwise_or.reduceat(m, np.flatnonzero(new_prefix)) & MIXED) > 0)
    flags = again[new.cumsum() - 1] * np.uint8(REPEATED)
    flags[first] |= mixed[class_of] * np.uint8(COMPARE)
    out = np.empty(len(order), np.uint8)
    out[order] = flags
    return out


class Chunk:
    """The texts of one chunk, one behind the other, and what is known of their passages of ``length`` bytes."""

    def __init__(self, table: pa.Table, length: int, bits: int):
        keys = table.column(ROW_KEY).to_numpy()
        self.table = table.take(pa.array(np.argsort(keys, kind="stable")))
        texts = [t or b"" for t in self.table.column("_text").to_pylist()]
        self.length, self.bits, self.data = length, bits, np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.r_[0, self.ends[:-1]].astype(np.int64)
        powers, self.back = _powers(1 << max(len(self.data), 1).bit_length())
        self.sums = np.r_[np.uint64(0), ((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)]).cumsum(dtype=np.uint64)]
        self._sample()

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def _sample(self) -> None:
        period, cover = difference_cover(self.length)
        sizes = self.ends - self.starts
        longest = int(sizes.max(initial=0))
        places = (np.arange(0, longest + period, period)[:, None] + cover).ravel()
        window = self.length - period + 1
        counts = np.where(sizes >= self.length, np.searchsorted(places, sizes - window, side="right"), 0)
        of = np.repeat(np.arange(len(sizes)), counts)
        at = places[np.arange(len(of)) - np.repeat(counts.cumsum() - counts, counts)] + self.starts[of]
        # Passages that have this place among their first bytes start between low and high.
        self.low = np.maximum(at - period + 1, self.starts[of])
        self.high = np.minimum(at, self.ends[of] - self.length)
        around = self._hash(self.low, self.high + self.length)
        shape = (at - self.low).astype(np.uint64) * np.uint64(period) + (self.high - self.low).astype(np.uint64)
        self.sampled = Distinct(self._hash(at, at + window), _mixed(around + shape), self.bits)

    def _marked(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which bytes lie in any of the ranges from low up to, but without, high."""
        size = len(self.data) + 1
        return (np.bincount(low, minlength=size) - np.bincount(high, minlength=size)).cumsum()[:-1] > 0

    def merge_remaining(self, answers: np.ndarray) -> None:
        """Takes in the answers on the sampled suffixes; what they leave open is asked by whole prefixes."""
        self.settled = self.sampled.order[self.sampled.with_flag(answers, REPEATED)[self.sampled.of]]
        ask = self.sampled.order[self.sampled.first[self.sampled.with_flag(answers, COMPARE)]]
        self.open = np.flatnonzero(self._marked(self.low[ask], self.high[ask] + 1))
        prefix = self._hash(self.open, self.open + self.length)
        self.remaining = Distinct(prefix, np.zeros_like(prefix), self.bits)

    def removed(self, answers: np.ndarray) -> np.ndarray:
        """Which bytes lie in a repeated passage, by the answers on the remaining suffixes."""
        starts = self.open[self.remaining.order[self.remaining.with_flag(answers, REPEATED)[self.remaining.of]]]
        return self._marked(np.r_[self.low[self.settled], starts], np.r_[self.high[self.settled], starts] + self.length)


_QUESTIONS = "part int, chunk long, prefix binary, around binary, marks binary"
_ANSWERS = "chunk long, step int, part int, flags binary"


def _answered(table: pa.Table, step: int) -> np.ndarray:
    rows = [(p, f) for s, p, f in zip(*(table.column(c).to_pylist() for c in ("step", "part", "flags"))) if s == step]
    return np.frombuffer(b"".join(f for _, f in sorted(rows)), np.uint8)


def _asked(chunk: int, distinct: Distinct) -> pa.Table:
    rows = [(part, chunk, *of) for part, *of in distinct.questions()]
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    names = [f.split()[0] for f in _QUESTIONS.split(", ")]
    return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _answers(questions: DataFrame, step: int) -> DataFrame:
    """Each chunk's questions answered by comparing those that all chunks sent to the same part."""

    def run(table):
        table = table.sort_by("chunk")  # which place speaks for others must not change when a task runs again
        blobs = {c: table.column(c).to_pylist() for c in ("prefix", "around", "marks")}
        prefix = np.concatenate([_from_planes(b) for b in blobs["prefix"]])
        around, marks = np.frombuffer(b"".join(blobs["around"]), np.uint64), np.frombuffer(b"".join(blobs["marks"]), np.uint8)
        flags, ends = compare(prefix, around, marks), np.cumsum([len(b) for b in blobs["marks"]])
        parts = [flags[b - len(m) : b].tobytes() for b, m in zip(ends, blobs["marks"])]
        size = len(parts)
        return pa.table(
            [table.column("chunk"), pa.array([step] * size, pa.int32()), table.column("part"), pa.array(parts, pa.binary())],
            ["chunk", "step", "part", "flags"],
        )

    return questions.groupBy("part").applyInArrow(run, _ANSWERS)


def remove_repeated(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that remain.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    elsewhere in any text, the same one included; all copies go. Matches never
    cross texts. Null and empty texts have nothing to remove; repeated rows are
    texts of their own and remove each other; an empty table gives an empty
    result.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = -(-size // CHUNK_BYTES) or 1
    period, cover = difference_cover(length)
    bits = max(0, int(size * len(cover) / period / TASK_PREFIXES)).bit_length()
    rows = keyed(docs).select(ROW_KEY, F.col(id_col).alias("doc_id"), text.alias("_text"))
    # Every step reads this one exchange of the texts.
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64(ROW_KEY), F.lit(chunks)))

    def sample(key, table):
        return _asked(key[0].as_py(), Chunk(table, length, bits).sampled)

    def merge(key, table, answers):
        chunk = Chunk(table, length, bits)
        chunk.merge_remaining(_answered(answers, 1))
        return _asked(key[0].as_py(), chunk.remaining)

    def finish(table, answers):
        chunk = Chunk(table, length, bits)
        chunk.merge_remaining(_answered(answers, 1))
        gone = chunk.removed(_answered(answers, 2))
        kept, removed, spans = [], [], []
        for a, b in zip(chunk.starts.tolist(), chunk.ends.tolist()):
            of = gone[a:b]
            removed.append(int(of.sum()))
            spans.append(int(of[:1].sum() + (of[1:] & ~of[:-1]).sum()))
            kept.append((chunk.data[a:b][~of] if removed[-1] else chunk.data[a:b]).tobytes())
        return pa.table(
            [chunk.table.column("doc_id"), pa.array(chunk.ends - chunk.starts), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    by_chunk = dealt.groupBy("chunk")
    first = _answers(by_chunk.applyInArrow(sample, _QUESTIONS), 1)
    second = _answers(by_chunk.cogroup(first.groupBy("chunk")).applyInArrow(merge, _QUESTIONS), 2)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return by_chunk.cogroup(first.unionAll(second).groupBy("chunk")).applyInArrow(
        finish, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
