"""Near duplicates by SimHash fingerprints, linked through a Gray-ordered hierarchical index.

Two fingerprints that differ in at most ``d`` of 64 bits agree on at least two
of ``d + 2`` blocks of bits. The index therefore holds each distinct
fingerprint once per pair of blocks, with those blocks moved to the front. Its
entries are sorted by Gray rank, so that codes with few differing bits lie
close together and all codes with the same leading pattern form one node. A
search walks down pairs of nodes of one root, adds up the bits in which their
patterns differ, and drops a pair of whole nodes as soon as the sum exceeds
the limit.
"""
from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admill.llm.components import connected_components
from admill.session import cut_lineage

#: Bits of a node's pattern at the root, and of each level below it (20 + 4 * 11 = 64).
ROOT_BITS, LEVEL_BITS = 20, 11
#: Node pairs that one step of a search expands at most, which bounds its memory.
FRONTIER = 1 << 22


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of the lower-cased (A-Z) text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, spans), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp) for every row; ``fp`` holds the 64 bits as a signed long, and a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def block_orders(max_bits: int) -> list[list[tuple[int, int]]]:
    """For each pair of the ``max_bits + 2`` blocks: all blocks as (lowest bit, width), that pair first."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]
    return [[*lead, *(b for b in blocks if b not in lead)] for lead in combinations(blocks, 2)]


def permuted(codes: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """The codes with their blocks of bits rearranged, the first block on top."""
    out, top = np.zeros_like(codes), 64
    for low, width in order:
        top -= width
        out |= ((codes >> np.uint64(low)) & np.uint64((1 << width) - 1)) << np.uint64(top)
    return out


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's position in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """The hierarchical index over one run of entries sorted by (root, rank)."""

    def __init__(self, roots: np.ndarray, ranks: np.ndarray, max_bits: int):
        self.max_bits, self.size = max_bits, len(ranks)
        codes = ranks ^ (ranks >> np.uint64(1))
        self.codes, self.starts, self.patterns = codes, [], []
        new_root = np.r_[True, roots[1:] != roots[:-1]]
        for used in range(ROOT_BITS, 65, LEVEL_BITS):
            prefix = ranks >> np.uint64(64 - used)
            starts = np.flatnonzero(new_root | np.r_[True, prefix[1:] != prefix[:-1]])
            self.starts.append(starts)
            self.patterns.append((codes[starts] >> np.uint64(64 - used)) & np.uint64((1 << LEVEL_BITS) - 1))
        # Repeated entries would share a leaf; callers pass distinct ones.
        self.labels = np.arange(self.size)

    def components(self) -> np.ndarray:
        """For each entry the first entry of its root that it is linked with, directly or through others."""
        if self.size < 2:
            return self.labels
        root_of = np.zeros(self.size, np.int64)
        root_of[self.starts[0]] = 1
        root_of = root_of.cumsum()
        near = np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= self.max_bits
        at = np.flatnonzero(near & (root_of[1:] == root_of[:-1]))
        self._unite(at, at + 1)
        roots = np.flatnonzero(np.diff(np.r_[self.starts[0], self.size]) > 1)
        todo = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
        while todo:
            level, a, b, bits = todo.pop()
            open_ = ~self._one_component(level, a, b)
            a, b, bits = a[open_], b[open_], bits[open_]
            if not len(a):
                continue
            below = np.searchsorted(self.starts[level + 1], np.r_[self.starts[level], self.size])
            pairs = (below[a + 1] - below[a]) * (below[b + 1] - below[b])
            cut = int(np.searchsorted(pairs.cumsum(), FRONTIER, side="right")) or 1
            if cut < len(a):
                todo.append((level, a[cut:], b[cut:], bits[cut:]))
                a, b, bits, pairs = a[:cut], b[:cut], bits[:cut], pairs[:cut]
            i, j, bits = self._children(level, a, b, bits, below, pairs)
            if level + 2 < len(self.starts):
                todo.append((level + 1, i, j, bits))
            else:
                self._unite(i[i != j], j[i != j])
        return self.labels

    def _children(self, level, a, b, bits, below, pairs):
        """The pairs of the nodes' children whose accumulated differences stay within the limit."""
        of = np.repeat(np.arange(len(a)), pairs)
        nth = np.arange(len(of)) - np.repeat(pairs.cumsum() - pairs, pairs)
        wide = (below[b + 1] - below[b])[of]
        i, j = below[a][of] + nth // wide, below[b][of] + nth % wide
        patterns = self.patterns[level + 1]
        total = bits[of] + np.bitwise_count(patterns[i] ^ patterns[j])
        keep = (total <= self.max_bits) & (i <= j)
        return i[keep], j[keep], total[keep]

    def _one_component(self, level, a, b):
        """Whether two nodes' entries are all linked already, so that nothing below them can add a link."""
        low = np.minimum.reduceat(self.labels, self.starts[level])
        high = np.maximum.reduceat(self.labels, self.starts[level])
        return (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])

    def _unite(self, i, j):
        labels = self.labels
        while len(i):
            a, b = labels[i], labels[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := labels[labels], labels):
                labels[:] = up


def fingerprint_links(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``codes`` (fp, distinct) within ``max_bits`` of each other.

    A node's fingerprints are connected by at most one link each, never by all
    their pairs.
    """
    orders = block_orders(max_bits)
    low_bits = np.uint64((1 << 64 - ROOT_BITS) - 1)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for t, order in enumerate(orders):
                rank = gray_rank(permuted(fps, order))
                root = (np.uint64(t) << np.uint64(ROOT_BITS)) | (rank >> np.uint64(64 - ROOT_BITS))
                yield pa.record_batch(
                    [pa.array(root.view(np.int64)), pa.array((rank & low_bits).view(np.int64)), batch.column(0)],
                    ["root", "rank", "fp"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for roots, low, fps in whole_roots(batches):
            rank = ((roots & np.int64((1 << ROOT_BITS) - 1)) << np.int64(64 - ROOT_BITS)).view(np.uint64) | low.view(np.uint64)
            first = GrayIndex(roots, rank, max_bits).components()
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield pa.record_batch([pa.array(fps[linked]), pa.array(fps[first[linked]])], ["a", "b"])

    entries = codes.select("fp").mapInArrow(index, "root long, rank long, fp long")
    ordered = entries.repartition("root").sortWithinPartitions("root", "rank")
    return ordered.mapInArrow(search, "a long, b long")


def whole_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The sorted batches' columns as arrays, cut only between roots."""
    kept: list[list[np.ndarray]] = []
    for batch in batches:
        cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(cols[0]):
            continue
        cut = int(np.searchsorted(cols[0], cols[0][-1]))
        if cut or kept and kept[-1][0][-1] != cols[0][0]:
            yield [np.concatenate(c) for c in zip(*kept, [c[:cut] for c in cols])]
            kept = []
        kept.append([c[cut:] for c in cols])
    if kept:
        yield [np.concatenate(c) for c in zip(*kept)]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``max_bits`` bits. Null and empty texts have the
    fingerprint zero and link like any other; repeated rows stay repeated; an
    empty table gives an empty result. Other columns of ``docs`` are not used.
    """
    codes = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = codes.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    named = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = named.join(smallest, "root").select("fp", "component_id")
    return codes.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
