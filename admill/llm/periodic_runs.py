"""Periodic runs of words: stretches that repeat themselves at least once, found with an enhanced suffix array.

The texts of a batch are joined and their suffixes sorted by doubling the
number of words compared. A square (the same stretch twice in a row) that the
next word breaks consists of two suffixes that share exactly half its words.
They lie in different children of one interval of common prefixes. So for each
interval, every suffix of its smaller child asks the inverse suffix array
whether the suffix as many words before or behind it, as the interval's
prefix is long, lies in the other child. Each square found is then rotated to the left
as far as it repeats, which merges all squares of a run. Intervals are index
ranges of the suffix array; no tree is built.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of text handled at once, and suffixes that ask at once.
WORDS_AT_ONCE, ASK_AT_ONCE = 1 << 19, 1 << 21
#: A run of 12 words or more with a period below 4 also holds a square of 4, 5 or 6 words twice.
SHORTEST_RUN, SHARED = 12, 4


class SuffixRanks:
    """Ranks of all suffixes by their first 1, 2, 4, ... words; equal ranks mean equal words within one text."""

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        size = self.size = len(words)
        order = np.lexsort((words, texts))
        new = np.r_[True, (words[order[1:]] != words[order[:-1]]) | (texts[order[1:]] != texts[order[:-1]])][:size]
        ends = np.searchsorted(texts, texts, side="right")
        rank = np.full(size + 1, -1, np.int64)
        rank[order] = np.flatnonzero(new)[new.cumsum() - 1]
        # The rank is the place of the group's first suffix in the order, so sorting a group leaves all others as they are.
        tied = order[~(new & np.r_[new[1:], True][:size])]
        self.levels, self.repeated = [rank], tied
        while len(tied):
            length = 1 << (len(self.levels) - 1)
            if length == SHARED:
                self.repeated = tied
            follow = np.where(tied + length < ends[tied], rank[np.minimum(tied + length, size)], -1)
            by = np.lexsort((follow, rank[tied]))
            tied, follow, old = tied[by], follow[by], rank[tied[by]]
            group = np.r_[True, old[1:] != old[:-1]]
            new = group | np.r_[True, follow[1:] != follow[:-1]]
            first = np.flatnonzero(new)
            place = old + np.arange(len(tied)) - np.flatnonzero(group)[group.cumsum() - 1]
            rank = rank.copy()
            rank[tied] = place[first][new.cumsum() - 1]
            tied = tied[~(new & np.r_[new[1:], True])]
            self.levels.append(rank)
        if len(self.levels) - 1 < SHARED.bit_length() - 1:
            self.repeated = tied

    def _shared(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many words two places share, onwards from both or backwards before both."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            step, rank = 1 << level, self.levels[level]
            i, j = (a - found - step, b - found - step) if back else (a + found, b + found)
            inside = np.minimum(i, j) >= 0
            found += step * (inside & (rank[np.clip(i, 0, self.size)] == rank[np.clip(j, 0, self.size)]))
        return found

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._shared(a, b, back=False)

    def common_suffix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._shared(a, b, back=True)


def _reach(depth: np.ndarray, ties: bool) -> np.ndarray:
    """For each place, how many places directly before it hold greater (or equal, with ``ties``) values."""
    least, size = [depth], len(depth)
    while 2 << (len(least) - 1) <= size:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    at = np.arange(size)
    for level in range(len(least) - 1, -1, -1):
        start = at - (1 << level)
        lowest = least[level][np.clip(start, 0, len(least[level]) - 1)]
        at = np.where((start >= 0) & ((lowest >= depth) if ties else (lowest > depth)), start, at)
    return np.arange(size) - at


def branching_squares(ranks: SuffixRanks) -> tuple[np.ndarray, np.ndarray]:
    """(end, half length) of every square of two times ``SHARED`` words or more that the next word breaks."""
    suffixes = ranks.repeated[np.argsort(ranks.levels[-1][ranks.repeated])]
    size = len(suffixes)
    if size < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inverse = np.full(ranks.size + 1, -1, np.int64)
    inverse[suffixes] = np.arange(size)
    # depth[k]: words shared by the suffixes k and k + 1. Left child: suffixes left[k] to k; right child: k + 1 to right[k].
    depth = ranks.common_prefix(suffixes[:-1], suffixes[1:])
    left = np.arange(size - 1) - _reach(depth, ties=True)
    right = np.arange(1, size) + _reach(depth[::-1], ties=False)[::-1]
    deep = np.flatnonzero(depth >= SHARED)
    depth, left, right = depth[deep], left[deep], right[deep]
    on_left = deep - left <= right - deep - 1
    first, number = np.where(on_left, left, deep + 1), np.where(on_left, deep - left + 1, right - deep)
    low, high = np.where(on_left, deep + 1, left), np.where(on_left, right, deep)
    ends, halves, total = [], [], number.cumsum()
    a = 0
    while a < len(deep):
        b = max(int(np.searchsorted(total, (total[a - 1] if a else 0) + ASK_AT_ONCE, side="right")), a + 1)
        of = np.repeat(np.arange(a, b), number[a:b])
        nth = np.arange(len(of)) - np.repeat(number[a:b].cumsum() - number[a:b], number[a:b])
        suffix, shift = suffixes[first[of] + nth], depth[of]
        for other, start in ((suffix + shift, suffix), (suffix - shift, suffix - shift)):
            place = inverse[np.where(other >= 0, np.minimum(other, ranks.size), ranks.size)]
            hit = (place >= low[of]) & (place <= high[of])
            ends.append((start + 2 * shift)[hit])
            halves.append(shift[hit])
        a = b
    return np.concatenate(ends), np.concatenate(halves)


def find_runs(words: np.ndarray, texts: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """Rows (start, end, period) of all runs, in the order of start and period.

    ``words`` are numbers that stand for the words of all texts in turn, and
    ``texts`` the ascending number of each word's text. A run has its smallest
    period at least twice and ``shortest`` words (12 or more), and no
    neighbouring word of its text continues it.
    """
    if shortest < SHORTEST_RUN:
        raise ValueError(f"runs of fewer than {SHORTEST_RUN} words are not searched for")
    ranks = SuffixRanks(words, texts)
    end, half = branching_squares(ranks)
    order = np.lexsort((half, end))
    end, half = end[order], half[order]
    runs = [np.empty((0, 3), np.int64)]
    while len(end):
        # The shortest square at an end is the run's own, but for periods below SHARED, which are looked up.
        lead = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
        e, q = end[lead], half[lead].copy()
        for short in range(SHARED - 1, 0, -1):
            start = e - 2 * half[lead]
            fits = (half[lead] % short == 0) & (ranks.common_prefix(start, start + short) >= 2 * half[lead] - short)
            q[fits] = short
        start = e - 2 * half[lead]
        start -= ranks.common_suffix(start, start + q)
        runs.append(np.column_stack([start, e, q]))
        of = np.repeat(np.arange(len(lead)), np.diff(np.r_[lead, len(end)]))
        left = (end - 2 * half < start[of]) | (half % q[of] != 0)
        end, half = end[left], half[left]
    found = np.concatenate(runs)
    found = found[found[:, 1] - found[:, 0] >= np.maximum(shortest, 2 * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _some_words(texts: Iterator[bytes]) -> Iterator[list[list[bytes]]]:
    """The texts' words in lists of about ``WORDS_AT_ONCE`` words; a longer text has a list of its own."""
    some, size = [], 0
    for text in texts:
        words = text.split()
        if some and size + len(words) > WORDS_AT_ONCE:
            yield some
            some, size = [], 0
        some.append(words)
        size += len(words)
    if some:
        yield some


def _described(texts: list[list[bytes]], shortest: int) -> Iterator[tuple]:
    """For each text: its runs as (start, length, period), and the text without repetitions."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), shortest)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept, ends = change.cumsum() == 0, sizes.cumsum()
    cuts = np.searchsorted(runs[:, 0], np.r_[0, ends])
    for i, (text, size, end) in enumerate(zip(texts, sizes.tolist(), ends.tolist())):
        own = runs[cuts[i] : cuts[i + 1]] - [end - size, 0, 0]
        own[:, 1] -= own[:, 0] + end - size
        yield own, b" ".join(compress(text, kept[end - size : end].tolist()) if len(own) else text)


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST_RUN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_runs, its longest run, all runs' digest, and the collapsed text with its digest.

    Words are separated by ASCII white space, and a run is a stretch of words
    with period ``period`` that no neighbouring word continues. The longest run
    (of equals the first, then the one of smaller period) is given by start,
    length, period and exponent_milli, a thousand times the number of periods
    in it; a text without runs has nulls there. The collapsed text has each
    run's first period only, with single spaces. Null and empty texts have no
    words; repeated rows stay repeated; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    numbers = ["n_runs", "start", "length", "period", "exponent_milli"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _some_words(t.as_py() or b"" for t in batch.column(1)):
                found = []
                for runs, collapsed in _described(texts, shortest):
                    lines = "".join("%d,%d,%d\n" % tuple(r) for r in runs.tolist())
                    longest = [None] * 4
                    if len(runs):
                        # Runs are in the order of start and period, so the first longest one wins.
                        start, length, period = runs[runs[:, 1].argmax()].tolist()
                        longest = [start, length, period, 1000 * length // period]
                    found.append((len(runs), *longest, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest(), collapsed))
                kinds = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), kinds)]
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)), *columns], ["doc_id", *numbers, "runs_sha256", "collapsed_sha256", "collapsed"])
                at += len(texts)

    fields = ", ".join(f"{n} long" for n in numbers)
    found = rows.mapInArrow(run, f"doc_id {kind}, {fields}, runs_sha256 string, collapsed_sha256 string, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
