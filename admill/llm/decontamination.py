"""Benchmark questions in documents, found by templates so that changed names and numbers do not hide them.

Windows of words are looked up among the benchmark's windows: as they are but
for letter case, then with numbers and units after numbers as typed
placeholders, then with names inside sentences as well, then with any capitalised
word that opens a sentence, as it may be a name. A changed window counts only
while equal values in the question are equal in the document too; different ones
may have become equal.

Spark joins the documents' windows with the benchmark's by their codes. A Bloom
filter of bounded size, built from the benchmark, goes to every task first, so
that few windows without a match take part in the join.
"""
from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admill.llm.rows import ROW_KEY, keyed
from admill.session import cut_lineage, scratch_dir

#: Words that count as a unit when they follow a number.
UNITS = frozenset(
    "% $ € £ ° mm cm m km in ft yd mi mg g kg t lb oz ml l ms s min h hr hrs hz khz mhz w kw kwh v a b kb mb gb tb "
    "percent dollar dollars cent cents euro euros pound pounds second seconds minute minutes hour hours day days "
    "week weeks month months year years meter meters metre metres kilometer kilometers mile miles inch inches foot "
    "feet gram grams kilogram kilograms liter liters litre litres degree degrees".split()
)
#: Words that often open a sentence and are no names, in English, Spanish, German and French.
OPENERS = frozenset(
    "a an the this that these those there here it its he she they we you i his her their our my your what which who whom whose "
    "when where why how if in on at by for from to of with after before during each every all some any no not and or but so then "
    "is are was were do does did can could will would should has have had let find calculate compute given suppose "
    "el la los las un una unos unas lo es en de del al por para con si y o pero no que qué cuál cuáles quién cómo cuándo dónde "
    "cuánto cuánta cuántos cuántas se su sus cada ella ellos "
    "der die das den dem ein eine einen im am und oder aber wenn wie was wer wo wann warum welche welcher welches wieviel es er sie "
    "wir ihr ist sind hat haben von mit für nach jede jeder jedes "
    "le les une des du au aux et ou mais si dans sur quel quelle quels quelles qui quand où pourquoi comment combien il elle ils "
    "elles nous vous ce cette ces est sont chaque".split()
)
_TOKEN = re.compile(r"[^\W_]+(?:[.,'’-][^\W_]+)*|[%$€£°]|[.!?:\n]")
_ENDS = frozenset(".!?:\n")
#: Kinds of words that may change, in the order in which they become placeholders.
NUMBER, UNIT, NAME, FIRST = range(4)
_PLACEHOLDERS = np.array([xxhash.xxh64_intdigest(f"<{kind}>") for kind in ("number", "unit", "name", "name")], np.uint64)
#: The last kind that is a placeholder at each level. At the first every word stands for itself, whatever its case.
LEVELS = (-1, UNIT, NAME, FIRST)
_OPENERS = frozenset(map(xxhash.xxh64_intdigest, OPENERS))
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the filter by which a document's windows are sorted out, at least and at most (8 MB), as powers of two.
LEAST_BITS, MOST_BITS = 20, 26
_words: dict[str, int] = {}


@dataclass
class Template:
    """Codes of the lower-cased words, and the kind of each word that may change by its place."""

    plain: np.ndarray
    kinds: dict[int, int]

    def ordinary(self) -> set[int]:
        """Codes of the words that open a sentence but are no names: common openers, and what the text also has in lower case."""
        lower = set(np.delete(self.plain, list(self.kinds)).tolist()) | _OPENERS
        return {code for i, kind in self.kinds.items() if kind == FIRST and (code := int(self.plain[i])) in lower}


def template(text: str) -> Template:
    codes: list[int] = []
    kinds: dict[int, int] = {}
    if len(_words) > 500_000:
        _words.clear()
    starts, number = True, False
    for word in _TOKEN.findall(text):
        code = _words.get(word)
        if code is None or number:
            if word in _ENDS:
                starts = True
                continue
            low = word.lower()
            code = xxhash.xxh64_intdigest(word.casefold())
            kind = (
                NUMBER if any(map(str.isdigit, word)) else UNIT if number and low in UNITS
                else None if word == low else FIRST if starts else NAME
            )
            if kind is not None:
                kinds[len(codes)] = kind
            else:
                _words[word] = code
            number = kind == NUMBER
        codes.append(code)
        starts = False
    return Template(np.array(codes, np.uint64), kinds)


def _levels(t: Template) -> tuple[np.ndarray, np.ndarray]:
    """The words' codes at each level, and which of them are placeholders."""
    words, free = np.tile(t.plain, (len(LEVELS), 1)), np.zeros((len(LEVELS), len(t.plain)), bool)
    if t.kinds:
        at, kinds = np.fromiter(t.kinds, np.int64, len(t.kinds)), np.fromiter(t.kinds.values(), np.int64, len(t.kinds))
        free[:, at] = kinds <= np.array(LEVELS)[:, None]
        words[:, at] = np.where(free[:, at], _PLACEHOLDERS[kinds], t.plain[at])
    return words, free


def window_codes(t: Template, window: int) -> np.ndarray:
    """By level, a code for each run of ``window`` words, or one for a shorter text."""
    n = len(t.plain)
    size = min(window, n)
    if not size:
        return np.empty((len(LEVELS), 0), np.uint64)
    words, _ = _levels(t)
    total = np.full((len(LEVELS), n - size + 1), size, np.uint64)
    for i in range(size):
        total ^= words[:, i : n - size + 1 + i]
        total *= _MIX
        total ^= total >> np.uint64(29)
    return total


def worth_a_search(t: Template, window: int) -> np.ndarray:
    """Which of an item's windows to look for: one with fewer than two literal words would match too much as a template."""
    literal = np.pad(~_levels(t)[1], ((0, 0), (1, 0))).cumsum(axis=1)
    size = min(window, len(t.plain))
    enough = literal[:, size:] - literal[:, : literal.shape[1] - size] >= 2
    enough[0] = True
    return enough[:, : len(t.plain) - size + 1] if size else enough[:, :0]


def item_windows(text: str, window: int) -> list[tuple]:
    """An item's windows: code, place, number of all windows and words, and the changeable words by place, code and whether they stay.

    Words that open a sentence but are no names have to stay as they are.
    """
    t = template(text)
    codes, enough = window_codes(t, window), worth_a_search(t, window)
    ordinary, out = t.ordinary(), []
    for code, place in sorted({(int(codes[i, place]), place) for i, place in np.argwhere(enough).tolist()}):
        slots = [i for i in range(place, min(place + window, len(t.plain))) if i in t.kinds]
        values = t.plain[slots].astype(np.uint64)
        out.append((code, place, codes.shape[1], len(t.plain), [i - place for i in slots], values.view(np.int64).tolist(), [int(v) in ordinary for v in values]))
    return out


def text_windows(text: str, window: int, short: Iterable[int], known) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Codes, places and words of a text's windows that ``known`` lets pass; ``short`` are further lengths, for unchanged words only."""
    t = template(text)
    found = []
    for size in (window, *(n for n in short if n < min(window, len(t.plain)))):
        codes = window_codes(t, size)[: None if size == window else 1]
        levels, places = known(codes)
        if len(places):
            pairs = np.unique(np.stack([codes[levels, places], places.astype(np.uint64)]), axis=1)
            found.append((pairs[0], at := pairs[1].astype(np.int64), list(t.plain[at[:, None] + np.arange(min(size, len(t.plain)))])))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), []
    codes, places, words = zip(*found)
    return np.concatenate(codes), np.concatenate(places), [w for of in words for w in of]


def share_held(matches: list[dict]) -> float:
    """The share of an item's windows that a text holds, by the matched windows of both.

    A window counts if it is unchanged, or if its changed words have one value
    for each value in the item, as they have in earlier windows of the passage.
    """
    held, there, shift = set(), {}, None
    for m in sorted(matches, key=lambda m: (m["at"] - m["place"], m["place"])):
        if m["at"] - m["place"] != shift:
            there, shift = {}, m["at"] - m["place"]
        pairs = [(a, m["words"][i]) for i, a in zip(m["offsets"], m["slots"])]
        new = dict(pairs)
        stays = {a for a, stay in zip(m["slots"], m["stay"]) if stay}
        fits = lambda a, b: b == new[a] == (a if a in stays else there.get(a, new[a]))
        if all(a == b for a, b in pairs) or all(fits(a, b) for a, b in pairs):
            there = new | there
            held.add(m["place"])
    return len(held) / matches[0]["windows"]


def _positions(code: Column, bits: int) -> list[Column]:
    return [F.shiftrightunsigned(code, by).bitwiseAND((1 << bits) - 1) for by in (0, 64 - bits)]


class CodeFilter:
    """A Bloom filter with two bits a code: tells which windows of a text may have a code of the benchmark."""

    def __init__(self, bits: int, bitmap: np.ndarray):
        self.bits, self.bitmap = bits, bitmap

    @cached_property
    def _set(self) -> np.ndarray:
        return np.unpackbits(self.bitmap, bitorder="little").view(bool)

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        levels, places = np.nonzero(self._set[codes & np.uint64((1 << self.bits) - 1)])
        if not len(places):
            return levels, places
        keep = self._set[codes[levels, places] >> np.uint64(64 - self.bits)]
        return levels[keep], places[keep]


def code_filter(windows: DataFrame) -> CodeFilter:
    """The filter of all codes of ``windows``."""
    bits = min(max((16 * windows.count()).bit_length(), LEAST_BITS), MOST_BITS)
    at = windows.select(F.explode(F.array(*_positions(F.col("code"), bits))).alias("bit")).select((F.col("bit") + 1).alias("n"))
    parts = at.groupBy(F.bitmap_bucket_number("n").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits"))
    bitmap = np.zeros(1 << bits - 3, np.uint8)
    for r in parts.collect():  # 4 KB each, and never more than the filter has
        bitmap[(r.part - 1) * 4096 :][: len(r.bits)] = np.frombuffer(bytes(r.bits), np.uint8)
    return CodeFilter(bits, bitmap)


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The benchmark's windows, stored. Repeated rows of an item and its text are one item."""
    rows = benchmark.where("text is not null").select("item_id", "text").distinct()
    names = ["code", "place", "windows", "words", "offsets", "slots", "stay"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column("text").to_pylist()):
                if found := item_windows(text, window):
                    columns = list(zip(*found))
                    columns[0] = np.array(columns[0], np.uint64).view(np.int64)
                    ids = [pa.array([batch.column(c)[at].as_py()] * len(found), batch.schema.field(c).type) for c in ("item_id", "item")]
                    yield pa.record_batch([*ids, *map(pa.array, columns, kinds)], ["item_id", "item", *names])

    kind = rows.schema["item_id"].dataType.simpleString()
    ddl = f"item_id {kind}, item long, code long, place int, windows int, words int, offsets array<int>, slots array<long>, stay array<boolean>"
    return cut_lineage(rows.withColumn("item", F.xxhash64("item_id", "text")).select("item_id", "item", "text").mapInArrow(run, ddl))


def _held(docs: DataFrame, benchmark: DataFrame, window: int, share: float, keys: list[str]) -> DataFrame:
    """(keys, item_id, share) of each item that a row of ``docs`` (keys, _text) holds."""
    items = _benchmark_windows(benchmark, window)
    known = code_filter(items)
    # An item of fewer words than a window has is one window; a lone word says nothing about a longer text.
    short = [r[0] for r in items.where(f"words between 2 and {window - 1}").select("words").distinct().collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, codes, places, words = [], [], [], []
            for i, text in enumerate(batch.column("_text").to_pylist()):
                c, p, w = text_windows(text or "", window, short, known)
                if len(c):
                    of.append(np.full(len(c), i))
                    codes.append(c)
                    places.append(p)
                    words += w
            if of:
                rows = batch.select(keys).take(pa.array(np.concatenate(of)))
                columns = [pa.array(np.concatenate(codes).view(np.int64)), pa.array(np.concatenate(places)), pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64()))]
                yield pa.record_batch([*rows.columns, *columns], [*keys, "code", "at", "words"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keys).schema)
    windows = docs.select(*keys, "_text").mapInArrow(run, f"{fields}, code long, at long, words array<long>")
    matches = windows.join(items.drop("words"), "code").groupBy(*keys, "item", "item_id").agg(
        F.count_distinct("place").alias("_places"), F.first("windows").alias("_windows"),
        F.collect_list(F.struct("at", "place", "windows", "words", "offsets", "slots", "stay")).alias("matches"),
    ).where(F.col("_places") >= F.col("_windows") * share)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = pa.array([share_held(m.as_py()) for m in batch.column("matches")], pa.float64())
            yield pa.record_batch([*batch.columns[:-1], shares], [*batch.schema.names[:-1], "share"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    checked = matches.select(*keys, "item_id", "matches").mapInArrow(check, f"{fields}, item_id {kind}, share double")
    return checked.where(F.col("share") >= share)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (doc_id, item_id, share) per document and benchmark item that it holds.

    An item counts as held if at least ``share`` of its template windows of
    ``window`` words occur with consistent values. A shorter item is found by
    all its words in a row, whatever their case; an item of one word only where
    it is the whole document. Null and empty texts hold nothing; repeated rows
    are documents of their own; an empty table on either side gives an empty
    result.
    """
    rows = keyed(docs).select(ROW_KEY, F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    return _held(rows, benchmark, window, share, [ROW_KEY, "doc_id"]).select("doc_id", "item_id", "share")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, found as in ``contaminated``; all columns stay."""
    # Equal texts hold the same items, so the texts' own checksums tell which documents go.
    sums = {"_sum": F.xxhash64(text_col), "_sum2": F.xxhash64(F.lit(1), F.col(text_col))}
    rows = keyed(docs).select(ROW_KEY, *[c.alias(n) for n, c in sums.items()], F.col(text_col).alias("_text"))
    folder = scratch_dir(docs.sparkSession, "contaminated")
    _held(rows, benchmark, window, share, [ROW_KEY, *sums]).select(*sums).distinct().write.parquet(folder)
    # Read from files, so that Spark knows the table's size when it chooses how to join.
    held = docs.sparkSession.read.schema("_sum long, _sum2 long").parquet(folder)
    return docs.withColumns(sums).join(held, [*sums], "left_anti").select(*docs.columns)
