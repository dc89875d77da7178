"""SentencePiece encoding and decoding for merge-type vocabularies.

Adjacent symbols are merged in order of the merged piece's score, taken from an
agenda. No piece joins a letter to a following space mark, so a text falls into
units that never influence each other, and each unit is worked out once per
task. For every Arrow batch the sentencepiece library encodes the units that
the batch brought in; a batch on which it disagrees takes the library's ids.
"""
from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Units that a task learns before it forgets those it has not met for as long. Characters of text taken at once.
REMEMBERED, AT_ONCE = 600_000, 1 << 20


class BpeCodec:
    """Encodes and decodes with the vocabulary of a serialized SentencePiece model of the merge type."""

    def __init__(self, model: bytes, remembered: int | None = None):
        self.model, self.remembered = model, REMEMBERED if remembered is None else remembered
        library = self.library
        size = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in size]
        self.special = {i for i in size if library.is_control(i) or library.is_unknown(i)}
        self.byte_values = {i: int(self.pieces[i][1:-1], 16) for i in size if library.is_byte(i)}
        self.byte_ids = {v: i for i, v in self.byte_values.items()}
        plain = [i for i in size if i not in self.special and i not in self.byte_values]
        self.ids = {self.pieces[i]: i for i in plain}
        self.order = {self.pieces[i]: -library.get_score(i) for i in plain}
        self.end_id = library.eos_id()
        joined = {a + b for p in self.ids for a, b in zip(p, p[1:])}
        # With pieces that run over a space mark the whole text is one unit.
        by_word = not any(b == SPACE != a for a, b in joined)
        #: Characters that longer pieces hold. Any other stands alone, whatever is next to it.
        self.joining = set("".join(joined))
        self.by_line = "\n" not in self.joining and 10 in self.byte_ids
        self.unit = re.compile(" *[^ \n]+|\n| +" if by_word and self.by_line else " *[^ ]+| +" if by_word else "(?s).+")
        self.seen: dict[str, str] = {}
        self.older: dict[str, str] = {}
        self.changed: dict[str, str] = {}

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def merge(self, text: str) -> list[str]:
        """The pieces left once no adjacent pair forms a piece: best score first, then leftmost."""
        symbols: list[str | None] = list(text)
        order, size = self.order, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(order[p], i, p) for i, p in enumerate(map(str.__add__, text, text[1:])) if p in order]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            first = symbols[left]
            if first is None or (right := after[left]) >= size or first + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, None
            after[left] = follow = after[right]
            if follow < size:
                before[follow] = left
                if (longer := piece + symbols[follow]) in order:
                    heappush(agenda, (order[longer], left, longer))
            if (ahead := before[left]) >= 0 and (longer := symbols[ahead] + piece) in order:
                heappush(agenda, (order[longer], ahead, longer))
        return [s for s in symbols if s is not None]

    def unit_ids(self, unit: str) -> list[int]:
        """Ids of one unit; a character outside the vocabulary becomes its UTF-8 bytes."""
        out: list[int] = []
        for piece in self.merge(unit.replace(" ", SPACE)):
            at = self.ids.get(piece)
            out.extend([at] if at is not None else (self.byte_ids[b] for b in piece.encode()))
        return out

    def surface(self, ids: list[int]) -> str:
        """The text that ids stand for, before the first space mark is dropped."""
        out = bytearray()
        for i in ids:
            if i in self.byte_values:
                out.append(self.byte_values[i])
            elif i not in self.special:
                out += self.pieces[i].replace(SPACE, " ").encode()
        return out.decode("utf-8", "replace")

    def units(self, text: str) -> list[str]:
        """The text with its leading space mark, cut before each run of spaces and around line breaks."""
        return self.unit.findall(" " + text.replace(SPACE, " ")) if text else []

    def core(self, unit: str) -> str:
        """The unit without the characters at its end that stand alone, such as punctuation."""
        end = len(unit)
        while end > 1 and unit[end - 1] not in self.joining and unit[end - 1] != " ":
            end -= 1
        return unit[:end]

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids (end id last) joined by spaces, and the text that they decode to."""
        cut = [self.units(t) for t in texts]
        if len(self.seen) > self.remembered:
            self.older, self.seen = self.seen, {}
            self.changed = {u: back for u, back in self.changed.items() if u in self.older}
        new = {u: self.core(u) for u in dict.fromkeys(chain.from_iterable(cut)) if not self._known(u)}
        cores = [c for c in dict.fromkeys(new.values()) if not self._known(c)]
        ids = [self.unit_ids(c) for c in cores]
        if cores and not self._agrees(cores, ids):
            for text in texts:
                found = self.library.encode(text, add_eos=True, num_threads=1)
                yield " ".join(map(str, found)), self.library.decode(found)
            return
        for unit, of in zip(cores, ids):
            self._remember(unit, of)
        for unit, core in new.items():
            if unit != core:
                self._remember(unit, [*map(int, self.seen[core].split()), *self.unit_ids(unit[len(core):])])
        end = str(self.end_id)
        for units in cut:
            decoded = "".join([self.changed.get(u, u) for u in units] if self.changed else units)
            yield " ".join([*map(self.seen.__getitem__, units), end]), decoded[1:]

    def _known(self, unit: str) -> bool:
        """Whether the unit has been worked out; one met again counts as new, so that common words are never forgotten."""
        if unit in self.seen:
            return True
        if (ids := self.older.get(unit)) is None:
            return False
        self.seen[unit] = ids
        return True

    def _remember(self, unit: str, ids: list[int]) -> None:
        self.seen[unit] = " ".join(map(str, ids))
        if (back := self.surface(ids)) != unit:
            self.changed[unit] = back

    def _agrees(self, units: list[str], ids: list[list[int]]) -> bool:
        """Whether the library gives the same ids for these units, kept apart by line breaks."""
        encode = lambda text: self.library.encode(text, num_threads=1)
        if not self.by_line:
            return all(encode(u[1:]) == of for u, of in zip(units, ids) if u[:1] == " ")
        start, line = encode("\n"), self.byte_ids[10]
        return encode("\n" + "\n".join(units)) == [*start, *chain.from_iterable((*of, line) for of in ids)][:-1]


@lru_cache(maxsize=2)
def codec(model: bytes, remembered: int | None) -> BpeCodec:
    """One codec per Python worker."""
    return BpeCodec(model, remembered)


def encode_decode(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", remembered: int | None = None
) -> DataFrame:
    """One row per document: doc_id, token_ids (end id last) and the decoded text.

    The ids equal the library's for the whole text with an end id and no
    sampling. A null text counts as empty and has the end id alone. Repeated
    rows stay repeated; an empty table gives an empty result. A worker that
    remembers fewer units (``remembered``) takes less memory and more time.
    """
    return _per_text(
        docs, model_path, id_col, text_col, "token_ids array<int>, decoded string",
        lambda ids, text: (np.fromstring(ids, np.int32, sep=" "), text), remembered,
    )


def token_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``encode_decode``, but with n_tokens and the SHA-256 of the joined ids and of the decoded text."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return _per_text(
        docs, model_path, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda ids, text: (ids.count(" ") + 1, digest(ids), digest(text)),
    )


def _some_at_once(texts: Iterator[str]) -> Iterator[list[str]]:
    """The texts in lists of about ``AT_ONCE`` characters, which bounds what their units take."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


_ARROW = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}


def _in_parts(batch: pa.RecordBatch, encoder: BpeCodec, fields: str, result) -> Iterator[pa.RecordBatch]:
    """The results of a batch (doc_id, text), handed on part by part, so that a worker never holds those of a whole batch."""
    names, kinds = zip(*(f.split() for f in fields.split(", ")))
    done = 0
    for some in _some_at_once(t.as_py() or "" for t in batch.column(1)):
        columns = zip(*(result(*r) for r in encoder.encode_batch(some)))
        yield pa.record_batch([batch.column(0).slice(done, len(some)), *map(pa.array, columns, map(_ARROW.get, kinds))], ["doc_id", *names])
        done += len(some)


def _per_text(docs: DataFrame, model_path: str, id_col: str, text_col: str, fields: str, result, remembered: int | None = None) -> DataFrame:
    with open(model_path, "rb") as file:
        model = file.read()  # under 1 MB; the tasks get the model with their code
    rows = docs.select(F.col(id_col).alias("doc_id"), text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _in_parts(batch, codec(model, remembered), fields, result)

    return rows.mapInArrow(run, f"doc_id {kind}, {fields}")
