"""Log-probabilities of texts under a self-attention model that learns from all training texts.

Texts are dealt into chunks by id and content, so that neither files nor cores
change a result. A chunk is stored once as numbers: its distinct words with
their subword ids, and each text as places among these words. Learning starts
from the subwords' frequencies in all training texts. In each of two rounds
every chunk goes on from the same model through its own texts, and each
parameter moves by the mean change of the chunks that met it.

For comparison, each text also gets the score that the frequencies of whole
words give. A chunk asks once for the counts of its distinct words, so a word
that fills a third of the corpus costs one question per chunk.
"""
from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from admill.llm.attention import AttentionModel
from admill.session import cut_lineage, rows_per_batch, scratch_dir

#: Bytes of text per chunk, and distinct words that one counting task gets from the chunks, on average.
CHUNK_BYTES, TASK_WORDS = 8 << 20, 1 << 20
#: Pieces in which changes are averaged, changes that one task adds up, and one in how many chunks learns in the first round.
PIECES, TOGETHER, FIRST_ROUND = 64, 64, 8
#: Subwords that each chunk learns from at least, going through a small one again, and the fixed point in which changes are added, so that their order doesn't matter.
LEAST_SUBWORDS, UNIT = 1 << 21, 2.0**24
#: Words whose subwords are looked up at once.
WORDS_AT_ONCE = 1 << 12
#: The token after a text's last word; no word holds a line break.
END = b"\n"

CHUNK_DDL = (
    "chunk long, part int, words binary, counts binary, doc_ids array<{kind}>, learn binary, ends binary, tokens binary, "
    "places binary, ids binary, sizes binary, frequency array<long>"
)

#: The columns that hold a chunk's texts.
NUMBERS = "learn ends tokens places ids sizes".split()


class Chunk:
    """A chunk's texts as numbers: subword ids of its distinct words, and each text's words as places among them."""

    def __init__(self, row: dict):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.learn, self.ends, self.ids = read("learn", bool), read("ends", np.int64), read("ids", np.int32)
        self.sizes, self.places = read("sizes", np.int32).astype(np.int64), read("places", np.int32)
        # All first bytes, then all second ones and so on, which compresses well.
        self.tokens = np.ascontiguousarray(read("tokens", np.uint8).reshape(4, -1).T).view(np.int32).ravel()

    def subwords(self, of_texts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The subword ids of all chosen texts, and where each text ends."""
        tokens, texts = self.tokens, np.diff(np.r_[0, self.ends])
        if of_texts is not None:
            tokens, texts = tokens[np.repeat(of_texts, texts)], texts[of_texts]
        of = self.sizes[tokens]
        ends = of.cumsum()
        places = np.repeat(((self.sizes.cumsum() - self.sizes)[tokens] - ends + of).astype(np.int32), of)
        places += np.arange(len(places), dtype=np.int32)
        ids = self.ids[places]
        return ids, np.r_[0, ends][texts.cumsum()]


def _chunk(rows: pa.RecordBatch | pa.Table, i: int) -> Chunk:
    """The chunk in one row; its numbers are read where Arrow has them, without a copy."""
    return Chunk({name: rows.column(name)[i].as_buffer() for name in NUMBERS})


def _packed(table: pa.Table, library: sentencepiece.SentencePieceProcessor, bits: int) -> list[dict]:
    """The chunk as numbers, and its questions for the counts of its words by the first bits of their hashes."""
    order = pc.sort_indices(table.column("_order"))
    ids_of_rows, learn = (table.column(name).take(order) for name in ("doc_id", "_learn"))
    learn, column = learn.to_numpy(), table.column("_text")
    # Only distinct words are kept; those of a text go as soon as they have their numbers.
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    tokens, lengths = array("i"), array("q")
    for i in order.to_numpy():
        text = [*(column[i].as_py() or b"").lower().split(), END]
        tokens.extend(map(numbers.__getitem__, text))
        lengths.append(len(text))
    words, sizes, ids = list(numbers), array("i"), array("i")
    for a in range(0, len(words), WORDS_AT_ONCE):
        some = words[a : a + WORDS_AT_ONCE]
        for w, found in zip(some, library.encode([w.decode("utf-8", "replace") for w in some], num_threads=1)):
            found = [library.eos_id()] if w == END else found
            sizes.append(len(found))
            ids.extend(found)
    tokens, lengths, sizes, ids = map(np.asarray, (tokens, lengths, sizes, ids))
    known = np.bincount(tokens[np.repeat(learn, lengths)], minlength=len(words))
    frequency = np.bincount(ids, weights=np.repeat(known, sizes), minlength=library.get_piece_size()).astype(np.int64)

    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    order = np.argsort(hashes, kind="stable")
    places = np.empty(len(words), np.int32)
    places[order] = np.arange(len(words))
    hashes, known = hashes[order], known[order]
    cuts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1)) if bits else [0, len(hashes)]
    asked = [dict(part=i, words=hashes[a:b].tobytes(), counts=known[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return asked + [dict(
        doc_ids=ids_of_rows.to_pylist(), learn=learn.tobytes(), ends=lengths.cumsum().tobytes(),
        tokens=tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), places=places.tobytes(), ids=ids.tobytes(), sizes=sizes.tobytes(),
        frequency=frequency.tolist(),
    )]


def store_chunks(docs: DataFrame, model: bytes, learn: Column, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Writes the texts as numbers to the shared checkpoint folder; returns the table and the number of chunks."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = -(-size // CHUNK_BYTES) or 1
    # About one byte in thirty begins a word that its chunk has not had before.
    bits = int(size / 30 / TASK_WORDS).bit_length()
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"), F.coalesce(learn, F.lit(False)).alias("_learn"))
    rows = rows.withColumn("_order", F.xxhash64("doc_id", "_text"))
    ddl = CHUNK_DDL.format(kind=rows.schema["doc_id"].dataType.simpleString())

    def pack(key, table):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        found = _packed(table, library, bits)
        kinds = {
            "chunk": pa.int64(), "part": pa.int32(), "doc_ids": pa.list_(table.schema.field("doc_id").type), "frequency": pa.list_(pa.int64())
        }
        names = [field.split()[0] for field in ddl.split(", ")]
        columns = [[row.get(n, key[0].as_py() if n == "chunk" else None) for row in found] for n in names]
        return pa.table([pa.array(c, kinds.get(n, pa.binary())) for n, c in zip(names, columns)], names)

    folder = scratch_dir(docs.sparkSession, "texts-as-numbers")
    dealt = rows.groupBy(F.pmod("_order", F.lit(chunks)).alias("chunk"))
    dealt.applyInArrow(pack, ddl).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(ddl).parquet(folder), chunks


def _summed_changes(batches: Iterator[pa.RecordBatch], learn: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The sums over a task's chunks of the changes that ``learn`` draws from a chunk's subword ids and its texts' ends."""
    total = met = last = None
    for batch in batches:
        for i in range(batch.num_rows):
            chunk = _chunk(batch, i)
            ids, ends = chunk.subwords(chunk.learn)
            del chunk
            if len(ids):
                change = learn(ids, ends)
                if total is None:
                    total, met = change, (change != 0).astype(np.int32)
                else:
                    total += change
                    met += change != 0
                last = batch.column("chunk")[i].as_py()
                del change
            del ids, ends
    if last is not None:
        # Piece by piece, as all of them together take several times the memory of the parameters.
        for i, (t, m) in enumerate(zip(np.array_split(total, PIECES), np.array_split(met, PIECES))):
            yield _sums(i, t, m, last)


def fit_attention(stored: DataFrame, chunks: int, vocabulary: int) -> AttentionModel:
    """Learns from all training texts of the stored chunks; only sums whose size the vocabulary sets reach the driver."""
    texts = stored.where("part is null")
    frequency = np.zeros(vocabulary, np.int64)
    for i, n in texts.select(F.posexplode("frequency")).groupBy("pos").agg(F.sum("col")).where("pos is not null").collect():
        frequency[i] = n
    attention = AttentionModel(frequency)

    def learn(ids, ends):
        model = AttentionModel(frequency)
        model.move(before - model.parameters())
        change = model.fit(ids, ends, LEAST_SUBWORDS).parameters()
        del model
        change -= before
        change *= np.float32(UNIT)
        return np.rint(change, out=change).astype(np.int64)

    def add(table):
        totals, mets = (sum(np.frombuffer(b.as_buffer(), np.int64) for b in table.column(c)) for c in ("total", "met"))
        return pa.Table.from_batches([_sums(table.column("piece")[0].as_py(), totals, mets, min(table.column("chunk").to_pylist()))])

    first = F.col("chunk") % FIRST_ROUND == 0
    for round_ in (first, ~first):
        before = attention.parameters()
        # Each task's sums bear the number of one of its chunks, so a group never has more than ``TOGETHER`` of them.
        sums, width = texts.where(round_).select("chunk", *NUMBERS).mapInArrow(lambda batches: _summed_changes(batches, learn), _SUMS), 1
        while width < chunks:
            width *= TOGETHER
            sums = sums.groupBy("piece", F.expr(f"chunk div {width}")).applyInArrow(lambda key, table: add(table), _SUMS)
        # A row is a whole chunk, so a task takes them one by one.
        with rows_per_batch(stored.sparkSession, 1):
            found = sorted(sums.collect(), key=lambda r: r.piece)
        if found:
            total, met = (np.frombuffer(b"".join(bytes(r[c]) for r in found), np.int64) for c in ("total", "met"))
            attention.move(total / UNIT / np.maximum(met, 1))
    return attention


_SUMS = "piece int, total binary, met binary, chunk long"


def _sums(piece: int, total: np.ndarray, met: np.ndarray, chunk: int) -> pa.RecordBatch:
    columns = [pa.array([piece], pa.int32()), *(pa.array([n.astype(np.int64).tobytes()], pa.binary()) for n in (total, met)), pa.array([chunk], pa.int64())]
    return pa.record_batch(columns, ["piece", "total", "met", "chunk"])


def _counted(table: pa.Table) -> pa.Table:
    """Answers the chunks' questions for words of one part: the words' counts in all chunks, with this part's totals."""
    asked = table.column("words").to_pylist()
    words = np.frombuffer(b"".join(asked), np.uint64)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)
    _, of = np.unique(words, return_inverse=True)
    totals = np.zeros(int(of.max()) + 1, np.int64)
    np.add.at(totals, of, counts)
    ends = np.cumsum([len(w) // 8 for w in asked])
    answers = [totals[of[b - len(w) // 8 : b]].tobytes() for b, w in zip(ends, asked)]
    first = [True, *repeat(False, len(asked) - 1)]
    return pa.table(
        [table.column("chunk"), table.column("part"), pa.array(answers, pa.binary()),
         pa.array([int(totals.sum()) * f for f in first], pa.int64()), pa.array([int((totals > 0).sum()) * f for f in first], pa.int64())],
        ["chunk", "part", "counts", "tokens", "words"],
    )


def score_texts(docs: DataFrame, model_path: str, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score, both in log10.

    Tokens are the lower-cased (A-Z) words and one end. ``learn`` tells the
    training texts. ``score`` is the attention model's probability of the text
    up to its end, so the scores of all texts there could be stand for 1 at
    most; ``base_score`` takes each token's add-one frequency. Null and empty
    texts have the end alone; repeated rows stay repeated; an empty table gives
    an empty result.
    """
    with open(model_path, "rb") as file:
        pieces = file.read()
    stored, chunks = store_chunks(docs, pieces, learn, id_col, text_col)
    attention = fit_attention(stored, chunks, sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size())
    answers = cut_lineage(
        stored.where("part is not null").select("chunk", "part", "words", "counts").groupBy("part")
        .applyInArrow(_counted, "chunk long, part int, counts binary, tokens long, words long")
    )
    n, v = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("words")).first())

    def score(texts, answers):
        if not texts.num_rows:
            return pa.table([pa.array([], t) for t in kinds], names)
        chunk = _chunk(texts, 0)
        parts = sorted(zip(answers.column("part").to_pylist(), answers.column("counts").to_pylist()))
        counts = np.frombuffer(b"".join(c for _, c in parts), np.int64)[chunk.places][chunk.tokens]
        starts = np.r_[0, chunk.ends[:-1]]
        per_text = lambda values: np.add.reduceat(values, starts, dtype=np.float64)
        known, base = per_text(counts > 0).astype(np.int64), per_text(np.log10((counts + 1) / (n + v + 1)))
        del counts
        ids, ends = chunk.subwords()
        logs = np.add.reduceat(attention.log_probabilities(ids, ends), np.r_[0, ends[:-1]], dtype=np.float64)
        columns = [texts.column("doc_ids")[0].as_py(), chunk.ends - starts, known, np.full(len(starts), n), base, logs / np.log(10)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = stored.schema["doc_ids"].dataType.elementType
    kinds = [to_arrow_type(kind), *[pa.int64()] * 3, *[pa.float64()] * 2]
    texts = stored.where("part is null").drop("part", "words", "counts", "frequency")
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
