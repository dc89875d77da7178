"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. Sorting all blocks gives every
distinct block an integer name. Then neighbouring names are paired and the
pairs named in the same way, until each text has a single name. Two texts of
as many blocks have the same name only if they are identical: names come from
comparing contents, not from hashes.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admill.llm.rows import ROW_KEY, keyed
from admill.session import cut_lineage


def _start_of_names() -> int:
    return TaskContext.get().partitionId() << 36


def _named_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names for rows (hash, content, ...) sorted by both; the other columns pass through.

    A run of equal contents may go on in the next partition. So each run whose
    hash is the first or last of this partition is also given as an extra row
    that has its content.
    """
    name, last, first_hash, ends = _start_of_names(), None, None, []
    names = None
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes, content = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or content[0].as_py() != last
        ids = name + new.cumsum()
        name, last = int(ids[-1]), content[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        for at in np.flatnonzero(new & (hashes == first_hash)):
            ends.append((first_hash, content[int(at)].as_py(), int(ids[at])))
        if hashes[-1] != first_hash:
            # Of the runs after the first hash, only those of the newest hash may still be the last ones.
            ends = [e for e in ends if e[0] in (first_hash, hashes[-1])]
            ends += [(hashes[-1], content[int(at)].as_py(), int(ids[at])) for at in np.flatnonzero(new & (hashes == hashes[-1]))]
        names = [*batch.schema.names[2:], "name", "content"]
        yield pa.record_batch([*batch.columns[2:], pa.array(ids), pa.nulls(len(ids), pa.binary())], names)
    if ends:
        blank = [pa.nulls(len(ends), f.type) for f in batch.schema][2:]
        yield pa.record_batch(
            [*blank, pa.array([e[2] for e in ends]), pa.array([e[1] for e in ends], pa.binary())], names
        )


def name_contents(rows: DataFrame, content: str, order: list[str]) -> DataFrame:
    """``rows`` with the binary column ``content`` replaced by an integer ``name``; equal contents share it.

    The sort deals rows out by (hash of the content, ``order``), so that a
    content which fills a third of the table spreads over many tasks. At most
    a few runs per partition touch its ends; those are matched by content.
    """
    others = [c for c in rows.columns if c != content]
    hashed = rows.select(F.xxhash64(content).alias("_hash"), content, *others)
    ordered = hashed.repartitionByRange("_hash", *order).sortWithinPartitions("_hash", content, *order)
    fields = ", ".join(f"`{c}` {t}" for c, t in hashed.select(*others).dtypes)
    named = cut_lineage(ordered.mapInArrow(_named_runs, f"{fields}, name long, content binary"))
    ends = named.where("content is not null")
    first = ends.groupBy("content").agg(F.min("name").alias("_first"))
    other = ends.join(first, "content").where("name != _first").select("name", "_first")
    # Few names per partition of the sort touch its ends, so this table stays small at any input size.
    return (
        named.where("content is null").drop("content").join(F.broadcast(other), "name", "left")
        .withColumn("name", F.coalesce("_first", "name")).select(*others, "name")
    )


def text_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """One row per block: row key, doc_id, sha (only at block 0), number of blocks, place and content."""
    bytes_ = docs.select(ROW_KEY, F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("_text"))
    counted = bytes_.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.octet_length("_text") / block_bytes)).cast("int"))
    placed = counted.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(
        ROW_KEY, "doc_id", "blocks", "place",
        F.when(F.col("place") == 0, F.sha2("_text", 256)).alias("text_sha256"),
        F.expr(f"substring(_text, place * {block_bytes} + 1, {block_bytes})").alias("block"),
    )


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8192) -> DataFrame:
    """Row key, doc_id, text_sha256, blocks and name per row; equal (blocks, name) means identical texts."""
    named = name_contents(text_blocks(keyed(docs), id_col, text_col, block_bytes), "block", [ROW_KEY, "place"])
    first = named.where("place = 0").select(ROW_KEY, "doc_id", "text_sha256", "blocks", "name")
    names = named.where("blocks > 1").select(ROW_KEY, "place", "name")
    left = named.agg(F.max("blocks")).first()[0] or 1
    if left == 1:
        return first
    while left > 1:
        pairs = names.groupBy(ROW_KEY, F.expr("cast(place div 2 as int)").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("a"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("b"),
        )
        pair = F.concat_ws(" ", "a", "b").cast("binary")
        names = name_contents(pairs.select(ROW_KEY, "place", pair.alias("pair")), "pair", [ROW_KEY, "place"])
        left = -(-left // 2)
    longer = first.where("blocks > 1").drop("name").join(names.select(ROW_KEY, "name"), ROW_KEY)
    return first.where("blocks = 1").unionByName(longer)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8192) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 and the row key.

    Of identical texts the row with the largest doc_id stays; of rows that
    repeat that doc_id too, one. A null text counts as empty, and empty texts
    are duplicates of each other. An empty table gives an empty result; other
    columns are not used.
    """
    names = cut_lineage(document_names(docs, id_col, text_col, block_bytes))
    # Stored, so that the join below stands in a stage without aggregation and a large group can be split.
    groups = cut_lineage(names.groupBy("blocks", "name").agg(
        F.max(F.struct("doc_id", ROW_KEY)).alias("keep"), F.count("*").alias("group_size")
    ))
    return names.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col(ROW_KEY) == F.col(f"keep.{ROW_KEY}")).alias("kept"), "text_sha256", ROW_KEY,
    )
