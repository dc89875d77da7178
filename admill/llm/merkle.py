"""A Merkle manifest of a dataset: one root for the whole table, and for every row what proves it belongs to it.

The rows of a group are numbered and cut into aligned blocks. A block keeps each
of its tree levels as one string of hex digests, so that a node is a substring
of fixed width, its parent is the hash of the substring of its run, and its
siblings are the parts of that run on both of its sides. The last nodes of all
blocks are rows of the same kind again, up to one node per group; these
nodes form the tree of the groups.
"""
from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admill.operators.sequence import number_rows
from admill.session import cut_lineage

#: Children of a node, levels of a block below its last one, and the width of a digest.
FAN_OUT, LEVELS, WIDTH = 2, 10, 64
#: Consecutive rows that look up their group together, so that a group with most rows is spread over many tasks.
TOGETHER = 1 << 12
PATH = "array<struct<left:binary,right:binary>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of the parts joined, as hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """A row's leaf: each value with the length of its text before it, so that no two rows look the same when joined."""
    text = [c.cast("string").cast("binary") for c in columns]
    sized = [F.concat(F.octet_length(t).cast("string").cast("binary"), F.lit(b":"), t) for t in text]
    return digest(*[F.coalesce(s, F.lit(b"-")) for s in sized])


def _blocks(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """One row per aligned block of ``nodes`` (tree, total, place, node, ...) with its members and tree levels.

    A block holds ``fan_out ** levels`` nodes at most. A tree of more than one
    block goes up all levels in each, also where a last block is down to one node.
    """
    size, run = fan_out**levels, fan_out * WIDTH
    others = [c for c in nodes.columns if c not in ("tree", "total", "place")]
    grouped = nodes.groupBy("tree", "total", F.expr(f"place div {size}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", *others))).alias("members")
    )
    parents = f"""cast(array_join(transform(sequence(0, (octet_length(element_at(done, -1)) - 1) div {run}),
        i -> sha2(substring(element_at(done, -1), i * {run} + 1, {run}), 256)), '') as binary)"""
    grown = f"""aggregate(sequence(1, {levels}), array(cast(array_join(transform(members.node, n -> cast(n as string)), '') as binary)),
        (done, level) -> if(total <= {size} and octet_length(element_at(done, -1)) = {WIDTH}, done, array_append(done, {parents})))"""
    return cut_lineage(grouped.withColumn("levels", F.expr(grown)))


def _grown(nodes: DataFrame, most: int, fan_out: int, levels: int) -> DataFrame:
    """The blocks of ``nodes`` with the path ``above`` them and the ``top`` of their tree; no tree has over ``most`` nodes."""
    blocks, size = _blocks(nodes, fan_out, levels), fan_out**levels
    last = F.element_at("levels", -1)
    if most <= size:
        return blocks.withColumn("above", F.expr(f"cast(array() as {PATH})")).withColumn("top", last)
    above = blocks.select(
        "tree", F.ceil(F.col("total") / size).cast("long").alias("total"), F.col("block").alias("place"), last.alias("node")
    )
    paths = _paths(_grown(above, -(-most // size), fan_out, levels), fan_out, levels)
    return blocks.join(paths.select("tree", F.col("place").alias("block"), F.col("path").alias("above"), "top"), ["tree", "block"])


def _paths(grown: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """One row per node with its ``path``: for each level the siblings on its left and on its right, as substrings."""
    at = f"(m.place % {fan_out**levels}) div cast(power({fan_out}, i) as bigint)"
    side = f"""named_struct(
        'left', substring(level, cast(({at} - {at} % {fan_out}) * {WIDTH} + 1 as int), cast({at} % {fan_out} * {WIDTH} as int)),
        'right', substring(level, cast(({at} + 1) * {WIDTH} + 1 as int), cast(({fan_out - 1} - {at} % {fan_out}) * {WIDTH} as int)))"""
    found = f"""transform(members, m -> named_struct('m', m, 'path',
        concat(transform(slice(levels, 1, size(levels) - 1), (level, i) -> {side}), above)))"""
    return grown.select("tree", "top", F.explode(F.expr(found)).alias("n")).select("tree", "top", "n.m.*", "n.path")


def merkle_manifest(
    docs: DataFrame, columns: Sequence[str], group_col: str, id_col: str = "doc_id",
    received: Mapping[str, str] | None = None, fan_out: int = FAN_OUT, levels: int = LEVELS,
) -> DataFrame:
    """One row per row of ``docs``: id, leaf, subroot, root, proof_sha256, folded_root and verified.

    Leaves are hashes of ``columns``. Within a group they stand in the order of
    the id (nulls first; rows of the same id in the order of their leaves), and
    every ``fan_out`` neighbours have one parent, until one node is left, the
    subroot. The subroots, null's first, give the root in the same way.
    ``proof_sha256`` identifies the row's siblings on the way to the root.

    To check a copy of the data, name for the columns that may have changed the
    column with the value ``received``: ``folded_root`` is the root that follows
    from the received values and the manifest's siblings, and ``verified``
    tells whether it is the right one. Repeated rows are rows of their own, and
    an empty table gives an empty result.
    """
    now = received or {}
    rows = docs.select(
        F.col(id_col).alias("_id"), F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        row_digest([F.col(c) for c in columns]).cast("binary").alias("node"),
        row_digest([F.col(now.get(c, c)) for c in columns]).cast("binary").alias("_seen"),
    )
    # Rows equal in all of this are interchangeable.
    numbered = number_rows(rows, ["tree", "_id", "node", "_seen"], "_number", start=0)
    trees = numbered.groupBy("tree").agg(F.min("_number").alias("_first"), F.count("*").alias("total"))
    most, groups = trees.agg(F.max("total"), F.count("*")).first()
    part = lambda number: F.floor(number / TOGETHER).cast("long")
    last = F.col("_first") + F.col("total") - 1
    parts = trees.withColumn("_part", F.explode(F.sequence(part(F.col("_first")), part(last))))
    leaves = numbered.withColumn("_part", part(F.col("_number"))).join(parts, ["tree", "_part"]).select("tree", "total", (F.col("_number") - F.col("_first")).alias("place"), "node", "_id", "_seen")
    grown = _grown(leaves, most or 0, fan_out, levels)

    subroots = number_rows(grown.where("block = 0").select(F.col("tree").alias("group"), F.col("top").alias("node")), ["group"], "place", start=0)
    subroots = subroots.select(F.lit("").alias("tree"), F.lit(groups).cast("long").alias("total"), "place", "node", "group")
    roots = _paths(_grown(subroots, groups, fan_out, levels), fan_out, levels).select(
        F.col("group").alias("tree"), F.col("path").alias("_upper"), F.col("top").alias("_root")
    )
    joined = grown.join(roots, "tree").withColumn("above", F.concat("above", "_upper")).withColumn("top", F.struct("top", "_root"))
    fold = lambda node, step: digest(step["left"], node, step["right"]).cast("binary")
    siblings = F.aggregate("path", F.lit(b""), lambda all_, step: F.concat(all_, step["left"], step["right"]))
    text = lambda c: F.col(c).cast("string")
    return _paths(joined, fan_out, levels).select(
        F.col("_id").alias(id_col), text("node").alias("leaf"), text("top.top").alias("subroot"), text("top._root").alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), F.aggregate("path", F.col("_seen"), fold).cast("string").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
