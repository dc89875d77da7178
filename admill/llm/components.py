"""Connected components of a link table by alternating star contraction."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admill.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row (node, root) per linked node that is not its own root.

    ``root`` is the smallest id reachable. Each round first hangs every larger
    neighbour of a node under the node's least neighbour, then every node
    under its own least root, which ends in stars after about log(n) rounds.
    Only minima are aggregated, so a hub's links are never gathered in one
    place, and the rounds are stored in the checkpoint folder. Self links and
    nulls are ignored; an empty table gives an empty result.
    """
    stars = cut_lineage(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = _state(stars)
    while before[0]:
        stars = cut_lineage(_small_star(_large_star(stars)))
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("node").alias("u"), F.col("root").alias("v")).unionAll(stars.select("root", "node"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("node"), F.least("u", "m").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("m"))
    lifted = links.join(least, "node").where("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
    return least.select("node", F.col("m").alias("root")).unionAll(lifted).distinct()
