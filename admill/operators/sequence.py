"""Consecutive row numbers in a global order without funnelling rows into one task."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admill.session import cut_lineage


def number_rows(df: DataFrame, order: list[str | Column], name: str = "row_no", start: int = 1) -> DataFrame:
    """Adds ``name``: start, start+1, ... in the order of ``order`` (ties in any order).

    Rows are range-partitioned and sorted per partition; each row's position
    inside its partition plus the count of all earlier partitions gives its
    number. The ranged rows are checkpointed to the shared checkpoint folder
    so both uses see the same partitions, and only one small row per
    partition is broadcast.
    """
    ranged = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_mid"), 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.lit(start) + F.col("_offset") + local).cast("bigint")
    ).drop("_mid", "_part", "_offset")
