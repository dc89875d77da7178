"""Constraint metrics from one state per group and day, so that a run reads new days only.

A day's state is what its rows add to each metric: counts, sums, means with
their squared deviations, and sketches (HyperLogLog for distinct counts, KLL for
quantiles). Metrics of key frequencies keep each key's count. Merged states
give the same metrics as all rows at once; sketches stay within their errors
(distinct counts about 1.6 %, quantile ranks about 0.5 %).
"""
from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admill.operators.quality import (
    FREQUENCY_KINDS, SCAN_KINDS, Metric, frequency_expression, numeric, ratio, row_fault,
)
from admill.sinks.files import exists, list_folder
from admill.sinks.tables import replace_partition, replace_partitions

#: Size of the quantile sketches; larger ones are more exact.
KLL_SIZE = 800
#: Kinds whose daily value is summed, and how a day's value follows from its rows.
RATIOS = {"completeness", "compliance", "pattern", "type_consistency"}


def _parts(m: Metric) -> dict[str, Column]:
    """What one day's rows add to a scan metric, by name."""
    rows = F.count(F.lit(1))
    if m.kind == "size":
        return {"n": rows}
    if m.kind in RATIOS:
        fault = row_fault(m)
        return {"good": F.count_if(~fault), "n": F.count(m.columns[0]) if m.kind == "type_consistency" else rows}
    x = numeric(m.columns[0])
    if m.kind in ("min", "max", "sum"):
        return {"x": {"min": F.min, "max": F.max, "sum": F.sum}[m.kind](x)}
    if m.kind in ("mean", "stddev"):
        return {"n": F.count(x), "x": F.avg(x), "xx": F.var_pop(x) * F.count(x)}
    if m.kind == "correlation":
        y = numeric(m.columns[1])
        both = x.isNotNull() & y.isNotNull()
        x, y, n = F.when(both, x), F.when(both, y), F.count_if(both)
        return {"n": n, "x": F.avg(x), "y": F.avg(y), "xx": F.var_pop(x) * n, "yy": F.var_pop(y) * n, "xy": F.covar_pop(x, y) * n}
    if m.kind == "approx_distinct":
        return {"sketch": F.hll_sketch_agg(F.col(m.columns[0]).cast("string"))}
    return {"sketch": F.kll_sketch_agg_double(x, F.lit(KLL_SIZE))}


def _centred(part: Column, n: Column, *means: tuple[Column, Column]) -> Column:
    """Deviations around the common means from those around each day's own."""
    return F.sum(part + n * reduce(lambda a, b: a * b, [own - common for own, common in means]))


def _merged(m: Metric, part) -> tuple[dict[str, Column], Column]:
    """Common means that the merge needs first, by name, and the metric from all days' parts."""
    total = lambda name: F.sum(part(name))
    if m.kind == "size":
        return {}, total("n").cast("double")
    if m.kind in RATIOS:
        return {}, ratio(total("good"), total("n"))
    if m.kind in ("min", "max", "sum"):
        return {}, {"min": F.min, "max": F.max, "sum": F.sum}[m.kind](part("x"))
    if m.kind == "approx_distinct":
        return {}, F.hll_sketch_estimate(F.hll_union_agg(part("sketch"))).cast("double")
    if m.kind == "approx_quantile":
        at = F.lit(float(m.argument) if m.argument is not None else 0.5)
        return {}, F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(part("sketch")), at)
    own = Window.partitionBy("_group")
    mean = lambda name: F.try_divide(F.sum(part(name) * part("n")).over(own), F.sum(part("n")).over(own))
    if m.kind == "mean":
        return {}, F.try_divide(F.sum(part("x") * part("n")), total("n").cast("double"))
    x, n = (part("x"), part("mean_x")), part("n")
    if m.kind == "stddev":
        return {"mean_x": mean("x")}, F.sqrt(F.try_divide(_centred(part("xx"), n, x, x), total("n").cast("double")))
    y = (part("y"), part("mean_y"))
    spread = F.sqrt(_centred(part("xx"), n, x, x)) * F.sqrt(_centred(part("yy"), n, y, y))
    return {"mean_x": mean("x"), "mean_y": mean("y")}, F.try_divide(_centred(part("xy"), n, x, y), spread)


def _folder(store: str, kind: str, metrics: list[Metric]) -> str:
    """States of other metrics lie elsewhere, so a changed suite starts anew."""
    return f"{store.rstrip('/')}/{kind}-{hashlib.sha256(repr(metrics).encode()).hexdigest()[:16]}"


def stored_days(spark: SparkSession, folder: str) -> set[dt.date]:
    return {dt.date.fromisoformat(f.name.removeprefix("day=")) for f in list_folder(spark, folder) if f.name.startswith("day=")}


def daily_metrics(
    data: DataFrame, metrics: list[Metric], store: str, day_col: str, days: Iterable[dt.date] | None = None, group: str = "channel",
) -> DataFrame:
    """Like ``compute_metrics``, but only rows of days that ``store`` lacks are read, and those of ``days``.

    Name there the days whose rows changed, so that they replace their earlier
    states. Rows without a day do not count.
    """
    spark = data.sparkSession
    # One value per day of the calendar; a table partitioned by day has them in its folders' names.
    there = {r[0] for r in data.select(F.col(day_col).cast("date")).distinct().collect() if r[0] is not None}
    scan = [m for m in dict.fromkeys(metrics) if m.kind in SCAN_KINDS]
    sets = sorted({m.columns for m in metrics if m.kind in FREQUENCY_KINDS and m.columns})
    found = []

    def new_rows(folder: str) -> DataFrame | None:
        known, named = stored_days(spark, folder), set(days or ())
        wanted = (there - known) | (there & named)
        for gone in (named & known) - there:
            replace_partition(spark.read.parquet(folder).drop("day").limit(0), folder, "day", gone.isoformat())
        if not wanted:
            return None
        return data.where(F.col(day_col).isin(sorted(wanted))).withColumn("day", F.col(day_col).cast("date"))

    if scan:
        folder, parts = _folder(store, "scan", scan), [_parts(m) for m in scan]
        if (rows := new_rows(folder)) is not None:
            states = [c.alias(f"m{i}_{name}") for i, of in enumerate(parts) for name, c in of.items()]
            replace_partitions(rows.groupBy(F.col(group).alias("_group"), "day").agg(*states), folder, ["day"])
        held = spark.read.parquet(folder) if exists(spark, folder) and stored_days(spark, folder) else None
        if held is not None:
            merged = [_merged(m, lambda name, i=i: F.col(f"m{i}_{name}")) for i, m in enumerate(scan)]
            held = held.withColumns({f"m{i}_{name}": c for i, (means, _) in enumerate(merged) for name, c in means.items()})
            row = held.groupBy("_group").agg(*[value.alias(f"m{i}") for i, (_, value) in enumerate(merged)])
            wanted = [F.struct(F.lit(i).alias("metric_id"), F.col(f"m{scan.index(m)}").cast("double").alias("metric"))
                      for i, m in enumerate(metrics) if m in scan]
            found.append(row.select(F.col("_group").alias(group), F.inline(F.array(*wanted))))
    if sets:
        folder = _folder(store, "keys", [Metric("keys", s) for s in sets])
        if (rows := new_rows(folder)) is not None:
            keys = F.array(*[F.struct(F.lit(i).alias("key_set"), F.to_json(F.struct(*s)).alias("key")) for i, s in enumerate(sets)])
            counts = rows.select(F.col(group).alias("_group"), "day", F.inline(keys)).groupBy("_group", "day", "key_set", "key")
            replace_partitions(counts.agg(F.count(F.lit(1)).alias("n")), folder, ["day"])
        if exists(spark, folder) and stored_days(spark, folder):
            totals = spark.read.parquet(folder).groupBy("_group", "key_set", "key").agg(F.sum("n").alias("n"))
            per_set = totals.groupBy("_group", "key_set").agg(*[frequency_expression(k).cast("double").alias(k) for k in sorted(FREQUENCY_KINDS)])
            wanted = F.array(*[
                F.struct(F.lit(i).alias("metric_id"), F.lit(sets.index(m.columns)).alias("of"), F.col(m.kind).alias("metric"))
                for i, m in enumerate(metrics) if m.kind in FREQUENCY_KINDS and m.columns
            ])
            found.append(per_set.select(F.col("_group").alias(group), "key_set", F.inline(wanted)).where("of = key_set").select(group, "metric_id", "metric"))
    if not found:
        return spark.createDataFrame([], f"{group} string, metric_id int, metric double")
    return reduce(DataFrame.unionByName, found)
