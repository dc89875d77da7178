"""Constraint metrics per group (an advertising channel), computed in few passes.

Scan metrics (size, completeness, compliance, pattern, type consistency,
summary statistics, correlation, approximate distinct counts and quantiles)
of every requested constraint are evaluated together in one grouped
aggregation, so the data is scanned once. Frequency metrics (uniqueness,
distinctness, distinct counts, entropy) need the count of every key value;
one grouping-sets pass builds the frequency table of every key set at once
and all their metrics are read from it. Both aggregate map-side before
shuffling, so a channel holding most rows does not overload one task.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.functions.numbers import NUMERIC_TEXT_PATTERN

SCAN_KINDS = {
    "size", "completeness", "compliance", "pattern", "type_consistency",
    "min", "max", "sum", "mean", "stddev", "correlation", "approx_distinct", "approx_quantile",
}
FREQUENCY_KINDS = {"uniqueness", "distinctness", "count_distinct", "entropy"}

# Text patterns for type_consistency by target type.
TYPE_PATTERNS = {
    "double": NUMERIC_TEXT_PATTERN,
    "float": NUMERIC_TEXT_PATTERN,
    "decimal": r"^[+-]?(\d+(\.\d*)?|\.\d+)$",
    "integer": r"^[+-]?\d+$",
    "int": r"^[+-]?\d+$",
    "long": r"^[+-]?\d+$",
    "bigint": r"^[+-]?\d+$",
    "boolean": r"^(?i)(true|false)$",
}
APPROX_DISTINCT_RSD = 0.03
QUANTILE_ACCURACY = 10000


@dataclass(frozen=True)
class Metric:
    kind: str
    columns: tuple[str, ...] = ()
    argument: str | None = None

    @property
    def known(self) -> bool:
        return self.kind in SCAN_KINDS or self.kind in FREQUENCY_KINDS


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def numeric(name: str) -> Column:
    return F.col(name).cast("double")


def _has_type(m: Metric) -> Column:
    """Whether the column's text reads as the type that the argument names; null for a null."""
    pattern = TYPE_PATTERNS.get((m.argument or "double").lower(), NUMERIC_TEXT_PATTERN)
    return F.regexp_replace(F.col(m.columns[0]).cast("string"), r"^\s+|\s+$", "").rlike(pattern)


def row_fault(m: Metric) -> Column | None:
    """Whether one row by itself counts against the constraint; None for kinds that do not judge single rows."""
    if m.kind == "completeness":
        return F.col(m.columns[0]).isNull()
    if m.kind == "compliance":
        return ~F.coalesce(F.expr(m.argument), F.lit(False))
    if m.kind == "pattern":
        return ~F.coalesce(F.col(m.columns[0]).rlike(m.argument), F.lit(False))
    if m.kind == "type_consistency":
        return ~_has_type(m)
    return None


def scan_expression(m: Metric) -> Column:
    """The aggregate expression of a scan metric (null for an unusable spec)."""
    rows = F.count(F.lit(1))
    c = m.columns
    first = F.col(c[0]) if c else None
    k = m.kind
    if k == "size":
        return rows.cast("double")
    if k == "compliance":
        if not m.argument:
            return F.lit(None).cast("double")
        return ratio(F.count_if(F.coalesce(F.expr(m.argument), F.lit(False))), rows)
    if first is None:
        return F.lit(None).cast("double")
    if k == "completeness":
        return ratio(F.count(first), rows)
    if k == "pattern":
        return ratio(F.count_if(first.rlike(m.argument)), rows)
    if k == "type_consistency":
        return ratio(F.count_if(_has_type(m)), F.count(first))
    if k == "min":
        return F.min(numeric(c[0]))
    if k == "max":
        return F.max(numeric(c[0]))
    if k == "sum":
        return F.sum(numeric(c[0]))
    if k == "mean":
        return F.avg(numeric(c[0]))
    if k == "stddev":
        return F.stddev_pop(numeric(c[0]))
    if k == "correlation" and len(c) >= 2:
        r = F.corr(numeric(c[0]), numeric(c[1]))
        return F.when(~F.isnan(r), r)
    if k == "approx_distinct":
        return F.approx_count_distinct(first, rsd=APPROX_DISTINCT_RSD).cast("double")
    if k == "approx_quantile":
        q = float(m.argument) if m.argument is not None else 0.5
        return F.percentile_approx(numeric(c[0]), q, QUANTILE_ACCURACY).cast("double")
    return F.lit(None).cast("double")


def frequency_expression(kind: str) -> Column:
    """Aggregate over a frequency table with one row per key value and its count ``n``."""
    n = F.col("n")
    total = F.sum(n)
    if kind == "uniqueness":
        return ratio(F.sum(F.when(n == 1, n).otherwise(0)), total)
    if kind == "distinctness":
        return ratio(F.count(F.lit(1)), total)
    if kind == "count_distinct":
        return F.count(F.lit(1)).cast("double")
    if kind == "entropy":
        return F.log(total.cast("double")) - ratio(F.sum(n * F.log(n.cast("double"))), total)
    raise ValueError(kind)


def _frequency_metrics(df: DataFrame, items: list[tuple[int, Metric]], group: str) -> DataFrame:
    """All frequency metrics from one pass: a grouping-sets aggregation counts every
    key value of every requested key set at once, and a second aggregation per
    (group, key set) derives uniqueness, distinctness, distinct count and entropy."""
    spark = df.sparkSession
    key_sets = sorted({tuple(m.columns) for _, m in items})
    cols = [group] + sorted({c for k in key_sets for c in k})

    def gid(keys: tuple[str, ...]) -> int:
        chosen = {group, *keys}
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in chosen)

    counts = df.groupingSets([[group, *k] for k in key_sets], *cols).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")
    )
    per_set = counts.groupBy(group, "_gid").agg(
        *[frequency_expression(kind).alias(kind) for kind in sorted(FREQUENCY_KINDS)]
    )
    wanted = spark.createDataFrame(
        [(i, gid(tuple(m.columns)), m.kind) for i, m in items], "metric_id int, _gid bigint, _kind string"
    )
    value = F.lit(None).cast("double")
    for kind in sorted(FREQUENCY_KINDS):
        value = F.when(F.col("_kind") == kind, F.col(kind).cast("double")).otherwise(value)
    return per_set.join(F.broadcast(wanted), "_gid").select(group, "metric_id", value.alias("metric"))


def compute_metrics(df: DataFrame, metrics: list[Metric], group: str = "channel") -> DataFrame:
    """One row per group and metric: (group, metric_id, metric), metric_id being the list index.

    Unknown kinds give no row (callers treat a missing metric as null).
    """
    parts: list[DataFrame] = []
    scan = [(i, m) for i, m in enumerate(metrics) if m.kind in SCAN_KINDS]
    if scan:
        agg = df.groupBy(group).agg(*[scan_expression(m).alias(f"m{i}") for i, m in scan])
        parts.append(
            agg.select(
                group,
                F.inline(F.array(*[
                    F.struct(F.lit(i).alias("metric_id"), F.col(f"m{i}").cast("double").alias("metric"))
                    for i, _ in scan
                ])),
            )
        )
    freq = [(i, m) for i, m in enumerate(metrics) if m.kind in FREQUENCY_KINDS and m.columns]
    if freq:
        parts.append(_frequency_metrics(df, freq, group))
    if not parts:
        spark = df.sparkSession
        return spark.createDataFrame([], f"{group} string, metric_id int, metric double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labelled(spark: SparkSession, metric_rows: DataFrame, labels: list[tuple], schema: str) -> DataFrame:
    """Attach per-metric labels (the list index is the metric_id) to metric rows.

    The label table has one row per requested metric, so its size is fixed by
    the request, not by the data, and it is broadcast.
    """
    table = spark.createDataFrame([(i, *lab) for i, lab in enumerate(labels)], f"metric_id int, {schema}")
    return metric_rows.join(F.broadcast(table), "metric_id")
