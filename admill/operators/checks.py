"""Evaluate check suites against channel data and summarise their outcomes."""
from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from admill.operators.quality import SCAN_KINDS, Metric, compute_metrics, row_fault, scan_expression

RESULT_COLUMNS = [
    "channel", "check", "check_level", "constraint", "kind", "metric", "constraint_status", "constraint_message",
]
FAILURE = "Failure"
SUCCESS = "Success"


def verify_constraints(
    constraints: DataFrame, data: DataFrame, channel_col: str = "channel", measure: Callable = compute_metrics
) -> DataFrame:
    """One metric and status per constraint, each evaluated on its own channel's rows.

    ``measure`` works out the metrics; ``daily_metrics`` with a store reads only new days.
    """
    return _judged(constraints, data, channel_col, measure).select(*RESULT_COLUMNS)


def _judged(constraints: DataFrame, data: DataFrame, channel_col: str, measure: Callable = compute_metrics) -> DataFrame:
    """The constraints' results together with their columns and argument.

    The constraint list is configuration of bounded size, so it is read on
    the driver to build aggregate expressions; identical specifications of
    different channels share one expression, and all scan metrics share one
    pass over the data. A metric that is null, or outside the inclusive
    bounds, is a Failure; an unknown kind gives a null metric.
    """
    spark = constraints.sparkSession
    rows = constraints.select("channel", "ordinal", "kind", "columns", "argument").collect()
    specs: dict[Metric, int] = {}
    keyed = []
    checked: dict[Metric, bool] = {}
    for r in rows:
        m = Metric(r.kind or "", tuple(r.columns or ()), r.argument)
        if m not in checked:
            checked[m] = m.known and usable(data, m)
        if checked[m]:
            specs.setdefault(m, len(specs))
            keyed.append((r.channel, r.ordinal, specs[m]))
    metrics = list(specs)
    owned: dict[str, set[int]] = {}
    for channel, _, metric_id in keyed:
        owned.setdefault(channel, set()).add(metric_id)
    values = spark.createDataFrame(
        _measured(data.withColumnRenamed(channel_col, "channel"), metrics, owned, measure), "channel string, metric_id int, metric double"
    )
    ids = spark.createDataFrame(keyed, "channel string, ordinal int, metric_id int")
    located = ids.join(values, ["channel", "metric_id"], "left").select("channel", "ordinal", "metric")
    joined = constraints.join(F.broadcast(located), ["channel", "ordinal"], "left")
    metric = F.when((F.col("kind") == "size") & F.col("metric").isNull() & F.col("ordinal").isNotNull(),
                    F.lit(0.0)).otherwise(F.col("metric"))
    joined = joined.withColumn("metric", metric)
    ok = (
        F.col("metric").isNotNull()
        & (F.col("min").isNull() | (F.col("metric") >= F.col("min")))
        & (F.col("max").isNull() | (F.col("metric") <= F.col("max")))
    )
    message = (
        F.when(F.col("metric").isNull(),
               F.concat(F.lit("no metric for kind "), F.coalesce(F.col("kind"), F.lit("null"))))
        .otherwise(F.concat(
            F.lit("metric "), F.col("metric").cast("string"), F.lit(" outside ["),
            F.coalesce(F.col("min").cast("string"), F.lit("-inf")), F.lit(", "),
            F.coalesce(F.col("max").cast("string"), F.lit("inf")), F.lit("]"),
        ))
    )
    return joined.select(
        "channel", "check", F.col("level").alias("check_level"), F.col("name").alias("constraint"), "kind",
        "metric",
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("constraint_status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(message).alias("constraint_message"),
        "columns", "argument",
    )


def _measured(data: DataFrame, metrics: list[Metric], owned: dict[str, set[int]], measure: Callable) -> list[tuple]:
    """(channel, metric_id, metric), one row per channel and constraint, so no more than the suites ask for.

    All metrics come from shared passes. Should one raise an error on some row,
    each channel is measured on its own rows, and where that fails too, each
    of its constraints alone; one that still fails has no metric.
    """
    def rows(of: DataFrame, ids: list[int], measure: Callable = compute_metrics) -> list[tuple] | None:
        try:
            found = measure(of, [metrics[i] for i in ids]).where(F.col("channel").isin(*owned)).collect()
        except (PySparkException, Py4JJavaError):
            return None
        return [(r.channel, ids[r.metric_id], r.metric) for r in found]

    if not metrics:
        return []
    together = rows(data, list(range(len(metrics))), measure)
    if together is not None:
        return together
    out = []
    for channel, ids in owned.items():
        own = data.where(F.col("channel") == channel)
        found = rows(own, sorted(ids))
        out += found if found is not None else [r for i in sorted(ids) for r in rows(own, [i]) or []]
    return out


def usable(data: DataFrame, m: Metric) -> bool:
    """Whether a constraint can be evaluated on the data: its columns exist and its
    predicate or argument analyses. An unusable one gets a null metric (a Failure)
    instead of failing every channel's run."""
    try:
        if m.kind in SCAN_KINDS:
            data.select(scan_expression(m)).schema
        else:
            data.select(*[F.col(c) for c in m.columns]).schema
        if m.kind == "approx_quantile" and m.argument is not None:
            float(m.argument)
        return True
    except (AnalysisException, ValueError):
        return False


def failed_constraints(results: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'Failure'; other spellings and null are not failures."""
    return results.where(F.col("constraint_status") == FAILURE)


def failed_constraint_rows(constraints: DataFrame, data: DataFrame) -> DataFrame:
    """The rows of ``data`` that count against each failed constraint of their channel, led by its name.

    Constraints without a metric and kinds that describe a whole channel give
    no rows. The failed constraints are configuration of bounded size; all
    that judge rows by themselves share one pass over the data. Repeated keys
    come from a grouping per set of key columns.
    """
    spark = data.sparkSession
    failed = failed_constraints(_judged(constraints, data, "channel")).where(F.col("metric").isNotNull()).collect()
    faults, keys = [], {}
    for r in failed:
        fault = row_fault(Metric(r.kind, tuple(r["columns"] or ()), r.argument))
        name = F.struct(F.lit(r.constraint).cast("string").alias("constraint"))
        if fault is not None:
            # Nested, so that a predicate is never evaluated on another channel's rows.
            faults.append(F.when(F.col("channel") == r.channel, F.when(fault, name)))
        elif r.kind == "uniqueness":
            keys.setdefault(tuple(r["columns"]), []).append((r.channel, r.constraint))
    out = data.where(F.lit(False)).select(F.lit(None).cast("string").alias("constraint"), *data.columns)
    if faults:
        found = data.select(F.explode(F.array_compact(F.array(*faults))).alias("_of"), *data.columns)
        out = out.unionAll(found.select("_of.constraint", *data.columns))
    for columns, named in keys.items():
        key = {f"_key{i}": c for i, c in enumerate(columns)}
        repeated = data.groupBy(F.col("channel").alias("_channel"), *[F.col(c).alias(k) for k, c in key.items()]).agg(
            F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        repeated = repeated.join(F.broadcast(spark.createDataFrame(named, "_channel string, constraint string")), "_channel")
        same = F.col("channel") == F.col("_channel")
        for k, c in key.items():
            same = same & F.col(c).eqNullSafe(F.col(k))
        out = out.unionAll(data.join(repeated, same).select("constraint", *data.columns))
    return out


def _failed_entries(failed: F.Column) -> F.Column:
    entry = F.struct(
        F.col("constraint").alias("constraint"), F.col("metric").alias("metric"),
        F.col("constraint_message").alias("constraint_message"),
    )
    return F.sort_array(F.collect_list(F.when(failed, entry)))


def failure_digest(results: DataFrame) -> DataFrame:
    """Per channel: result count, failure count and the failed constraints,
    sorted by constraint then metric (nulls first). The list holds only the
    failures of the run, which the suite bounds, not the data."""
    failed = F.coalesce(F.col("constraint_status") == FAILURE, F.lit(False))
    return results.groupBy("channel").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(failed).alias("failures"),
        _failed_entries(failed).alias("failed"),
    )


def channel_digest(results: DataFrame, channels: DataFrame, run_date) -> DataFrame:
    """The alert payload of one run: every suite channel, also when nothing failed."""
    failed = F.coalesce(F.col("constraint_status") == FAILURE, F.lit(False))
    per = results.groupBy("channel").agg(
        F.count(F.lit(1)).cast("int").alias("constraints"),
        F.count_if(failed).cast("int").alias("failures"),
        _failed_entries(failed).alias("failed"),
    )
    empty = F.array().cast("array<struct<constraint:string,metric:double,constraint_message:string>>")
    return channels.join(per, "channel", "left").select(
        "channel",
        F.lit(run_date).cast("date").alias("run_date"),
        F.coalesce(F.col("constraints"), F.lit(0)).alias("constraints"),
        F.coalesce(F.col("failures"), F.lit(0)).alias("failures"),
        F.coalesce(F.col("failed"), empty).alias("failed"),
    )


def metric_anomalies(results: DataFrame, high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Runs whose metric jumps above ``high`` times or falls below ``low`` times
    the previous run's, per channel and constraint (several rows of one run
    date are averaged first)."""
    from pyspark.sql import Window

    per_run = results.where(F.col("metric").isNotNull()).groupBy("channel", "constraint", "run_date").agg(
        F.avg("metric").alias("metric")
    )
    w = Window.partitionBy("channel", "constraint").orderBy("run_date")
    prev = per_run.withColumn("previous_metric", F.lag("metric").over(w))
    ratio = F.try_divide(F.col("metric"), F.col("previous_metric"))
    return prev.where(F.col("previous_metric").isNotNull() & (F.col("previous_metric") != 0)).select(
        "channel", "constraint", "run_date", "metric", "previous_metric", ratio.alias("ratio")
    ).where((F.col("ratio") > high) | (F.col("ratio") < low))


def select_channels(df: DataFrame, channels: Iterable[str] | None) -> DataFrame:
    return df if channels is None else df.where(F.col("channel").isin(list(channels)))
