"""Daily channel quality checks: evaluate suites, store results, build the alert digest.

Results are stored as Parquet under ``<outputs>/<channel>/checks/run_date=<d>/``;
storing a run again replaces only that channel's run folder. The digest is
built from this run's stored results read back, so it reflects what was
actually persisted.
"""
from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.session import cut_lineage
from admill.operators.checks import FAILURE, RESULT_COLUMNS, channel_digest, select_channels, verify_constraints
from admill.operators.daily_metrics import daily_metrics
from admill.operators.quality import compute_metrics
from admill.sources.results import STORED_RESULT_DDL, read_check_results
from admill.functions.paths import basename, stem
from admill.sources.suites import SUITE_SCHEMA, parse_suites


def _day(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)


def malformed_suites(suites: DataFrame) -> DataFrame:
    """One failing result row per suite body that is not a readable suite."""
    parsed = suites.select(
        stem(basename(F.col("suite_key"))).alias("channel"),
        F.from_json("body", SUITE_SCHEMA).alias("s"),
    )
    return parsed.where(F.col("s").isNull() | F.col("s.constraints").isNull()).select(
        "channel", F.col("s.check").alias("check"), F.col("s.level").alias("check_level"),
        F.lit("suite_readable").alias("constraint"), F.lit("suite").alias("kind"),
        F.lit(None).cast("double").alias("metric"), F.lit(FAILURE).alias("constraint_status"),
        F.lit("suite file is not a readable check suite").alias("constraint_message"),
    )


def evaluate_suites(
    suites: DataFrame, data: DataFrame, channels: Iterable[str] | None = None, measure: Callable = compute_metrics
) -> DataFrame:
    constraints = select_channels(parse_suites(suites), channels)
    results = verify_constraints(constraints, data, measure=measure).select(*RESULT_COLUMNS)
    return results.unionByName(select_channels(malformed_suites(suites), channels))


def store_results(results: DataFrame, outputs: str, run_date, channels: Iterable[str]) -> None:
    """Write each channel's rows of one run to its own run folder, replacing it."""
    day = _day(run_date).isoformat()
    stamped = results.withColumn("run_date", F.lit(_day(run_date)))
    cols = [c.split(" ")[0] for c in STORED_RESULT_DDL.split(", ")]
    for ch in channels:
        (
            stamped.where(F.col("channel") == ch).select(*cols)
            .write.mode("overwrite").parquet(f"{outputs.rstrip('/')}/{ch}/checks/run_date={day}")
        )


def run_channel_qc(
    spark: SparkSession,
    suites: DataFrame,
    data: DataFrame,
    outputs: str,
    run_date,
    channels: Iterable[str] | None = None,
    states: str | None = None,
    day_col: str = "delivery_date",
    changed_days: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Run every chosen channel's suite and return the per-channel failure digest.

    With a folder for ``states``, a run reads only days that no earlier run has
    read, and ``changed_days``, whose rows were restated since.
    """
    measure = compute_metrics if states is None else partial(daily_metrics, store=states, day_col=day_col, days=changed_days)
    suite_channels = select_channels(
        suites.select(stem(basename(F.col("suite_key"))).alias("channel")).distinct(), channels
    )
    chosen = sorted(r.channel for r in suite_channels.collect())
    # Evaluated once and checkpointed: each channel's write then reads the small result rows.
    results = cut_lineage(evaluate_suites(suites, data, chosen, measure))
    store_results(results, outputs, run_date, chosen)
    stored = read_check_results(spark, outputs, chosen, STORED_RESULT_DDL).where(
        F.col("run_date") == F.lit(_day(run_date))
    )
    return channel_digest(stored, suite_channels, _day(run_date))
