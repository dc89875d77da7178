"""Check-suite runs and audits of stored check results."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.operators import checks as ops
from admill.operators.suggest import suggest_constraints
from admill.plans.channel_qc import evaluate_suites, run_channel_qc, store_results
from admill.session import cut_lineage, prepare, scratch_dir
from admill.sources.results import STORED_RESULT_DDL, read_check_results, scan_result_rows
from admill.sources.suites import parse_suites, write_suites
from admill.sources.tables import CHANNEL_DELIVERY, CHECK_RESULTS, CHECK_SUITES, read_table

# Where earlier runs stored their results, relative to the object store root.
RESULTS_ROOT = "qc/outputs/"
QC_RUN_DATE = dt.date(2021, 6, 1)
DIGEST_RUN_DATE = dt.date(2021, 5, 11)
RESULT_COLUMNS = [
    "result_key", "channel", "run_date", "check", "check_level", "constraint", "metric",
    "constraint_status", "constraint_message", "metric_version",
]


def check_suite_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every constraint of every channel suite, one row each, the channel taken from the suite file name."""
    prepare(spark)
    return parse_suites(read_table(spark, tables_dir, CHECK_SUITES))


def verify_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each suite constraint evaluated on its channel's delivery rows: metric, status and message."""
    prepare(spark)
    suites = read_table(spark, tables_dir, CHECK_SUITES)
    return ops.verify_constraints(parse_suites(suites), read_table(spark, tables_dir, CHANNEL_DELIVERY))


def failed_constraint_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery rows behind each failed constraint, for whoever has to correct them."""
    prepare(spark)
    suites = read_table(spark, tables_dir, CHECK_SUITES)
    return ops.failed_constraint_rows(parse_suites(suites), read_table(spark, tables_dir, CHANNEL_DELIVERY))


def draft_check_suites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first check suite for every channel, drafted from its delivery data and written as JSON files."""
    prepare(spark)
    suggestions = suggest_constraints(read_table(spark, tables_dir, CHANNEL_DELIVERY), "delivery_id")
    write_suites(spark, suggestions, scratch_dir(spark, "draft-suites"))
    return suggestions


def channel_qc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily check run: evaluate all suites, store the results, and return the per-channel failure digest."""
    prepare(spark)
    return run_channel_qc(
        spark, read_table(spark, tables_dir, CHECK_SUITES), read_table(spark, tables_dir, CHANNEL_DELIVERY),
        scratch_dir(spark, "qc-outputs"), QC_RUN_DATE,
    )


def check_results_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one run's results per channel and run date (twice, to show the run is replaced) and read everything back."""
    prepare(spark)
    suites = read_table(spark, tables_dir, CHECK_SUITES)
    results = cut_lineage(ops.verify_constraints(parse_suites(suites), read_table(spark, tables_dir, CHANNEL_DELIVERY)))
    outputs = scratch_dir(spark, "qc-store")
    channels = sorted(r.channel for r in parse_suites(suites).select("channel").distinct().collect())
    store_results(results, outputs, QC_RUN_DATE, channels)
    store_results(results, outputs, QC_RUN_DATE, channels)
    return read_check_results(spark, outputs, None, STORED_RESULT_DDL).drop("result_key")


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return scan_result_rows(read_table(spark, tables_dir, CHECK_RESULTS), RESULTS_ROOT).select(*RESULT_COLUMNS)


def check_results_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results of every channel whose file key lies below the results root, ends '.parquet' and mentions checks."""
    return _scanned(spark, tables_dir)


def failed_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results whose status is exactly 'Failure'."""
    return ops.failed_constraints(_scanned(spark, tables_dir))


def failure_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For one stored run date: per channel the result count, failure count and the failed constraints, sorted."""
    rows = _scanned(spark, tables_dir).where(F.col("run_date") == F.lit(DIGEST_RUN_DATE))
    return ops.failure_digest(rows)


def metric_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored metrics that rise above 1.5 times or fall below half of the previous run's value."""
    return ops.metric_anomalies(_scanned(spark, tables_dir))


# Reference SQL (DuckDB).
CHECK_SUITE_SCAN_SQL = """
    WITH s AS (SELECT split_part(regexp_extract(suite_key, '[^/]*$'), '.', 1) AS channel, CAST(body AS JSON) AS j
               FROM check_suites),
    c AS (SELECT channel, j, i, json_extract(j, '$.constraints[' || i || ']') AS e
          FROM s, range(CAST(json_array_length(j, '$.constraints') AS BIGINT)) t(i))
    SELECT channel, j->>'$.check' AS "check", j->>'$.level' AS level, CAST(i + 1 AS INTEGER) AS ordinal,
           e->>'$.name' AS name, e->>'$.kind' AS kind,
           coalesce(CAST(json_extract(e, '$.columns') AS VARCHAR[]), []) AS columns,
           e->>'$.argument' AS argument, CAST(e->>'$.min' AS DOUBLE) AS min, CAST(e->>'$.max' AS DOUBLE) AS max
    FROM c
"""
_SCAN = """
    SELECT * FROM check_results
    WHERE starts_with(result_key, 'qc/outputs/') AND ends_with(result_key, '.parquet')
      AND contains(substr(result_key, 12), 'checks')
      AND contains(substr(result_key, 12), '/') AND split_part(substr(result_key, 12), '/', 1) <> ''
"""
CHECK_RESULTS_SCAN_SQL = _SCAN
FAILED_CONSTRAINTS_SQL = f"SELECT * FROM ({_SCAN}) WHERE constraint_status = 'Failure'"
METRIC_ANOMALIES_SQL = f"""
    WITH r AS (SELECT channel, "constraint", run_date, avg(metric) AS metric FROM ({_SCAN})
               WHERE metric IS NOT NULL GROUP BY ALL),
    p AS (SELECT *, lag(metric) OVER (PARTITION BY channel, "constraint" ORDER BY run_date) AS previous_metric FROM r)
    SELECT channel, "constraint", run_date, metric, previous_metric, metric / previous_metric AS ratio
    FROM p WHERE previous_metric IS NOT NULL AND previous_metric <> 0
      AND (metric / previous_metric > 1.5 OR metric / previous_metric < 0.5)
"""
FAILURE_DIGEST_SQL = f"""
    SELECT channel, count(*) AS results, count(*) FILTER (WHERE constraint_status = 'Failure') AS failures,
           coalesce(list({{'constraint': "constraint", 'metric': metric, 'constraint_message': constraint_message}}
                         ORDER BY "constraint", metric NULLS FIRST, constraint_message NULLS FIRST)
                    FILTER (WHERE constraint_status = 'Failure'), []) AS failed
    FROM ({_SCAN}) WHERE run_date = DATE '2021-05-11' GROUP BY channel
"""
