"""Historical reloads of TV spots and actions into date-partitioned tables."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from admill.operators.actions import ACTION_COLUMNS
from admill.plans.history_load import SPOT_COLUMNS, HistoryTarget, backfill, run_history_load
from admill.session import prepare, scratch_dir
from admill.sources.tables import ACTION_HISTORY, TV_SPOTS, read_table

# The standard reload window: January 2021, end exclusive.
RANGE_START = dt.date(2021, 1, 1)
RANGE_END = dt.date(2021, 2, 1)


def _spots(spark: SparkSession, tables_dir: str, root: str) -> HistoryTarget:
    return HistoryTarget("tv_spots", read_table(spark, tables_dir, TV_SPOTS), f"{root}/tv_spots", "air_date",
                         SPOT_COLUMNS, "spot_id")


def _actions(spark: SparkSession, tables_dir: str, root: str) -> HistoryTarget:
    return HistoryTarget("action_history", read_table(spark, tables_dir, ACTION_HISTORY), f"{root}/action_history",
                         "action_date", ACTION_COLUMNS, "action_id")


def spot_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TV spot rows of the reload range in the air-date partitioned table (loaded twice: idempotent)."""
    prepare(spark)
    t = _spots(spark, tables_dir, scratch_dir(spark, "history"))
    backfill(spark, t, RANGE_START, RANGE_END)
    return backfill(spark, t, RANGE_START, RANGE_END)


def action_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows of the reload range in the action-date partitioned table (loaded twice: idempotent)."""
    prepare(spark)
    t = _actions(spark, tables_dir, scratch_dir(spark, "history"))
    backfill(spark, t, RANGE_START, RANGE_END)
    return backfill(spark, t, RANGE_START, RANGE_END)


def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly reload, spots then actions: rows per table and partition date after the load."""
    prepare(spark)
    root = scratch_dir(spark, "history")
    targets = [_spots(spark, tables_dir, root), _actions(spark, tables_dir, root)]
    return run_history_load(spark, targets, RANGE_START, RANGE_END)


SPOT_HISTORY_BACKFILL_SQL = """
    SELECT * FROM tv_spots WHERE air_date >= DATE '2021-01-01' AND air_date < DATE '2021-02-01'
"""
ACTION_HISTORY_BACKFILL_SQL = """
    SELECT * FROM action_history WHERE action_date >= DATE '2021-01-01' AND action_date < DATE '2021-02-01'
"""
HISTORY_LOAD_SQL = """
    SELECT 'tv_spots' AS table_name, air_date AS partition_date, count(*) AS rows FROM tv_spots
    WHERE air_date >= DATE '2021-01-01' AND air_date < DATE '2021-02-01' GROUP BY air_date
    UNION ALL
    SELECT 'action_history', action_date, count(*) FROM action_history
    WHERE action_date >= DATE '2021-01-01' AND action_date < DATE '2021-02-01' GROUP BY action_date
"""
