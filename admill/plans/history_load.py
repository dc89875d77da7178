"""Weekly historical reload: TV spot history first, then action history.

Each load replaces the date partitions of a range in its partitioned table
with the source rows of those dates, idempotently. The loads run in order
and stop at the first failure, leaving later loads unrun.
"""
from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.sinks.mart import backfill_range, read_partitioned

SPOT_COLUMNS = [
    "spot_id", "aired_ts", "network", "program", "creative_id", "daypart", "spot_length_s", "cost",
    "impressions", "market", "air_date", "loaded_at",
]


@dataclass(frozen=True)
class HistoryTarget:
    table_name: str
    source: DataFrame
    target_dir: str
    date_col: str
    columns: list[str]
    key: str


def _day(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)


def backfill(spark: SparkSession, t: HistoryTarget, start, end) -> DataFrame:
    return backfill_range(spark, t.source, t.target_dir, t.date_col, _day(start), _day(end), t.columns, t.key)


def run_history_load(spark: SparkSession, targets: list[HistoryTarget], start, end) -> DataFrame:
    """Load each target in order; return rows per (table, partition date) of the range after the load."""
    counts = []
    for t in targets:
        loaded = backfill(spark, t, start, end)
        counts.append(
            loaded.groupBy(F.col(t.date_col).alias("partition_date")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t.table_name).alias("table_name"), "partition_date", "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def partition_counts(spark: SparkSession, target_dir: str, date_col: str, columns: list[str]) -> DataFrame:
    return read_partitioned(spark, target_dir, columns).groupBy(date_col).count()
