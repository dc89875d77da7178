"""Date-partitioned tables: merging late rows, flat exports, mirrors, manifests, backfills."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.session import cut_lineage
from admill.sinks.files import exists
from admill.sinks.tables import replace_partition, replace_partitions


def spread(df: DataFrame, date_col: str, key: str | None) -> DataFrame:
    """Range-partition by date and key before a partitioned write: each task writes
    few date folders, and a date holding most rows is split over several tasks."""
    return df.repartitionByRange(F.col(date_col), F.col(key)) if key else df


def read_partitioned(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """A partitioned folder with its partition column as an ordinary column, in ``columns`` order."""
    return spark.read.parquet(root).select(*columns)


def merge_into_mart(
    spark: SparkSession, new_rows: DataFrame, mart_dir: str, columns: list[str],
    date_col: str = "action_date", key: str = "action_id",
) -> None:
    """Rewrite only the dates present among ``new_rows``.

    Each affected date becomes its stored rows whose key is not among the new
    rows (repeats kept) plus the new rows of that date; late rows thus join
    their own earlier date without erasing it, and other dates are not
    touched. The merged rows are checkpointed to the shared checkpoint folder
    first, so the overwrite does not read the partitions it replaces.
    """
    new_rows = new_rows.select(*columns)
    if exists(spark, mart_dir):
        dates = [r[0] for r in new_rows.select(date_col).distinct().collect()]
        stored = read_partitioned(spark, mart_dir, columns).where(F.col(date_col).isin(dates))
        kept = stored.join(new_rows.select(key).distinct(), key, "left_anti").select(*columns)
        merged = cut_lineage(kept.unionByName(new_rows))
    else:
        merged = new_rows
    replace_partitions(spread(merged, date_col, key), mart_dir, [date_col])


def export_flat(spark: SparkSession, mart_dir: str, export_dir: str, columns: list[str]) -> DataFrame:
    """Rewrite a partitioned table as flat Parquet, the partition column kept as a column."""
    read_partitioned(spark, mart_dir, columns).write.mode("overwrite").parquet(export_dir)
    return spark.read.parquet(export_dir)


def mirror(spark: SparkSession, source_dir: str, dest_dir: str) -> DataFrame:
    """Replace the destination with an exact copy; no stale file survives."""
    spark.read.parquet(source_dir).write.mode("overwrite").parquet(dest_dir)
    return spark.read.parquet(dest_dir)


def publish_manifest(
    spark: SparkSession, table: DataFrame, table_name: str, run_date: dt.date, root: str
) -> DataFrame:
    """Write ``<root>/<table>/<yyyy>/<MM>/<dd>/`` holding the table's row count; the
    committer's ``_SUCCESS`` marks it complete."""
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    path = f"{root.rstrip('/')}/{table_name}/{d:%Y}/{d:%m}/{d:%d}"
    table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), F.lit(f"{d:%Y}").alias("year"), F.lit(f"{d:%m}").alias("month"),
        F.lit(f"{d:%d}").alias("day"), F.col("row_count").cast("bigint"),
    ).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def backfill_range(
    spark: SparkSession, source: DataFrame, target_dir: str, date_col: str,
    start: dt.date, end: dt.date, columns: list[str], key: str | None = None,
) -> DataFrame:
    """Replace every target partition in [start, end) with the source rows of that date.

    Dates of the range without source rows end up empty; partitions outside
    the range are untouched. Rerunning gives the same rows. Returns the
    target's rows inside the range.
    """
    inside = (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))
    rows = source.where(inside).select(*columns)
    stored = spark.read.schema(rows.schema)
    if exists(spark, target_dir):
        held = stored.parquet(target_dir).where(inside).select(date_col).distinct()
        for (stale,) in held.join(rows.select(date_col).distinct(), date_col, "left_anti").collect():
            replace_partition(rows.limit(0), target_dir, date_col, stale.isoformat())
    replace_partitions(spread(rows, date_col, key), target_dir, [date_col])
    return stored.parquet(target_dir).select(*columns).where(inside)


def replace_changed(spark: SparkSession, report: DataFrame, root: str, column: str) -> DataFrame:
    """Store a recomputed report partitioned by ``column``, rewriting only the partitions whose rows differ.

    The values of ``column`` that changed reach the driver, so it has to be a
    date or another column of few values.
    """
    report = cut_lineage(report)
    stored = spark.read.schema(report.schema)
    if not exists(spark, root):
        replace_partitions(report, root, [column])
        return stored.parquet(root).select(*report.columns)
    held = stored.parquet(root).select(*report.columns)
    differing = report.exceptAll(held).unionAll(held.exceptAll(report)).select(column).distinct()
    changed = [r[0] for r in differing.collect()]
    kept = {r[0] for r in report.where(F.col(column).isin(changed)).select(column).distinct().collect()}
    for value in set(changed) - kept:
        replace_partition(report.limit(0), root, column, str(value))
    replace_partitions(report.where(F.col(column).isin(changed)), root, [column])
    return stored.parquet(root).select(*report.columns)
