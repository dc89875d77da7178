"""Continuous partner feed: deliver unsent commissions as feed rows arrive.

The feed arrives as Parquet files; each micro-batch keeps rows with a valid
posting date on or after the floor, of listed publishers, whose order the
ledger has not recorded (a stream-static anti join; null order ids always
go), shaped as upload rows. The Parquet file sink and the checkpoint make
delivery exactly-once: a restart delivers only rows not delivered before,
and late rows are delivered whenever they arrive.
"""
from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from admill.operators.feed import unsent, upload_rows, with_posting_day
from admill.sources.drops import ANY_AGE


def unsent_feed_rows(feed: DataFrame, ledger: DataFrame, publishers: Iterable[int], floor) -> DataFrame:
    day = floor if isinstance(floor, dt.date) else dt.date.fromisoformat(floor)
    rows = with_posting_day(feed.where(F.col("publisher_cid").isin([int(p) for p in publishers]))).where(
        F.col("posting_day") >= F.lit(day)
    )
    return upload_rows(unsent(rows, ledger))


def stream_unsent_commissions(
    spark: SparkSession,
    source_dir: str,
    feed_schema: StructType | str,
    ledger: DataFrame,
    publishers: Iterable[int],
    floor,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every feed file that arrived since the last run, then stop; return all deliveries."""
    reader = spark.readStream.schema(feed_schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source_dir)
    query = (
        unsent_feed_rows(feed, ledger, publishers, floor)
        .writeStream.format("parquet").option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).outputMode("append").start()
    )
    query.awaitTermination()
    return spark.read.parquet(output_dir)
