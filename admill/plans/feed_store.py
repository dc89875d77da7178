"""The commission feed as a store partitioned by typed posting day, so that dated runs read only their days."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.operators.feed import FEED_COLUMNS, with_posting_day
from admill.sinks.files import list_folder
from admill.sinks.mart import spread

FEED_DDL = (
    "ad_id string, website_id string, cid int, commission_usd_amt decimal(9,2), action_id string, sid string, "
    "order_id string, posting_date string, publisher_cid int, loaded_at timestamp"
)
STAMP = "%Y%m%dT%H%M%S%f"
FIRST, LAST = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


def _folder(start: dt.datetime, end: dt.datetime) -> str:
    return "load=" + "_".join(t.astimezone(dt.timezone.utc).strftime(STAMP).rjust(21, "0") for t in (start, end))


def load_feed_days(
    spark: SparkSession, feed: DataFrame, root: str, start: dt.datetime = FIRST, end: dt.datetime = LAST
) -> DataFrame:
    """Add the feed rows with ``loaded_at`` in [start, end) to the store, and return the whole store.

    A load has folders of its own, ``days/load=<range>/posting_day=<day>``. Late
    rows thus join their day without a rewrite of what it holds, and a rerun
    replaces its own rows only. A range that overlaps another load's raises an
    error. Rows without a valid posting date go to ``rejects`` unchanged.
    """
    name = _folder(start, end)
    first, last = name.removeprefix("load=").split("_")
    for other in list_folder(spark, f"{root}/days"):
        if other.name.startswith("load=") and other.name != name:
            since, until = other.name.removeprefix("load=").split("_")
            if first < until and since < last:
                raise ValueError(f"the range overlaps the earlier {other.name}")
    loaded = (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))
    rows = with_posting_day(feed.where(loaded).select(*FEED_COLUMNS))
    rows.where(F.col("posting_day").isNull()).drop("posting_day").write.mode("overwrite").parquet(f"{root}/rejects/{name}")
    dated = spread(rows.where(F.col("posting_day").isNotNull()), "posting_day", "action_id")
    dated.write.mode("overwrite").partitionBy("posting_day").parquet(f"{root}/days/{name}")
    return read_feed_days(spark, root)


def read_feed_days(spark: SparkSession, root: str) -> DataFrame:
    """The stored feed rows with their ``posting_day``; a filter on it reads only those days."""
    stored = spark.read.schema(f"{FEED_DDL}, load string, posting_day date").parquet(f"{root}/days")
    return stored.select(*FEED_COLUMNS, "posting_day")


def read_undated_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored feed rows without a valid posting date."""
    return spark.read.schema(f"{FEED_DDL}, load string").parquet(f"{root}/rejects").select(*FEED_COLUMNS)
