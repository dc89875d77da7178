"""Named input tables stored as one Parquet dataset per table under a root folder."""
from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMISSION_FEED = "commission_feed"
SENT_ORDERS = "sent_orders"
ACTION_DROPS = "action_drops"
ARCHIVED_FILES = "archived_files"
ACTION_HISTORY = "action_history"
TV_SPOTS = "tv_spots"
CHANNEL_DELIVERY = "channel_delivery"
CHECK_SUITES = "check_suites"
CHECK_RESULTS = "check_results"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def catalog_scan(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Read a table registered in the session catalog, optionally aliased."""
    df = spark.table(name)
    return df.alias(alias) if alias else df


def read_parquet_glob(spark: SparkSession, pattern: str, schema: str | None = None) -> DataFrame:
    """Read every Parquet file matching a path glob such as ``out/*.parquet``.

    The schema is taken from the files unless given. A glob that matches
    nothing reads as an empty table when a schema is given (Spark itself
    raises for an empty glob).
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(pattern)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
