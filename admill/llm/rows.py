"""Row keys: documents are told apart by row, so that repeated ids need no special care."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admill.session import scratch_dir

ROW_KEY = "_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number that differs in every row.

    The number holds for one use of the result only: how Spark cuts files
    depends on the cores at hand, so another job may number the rows anew. Where
    several jobs have to agree on it, take ``stored_with_keys``. A table that
    already has the key keeps it.
    """
    return docs if ROW_KEY in docs.columns else docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def stored_with_keys(docs: DataFrame) -> DataFrame:
    """``keyed`` documents written to the shared checkpoint folder, so that every later job sees the same keys."""
    folder = scratch_dir(docs.sparkSession, "rows")
    keyed(docs).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of a keyed table whose key is in ``keys``, without the key."""
    return docs.join(keys.select(ROW_KEY), ROW_KEY, "left_semi").drop(ROW_KEY)


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of a keyed table whose key is not in ``keys``, without the key."""
    return docs.join(keys.select(ROW_KEY), ROW_KEY, "left_anti").drop(ROW_KEY)
