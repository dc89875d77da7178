"""Tables replaced by writing a complete new version next to the old one.

Plain Parquet has no atomic replace. A table folder holds numbered versions
``v=00000001``, ``v=00000002``, ...; a version counts once its write
committed (Spark's ``_SUCCESS`` marker is present). Readers take the
highest committed version, so they see the old or the new table, never a
mix, and a writer may read the current version while writing the next.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admill.sinks.files import exists, list_folder

PREFIX = "v="


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for f in list_folder(spark, root):
        if f.is_dir and f.name.startswith(PREFIX) and exists(spark, f"{f.path}/_SUCCESS"):
            out.append(int(f.name[len(PREFIX):]))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{PREFIX}{versions[-1]:08d}" if versions else None


def read_current(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """The latest committed version, or an empty table with the declared columns."""
    path = current_path(spark, root)
    if path is None:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path)


def write_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version and return its folder."""
    versions = [
        int(f.name[len(PREFIX):]) for f in list_folder(spark, root) if f.is_dir and f.name.startswith(PREFIX)
    ]
    path = f"{root.rstrip('/')}/{PREFIX}{(max(versions) + 1 if versions else 1):08d}"
    df.write.mode("errorifexists").parquet(path)
    return path
