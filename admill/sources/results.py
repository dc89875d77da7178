"""Stored check results: Parquet files below a results root, one folder per channel."""
from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.sinks.files import exists

STORED_RESULT_DDL = (
    "channel string, run_date date, check string, check_level string, constraint string, kind string, "
    "metric double, constraint_status string, constraint_message string"
)


def result_key_filter(key: Column, root: str, channels: Iterable[str] | None = None) -> Column:
    """Keys of result files to read: below ``root``, in a chosen channel's folder,
    ending '.parquet', with 'checks' in the part below the root (case-sensitive).

    Matching only below the root keeps a root whose own name mentions checks
    from selecting every file.
    """
    prefix = root if root.endswith("/") else root + "/"
    below = F.substring(key, len(prefix) + 1, 1 << 30)
    channel = F.substring_index(below, "/", 1)
    cond = key.startswith(prefix) & key.endswith(".parquet") & below.contains("checks")
    cond = cond & below.contains("/") & (channel != "")
    if channels is not None:
        cond = cond & channel.isin(list(channels))
    return cond


def scan_result_rows(results: DataFrame, root: str, channels: Iterable[str] | None = None) -> DataFrame:
    """Rows of a results table that carries the key of the file each row came from."""
    return results.where(result_key_filter(F.col("result_key"), root, channels))


def qualified(spark: SparkSession, path: str) -> str:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def _footer_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each Parquet file's columns and types as text, or the error that its footer gives."""
    for batch in batches:
        schemas, errors = [], []
        for content in batch.column("content"):
            try:
                schemas.append(" ".join(f"{f.name}:{f.type}" for f in pq.read_schema(io.BytesIO(content.as_py()))))
                errors.append(None)
            except (pa.ArrowException, OSError) as err:
                schemas.append(None)
                errors.append(str(err))
        yield pa.record_batch([batch.column("path"), pa.array(schemas, pa.string()), pa.array(errors, pa.string())], ["path", "schema", "error"])


def read_check_results(
    spark: SparkSession, root: str, channels: Iterable[str] | None = None, schema: str = STORED_RESULT_DDL
) -> DataFrame:
    """Read every selected result file below ``root``, at any depth.

    Files written over time may differ in columns and in number types. They are
    grouped by the schema in their footers and stacked by name: a missing
    column reads as null, and a column that is whole numbers in some files and
    double in others reads as double. Without any result file the result is
    empty, with the columns of ``schema``. A file that is no Parquet file raises
    an error, since taking it for no results would silence alerts.
    """
    columns = f"result_key string, {schema}"
    if not exists(spark, root):
        return spark.createDataFrame([], columns)
    base = qualified(spark, root).rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(base)
    chosen = files.where(result_key_filter(F.col("path"), base, channels)).select("path", "content")
    found = chosen.mapInArrow(_footer_schemas, "path string, schema string, error string").groupBy("schema").agg(
        F.sort_array(F.collect_list("path")).alias("paths"), F.first("error").alias("error")).collect()
    for group in found:
        if group.error is not None:
            raise ValueError(f"{len(group.paths)} unreadable result files, such as {group.paths[0]}: {group.error}")
    read = lambda paths: spark.read.parquet(*paths).withColumn("result_key", F.col("_metadata.file_path"))
    groups = [read(group.paths) for group in sorted(found, key=lambda g: g.paths[0])]
    return union_by_name([spark.createDataFrame([], columns), *groups]) if groups else spark.createDataFrame([], columns)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping repeats and filling missing columns with null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
