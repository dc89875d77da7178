"""The partner upload file: three preamble lines, then one CSV line per sent row."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.functions.csvtext import csv_line
from admill.operators.feed import UPLOAD_COLUMNS
from admill.operators.sequence import number_rows
from admill.sinks.files import commit_single_file

# Date format announcement the partner expects on the third line.
DATE_FORMAT_LINE = "&DATEFMT=MM/DD/YYYY"


def preamble(cid: str | int, subid: str | int) -> list[str]:
    return [f"&CID={cid}", f"&SUBID={subid}", DATE_FORMAT_LINE]


def upload_lines(upload: DataFrame) -> DataFrame:
    """One CSV line per upload row, fields in upload order, no header."""
    return upload.select(csv_line(*[F.col(c) for c in UPLOAD_COLUMNS]).alias("line"))


def partner_file_lines(spark: SparkSession, upload: DataFrame, cid, subid) -> DataFrame:
    """The file's lines numbered from 1: the preamble, then data lines in code-point order."""
    head = spark.createDataFrame(
        list(enumerate(preamble(cid, subid), start=1)), "line_no int, line string"
    )
    body = number_rows(upload_lines(upload), ["line"], name="line_no", start=len(preamble(cid, subid)) + 1)
    return head.unionByName(body.select(F.col("line_no").cast("int"), "line"))


def _ordered_lines(spark: SparkSession, upload: DataFrame, head: list[str]) -> DataFrame:
    """The file's lines in one partition: one file needs one writer, which sorts them (and spills if need be)."""
    pre = spark.createDataFrame(
        [(0, i, line) for i, line in enumerate(head)], "_grp int, _ord int, line string"
    )
    body = upload_lines(upload).select(F.lit(1).alias("_grp"), F.lit(0).alias("_ord"), "line")
    return pre.unionByName(body).repartition(1).sortWithinPartitions("_grp", "_ord", "line").select("line")


def write_lines_file(spark: SparkSession, upload: DataFrame, folder: str, head: list[str]) -> None:
    """Write the lines as the single text file of ``folder``, replacing what it held."""
    _ordered_lines(spark, upload, head).write.mode("overwrite").option("lineSep", "\n").text(folder)


def write_partner_file(spark: SparkSession, upload: DataFrame, folder: str, file_name: str, cid, subid) -> str:
    """Leave ``folder/file_name`` as the folder's only file: no marker, no part or checksum file."""
    write_lines_file(spark, upload, folder, preamble(cid, subid))
    return commit_single_file(spark, folder, file_name)


def write_single_csv(spark: SparkSession, upload: DataFrame, folder: str) -> None:
    """One headerless CSV data file of the rows, in any order, replacing the folder."""
    upload_lines(upload).repartition(1).write.mode("overwrite").option("lineSep", "\n").text(folder)
