"""Check suites: one JSON document per channel, the file stem naming the channel."""
from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.functions.paths import basename, stem
from admill.sinks.files import commit_single_file, exists

SUITE_SCHEMA = (
    "check string, level string, constraints array<struct<name: string, kind: string, "
    "columns: array<string>, argument: string, min: double, max: double>>"
)
CONSTRAINT_COLUMNS = ["channel", "check", "level", "ordinal", "name", "kind", "columns", "argument", "min", "max"]


def read_suite_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Suite files under a folder as (suite_key, body), one row per whole file."""
    return (
        spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("suite_key"), F.col("value").alias("body"))
    )


def parse_suites(suites: DataFrame) -> DataFrame:
    """One row per constraint of each suite, whatever the JSON layout.

    The channel is the base name of ``suite_key`` up to its first dot. A body
    that is not valid JSON yields no constraints but keeps its channel
    visible through ``suite_channels``.
    """
    parsed = suites.select(
        stem(basename(F.col("suite_key"))).alias("channel"),
        F.from_json("body", SUITE_SCHEMA, {"mode": "PERMISSIVE"}).alias("suite"),
    )
    return parsed.select(
        "channel",
        F.col("suite.check").alias("check"),
        F.col("suite.level").alias("level"),
        F.posexplode(F.col("suite.constraints")).alias("pos", "c"),
    ).select(
        "channel", "check", "level",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("c.name").alias("name"),
        F.col("c.kind").alias("kind"),
        F.coalesce(F.col("c.columns"), F.array().cast("array<string>")).alias("columns"),
        F.col("c.argument").alias("argument"),
        F.col("c.min").alias("min"),
        F.col("c.max").alias("max"),
    )


def suite_channels(suites: DataFrame) -> DataFrame:
    """Every channel that has a suite file, parsable or not."""
    return suites.select(stem(basename(F.col("suite_key"))).alias("channel")).distinct()


def write_suites(spark: SparkSession, suggestions: DataFrame, folder: str, check: str = "draft", level: str = "Warning") -> list[str]:
    """Write one suite file per channel without one, ``<folder>/<channel>/<channel>.json``; existing suites stay as they are.

    Returns the new files. A suite's size does not grow with the data. A
    channel whose name has a dot or a slash raises an error, since a file
    could not name it.
    """
    have = {r.channel for r in suite_channels(read_suite_files(spark, folder)).collect()} if exists(spark, folder) else set()
    suites: dict[str, list[dict]] = {}
    for r in suggestions.orderBy("channel", "column_name", "kind").collect():
        suites.setdefault(r.channel, []).append({
            "name": f"{r.column_name} {r.kind}", "kind": r.kind, "columns": [r.column_name], "argument": r.argument,
            "min": r["min"], "max": None,
        })
    written = []
    for channel in sorted(suites.keys() - have):
        if not channel or "." in channel or "/" in channel:
            raise ValueError(f"no suite file can be named after the channel {channel!r}")
        body = json.dumps({"check": check, "level": level, "constraints": suites[channel]})
        home = f"{folder.rstrip('/')}/{channel}"
        spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("errorifexists").text(home)
        written.append(commit_single_file(spark, home, f"{channel}.json"))
    return written
