"""The action ingest as a stream of the vendor's archives.

Two streams run one after the other, each with a checkpoint of its own. The
first takes every arriving archive once: it skips files the archive log already
holds, unpacks and parses the archives, stores members, malformed lines and
valid rows in one partition per delivered file, and logs the archives read.
An archive with a damaged member stages nothing and is not logged.

The second takes the rows staged since its last run. Its state holds the latest
row of each action id so far (by the file's modified time, its name, the
member's place and the line), so a batch reads no earlier rows, and an older
file that arrives late changes nothing that a newer one set. The rows that
the state puts out are upserted into the main table. Each step is idempotent,
so a repeated batch changes nothing.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.functions.paths import basename, name_matches
from admill.operators.actions import ACTION_COLUMNS, ACTION_DDL, latest_per_key, parsed_lines
from admill.plans.action_ingest import IngestLayout, read_archive_log, record_archived, store_members, store_rejects
from admill.session import cut_lineage
from admill.sinks import dated
from admill.sinks.tables import make_folder, replace_partitions
from admill.sources.archives import member_pieces, undamaged
from admill.sources.drops import ACTION_ARCHIVE_PATTERN, ANY_AGE, FILE_KEY, pending_files
from admill.streaming.drop_source import stream_drop_folder

BINARY_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"
# What orders the deliveries of one action.
ORIGIN = ["received_at", "archive", "place", "line_no"]
STREAMED_DDL = f"{ACTION_DDL}, archive string, place int, line_no int, delivery string"


def stage_batch(files: DataFrame, layout: IngestLayout, archived_at: dt.datetime | None = None) -> None:
    """One micro-batch of arrived files (name, length, modified, content): all but the main table."""
    spark = files.sparkSession
    pending = cut_lineage(pending_files(files, read_archive_log(spark, layout)))
    if pending.isEmpty():
        return
    pieces = cut_lineage(member_pieces(pending))
    store_members(spark, pieces, layout)
    lines = cut_lineage(parsed_lines(undamaged(pieces), keep=["received_at", "place", "delivery"]))
    store_rejects(lines, layout)
    rows = lines.where("valid").select(*ACTION_COLUMNS, *ORIGIN[1:], "delivery")
    replace_partitions(rows, layout.streamed, ["delivery"])
    record_archived(spark, pending.drop("content"), pieces, layout, archived_at)


def upsert_latest(spark: SparkSession, layout: IngestLayout, checkpoint_dir: str) -> None:
    """Takes the rows staged since the last run into the main table, the latest delivery of an action winning."""
    make_folder(spark, layout.streamed)
    rows = spark.readStream.schema(STREAMED_DDL).option("maxFileAge", ANY_AGE).parquet(layout.streamed).drop("delivery")

    def upsert(latest: DataFrame, batch_id: int) -> None:
        dated.upsert(latest.sparkSession, cut_lineage(latest.select(*ACTION_COLUMNS)), layout.main, ACTION_DDL)

    latest_per_key(rows, ORIGIN).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        upsert).trigger(availableNow=True).start().awaitTermination()


def stream_files(
    spark: SparkSession,
    files: DataFrame,
    layout: IngestLayout,
    checkpoint_dir: str,
    pattern: str = ACTION_ARCHIVE_PATTERN,
    archived_at: dt.datetime | None = None,
) -> DataFrame:
    """Process what has arrived on a stream of files since the last run, then stop; return the main table.

    ``files`` is any streaming DataFrame with name, length, modified and
    content, such as a table that deliveries are appended to.
    """
    query = (
        files.where(name_matches(F.col("name"), pattern)).select(*FILE_KEY, "content")
        .writeStream.option("checkpointLocation", f"{checkpoint_dir}/files")
        .foreachBatch(lambda batch, batch_id: stage_batch(batch, layout, archived_at))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    upsert_latest(spark, layout, f"{checkpoint_dir}/actions")
    return dated.read(spark, layout.main, ACTION_DDL)


def stream_action_ingest(
    spark: SparkSession,
    drop_folder: str,
    layout: IngestLayout,
    checkpoint_dir: str,
    pattern: str = ACTION_ARCHIVE_PATTERN,
    archive_dir: str | None = None,
    archived_at: dt.datetime | None = None,
) -> DataFrame:
    """``stream_files`` over a drop folder, where a changed file counts as a new delivery, also under its old path.

    With ``archive_dir``, Spark's own file source moves processed files there;
    it does so when the following batch runs, so a file leaves the drop folder
    one batch after it was ingested. That source knows files by path, so a
    file delivered again then needs a path of its own.
    """
    if archive_dir is None:
        files = stream_drop_folder(spark, drop_folder, f"{checkpoint_dir}/listings", pattern)
        return stream_files(spark, files, layout, checkpoint_dir, pattern, archived_at)
    reader = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_DDL).option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True).option("maxFileAge", ANY_AGE)
        .option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    )
    files = reader.load(drop_folder).select(
        basename(F.col("path")).alias("name"), "length", F.col("modificationTime").alias("modified"), "content",
    )
    return stream_files(spark, files, layout, checkpoint_dir, pattern, archived_at)
