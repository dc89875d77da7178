"""Ingest of the vendor's zipped TV-action files.

One run:

1. lists the drop folder and keeps matching files the archive log has not
   seen (by name, length and modified time); with none it writes nothing;
2. unpacks the archives into pieces of their members (a damaged archive gets
   an error row) and parses each line of the readable ones once;
3. fails, before writing any table, when an action id repeats among the
   new rows;
4. lands the pending files unchanged, with their SHA-256, in the raw table;
5. stores the members and the malformed lines, in one partition per delivered
   file, and notes which archive has each member's latest copy;
6. merges the new rows into the date-partitioned mart (late rows join their
   own dates), exports the mart flat and mirrors the export;
7. truncate-loads the staging table with the new rows and upserts it into
   the main table by action id, staging rows winning, writing only the dates
   that change;
8. publishes a dated manifest with the main table's row count;
9. last, appends the readable archives to the archive log.

Every step is idempotent, so a rerun after a stop adds nothing twice.
"""
from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.session import cut_lineage
from admill.operators.actions import ACTION_COLUMNS, ACTION_DDL, assert_unique_keys, parsed_lines
from admill.sinks import dated, versioned
from admill.sinks.files import exists
from admill.sinks.mart import export_flat, merge_into_mart, mirror, publish_manifest
from admill.sinks.tables import replace_partitions, truncate_load
from admill.sources.archives import PIECE_DDL, delivery_id, member_pieces, undamaged
from admill.sources.drops import (
    ACTION_ARCHIVE_PATTERN, ARCHIVE_LOG_DDL, FILE_KEY, drop_manifest, pending_files, raw_rows, with_content,
)

DROP_DDL = "path string, name string, length bigint, modified timestamp, content binary"
RAW_DDL = "path string, name string, length bigint, modified timestamp, sha256 string, content binary"
INDEX_DDL = "member string, archive string, received_at timestamp, delivery string, place int"


@dataclass(frozen=True)
class IngestLayout:
    """Folders of one ingest deployment, all below ``root``."""
    root: str
    staging_table: str = "action_staging"
    #: A view for SQL readers of the main table, if one is wanted.
    main_view: str | None = None

    def _sub(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    raw = property(lambda self: self._sub("raw"))
    members = property(lambda self: self._sub("members"))
    member_index = property(lambda self: self._sub("member_index"))
    rejects = property(lambda self: self._sub("rejects"))
    streamed = property(lambda self: self._sub("streamed"))
    mart = property(lambda self: self._sub("mart"))
    export = property(lambda self: self._sub("export"))
    mirror = property(lambda self: self._sub("mirror"))
    staging = property(lambda self: self._sub("staging"))
    main = property(lambda self: self._sub("main"))
    archive_log = property(lambda self: self._sub("archive_log"))
    manifests = property(lambda self: self._sub("manifests"))


def read_archive_log(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    if not exists(spark, layout.archive_log):
        return spark.createDataFrame([], ARCHIVE_LOG_DDL)
    return spark.read.schema(ARCHIVE_LOG_DDL).parquet(layout.archive_log)


def land_raw(spark: SparkSession, files_with_content: DataFrame, raw_root: str, batch: str) -> DataFrame:
    """Append files not landed before (same path, length and modified time) as a new batch.

    ``batch`` must be new for every call: batches are only ever added, so a
    rerun after a stop finds the earlier copies and lands nothing twice.
    Returns the raw table's view: one row per path, its latest landed copy.
    """
    landed = spark.read.schema(RAW_DDL).parquet(raw_root) if exists(spark, raw_root) else None
    rows = raw_rows(files_with_content)
    if landed is not None:
        rows = rows.join(landed.select("path", "length", "modified"), ["path", "length", "modified"], "left_anti")
    rows.write.mode("errorifexists").parquet(f"{raw_root.rstrip('/')}/batch={batch}")
    return raw_view(spark, raw_root)


def raw_view(spark: SparkSession, raw_root: str) -> DataFrame:
    """Latest landed copy per path; the choice is made on metadata, bytes move once."""
    raw = spark.read.parquet(raw_root)
    latest = raw.groupBy("path").agg(F.max(F.struct("modified", "batch")).alias("m")).select(
        "path", F.col("m.modified").alias("modified"), F.col("m.batch").alias("batch")
    )
    return raw.join(latest, ["path", "modified", "batch"]).select(
        "path", "name", "length", "modified", "sha256", "content"
    )


def store_members(spark: SparkSession, pieces: DataFrame, layout: IngestLayout) -> None:
    """Adds the pieces to the member table, and the readable archives' members to the index of latest copies.

    Stored members are never rewritten: each delivered file has a partition of
    its own, which a rerun replaces with the same rows. The index has names
    only. A member's latest copy is the one in the greatest archive name, and
    a new delivery of that archive takes the place of an earlier one.
    """
    replace_partitions(pieces, layout.members, ["delivery"])
    new = undamaged(pieces).select("member", "archive", "received_at", "delivery", "place").distinct()
    if new.isEmpty():
        return
    held = versioned.read_current(spark, layout.member_index, INDEX_DDL)
    both = held.join(new, ["archive", "member"], "left_anti").select(*new.columns).unionByName(new)
    order = F.struct("archive", "received_at", "delivery", "place")
    latest = both.groupBy("member").agg(F.max(order).alias("m")).select("member", "m.*")
    versioned.write_version(spark, latest, layout.member_index)


def member_store(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The latest copy of each member across all ingests: member, archive, size and content."""
    index = versioned.read_current(spark, layout.member_index, INDEX_DDL)
    if not exists(spark, layout.members):
        return spark.createDataFrame([], "member string, archive string, size bigint, content binary")
    pieces = spark.read.schema(PIECE_DDL).parquet(layout.members).select("delivery", "member", "place", "piece", "content")
    held = pieces.join(index.select("delivery", "member", "place", "archive"), ["delivery", "member", "place"])
    parts = F.transform(F.array_sort(F.collect_list(F.struct("piece", "content"))), lambda p: p["content"])
    whole = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part))
    return held.groupBy("member", "archive").agg(whole.alias("content")).select(
        "member", "archive", F.octet_length("content").cast("bigint").alias("size"), "content"
    )


def run_action_ingest(
    spark: SparkSession,
    drops: DataFrame,
    layout: IngestLayout,
    run_date,
    pattern: str = ACTION_ARCHIVE_PATTERN,
    archived_at: dt.datetime | None = None,
) -> DataFrame:
    """Run one ingest and return the main table as it stands afterwards.

    Archives with any damaged member stage nothing and stay pending. New rows
    are parsed and checked before any table is written.
    """
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    pending = pending_files(drop_manifest(drops, pattern), read_archive_log(spark, layout))
    if pending.isEmpty():
        return dated.read(spark, layout.main, ACTION_DDL)

    pending = cut_lineage(pending)
    contents = with_content(pending, drops)
    pieces = cut_lineage(member_pieces(contents))
    lines = cut_lineage(parsed_lines(undamaged(pieces), keep=["received_at", "delivery"]))
    staged = lines.where("valid").select(*ACTION_COLUMNS)
    assert_unique_keys(staged)

    land_raw(spark, contents, layout.raw, f"{day.isoformat()}-{uuid.uuid4().hex[:8]}")
    store_members(spark, pieces, layout)
    store_rejects(lines, layout)
    staging = truncate_load(spark, staged, layout.staging_table, layout.staging)
    if not staged.isEmpty():
        # Only damaged or empty archives pending: the mart, export and main stay as they are.
        merge_into_mart(spark, staged, layout.mart, ACTION_COLUMNS)
        export_flat(spark, layout.mart, layout.export, ACTION_COLUMNS)
        mirror(spark, layout.export, layout.mirror)
        dated.upsert(spark, staging, layout.main, ACTION_DDL)
    if layout.main_view:
        dated.publish(spark, layout.main, ACTION_DDL, layout.main_view)
    new_main = dated.read(spark, layout.main, ACTION_DDL)
    publish_manifest(spark, new_main, "action_history", day, layout.manifests)

    record_archived(spark, pending, pieces, layout, archived_at)
    return new_main


def store_rejects(lines: DataFrame, layout: IngestLayout) -> None:
    """Quarantines the malformed lines, in one partition per delivered file, so that a rerun stores none twice."""
    replace_partitions(lines.where("not valid").select("archive", "member", "line_no", "line", "delivery"), layout.rejects, ["delivery"])


def record_archived(
    spark: SparkSession, pending: DataFrame, pieces: DataFrame, layout: IngestLayout, archived_at: dt.datetime | None = None
) -> DataFrame:
    """Append the pending files without a damaged member to the archive log, once each, and return the log."""
    stamp = archived_at or dt.datetime.now(dt.timezone.utc)
    damaged = pieces.where(F.col("error").isNotNull()).select("delivery").distinct()
    done = pending.withColumn("delivery", delivery_id(pending)).join(damaged, "delivery", "left_anti").select(*FILE_KEY, F.lit(stamp).cast("timestamp").alias("archived_at"))
    log = read_archive_log(spark, layout)
    done.join(log.select(*FILE_KEY), FILE_KEY, "left_anti").write.mode("append").parquet(layout.archive_log)
    return read_archive_log(spark, layout)


def ingest_and_clear(
    spark: SparkSession, drop_table: str, layout: IngestLayout, run_date,
    pattern: str = ACTION_ARCHIVE_PATTERN, archived_at: dt.datetime | None = None,
) -> DataFrame:
    """Run one ingest over a drop folder kept as a versioned table, then take its archived files out of it.

    Nothing leaves the drop folder when the ingest fails. Bytes of files that
    leave are in the raw table first, and the drop folder without them becomes
    a new version, so a stopped run can be repeated. Returns the files left.
    """
    drops = versioned.read_current(spark, drop_table, DROP_DDL)
    run_action_ingest(spark, drops, layout, run_date, pattern, archived_at)
    log = read_archive_log(spark, layout).select(*FILE_KEY)
    archived = cut_lineage(drop_manifest(drops, pattern).join(log, FILE_KEY, "left_semi"))
    if not archived.isEmpty():
        land_raw(spark, with_content(archived, drops), layout.raw, f"cleared-{uuid.uuid4().hex[:8]}")
        versioned.write_version(spark, drops.join(archived.select("path"), "path", "left_anti"), drop_table)
    return versioned.read_current(spark, drop_table, DROP_DDL).select("path", *FILE_KEY)
