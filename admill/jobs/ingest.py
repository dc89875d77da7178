"""Steps of the vendor action ingest over the drop folder table and the archive log."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.functions.paths import basename, extension, stem
from admill.operators import actions as ops
from admill.plans.action_ingest import land_raw
from admill.session import cut_lineage, prepare, scratch_dir
from admill.sinks import dated
from admill.sinks.mart import publish_manifest as write_manifest
from admill.sinks.tables import truncate_load as load_staging
from admill.sources import archives, drops as drop_src
from admill.sources.tables import ACTION_DROPS, ACTION_HISTORY, ARCHIVED_FILES, read_table

# Standard run date of the daily ingest and its manifest.
MANIFEST_RUN_DATE = dt.date(2021, 5, 31)
# Standard archiving time of the daily ingest.
ARCHIVED_AT = dt.datetime(2021, 6, 1, 5, 0, tzinfo=dt.timezone.utc)


def _drops(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, tables_dir, ACTION_DROPS), read_table(spark, tables_dir, ARCHIVED_FILES)


def _pending(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    drops, log = _drops(spark, tables_dir)
    return drop_src.pending_files(drop_src.drop_manifest(drops), log), drops


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    pending, drops = _pending(spark, tables_dir)
    return archives.zip_expand(drop_src.with_content(pending, drops))


def _pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members of the pending archives in pieces, each with its own delivery's time."""
    pending, drops = _pending(spark, tables_dir)
    return archives.member_pieces(drop_src.with_content(pending, drops))


def drop_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor archives in the drop folder by name pattern, without their bytes."""
    drops, _ = _drops(spark, tables_dir)
    return drop_src.drop_manifest(drops)


def pending_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and bytes of matching drop files the archive log has not seen; zero means the ingest has nothing to do."""
    pending, _ = _pending(spark, tables_dir)
    return drop_src.pending_summary(pending)


def land_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files landed unchanged with their SHA-256 (landed twice, keeping one copy per path)."""
    pending, drops = _pending(spark, tables_dir)
    root = scratch_dir(spark, "raw")
    files = drop_src.with_content(pending, drops)
    land_raw(spark, files, root, "1")
    return land_raw(spark, files, root, "2")


def zip_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending archives expanded into one row per member; an unreadable file becomes an error row."""
    return _members(spark, tables_dir)


def store_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest copy of each member name: the one from the greatest archive name."""
    return archives.latest_members(_members(spark, tables_dir))


def parse_action_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid action lines of all members as typed rows, with their archive and member."""
    return ops.parse_actions(archives.whole_members(_pieces(spark, tables_dir))).drop("line_no")


def action_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed action lines with archive, member, line number and text."""
    return ops.action_rejects(archives.whole_members(_pieces(spark, tables_dir)))


def staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New action rows of the pending archives in the action table layout."""
    return ops.parse_actions(archives.undamaged(_pieces(spark, tables_dir)), keep=["received_at"]).select(*ops.ACTION_COLUMNS)


def stage_to_main(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main action table after upserting the parsed rows by action id, staged rows winning; only dates that change are written."""
    staged = cut_lineage(staged_rows(spark, tables_dir))
    ops.assert_unique_keys(staged)
    root = scratch_dir(spark, "main")
    dated.replace(spark, read_table(spark, tables_dir, ACTION_HISTORY).select(*ops.ACTION_COLUMNS), root)
    return dated.upsert(spark, staged, root, ops.ACTION_DDL)


def truncate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after two loads (March, then everything): only the second load remains."""
    prepare(spark)
    history = read_table(spark, tables_dir, ACTION_HISTORY).select(*ops.ACTION_COLUMNS)
    root = scratch_dir(spark, "staging")
    name = "action_staging_" + root.rsplit("-", 1)[-1]
    march = history.where((F.col("action_date") >= "2021-03-01") & (F.col("action_date") < "2021-04-01"))
    load_staging(spark, march, name, root)
    return load_staging(spark, history, name, root)


def duplicate_action_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action ids stored more than once, with their copy count and whether the copies are identical."""
    prepare(spark)
    return ops.duplicate_action_ids(read_table(spark, tables_dir, ACTION_HISTORY))


def publish_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated completion manifest of the action table with its row count, read back."""
    prepare(spark)
    history = read_table(spark, tables_dir, ACTION_HISTORY)
    return write_manifest(spark, history, "action_history", MANIFEST_RUN_DATE, scratch_dir(spark, "manifests"))


def archive_name_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path fields of every drop file: base name, stem, extension, and the delivery date in the name."""
    drops, _ = _drops(spark, tables_dir)
    name = basename(F.col("path"))
    digits = F.when(name.startswith("actiondata_"), F.substring(name, 12, 8))
    # Eight digits forming a real date (year 0000 is no calendar year).
    day = F.when(digits.rlike(r"^(?!0000)\d{8}$"), F.try_to_date(digits, "yyyyMMdd"))
    return drops.select(
        "path", name.alias("name_from_path"), stem(name).alias("stem"), extension(name).alias("extension"),
        day.alias("delivery_date"), F.date_format(day, "yyyy/MM/dd").alias("delivery_dir"),
    )


# Reference SQL (DuckDB).
DROP_MANIFEST_SQL = """
    SELECT path, name, length, modified FROM action_drops
    WHERE starts_with(name, 'actiondata_') AND ends_with(name, '.zip')
"""
PENDING_INPUTS_SQL = f"""
    SELECT count(*) AS pending_files, coalesce(sum(length), 0)::BIGINT AS pending_bytes
    FROM ({DROP_MANIFEST_SQL}) m
    WHERE NOT EXISTS (SELECT 1 FROM archived_files a
                      WHERE a.name = m.name AND a.length = m.length AND a.modified = m.modified)
"""
DUPLICATE_ACTION_IDS_SQL = """
    SELECT action_id, sum(n)::BIGINT AS copies, count(*) = 1 AS identical
    FROM (SELECT *, count(*) AS n FROM action_history GROUP BY ALL) GROUP BY action_id HAVING sum(n) > 1
"""
PUBLISH_MANIFEST_SQL = """
    SELECT 'action_history' AS table_name, '2021' AS year, '05' AS month, '31' AS day, count(*) AS row_count
    FROM action_history
"""
TRUNCATE_LOAD_SQL = "SELECT * FROM action_history"
ARCHIVE_NAME_FIELDS_SQL = r"""
    SELECT path, name_from_path,
      CASE WHEN contains(name_from_path, '.') THEN split_part(name_from_path, '.', 1) ELSE name_from_path END AS stem,
      CASE WHEN contains(name_from_path, '.') THEN regexp_extract(name_from_path, '\.([^.]*)$', 1) END AS extension,
      d AS delivery_date, strftime(d, '%Y/%m/%d') AS delivery_dir
    FROM (SELECT path, regexp_extract(path, '[^/]*$') AS name_from_path,
            CASE WHEN regexp_matches(path, '(^|/)actiondata_\d{8}[^/]*$')
                 THEN try_strptime(regexp_extract(path, '(^|/)actiondata_(\d{8})[^/]*$', 2), '%Y%m%d')::DATE END AS d
          FROM action_drops)
"""
LAND_RAW_FILES_SQL = f"""
    SELECT d.path, d.name, d.length, d.modified, sha256(d.content) AS sha256, d.content
    FROM action_drops d JOIN ({DROP_MANIFEST_SQL}) m ON d.path = m.path
    WHERE NOT EXISTS (SELECT 1 FROM archived_files a
                      WHERE a.name = m.name AND a.length = m.length AND a.modified = m.modified)
"""
