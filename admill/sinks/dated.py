"""Tables by date whose upserts write only the dates they change.

A table folder holds its data in one folder per write,
``data/write=<n>/<date column>=<day>``, and in ``current`` a short list that
names for each day the write whose folder counts. Storing the next version of
that list switches all days in one step: a reader has the old table or the new
one, never a mix, and a stopped write leaves files that nothing refers to.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.sinks import versioned
from admill.sinks.files import list_folder
from admill.sinks.mart import spread
from admill.sinks.tables import make_folder

LIST_DDL = "day string, write int"
#: How Spark names the folder of rows without a date.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _columns(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


def current_days(spark: SparkSession, root: str) -> dict[str, int]:
    """For each day the write that holds its rows; the calendar bounds the list."""
    return {r.day: r.write for r in versioned.read_current(spark, f"{root}/current", LIST_DDL).collect()}


def _folders(root: str, days: dict[str, int], date_col: str) -> list[str]:
    return [f"{root}/data/write={write}/{date_col}={day}" for day, write in sorted(days.items())]


def read(spark: SparkSession, root: str, ddl: str, date_col: str = "action_date") -> DataFrame:
    """The table as it stands; a filter on the date column reads only those days, and a missing table is empty."""
    folders = _folders(root, current_days(spark, root), date_col)
    if not folders:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(f"{ddl}, write int").option("basePath", f"{root}/data").parquet(*folders).select(*_columns(ddl))


def _store(spark: SparkSession, rows: DataFrame, root: str, date_col: str, key: str, kept: dict[str, int]) -> None:
    """Writes ``rows`` and makes them the table, together with the days in ``kept``."""
    writes = [int(f.name.removeprefix("write=")) for f in list_folder(spark, f"{root}/data") if f.name.startswith("write=")]
    write = max(writes, default=0) + 1
    folder = f"{root}/data/write={write}"
    spread(rows, date_col, key).write.mode("errorifexists").partitionBy(date_col).parquet(folder)
    new = {f.name.split("=", 1)[1]: write for f in list_folder(spark, folder) if f.name.startswith(f"{date_col}=")}
    days = spark.createDataFrame(sorted((kept | new).items()), LIST_DDL)
    versioned.write_version(spark, days.coalesce(1), f"{root}/current")


def replace(spark: SparkSession, rows: DataFrame, root: str, date_col: str = "action_date", key: str = "action_id") -> None:
    """Makes ``rows`` the whole table."""
    _store(spark, rows, root, date_col, key, {})


def upsert(spark: SparkSession, rows: DataFrame, root: str, ddl: str, date_col: str = "action_date", key: str = "action_id") -> DataFrame:
    """Puts ``rows`` in place of all rows that have their keys, and returns the table.

    Only days change that have a new row or lose an old one; files of other
    days stay as they are. Repeated rows of other keys stay repeated. ``rows``
    is read several times, so pass a stored table.
    """
    main = read(spark, root, ddl, date_col)
    keys = rows.select(key).distinct()
    changed = main.join(keys, key, "left_semi").select(date_col).union(rows.select(date_col)).distinct()
    found = [r[0] for r in changed.collect()]
    if not found:
        return main
    days = [d for d in found if d is not None]
    affected = F.col(date_col).isin(days) | (F.col(date_col).isNull() & F.lit(None in found))
    left = main.where(affected).join(keys, key, "left_anti").select(*main.columns)
    names = {NO_DAY if d is None else d.isoformat() for d in found}
    kept = {day: write for day, write in current_days(spark, root).items() if day not in names}
    _store(spark, left.unionByName(rows.select(*main.columns)), root, date_col, key, kept)
    return read(spark, root, ddl, date_col)


def publish(spark: SparkSession, root: str, ddl: str, name: str, date_col: str = "action_date") -> DataFrame:
    """Makes the table as it stands readable in SQL as the view ``name``.

    Each state gets a catalog table of its own, whose partitions point at the
    days' folders. The view is then switched to it in one step.
    """
    days = current_days(spark, root)
    version = (versioned.current_path(spark, f"{root}/current") or "v=0").rsplit("=", 1)[1]
    table = f"{name}_v{version}"
    if not spark.catalog.tableExists(table):
        make_folder(spark, f"{root}/data")
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({date_col}) LOCATION '{root}/data'")
        parts = [
            f"PARTITION ({date_col} = {'null' if day == NO_DAY else repr(day)}) LOCATION '{folder}'"
            for (day, _), folder in zip(sorted(days.items()), _folders(root, days, date_col))
        ]
        for i in range(0, len(parts), 500):
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(parts[i : i + 500])}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(_columns(ddl))} FROM {table}")
    return spark.table(name)
