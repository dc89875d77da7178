"""Table writers: snapshots, external tables, partition replacement, staging loads."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def cast_to(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns by name to a declared schema, in its order."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def write_snapshot(df: DataFrame, path: str, schema: StructType | str | None = None) -> None:
    """Replace a folder with this run's rows; earlier runs leave nothing behind."""
    out = cast_to(df, schema) if schema is not None else df
    out.write.mode("overwrite").parquet(path)


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema_ddl: str,
    partition_cols: Sequence[str] = (),
    bucket_col: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Declare a Parquet table over a folder unless the table already exists.

    An empty or missing folder reads as zero rows with the declared columns.
    A table of that name over another folder raises an error.
    Partition folders present on disk are registered in the catalog. With
    ``buckets`` the rows of a partition are laid out by ``bucket_col``; such a
    table has to be written through the catalog.
    """
    if spark.catalog.tableExists(name):
        held = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        if held is None or qualified(spark, held.data_type) != qualified(spark, location):
            raise ValueError(f"table {name} exists, but not over {location}")
        refresh_table(spark, name, bool(partition_cols) and bool(buckets))
        return spark.table(name)
    make_folder(spark, location)
    partitioned = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    bucketed = f" CLUSTERED BY ({bucket_col}) INTO {buckets} BUCKETS" if buckets else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet"
        f"{partitioned}{bucketed} LOCATION '{location}'"
    )
    refresh_table(spark, name, bool(partition_cols))
    return spark.table(name)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system spelled out, so that two spellings of one folder are equal."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) when missing, so a new table reads as empty."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.mkdirs(p)


def refresh_table(spark: SparkSession, name: str, partitioned: bool) -> None:
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def add_partition(spark: SparkSession, name: str, column: str, value: str) -> None:
    """Make a partition folder just written visible through the catalog table."""
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({column} = '{value}')")
    spark.catalog.refreshTable(name)


def partition_path(root: str, column: str, value: str) -> str:
    return f"{root.rstrip('/')}/{column}={value}"


def replace_partition(df: DataFrame, root: str, column: str, value: str) -> None:
    """Replace exactly one partition folder, even with zero rows; others stay untouched."""
    df.drop(column).write.mode("overwrite").parquet(partition_path(root, column, value))


def replace_partitions(df: DataFrame, root: str, partition_cols: Sequence[str]) -> None:
    """Rewrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(root)
    )


def truncate_load(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Create the staging table if needed and replace all its rows."""
    df.write.mode("overwrite").option("path", location).format("parquet").saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
