"""Shared fixtures: one local Spark session and table folders from TEST_DATA_DIR."""
from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "commission_feed", "sent_orders", "action_drops", "archived_files", "action_history",
    "tv_spots", "channel_delivery", "check_suites", "check_results",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="admill-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("admill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(root, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(root, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    """The small tables with nulls, repeated rows and repeated keys."""
    here = data_dir("odd")
    return here if os.path.isdir(here) else os.path.join(os.environ["TEST_DATA_DIR"], os.pardir, "odd")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v).hex())
    if isinstance(v, dict):
        return (1, str([_norm(x) for x in v.values()]))
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return (1, str([_norm(x) for x in list(v)]))
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        if v.is_integer() and abs(v) < 2**53:
            return (1, str(int(v)))
        return (1, repr(round(v, 6)))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return (1, str(v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")))
    return (1, str(v))


def _is_container(v) -> bool:
    return isinstance(v, (list, tuple, dict, bytes, bytearray)) or type(v).__name__ == "ndarray"


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v if _is_container(v) or not pd.isna(v) else None) for v in rec))
    return sorted(out)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    assert list(got.columns) == cols
    exp = expected[cols]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    assert rows_of(got) == rows_of(exp)
