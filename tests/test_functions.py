"""Column functions on hand-picked values."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from admill.functions.csvtext import csv_line
from admill.functions.dates import date_parts, parse_posting_date, us_date
from admill.functions.numbers import is_numeric_text, overflows, partner_amount
from admill.functions.paths import basename, extension, join_path, name_matches, stem


def _one(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_posting_dates(spark):
    values = ["2021-03-05", "2021-3-5", " 2021-03-05 ", "\t2021-03-05\n", "2021-03-05 10:00:00", "2021-03-05T10:00Z",
              "2021-02-30", "20210305", "03/05/2021", "N/A", "", None, "2021-03-05x", "2021-03-05\tx", "21-03-05"]
    d = dt.date(2021, 3, 5)
    assert _one(spark, values, parse_posting_date) == [d, d, d, d, d, d] + [None] * 9


def test_us_date_and_parts(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 5),)], "d date")
    row = df.select(us_date(F.col("d")), *[v.alias(k) for k, v in date_parts(F.col("d")).items()]).first()
    assert tuple(row) == ("03/05/2021", "2021", "03", "05", "20210305")


def test_amounts(spark):
    from decimal import Decimal
    got = _one(spark, [Decimal("12.25"), Decimal("-12.25"), Decimal("999.94"), None], partner_amount, "a decimal(9,2)")
    assert got == [Decimal("12.3"), Decimal("-12.3"), Decimal("999.9"), None]
    assert _one(spark, [Decimal("999.95"), Decimal("-999.95"), Decimal("999.94"), None], overflows, "a decimal(9,2)") == [
        True, True, False, None]


def test_numeric_text(spark):
    values = ["12", " -1.5 ", ".5", "5.", "1e3", "1.2E-3", "n/a", "1,204.50", "", "NaN", "Infinity", None, "+.5e+2"]
    assert _one(spark, values, is_numeric_text) == [True, True, True, True, True, True, False, False, False, False,
                                                    False, None, True]


def test_paths(spark):
    keys = ["qc/checksjson/audio.v2.json", "plain", "dir/actiondata_20210504_1.zip", "dir/actiondata_x_zip"]
    assert _one(spark, keys, basename) == ["audio.v2.json", "plain", "actiondata_20210504_1.zip", "actiondata_x_zip"]
    assert _one(spark, keys, lambda c: stem(basename(c))) == ["audio", "plain", "actiondata_20210504_1", "actiondata_x_zip"]
    assert _one(spark, keys, lambda c: extension(basename(c))) == ["json", None, "zip", None]
    assert _one(spark, keys, lambda c: name_matches(basename(c), "actiondata_*.zip")) == [False, False, True, False]
    assert _one(spark, ["a/", "a"], lambda c: join_path(c, F.lit("b"))) == ["a/b", "a/b"]
    assert _one(spark, ["actiondataX1.zip", "actiondata_.zip"], lambda c: name_matches(c, "actiondata_*.zip")) == [
        False, True]


def test_csv_fields(spark):
    df = spark.createDataFrame([("a,b", 'q"x', "", None, "  t  ", "back\\slash", "é", 7)],
                               "a string, b string, c string, d string, e string, f string, g string, n int")
    line = df.select(csv_line(*[F.col(c) for c in df.columns])).first()[0]
    assert line == '"a,b","q\\"x","",,t,back\\slash,é,7'


def test_date_shift_and_epoch(spark):
    from admill.functions.dates import date_shift, date_to_epoch, epoch_to_us_date
    df = spark.createDataFrame([(dt.date(2021, 3, 5),)], "d date")
    row = df.select(date_shift(F.col("d"), -4), date_to_epoch(F.col("d")), epoch_to_us_date(date_to_epoch(F.col("d")))).first()
    assert tuple(row) == (dt.date(2021, 3, 1), 1614902400, "03/05/2021")


def test_parquet_glob(spark, tmp_path):
    from admill.sources.tables import read_parquet_glob
    spark.createDataFrame([(1,)], "x int").write.parquet(str(tmp_path / "a" / "p1.parquet"))
    assert read_parquet_glob(spark, str(tmp_path / "a" / "*.parquet")).count() == 1
    empty = read_parquet_glob(spark, str(tmp_path / "none" / "*.parquet"), "x int")
    assert empty.count() == 0 and empty.columns == ["x"]
