"""Column functions against plain-Python versions of the same rules on generated strings."""
from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from admill.functions.csvtext import csv_field
from admill.functions.dates import parse_posting_date

WS = " \t\n\r\f\x0b"


def _py_field(v):
    if v is None:
        return ""
    t = v.strip(WS)
    if t == "":
        return '""'
    if "," in t or '"' in t:
        return '"' + t.replace('"', '\\"') + '"'
    return t


def _py_day(v):
    if v is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T].*)?", v.strip(WS), flags=re.S | re.A)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _strings(rng, n):
    alphabet = ['a', 'Z', '0', '9', ',', '"', ' ', '\t', '\\', 'é', '-', 'T', ':', '/', '\n']
    out = [None, ""]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))))
    return out


def _dates(rng, n):
    out = [None, "", "N/A"]
    for _ in range(n):
        y = rng.choice(["2021", "1999", "0000", "20210", "202"])
        m = rng.choice(["1", "01", "2", "02", "12", "13", "0", "001"])
        d = rng.choice(["1", "01", "28", "29", "30", "31", "32", "00"])
        tail = rng.choice(["", " 10:00:00", "T10:00Z", "x", "\t", " ", "  junk", "T"])
        pad = rng.choice(["", " ", "\t", "\n"])
        sep = rng.choice(["-", "-", "-", "/"])
        out.append(pad + y + sep + m + "-" + d + tail + pad)
    return out


def test_csv_field_matches_python(spark):
    values = _strings(random.Random(7), 400)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.f for r in df.select("i", csv_field(F.col("s")).alias("f")).collect()}
    assert [got[i] for i in range(len(values))] == [_py_field(v) for v in values]


def test_posting_day_matches_python(spark):
    values = _dates(random.Random(11), 600)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.d for r in df.select("i", parse_posting_date(F.col("s")).alias("d")).collect()}
    expected = [_py_day(v) for v in values]
    assert [got[i] for i in range(len(values))] == expected
    assert any(e is not None for e in expected) and any(e is None for e in expected)
