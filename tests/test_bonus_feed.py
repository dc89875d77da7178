"""The bonus feed run end to end on small made-up rows (every row below is invented for the test)."""
from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from admill.plans.bonus_feed import FeedLayout, FeedRun, run_bonus_feed, run_range_backfill
from admill.sinks.partner import partner_file_lines

FEED_DDL = ("ad_id string, website_id string, cid int, commission_usd_amt decimal(9,2), action_id string, "
            "sid string, order_id string, posting_date string, publisher_cid int, loaded_at timestamp")
LOADED = dt.datetime(2021, 3, 9)
CASES = [
    ("o1", "2021-03-01", 101), ("o2", "2021-02-28", 101), ("o3", "2021-03-07", 102), ("o3", "2021-03-07", 102),
    ("o4", "2021-03-08", 101), ("o5", "2021-03-05", 999), ("o6", "2021-03-05", 101), (None, "2021-03-05", 101),
    ("o7", None, 101), ("o8", "2021-03-05", None), ("o9", "2021-01-26", 101), ("o10", "2021-01-27", 101),
    ("o11", "junk", 101),
]
RUN_A = FeedRun.of("2021-03-05", "2021-03-08", "2021-03-08", [101, 102], "2021-01-27")
RUN_B = FeedRun.of("2021-01-29", "2021-02-01", "2021-02-01", [101, 102], "2021-01-27")


def _feed(spark, rows=None):
    rows = rows or [("a", "w", 7, Decimal("12.5"), "x", "s", o, d, p, LOADED) for o, d, p in CASES]
    return spark.createDataFrame(rows, FEED_DDL)


def _layout(tmp_path, ledger_rows=None, spark=None):
    root = tmp_path / uuid.uuid4().hex[:8]
    tag = uuid.uuid4().hex[:8]
    layout = FeedLayout(str(root / "upload"), str(root / "partner"), str(root / "ledger"), str(root / "rejects"),
                        f"upload_{tag}", f"ledger_{tag}")
    if ledger_rows is not None:
        spark.createDataFrame(ledger_rows, "order_id string, posting_date string, exec_date string").write.partitionBy(
            "exec_date").parquet(layout.ledger_dir)
    return layout


LEDGER = [("o6", "2021-01-01", "2021-01-05"), ("o6", "2021-01-02", "2021-01-06"), (None, "2021-03-05", "2021-03-06")]


def test_run_a_selects_and_writes_partner_file(spark, tmp_path):
    layout = _layout(tmp_path, LEDGER, spark)
    rows = run_bonus_feed(spark, _feed(spark), layout, RUN_A).collect()
    assert sorted((r.order_id or "", r.paid_order_ts) for r in rows) == [
        ("", "03/05/2021"), ("o1", "03/01/2021"), ("o3", "03/07/2021"), ("o3", "03/07/2021")]
    folder = layout.run_folder(RUN_A.run_date)
    assert os.listdir(folder) == ["2021-03-08_bonus.csv"]
    with open(os.path.join(folder, "2021-03-08_bonus.csv"), "rb") as fh:
        assert fh.read() == (
            b"&CID=1\n&SUBID=2\n&DATEFMT=MM/DD/YYYY\n"
            b"a,w,7,12.5,x,s,03/01/2021,o1\na,w,7,12.5,x,s,03/05/2021,\n"
            b"a,w,7,12.5,x,s,03/07/2021,o3\na,w,7,12.5,x,s,03/07/2021,o3\n")
    ledger = spark.table(layout.ledger_table).where(F.col("exec_date") == "2021-03-08").collect()
    assert sorted((r.order_id, r.posting_date) for r in ledger) == [("o1", "2021-03-01"), ("o3", "2021-03-07")]
    rejects = spark.read.parquet(layout.rejects_dir).collect()
    assert sorted(r.order_id for r in rejects) == ["o11", "o7"]
    lines = partner_file_lines(spark, spark.read.parquet(layout.snapshot_dir), 1, 2).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4, 5, 6, 7]
    assert lines[3].line == "a,w,7,12.5,x,s,03/01/2021,o1"


def test_rerun_rebuilds_identical_outputs(spark, tmp_path):
    layout = _layout(tmp_path, LEDGER, spark)
    first = sorted(map(tuple, run_bonus_feed(spark, _feed(spark), layout, RUN_A).collect()), key=str)
    path = os.path.join(layout.run_folder(RUN_A.run_date), "2021-03-08_bonus.csv")
    body = open(path, "rb").read()
    second = sorted(map(tuple, run_bonus_feed(spark, _feed(spark), layout, RUN_A).collect()), key=str)
    assert first == second and open(path, "rb").read() == body
    assert spark.table(layout.ledger_table).where(F.col("exec_date") == "2021-03-08").count() == 2


def test_empty_ledger_sends_o6_and_run_b(spark, tmp_path):
    layout = _layout(tmp_path)
    rows = run_bonus_feed(spark, _feed(spark), layout, RUN_A).collect()
    assert "o6" in {r.order_id for r in rows}
    b = run_bonus_feed(spark, _feed(spark), layout, RUN_B).collect()
    assert [r.order_id for r in b] == ["o10"]


def test_csv_dialect_and_rounding(spark, tmp_path):
    sids = ['a,b', 'say "hi"', "", None, "  pad  "]
    rows = [("a", "w", 7, Decimal("12.25"), "x", s, f"q{i}", "2021-03-06", 101, LOADED) for i, s in enumerate(sids)]
    rows.append(("a", "w", 7, Decimal("-3.00"), "x", "s", "neg", "2021-3-6 10:00:00", 101, LOADED))
    layout = _layout(tmp_path)
    run_bonus_feed(spark, _feed(spark, rows), layout, RUN_A)
    text = open(os.path.join(layout.run_folder(RUN_A.run_date), "2021-03-08_bonus.csv"), encoding="utf-8").read()
    lines = text.split("\n")
    assert lines[-1] == "" and lines[:3] == ["&CID=1", "&SUBID=2", "&DATEFMT=MM/DD/YYYY"]
    body = set(lines[3:-1])
    assert 'a,w,7,12.3,x,"a,b",03/06/2021,q0' in body
    assert 'a,w,7,12.3,x,"say \\"hi\\"",03/06/2021,q1' in body
    assert 'a,w,7,12.3,x,"",03/06/2021,q2' in body
    assert "a,w,7,12.3,x,,03/06/2021,q3" in body
    assert "a,w,7,12.3,x,pad,03/06/2021,q4" in body
    assert "a,w,7,-3.0,x,s,03/06/2021,neg" in body
    assert lines[3:-1] == sorted(lines[3:-1])


def test_overflow_fails_the_run(spark, tmp_path):
    rows = [("a", "w", 7, Decimal("999.95"), "x", "s", "big", "2021-03-06", 101, LOADED)]
    with pytest.raises(Exception):
        run_bonus_feed(spark, _feed(spark, rows), _layout(tmp_path), RUN_A)


def test_no_rows_leaves_preamble_and_empty_snapshot(spark, tmp_path):
    layout = _layout(tmp_path)
    rows = run_bonus_feed(spark, _feed(spark, [("a", "w", 7, Decimal("1.00"), "x", "s", "z", "2020-01-01", 101, LOADED)]),
                          layout, RUN_A)
    assert rows.count() == 0 and len(rows.columns) == 8
    text = open(os.path.join(layout.run_folder(RUN_A.run_date), "2021-03-08_bonus.csv")).read()
    assert text == "&CID=1\n&SUBID=2\n&DATEFMT=MM/DD/YYYY\n"


def test_range_backfill_sends_each_order_once(spark, tmp_path):
    rows = [("a", "w", 7, Decimal("1.00"), "x", "s", o, d, 101, LOADED) for o, d in [
        ("r1", "2021-02-03"), ("r1", "2021-02-05"), ("r2", "2021-02-04"), (None, "2021-02-04"), ("old", "2021-02-04")]]
    layout = _layout(tmp_path, [("old", "2021-02-04", "2021-01-30")], spark)
    out = str(tmp_path / "backfill-out")
    got = run_range_backfill(spark, _feed(spark, rows), layout, "2021-02-01", "2021-02-10", [101], "2021-01-27", out)
    sends = sorted((r.run_date.isoformat(), r.order_id or "", r.paid_order_ts) for r in got.collect())
    assert [s for s in sends if s[1] == "r1"] == [("2021-02-04", "r1", "02/03/2021")]
    assert [s for s in sends if s[1] == "r2"] == [("2021-02-05", "r2", "02/04/2021")]
    assert [s[0] for s in sends if s[1] == ""] == ["2021-02-05", "2021-02-06", "2021-02-07", "2021-02-08", "2021-02-09"]
    assert not [s for s in sends if s[1] == "old"]
    again = run_range_backfill(spark, _feed(spark, rows), layout, "2021-02-01", "2021-02-10", [101], "2021-01-27", out)
    assert sorted((r.run_date.isoformat(), r.order_id or "", r.paid_order_ts) for r in again.collect()) == sends


def test_partner_lines_of_no_rows_is_the_preamble(spark):
    from admill.operators.feed import UPLOAD_DDL
    lines = partner_file_lines(spark, spark.createDataFrame([], UPLOAD_DDL), 1, 2).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "&CID=1"), (2, "&SUBID=2"), (3, "&DATEFMT=MM/DD/YYYY")]
