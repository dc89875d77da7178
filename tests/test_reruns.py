"""Second runs, late files, damaged input and values that do not fit."""
from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest
from admill.operators.checks import verify_constraints
from admill.operators.feed import upload_rows, with_posting_day
from admill.plans.action_ingest import IngestLayout, run_action_ingest
from admill.plans.bonus_feed import FeedLayout, run_range_backfill
from admill.streaming.action_stream import stream_action_ingest

HEADER = "action_id,action_ts,user_id,action_type,value,device,dma\n"
DROPS = "path string, name string, length bigint, modified timestamp, content binary"
FEED = ("ad_id string, website_id string, cid int, commission_usd_amt decimal(9,2), action_id string, "
        "sid string, order_id string, posting_date string, publisher_cid int, loaded_at timestamp")


def _line(action_id: int) -> str:
    return f"{action_id},2021-05-02 10:00:00,7,visit,1.50,tv,501\n"


def _zip(*texts: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for i, text in enumerate(texts):
            archive.writestr(f"part{i}.csv", HEADER + text)
    return out.getvalue()


def _file(name: str, content: bytes, day: int = 3):
    return f"in/{name}", name, len(content), dt.datetime(2021, 5, day), content


def test_stream_reads_files_that_arrive_weeks_late(spark, tmp_path):
    # Made-up vendor drops for the test.
    drop, layout = tmp_path / "drop", IngestLayout(str(tmp_path / "ingest"))
    drop.mkdir()
    for action_id, day in ((1, 25), (2, 1)):
        path = drop / f"actiondata_202105{day:02}_1.zip"
        path.write_bytes(_zip(_line(action_id)))
        when = dt.datetime(2021, 5, day, tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (when, when))
        main = stream_action_ingest(spark, str(drop), layout, str(tmp_path / "checkpoint"))
    assert sorted(r.action_id for r in main.collect()) == [1, 2]


def test_each_run_keeps_its_rejects_and_one_copy_per_member(spark, tmp_path):
    # Made-up vendor drops; in the third archive the second member's bytes are damaged on purpose.
    whole = _zip(_line(8), _line(9))
    half = whole.replace(_line(9).encode(), b"#" * len(_line(9)))
    layout = IngestLayout(str(tmp_path / "ingest"))
    first = [_file("actiondata_20210502_1.zip", _zip(_line(5) + "bad one\n")), _file("actiondata_20210502_9.zip", half)]
    run_action_ingest(spark, spark.createDataFrame(first, DROPS), layout, "2021-05-31")
    again = [*first, _file("actiondata_20210502_2.zip", _zip(_line(6) + "bad two\n"))]
    main = run_action_ingest(spark, spark.createDataFrame(again, DROPS), layout, "2021-05-31")
    assert sorted(r.action_id for r in main.collect()) == [5, 6]
    assert sorted(r.line for r in spark.read.parquet(layout.rejects).collect()) == ["bad one", "bad two"]
    # An earlier modified time marks a re-delivery as well.
    redelivered = [_file("actiondata_20210502_2.zip", _zip(_line(7)), day=1)]
    main = run_action_ingest(spark, spark.createDataFrame(redelivered, DROPS), layout, "2021-05-31")
    assert sorted(r.action_id for r in main.collect()) == [5, 6, 7]


def test_repeated_new_ids_change_nothing(spark, tmp_path):
    layout = IngestLayout(str(tmp_path / "ingest"))
    drops = spark.createDataFrame([_file("actiondata_20210502_1.zip", _zip(_line(5), _line(5)))], DROPS)
    for _ in range(2):
        with pytest.raises(ValueError, match="action_id 5"):
            run_action_ingest(spark, drops, layout, "2021-05-31")
    assert not os.path.exists(layout.root)


def test_a_failing_constraint_fails_alone(spark):
    data = spark.createDataFrame([("video", 1, 2), ("audio", 1, 0)], "channel string, clicks long, impressions long")
    ddl = ("channel string, ordinal int, check string, level string, name string, kind string, columns array<string>, "
           "argument string, min double, max double")
    row = lambda channel, i, kind, argument, columns=(): (channel, i, "c", "Error", f"n{i}", kind, list(columns), argument, 1.0, None)
    constraints = spark.createDataFrame([
        row("video", 0, "compliance", "clicks / impressions <= 1"), row("audio", 1, "compliance", "clicks / impressions <= 1"),
        row("audio", 2, "pattern", "(", ["channel"]), row("audio", 3, "size", None), row("video", 4, "size", None),
    ], ddl)
    got = {(r.channel, r.constraint): (r.metric, r.constraint_status) for r in verify_constraints(constraints, data).collect()}
    assert got == {
        ("video", "n0"): (1.0, "Success"), ("audio", "n1"): (None, "Failure"), ("audio", "n2"): (None, "Failure"),
        ("audio", "n3"): (1.0, "Success"), ("video", "n4"): (1.0, "Success"),
    }


def _feed(spark, amount="1.25", day="2021-03-01"):
    return spark.createDataFrame(
        [("a", "w", 7, Decimal(amount), "x", "s", "o1", day, 1, dt.datetime(2021, 3, 1))], FEED)


def test_an_amount_that_does_not_fit_fails_without_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="does not fit"):
            upload_rows(with_posting_day(_feed(spark, "1234.50"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("day, sent", [("2021-03-01", 1), ("2020-01-01", 0)])
def test_a_finished_backfill_stays_finished(spark, tmp_path, day, sent):
    name = f"rerun_{sent}"
    layout = FeedLayout(*(str(tmp_path / d) for d in ("upload", "partner", "ledger", "rejects")), f"{name}_upload", f"{name}_ledger")
    run = lambda: run_range_backfill(
        spark, _feed(spark, day=day), layout, "2021-03-02", "2021-03-04", [1], "2021-01-27", str(tmp_path / "out")).count()
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(tmp_path) for f in fs}
    assert run() == sent
    before = files()
    assert run() == sent and files() == before
