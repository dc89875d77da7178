"""History reloads, mart merges and the two streaming jobs on small made-up inputs."""
from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal
from admill.plans.action_ingest import IngestLayout, run_action_ingest
from admill.streaming.action_stream import stream_action_ingest, stream_files
from admill.streaming.feed_stream import stream_unsent_commissions

D = dt.date
T = dt.datetime


def _row(aid, day, value=1.0, recv=T(2021, 6, 1)):
    return (aid, T(day.year, day.month, day.day, 12), 5, "visit", value, "tv", 501, day, recv)


def _zip(text):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("actions.csv", text)
    return buf.getvalue()


HEADER = "action_id,action_ts,user_id,action_type,value,device,dma\n"


def _drop(folder, name, text, when):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(_zip(HEADER + text) if text is not None else b"damaged")
    os.utime(path, (when.timestamp(), when.timestamp()))


def test_batch_ingest_twice_adds_nothing(spark, tmp_path):
    # Made-up drop folder rows for the test.
    drops = spark.createDataFrame([
        ("in/actiondata_20210502_1.zip", "actiondata_20210502_1.zip", 10, T(2021, 5, 3),
         _zip(HEADER + "5,2021-05-02 10:00:00,7,visit,1.50,tv,501\n")),
        ("in/actiondata_20210502_2zip", "actiondata_20210502_2zip", 10, T(2021, 5, 3), b"x"),
    ], "path string, name string, length bigint, modified timestamp, content binary")
    layout = IngestLayout(str(tmp_path / "ingest"))
    first = run_action_ingest(spark, drops, layout, "2021-05-31").collect()
    second = run_action_ingest(spark, drops, layout, "2021-05-31").collect()
    assert [r.action_id for r in first] == [5] and len(second) == 1
    manifest = spark.read.parquet(f"{layout.manifests}/action_history/2021/05/31").collect()[0]
    assert (manifest.year, manifest.month, manifest.day, manifest.row_count) == ("2021", "05", "31", 1)
    assert os.path.exists(f"{layout.manifests}/action_history/2021/05/31/_SUCCESS")


def test_feed_stream_delivers_once_after_restart(spark, tmp_path):
    ddl = ("ad_id string, website_id string, cid int, commission_usd_amt decimal(9,2), action_id string, "
           "sid string, order_id string, posting_date string, publisher_cid int, loaded_at timestamp")
    row = lambda o, d, p=1: ("a", "w", 7, Decimal("1.25"), "x", "s", o, d, p, T(2021, 3, 1))
    ledger = spark.createDataFrame([("sent", "2021-03-01", "2021-03-02")], "order_id string, posting_date string, exec_date string")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.createDataFrame([row("a1", "2021-03-01"), row("sent", "2021-03-01"), row(None, "2021-03-01")], ddl).write.mode(
        "append").parquet(src)
    first = stream_unsent_commissions(spark, src, ddl, ledger, [1], "2021-01-27", out, ckpt).collect()
    assert sorted(r.order_id or "" for r in first) == ["", "a1"]
    spark.createDataFrame([row("a2", "2021-02-01"), row("a3", "2021-01-01"), row("a4", "2021-03-01", 2)], ddl).write.mode(
        "append").parquet(src)
    both = stream_unsent_commissions(spark, src, ddl, ledger, [1], "2021-01-27", out, ckpt).collect()
    assert sorted(r.order_id or "" for r in both) == ["", "a1", "a2"]
    assert {r.commission_usd_amt for r in both} == {Decimal("1.3")}


def test_stream_moves_processed_files_when_asked(spark, tmp_path):
    # Made-up vendor drops for the test.
    drop, archive = str(tmp_path / "drop"), str(tmp_path / "archive")
    os.makedirs(drop)
    layout = IngestLayout(str(tmp_path / "ingest"))
    utc = dt.timezone.utc
    _drop(drop, "actiondata_20210501_1.zip", "1,2021-05-01 10:00:00,7,visit,1.50,tv,501\n", T(2021, 5, 2, tzinfo=utc))
    ckpt = str(tmp_path / "ckpt")
    stream_action_ingest(spark, drop, layout, ckpt, archive_dir=archive)
    _drop(drop, "actiondata_20210502_1.zip", "2,2021-05-02 10:00:00,7,visit,1.50,tv,501\n", T(2021, 5, 3, tzinfo=utc))
    main = stream_action_ingest(spark, drop, layout, ckpt, archive_dir=archive)
    assert sorted(r.action_id for r in main.collect()) == [1, 2]
    moved = [f for _, _, files in os.walk(archive) for f in files if f.endswith(".zip")]
    assert moved == ["actiondata_20210501_1.zip"]
    assert os.listdir(drop) == ["actiondata_20210502_1.zip"]


def test_stream_order_of_deliveries(spark, tmp_path):
    # Made-up deliveries for the test.
    ddl = "name string, length bigint, modified timestamp, content binary"
    line = "{},2021-05-02 10:00:00,7,visit,{},tv,501\n"
    src, layout = str(tmp_path / "deliveries"), IngestLayout(str(tmp_path / "ingest"))

    def deliver(name, day, *members):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for member, text in members:
                zf.writestr(member, HEADER + text)
        spark.createDataFrame([(name, len(buf.getvalue()), T(2021, 5, day), buf.getvalue())], ddl).write.mode("append").parquet(src)
        main = stream_files(spark, spark.readStream.schema(ddl).parquet(src), layout, str(tmp_path / "ckpt"))
        return {r.action_id: (r.value, r.received_at.day) for r in main.collect()}

    # The last member wins, whatever the members' names and line numbers.
    got = deliver("actiondata_2.zip", 10, ("b.csv", line.format(9, 9) + line.format(1, 1.5)), ("a.csv", line.format(1, 2.5)))
    assert got == {9: (9.0, 10), 1: (2.5, 10)}
    # An older file that arrives later adds its new rows only.
    got = deliver("actiondata_1.zip", 8, ("a.csv", line.format(1, 3.5) + line.format(2, 3.5)))
    assert got == {9: (9.0, 10), 1: (2.5, 10), 2: (3.5, 8)}
    # The same name delivered again with new contents counts as a new file.
    got = deliver("actiondata_2.zip", 12, ("a.csv", line.format(1, 4.5)))
    assert got == {9: (9.0, 10), 1: (4.5, 12), 2: (3.5, 8)}
    assert spark.read.parquet(layout.archive_log).count() == 3
