"""Drafted check suites, the feed store by posting day, the partner true-up, cleared drop folders and stored reports."""
from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from admill.jobs import attribution, checks, feed
from admill.operators.checks import verify_constraints
from admill.operators.suggest import suggest_constraints
from admill.plans.action_ingest import DROP_DDL, IngestLayout, ingest_and_clear, run_action_ingest
from admill.plans.bonus_feed import FeedLayout
from admill.plans.feed_store import FEED_DDL, load_feed_days
from admill.plans.bonus_feed import sent_ledgers
from admill.plans.true_up import run_true_up
from admill.sinks import versioned
from admill.sinks.mart import replace_changed
from admill.sinks.tables import register_external_table
from admill.sources.suites import parse_suites, read_suite_files, write_suites
from admill.sources.tables import CHANNEL_DELIVERY, read_table
from conftest import assert_same_rows, duck

UTC = dt.timezone.utc


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_drafted_suites_pass_on_their_own_data(spark, request, scale, tmp_path):
    data = read_table(spark, request.getfixturevalue(scale), CHANNEL_DELIVERY)
    drafts = suggest_constraints(data, "delivery_id")
    folder = str(tmp_path / "suites")
    written = write_suites(spark, drafts, folder)
    assert len(written) == data.select("channel").distinct().count()
    results = verify_constraints(parse_suites(read_suite_files(spark, folder)), data).collect()
    assert len(results) == drafts.count() and {r.constraint_status for r in results} == {"Success"}
    assert write_suites(spark, drafts, folder) == []


def test_draft_of_a_small_channel(spark):
    # Made-up deliveries for the test.
    rows = [("a", i, None if i < 7 else "it's", f"{i}.5" if i else "n/a", -1 if i == 0 else i, None) for i in range(10)]
    data = spark.createDataFrame(rows, "channel string, delivery_id long, kind string, cpm string, clicks int, none string")
    got = {(r.column_name, r.kind): (r.argument, r["min"]) for r in suggest_constraints(data, "delivery_id").collect()}
    listed = "cpm IN ('1.5', '2.5', '3.5', '4.5', '5.5', '6.5', '7.5', '8.5', '9.5', 'n/a')"
    assert got == {
        ("delivery_id", "completeness"): (None, 1.0), ("kind", "completeness"): (None, 0.3), ("cpm", "completeness"): (None, 1.0),
        ("clicks", "completeness"): (None, 1.0), ("none", "completeness"): (None, 0.0), ("delivery_id", "uniqueness"): (None, 1.0),
        ("delivery_id", "compliance"): ("delivery_id >= 0", 1.0), ("clicks", "compliance"): ("clicks >= 0", 0.9),
        ("kind", "compliance"): (r"kind IN ('it\'s')", 0.3), ("cpm", "compliance"): (listed, 1.0), ("cpm", "type_consistency"): ("double", 0.9),
    }


def test_feed_store_matches_feed(spark, sf0001):
    assert_same_rows(feed.feed_day_store(spark, sf0001), duck(sf0001, feed.FEED_DAY_STORE_SQL))


def _posting(order, day, amount="5.00", loaded=1):
    return "a", "w", 1, Decimal(amount), "t", "s", order, day, 7, dt.datetime(2021, 3, loaded, tzinfo=UTC)


def test_feed_loads_rerun_and_overlap(spark, tmp_path):
    # Made-up commissions for the test.
    rows = [_posting("1", "2021-02-01"), _posting("2", "2021-02-01", loaded=5), _posting("3", "no date"), _posting("4", None, loaded=5)]
    source, root = spark.createDataFrame(rows, FEED_DDL), str(tmp_path / "store")
    middle = dt.datetime(2021, 3, 5, tzinfo=UTC)
    load_feed_days(spark, source, root, end=middle)
    for _ in range(2):
        stored = load_feed_days(spark, source, root, start=middle)
    assert sorted((r.order_id, r.posting_day) for r in stored.collect()) == [("1", dt.date(2021, 2, 1)), ("2", dt.date(2021, 2, 1))]
    assert sorted(r.order_id for r in spark.read.parquet(f"{root}/rejects").collect()) == ["3", "4"]
    with pytest.raises(ValueError, match="overlaps"):
        load_feed_days(spark, source, root, start=dt.datetime(2021, 3, 4, tzinfo=UTC), end=middle)


def test_true_up_keeps_other_ledger_entries(spark, tmp_path):
    # Made-up commissions and ledger entries for the test.
    rows = [_posting("missed", "2021-03-01"), _posting("sent", "2021-03-01"), _posting("sent", "2021-03-02", "-5.00"),
            _posting("known", "2021-03-02", "-5.00"), _posting("recent", "2021-06-05"), _posting(None, "2021-03-01"), _posting("early", "2021-01-01")]
    layout = FeedLayout(*(str(tmp_path / n) for n in ("upload", "export", "ledger", "rejects")), ledger_table="true_up_ledger")
    ledger = [("sent", "2021-03-01", "2021-03-08"), ("known", "2021-03-02", "2021-03-08"), ("other", "2021-06-09", "2021-06-10")]
    spark.createDataFrame(ledger, "order_id string, posting_date string, exec_date string").write.partitionBy("exec_date").parquet(layout.ledger_dir)
    run_date, name = dt.date(2021, 6, 10), "2021-06-10"
    files = []
    for _ in range(2):
        sent = run_true_up(spark, spark.createDataFrame(rows, FEED_DDL), layout, run_date, [7], dt.date(2021, 1, 27))
        files.append((tmp_path / "export" / "true_up" / name / f"{name}_true_up.csv").read_text())
    assert sorted((r.order_id, r.reason) for r in sent.collect()) == [("missed", "missed"), ("sent", "reversal")]
    assert files[0] == files[1] and files[0].count("\n") == 5
    held = [r for part in sent_ledgers(spark, layout) for r in part.where(F.col("exec_date") == name).collect()]
    assert sorted((r.order_id, r.posting_date) for r in held) == [("missed", "2021-03-01"), ("other", "2021-06-09"), ("sent", "2021-03-02")]


def _archive(action_id: int) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a.csv", f"action_id,action_ts,user_id,action_type,value,device,dma\n{action_id},2021-05-02 10:00:00,7,visit,1.50,tv,501\n")
    return out.getvalue()


def test_clearing_keeps_damaged_files_and_all_bytes(spark, tmp_path):
    # Made-up vendor drops for the test; one is no archive.
    when = dt.datetime(2021, 5, 3, tzinfo=UTC)
    contents = {"actiondata_1.zip": _archive(1), "actiondata_2.zip": b"damaged", "notes.txt": b"text"}
    drops = spark.createDataFrame([(f"in/{n}", n, len(c), when, c) for n, c in contents.items()], DROP_DDL)
    table, layout = str(tmp_path / "drops"), IngestLayout(str(tmp_path / "ingest"), "clearing_staging")
    versioned.write_version(spark, drops, table)
    run_action_ingest(spark, drops, layout, "2021-05-31")
    assert versioned.read_current(spark, table, DROP_DDL).count() == 3
    for _ in range(2):
        left = ingest_and_clear(spark, table, layout, "2021-05-31")
        assert sorted(r.name for r in left.collect()) == ["actiondata_2.zip", "notes.txt"]
    kept = spark.read.parquet(layout.raw).where("name = 'actiondata_1.zip'").collect()
    assert [bytes(r.content) for r in kept] == [contents["actiondata_1.zip"]]


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_return_report_matches_range_join(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same_rows(attribution.tv_return_report(spark, tables), duck(tables, attribution.TV_RETURN_REPORT_SQL))


def test_report_rewrites_changed_weeks_only(spark, tmp_path):
    root = str(tmp_path / "report")
    ddl = "week date, n int"
    weeks = [dt.date(2021, 3, day) for day in (1, 8, 15)]
    replace_changed(spark, spark.createDataFrame([(w, 1) for w in weeks], ddl), root, "week")
    before = {w: os.listdir(f"{root}/week={w}") for w in weeks}
    got = replace_changed(spark, spark.createDataFrame([(weeks[0], 1), (weeks[1], 2)], ddl), root, "week")
    assert sorted(got.collect()) == [(weeks[0], 1), (weeks[1], 2)]
    assert os.listdir(f"{root}/week={weeks[0]}") == before[weeks[0]] and os.listdir(f"{root}/week={weeks[1]}") != before[weeks[1]]


def test_table_name_over_another_folder_fails(spark, tmp_path):
    register_external_table(spark, "placed_once", str(tmp_path / "a"), "n int")
    assert register_external_table(spark, "placed_once", f"{tmp_path}/a/", "n int").count() == 0
    with pytest.raises(ValueError, match="placed_once"):
        register_external_table(spark, "placed_once", str(tmp_path / "b"), "n int")
