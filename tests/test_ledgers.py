"""What was sent stays sent: ledgers of several jobs, ledgers in buckets, and feeds read by posting day."""
from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from admill.operators.feed import window_candidates
from admill.plans.bonus_feed import FeedLayout, FeedRun, run_bonus_feed, run_range_backfill, sent_ledgers, sent_rows
from admill.plans.feed_store import FEED_DDL, load_feed_days, read_undated_rows
from admill.plans.true_up import run_true_up

UTC = dt.timezone.utc


def _row(order, day, amount="5.00", publisher=7):
    return "a", "w", 1, Decimal(amount), "t", "s", order, day, publisher, dt.datetime(2021, 3, 9, tzinfo=UTC)


def _layout(tmp_path, **options):
    tag = uuid.uuid4().hex[:8]
    return FeedLayout(*(str(tmp_path / tag / n) for n in ("upload", "export", "ledger", "rejects")), f"upload_{tag}", f"ledger_{tag}", **options)


def _run(day, start):
    return FeedRun.of(start, day, day, [7], "2021-01-27")


def test_no_order_of_a_true_up_is_sent_again(spark, tmp_path):
    # Made-up commissions for the test: one posted long ago, one lately.
    feed = spark.createDataFrame([_row("old", "2021-02-01"), _row("new", "2021-03-08")], FEED_DDL)
    layout, day = _layout(tmp_path), dt.date(2021, 3, 9)
    true_up = lambda date: sorted(r.order_id for r in run_true_up(spark, feed, layout, date, [7], dt.date(2021, 1, 27)).collect())
    regular = lambda: sorted(r.order_id for r in run_bonus_feed(spark, feed, layout, _run("2021-03-09", "2021-03-08")).collect())
    assert regular() == ["new"] and true_up(day) == ["old"] and regular() == ["new"] and true_up(day) == ["old"]
    for later in range(1, 12):
        assert true_up(day + dt.timedelta(days=later)) == []
    assert sorted((r.order_id, r.exec_date) for part in sent_ledgers(spark, layout) for r in part.collect()) == [("new", "2021-03-09"), ("old", "2021-03-09")]


@pytest.mark.parametrize("buckets", [0, 4])
def test_runs_with_and_without_buckets(spark, tmp_path, buckets):
    # Made-up commissions for the test, with repeated and missing orders.
    rows = [_row(f"o{i % 40}", f"2021-03-0{1 + i % 7}") for i in range(60)] + [_row(None, "2021-03-05")] * 2
    feed, layout = spark.createDataFrame(rows, FEED_DDL), _layout(tmp_path, ledger_buckets=buckets)
    early = run_range_backfill(spark, feed, layout, "2021-03-02", "2021-03-04", [7], "2021-01-27", str(tmp_path / "rows"))
    sent = {r.order_id for r in early.collect()}
    got = sorted(r.order_id or "" for r in run_bonus_feed(spark, feed, layout, _run("2021-03-08", "2021-03-05")).collect())
    assert got == sorted((r[6] or "") for r in rows if r[6] not in sent)
    # A rerun changes nothing, and another session finds all partitions.
    assert run_bonus_feed(spark, feed, layout, _run("2021-03-08", "2021-03-05")).count() == len(got)
    spark.sql(f"DROP TABLE {layout.ledger_table}")
    assert run_bonus_feed(spark, feed, layout, _run("2021-03-09", "2021-03-05")).where("order_id is not null").count() == 0


def test_a_ledger_in_buckets_is_not_shuffled(spark, tmp_path):
    feed = spark.createDataFrame([_row(f"o{i}", "2021-03-08") for i in range(50)], FEED_DDL)
    layout = _layout(tmp_path, ledger_buckets=8)
    run_bonus_feed(spark, feed, layout, _run("2021-03-09", "2021-03-08"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sent_rows(feed, sent_ledgers(spark, layout), _run("2021-03-10", "2021-03-09"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "LeftAnti" in plan and plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_a_stored_feed_is_read_for_the_days_of_a_run_only(spark, tmp_path):
    # Made-up commissions for the test, some with unusable dates.
    days = ["2021-02-20", "2021-3-1", "2021-03-05 10:00:00", "N/A", None, "2021-03-08", "2021-03-09"]
    feed = spark.createDataFrame([_row(f"o{i}", d) for i, d in enumerate(days)] + [_row("x", "2021-03-05", publisher=8)], FEED_DDL)
    root, run = str(tmp_path / "store"), _run("2021-03-09", "2021-03-05")
    stored = load_feed_days(spark, feed, root)
    plain, by_day = _layout(tmp_path), _layout(tmp_path)
    want = run_bonus_feed(spark, feed, plain, run).collect()
    got = run_bonus_feed(spark, stored, by_day, run, undated=read_undated_rows(spark, root)).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and len(got) == 3
    rejects = [sorted(str(r) for r in spark.read.parquet(x.rejects_dir).collect()) for x in (plain, by_day)]
    assert rejects[0] == rejects[1] and len(rejects[0]) == 2
    candidates = window_candidates(stored, run.start, run.end, run.publishers, run.floor)
    scan = next(line for line in candidates._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line)
    assert "posting_day" in scan.split("PartitionFilters: [")[1].split("]")[0] and candidates.where(F.col("posting_day").isNull()).count() == 0
