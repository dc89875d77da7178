"""Physical plan checks: anti joins, pushed filters, shared scans, and where Python runs."""
from __future__ import annotations

import re
from admill.jobs import feed as J
from admill.jobs import ingest as I
from admill.operators.quality import FREQUENCY_KINDS, Metric, compute_metrics
from admill.sources.suites import parse_suites


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unsent_is_an_anti_join(spark, sf001):
    plan = _plan(J.unsent_commissions(spark, sf001))
    assert "LeftAnti" in plan and "LeftOuter" not in plan


def test_publisher_filter_reaches_the_scan(spark, sf001):
    plan = _plan(J.feed_window_candidates(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(publisher_cid", plan)


def test_scan_metrics_share_one_scan(spark, sf001):
    suites = parse_suites(spark.read.parquet(f"{sf001}/check_suites.parquet")).collect()
    known = [m for m in (Metric(r.kind or "", tuple(r.columns or ()), r.argument) for r in suites) if m.known]
    df = compute_metrics(spark.read.parquet(f"{sf001}/channel_delivery.parquet"), list(dict.fromkeys(known)))
    assert len({tuple(r.columns) for r in suites if r.kind in FREQUENCY_KINDS}) > 1
    plan = _plan(df)
    # One scan for the scan metrics and one grouping-sets pass for every frequency table.
    assert len(re.findall(r"FileScan parquet[^\n]*channel_delivery", plan)) == 2
    assert "Expand" in plan


def test_no_pairwise_joins(spark, sf001):
    from admill.jobs import attribution as A
    for df in (A.spot_response(spark, sf001), J.ledger_left_join(spark, sf001), J.suppressed_commissions(spark, sf001),
               J.ledger_reconciliation(spark, sf001), I.stage_to_main(spark, sf001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
