"""Suite parsing, constraint evaluation, result scans and digests."""
from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from admill.jobs import checks as C
from admill.operators.checks import failure_digest, verify_constraints
from admill.plans.channel_qc import run_channel_qc
from admill.sources.results import read_check_results
from admill.sources.suites import parse_suites
from conftest import assert_same_rows, duck

SQL_CASES = [
    (C.check_suite_scan, C.CHECK_SUITE_SCAN_SQL),
    (C.failure_digest, C.FAILURE_DIGEST_SQL),
    (C.check_results_scan, C.CHECK_RESULTS_SCAN_SQL),
    (C.failed_constraints, C.FAILED_CONSTRAINTS_SQL),
    (C.metric_anomalies, C.METRIC_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_result_audits_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001, sql))


def _suite(spark, entries):
    return spark.createDataFrame(entries, "suite_key string, body string")


def test_suite_layouts_and_channel_names(spark):
    compact = json.dumps({"check": "c1", "level": "Error", "constraints": [
        {"name": "n", "kind": "size", "columns": [], "argument": None, "min": 1, "max": None},
        {"name": "q", "kind": "approx_quantile", "columns": ["x"], "argument": "0.5"}]})
    spaced = json.dumps({"constraints": [{"kind": "max", "name": "m", "columns": ["x"], "max": 3.5}],
                         "level": "Warning", "check": "c2"}, indent=4)
    rows = parse_suites(_suite(spark, [("qc/a/audio.v2.json", compact), ("video.json", spaced)])).collect()
    got = {(r.channel, r.ordinal): r for r in rows}
    assert set(got) == {("audio", 1), ("audio", 2), ("video", 1)}
    assert got[("audio", 1)].min == 1.0 and got[("audio", 1)].columns == []
    assert got[("audio", 2)].argument == "0.5" and got[("audio", 2)].max is None
    assert got[("video", 1)].level == "Warning" and got[("video", 1)].max == 3.5


def test_statuses_bounds_and_unknown_kind(spark):
    data = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), ("a", 2, "y"), ("b", 5, "z")], "channel string, v int, s string")
    body = json.dumps({"check": "t", "level": "Error", "constraints": [
        {"name": "rows", "kind": "size", "columns": [], "min": 3, "max": 3},
        {"name": "full", "kind": "completeness", "columns": ["s"], "min": 1.0},
        {"name": "uniq", "kind": "uniqueness", "columns": ["v"], "min": 0.3},
        {"name": "fresh", "kind": "freshness", "columns": ["v"]},
        {"name": "top", "kind": "max", "columns": ["v"], "max": 2},
        {"name": "ghost", "kind": "completeness", "columns": ["nope"], "min": 1},
        {"name": "badsql", "kind": "compliance", "columns": [], "argument": "v >>> 2", "min": 1}]})
    out = {r.constraint: r for r in verify_constraints(parse_suites(_suite(spark, [("a.json", body)])), data).collect()}
    assert (out["rows"].metric, out["rows"].constraint_status) == (3.0, "Success")
    assert out["full"].constraint_status == "Failure" and abs(out["full"].metric - 2 / 3) < 1e-12
    assert out["uniq"].metric == pytest.approx(1 / 3) and out["uniq"].constraint_status == "Success"
    assert out["fresh"].metric is None and out["fresh"].constraint_status == "Failure"
    assert out["fresh"].constraint_message
    assert out["top"].constraint_status == "Success" and out["top"].constraint_message is None
    assert out["ghost"].metric is None and out["ghost"].constraint_status == "Failure"
    assert out["badsql"].metric is None and out["badsql"].constraint_status == "Failure"


def test_channel_qc_stores_and_digests(spark, sf001, tmp_path):
    suites = spark.read.parquet(f"{sf001}/check_suites.parquet")
    broken = _suite(spark, [("qc/checksjson/radio.json", "{not json")])  # made-up damaged suite for the test
    data = spark.read.parquet(f"{sf001}/channel_delivery.parquet")
    out = str(tmp_path / "outputs")
    digest = {r.channel: r for r in run_channel_qc(spark, suites.unionByName(broken), data, out, "2021-06-01").collect()}
    assert set(digest) == {"audio", "video", "social", "radio"}
    assert digest["radio"].failures == 1
    verified = C.verify_constraints(spark, sf001)
    for ch in ("audio", "video", "social"):
        mine = verified.where(F.col("channel") == ch)
        assert digest[ch].constraints == mine.count()
        assert digest[ch].failures == mine.where(F.col("constraint_status") == "Failure").count()
        names = [f.constraint for f in digest[ch].failed]
        assert names == sorted(names)
    again = run_channel_qc(spark, suites, data, out, "2021-06-01").collect()
    assert len(again) == 3
    stored = read_check_results(spark, out)
    assert stored.where(F.col("channel") == "audio").count() == verified.where(F.col("channel") == "audio").count()


def test_failure_digest_orders_and_keeps_passing_channels(spark):
    rows = spark.createDataFrame([
        ("a", "z", 1.0, "Failure", "m1"), ("a", "b", None, "Failure", "m2"), ("a", "b", 0.5, "Failure", "m3"),
        ("a", "c", 2.0, "failure", None), ("p", "x", 1.0, "Success", None), ("p", "y", None, None, None),
    ], "channel string, constraint string, metric double, constraint_status string, constraint_message string")
    got = {r.channel: r for r in failure_digest(rows).collect()}
    assert got["p"].results == 2 and got["p"].failures == 0 and got["p"].failed == []
    assert [(f.constraint, f.metric) for f in got["a"].failed] == [("b", None), ("b", 0.5), ("z", 1.0)]
    assert got["a"].results == 4 and got["a"].failures == 3


def test_result_folder_reader_filters_paths(spark, tmp_path):
    root = tmp_path / "checks-root"  # the root's own name mentions checks
    schema = "channel string, constraint string, constraint_status string"
    spark.createDataFrame([("audio", "a", "Failure")], schema).write.parquet(str(root / "audio/checks/r1"))
    spark.createDataFrame([("audio", "b", "Success", 3)], schema + ", metric_version int").write.parquet(
        str(root / "audio/checks/r2"))
    spark.createDataFrame([("audio", "c", "Failure")], schema).write.parquet(str(root / "audio/metrics"))
    got = read_check_results(spark, str(root)).collect()
    assert sorted(r.constraint for r in got) == ["a", "b"]
    assert {r.constraint: r.metric_version for r in got} == {"a": None, "b": 3}
    empty = read_check_results(spark, str(tmp_path / "missing"))
    assert empty.count() == 0 and "constraint_status" in empty.columns


def _duck_metric(kind, cols, arg, channel):
    where = f"channel = '{channel}'"
    c = cols[0] if cols else None
    if kind == "size":
        return f"SELECT count(*)::DOUBLE FROM channel_delivery WHERE {where}"
    if kind == "completeness":
        return f"SELECT count({c}) / count(*) FROM channel_delivery WHERE {where}"
    if kind == "compliance":
        return f"SELECT count(*) FILTER (WHERE {arg}) / count(*) FROM channel_delivery WHERE {where}"
    if kind == "pattern":
        return f"SELECT count(*) FILTER (WHERE regexp_matches({c}, '{arg}')) / count(*) FROM channel_delivery WHERE {where}"
    if kind == "type_consistency":
        text = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
        return (f"SELECT CASE WHEN count({c}) = 0 THEN NULL ELSE count(*) FILTER (WHERE regexp_full_match({text}, "
                f"'[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')) / count({c}) END FROM channel_delivery WHERE {where}")
    if kind in ("min", "max", "sum"):
        return f"SELECT {kind}({c})::DOUBLE FROM channel_delivery WHERE {where}"
    if kind == "mean":
        return f"SELECT avg({c}::DOUBLE) FROM channel_delivery WHERE {where}"
    if kind == "stddev":
        return f"SELECT stddev_pop({c}::DOUBLE) FROM channel_delivery WHERE {where}"
    if kind == "correlation":
        return f"SELECT corr({cols[0]}::DOUBLE, {cols[1]}::DOUBLE) FROM channel_delivery WHERE {where}"
    keys = ", ".join(cols)
    freq = f"(SELECT count(*) AS n FROM channel_delivery WHERE {where} GROUP BY {keys})"
    return {
        "uniqueness": f"SELECT sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) / sum(n) FROM {freq}",
        "distinctness": f"SELECT count(*) / sum(n) FROM {freq}",
        "count_distinct": f"SELECT count(*)::DOUBLE FROM {freq}",
        "entropy": f"SELECT ln(sum(n)) - sum(n * ln(n)) / sum(n) FROM {freq}",
    }.get(kind)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_verify_matches_independent_metrics(spark, request, scale):
    tables = request.getfixturevalue(scale)
    suites = {(r.channel, r.name): r for r in C.check_suite_scan(spark, tables).collect()}
    checked = 0
    for r in C.verify_constraints(spark, tables).collect():
        spec = suites[(r.channel, r.constraint)]
        sql = None if spec.kind.startswith("approx") else _duck_metric(spec.kind, spec.columns, spec.argument, r.channel)
        if sql is None:
            continue
        want = duck(tables, sql).iloc[0, 0]
        if want is None or want != want:
            assert r.metric is None
        else:
            assert r.metric == pytest.approx(float(want), rel=1e-9, abs=1e-12), (r.channel, r.constraint)
            ok = (spec.min is None or r.metric >= spec.min) and (spec.max is None or r.metric <= spec.max)
            assert r.constraint_status == ("Success" if ok else "Failure")
        checked += 1
    assert checked >= 30


def test_suite_files_from_a_folder(spark, tmp_path):
    from admill.sources.suites import read_suite_files
    folder = tmp_path / "checksjson"
    (folder / "nested").mkdir(parents=True)
    (folder / "audio.json").write_text(json.dumps(
        {"check": "a", "level": "Error", "constraints": [{"name": "n", "kind": "size", "columns": []}]}, indent=2))
    (folder / "nested" / "video.v2.json").write_text(json.dumps(
        {"check": "v", "level": "Warning", "constraints": [{"name": "m", "kind": "max", "columns": ["x"], "max": 1}]}))
    (folder / "notes.txt").write_text("ignored")
    rows = parse_suites(read_suite_files(spark, str(folder))).collect()
    assert sorted((r.channel, r.check, r.name) for r in rows) == [("audio", "a", "n"), ("video", "v", "m")]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_failed_rows_account_for_the_metric(spark, request, scale):
    from collections import Counter

    from admill.jobs import checks as jobs
    tables = request.getfixturevalue(scale)
    rows = Counter((r.channel, r.constraint) for r in jobs.failed_constraint_rows(spark, tables).select("channel", "constraint").collect())
    sizes = Counter(r.channel for r in spark.read.parquet(f"{tables}/channel_delivery.parquet").select("channel").collect())
    want = Counter()
    for r in jobs.verify_constraints(spark, tables).collect():
        if r.constraint_status == "Failure" and r.metric is not None and r.kind in ("completeness", "compliance", "pattern", "uniqueness"):
            want[r.channel, r.constraint] += round((1 - r.metric) * sizes[r.channel])
    assert want and all(rows[k] == n for k, n in want.items())
