"""Metrics from daily states equal those of all rows at once, and only new days are read."""
from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from admill.operators.daily_metrics import daily_metrics
from admill.operators.quality import Metric, compute_metrics
from admill.plans.channel_qc import run_channel_qc
from admill.plans.results_history import gather_results_history
from admill.sources.results import read_check_results

DDL = "channel string, day date, x double, y long, name string, url string"
SCAN = [
    Metric("size"), Metric("completeness", ("x",)), Metric("compliance", (), "x > 0 AND y < 50"), Metric("pattern", ("url",), "^https"),
    Metric("type_consistency", ("name",), "integer"), Metric("min", ("x",)), Metric("max", ("y",)), Metric("sum", ("x",)), Metric("mean", ("x",)),
    Metric("stddev", ("x",)), Metric("correlation", ("x", "y")),
]
KEYS = [Metric(kind, columns) for kind in ("uniqueness", "distinctness", "count_distinct", "entropy") for columns in (("name",), ("name", "y"))]
DAY = lambda n: dt.date(2021, 5, n)


def _rows(rng, days, n=40):
    value = lambda: rng.choice([None, 1e6 + rng.gauss(0, 3), rng.gauss(5, 2)])
    return [(c, DAY(d), value(), rng.choice([None, *range(60)]), rng.choice([None, "7", "a", "b", "-3"]), rng.choice([None, "https://a", "http://a"]))
            for c in ("video", "audio", None) for d in days for _ in range(n)] + [("once", DAY(days[0]), 1.0, None, None, None)]


def _values(df):
    return {(r.channel, r.metric_id): r.metric for r in df.collect()}


def _same(got, want):
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == (None if want[key] is None else pytest.approx(want[key], rel=1e-9, abs=1e-9)), key


def test_states_of_days_merge_to_the_whole(spark, tmp_path):
    rng, metrics = random.Random(1), [*SCAN, *KEYS, SCAN[0]]
    early, late = _rows(rng, [1, 2, 3]), _rows(rng, [4, 5])
    table = lambda rows: spark.createDataFrame(rows, DDL)
    run = lambda rows, **options: _values(daily_metrics(table(rows), metrics, str(tmp_path), "day", **options))
    _same(run(early), _values(compute_metrics(table(early), metrics)))
    # The rows of earlier days are gone, and still count.
    _same(run(late), _values(compute_metrics(table(early + late), metrics)))
    restated = _rows(rng, [2])
    rest = [r for r in early + late if r[1] != DAY(2)]
    _same(run(restated, days=[DAY(2)]), _values(compute_metrics(table(rest + restated), metrics)))
    # A day may lose all its rows.
    _same(run(restated, days=[DAY(5)]), _values(compute_metrics(table([r for r in rest if r[1] != DAY(5)] + restated), metrics)))


def test_sketches_stay_within_their_errors(spark, tmp_path):
    data = spark.range(60_000).selectExpr("'video' channel", "date_add(date'2021-05-01', int(id % 9)) day", "double(id % 20000) x")
    metrics = [Metric("approx_distinct", ("x",)), Metric("approx_quantile", ("x",), "0.5"), Metric("approx_quantile", ("x",), "0.95")]
    for part in ("day < '2021-05-05'", "day >= '2021-05-05'"):
        got = _values(daily_metrics(data.where(part), metrics, str(tmp_path), "day"))
    assert got["video", 0] == pytest.approx(20_000, rel=0.05)
    assert got["video", 1] == pytest.approx(10_000, abs=200) and got["video", 2] == pytest.approx(19_000, abs=200)


def test_quality_run_from_states_equals_a_full_run(spark, sf0001, tmp_path):
    suites, data = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("check_suites", "channel_delivery"))
    exact = ~F.col("kind").startswith("approx")
    found = []
    for name, parts in (("full", [F.lit(True)]), ("states", [F.col("delivery_date") < DAY(1), F.col("delivery_date") >= DAY(1)])):
        for part in parts:
            states = str(tmp_path / "store") if name == "states" else None
            run_channel_qc(spark, suites, data.where(part), str(tmp_path / name), "2021-06-01", states=states)
        rows = read_check_results(spark, str(tmp_path / name)).where(exact).collect()
        found.append({(r.channel, r.constraint): (r.metric, r.constraint_status) for r in rows})
    assert found[0].keys() == found[1].keys()
    for key, (metric, status) in found[0].items():
        assert found[1][key][1] == status and found[1][key][0] == (None if metric is None else pytest.approx(metric, rel=1e-9))


def _result_file(folder, **columns):
    folder.mkdir(parents=True)
    pq.write_table(pa.table({"channel": ["video"], "constraint": ["c"], **columns}), folder / "part-0.parquet")


def test_result_files_of_other_number_types(spark, tmp_path):
    # Made-up result files for the test, written by older and newer runs.
    root = tmp_path / "outputs"
    assert read_check_results(spark, str(root)).collect() == []
    _result_file(root / "video" / "checks" / "a", metric=pa.array([7], pa.int64()))
    _result_file(root / "video" / "checks" / "b", metric=[0.5], metric_version=pa.array([2], pa.int32()))
    _result_file(root / "video" / "metrics" / "c", metric=["text"])
    got = gather_results_history(spark, str(tmp_path), "outputs", str(tmp_path / "history"))
    assert sorted((r.result_key, r.metric, r.metric_version) for r in got.collect()) == [
        ("outputs/video/checks/a/part-0.parquet", 7.0, None), ("outputs/video/checks/b/part-0.parquet", 0.5, 2)]
    (root / "video" / "checks" / "a" / "part-1.parquet").write_bytes(b"damaged on purpose")
    with pytest.raises(ValueError, match="unreadable result files"):
        read_check_results(spark, str(root))
