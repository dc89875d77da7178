"""Tables by date: upserts leave other days alone, readers see one state, SQL sees the same."""
from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from admill.sinks import dated

DDL = "action_id bigint, value double, action_date date"
DAY = lambda n: dt.date(2021, 5, n)


def _files(root):
    found = {}
    for folder, _, names in os.walk(f"{root}/data"):
        for name in names:
            if name.startswith("part-"):
                found[os.path.join(folder, name)] = os.stat(os.path.join(folder, name)).st_mtime_ns
    return found


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_upsert_writes_only_the_days_it_changes(spark, tmp_path):
    root = str(tmp_path / "main")
    assert dated.read(spark, root, DDL).collect() == []
    first = [(1, 1.0, DAY(1)), (2, 1.0, DAY(2)), (2, 1.0, DAY(2)), (3, 1.0, DAY(3)), (4, 1.0, DAY(4)), (5, 1.0, None)]
    dated.replace(spark, spark.createDataFrame(first, DDL), root)
    before, reader = _files(root), dated.read(spark, root, DDL)
    # 3 moves to the 6th and leaves its day empty; 1 gets a new value.
    new = spark.createDataFrame([(3, 2.0, DAY(6)), (1, 2.0, DAY(1))], DDL)
    after = dated.upsert(spark, new, root, DDL)
    want = [(1, 2.0, DAY(1)), (2, 1.0, DAY(2)), (2, 1.0, DAY(2)), (3, 2.0, DAY(6)), (4, 1.0, DAY(4)), (5, 1.0, None)]
    assert _rows(after) == sorted(want, key=str)
    assert _rows(reader) == sorted(first, key=str)
    assert {k: v for k, v in _files(root).items() if k in before} == before
    written = {f.rsplit("/", 2)[1] for f in set(_files(root)) - set(before)}
    assert written == {"action_date=2021-05-01", "action_date=2021-05-06"}
    assert _rows(dated.upsert(spark, spark.createDataFrame([(5, 3.0, None)], DDL), root, DDL).where("action_id = 5")) == [(5, 3.0, None)]


def test_a_stopped_write_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "main")
    dated.replace(spark, spark.createDataFrame([(1, 1.0, DAY(1))], DDL), root)
    # What a write leaves that stopped before its list of days was stored.
    spark.createDataFrame([(1, 9.0, DAY(1))], DDL).write.partitionBy("action_date").parquet(f"{root}/data/write=2")
    assert _rows(dated.read(spark, root, DDL)) == [(1, 1.0, DAY(1))]
    assert _rows(dated.upsert(spark, spark.createDataFrame([(2, 1.0, DAY(1))], DDL), root, DDL)) == [(1, 1.0, DAY(1)), (2, 1.0, DAY(1))]


def test_a_date_filter_reads_only_its_days(spark, tmp_path):
    root = str(tmp_path / "main")
    dated.replace(spark, spark.createDataFrame([(i, 1.0, DAY(i)) for i in range(1, 9)], DDL), root)
    one = dated.read(spark, root, DDL).where(F.col("action_date") == DAY(3))
    assert one.count() == 1 and len(one.inputFiles()) == 8
    assert "PartitionFilters: [isnotnull(action_date" in one._jdf.queryExecution().toString()


def test_the_view_moves_to_the_new_state(spark, tmp_path):
    root, name = str(tmp_path / "main"), f"actions_{uuid.uuid4().hex[:8]}"
    dated.replace(spark, spark.createDataFrame([(1, 1.0, DAY(1)), (2, 1.0, DAY(2)), (3, 1.0, None)], DDL), root)
    assert _rows(dated.publish(spark, root, DDL, name)) == sorted([(1, 1.0, DAY(1)), (2, 1.0, DAY(2)), (3, 1.0, None)], key=str)
    dated.upsert(spark, spark.createDataFrame([(2, 5.0, DAY(3))], DDL), root, DDL)
    assert spark.table(name).where("action_id = 2").first().value == 1.0
    dated.publish(spark, root, DDL, name)
    assert _rows(spark.sql(f"SELECT * FROM {name} WHERE action_date >= '2021-05-02'")) == [(2, 5.0, DAY(3))]
