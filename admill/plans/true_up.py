"""The partner true-up: send late commissions and reversals that the regular feed runs can no longer reach."""
from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.operators.feed import UPLOAD_DDL, ledger_entries, true_up
from admill.plans.bonus_feed import FeedLayout, sent_ledgers
from admill.sinks.partner import write_partner_file
from admill.sinks.tables import partition_path, replace_partition

# Days before the run date that regular runs still cover.
COVERED_DAYS = 5


def run_true_up(
    spark: SparkSession, feed: DataFrame, layout: FeedLayout, run_date: dt.date, publishers: Iterable[int],
    floor: dt.date, covered_days: int = COVERED_DAYS, cid="1", subid="2",
) -> DataFrame:
    """Send what was posted more than ``covered_days`` before the run date, and return the sent rows.

    The rows are stored, then written as the partner file
    ``<export_root>/true_up/<run_date>/<run_date>_true_up.csv``, and last
    recorded in the true-ups' own part of the ledger, which every job reads
    along with the regular one. So neither job ever replaces what the other
    recorded. Entries of the run date itself are ignored, so a rerun builds the
    same file.
    """
    day = run_date.isoformat()
    regular, *others = sent_ledgers(spark, layout)
    prior = reduce(DataFrame.unionByName, others, regular).where(F.col("exec_date") != day)
    root = f"{layout.export_root.rstrip('/')}/true_up"
    rows_dir = partition_path(f"{root}_rows", "run_date", day)
    before = run_date - dt.timedelta(days=covered_days)
    true_up(feed, prior, before, publishers, floor).write.mode("overwrite").parquet(rows_dir)
    sent = spark.read.schema(f"{UPLOAD_DDL}, reason string").parquet(rows_dir)
    write_partner_file(spark, sent, f"{root}/{day}", f"{day}_true_up.csv", cid, subid)

    replace_partition(ledger_entries(sent, run_date), layout.true_up_dir, "exec_date", day)
    return sent
