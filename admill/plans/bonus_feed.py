"""The partner bonus feed: export a run's unsent commissions, then record them.

A run selects feed rows with a valid posting date inside
``[start - lookback, end)`` and on or after the floor, of listed publishers,
whose order the ledger has not recorded under another run date. It writes

1. the eight-column upload snapshot (replacing the previous one),
2. the partner file ``<export_root>/<run_date>/<run_date>_bonus.csv``,
3. the run's rejected rows (listed publishers with unusable posting dates),
4. last, the ledger partition ``exec_date=<run_date>``.

Both the partner file and the ledger rows are derived from the snapshot as
written, so recording the ledger cannot change what was exported, and a rerun
for the same run date rebuilds identical outputs (its own partition is
ignored when deciding what is unsent).
"""
from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.session import cut_lineage
from admill.functions.dates import iso_date, parse_posting_date
from admill.operators.feed import (
    FEED_COLUMNS,
    UPLOAD_DDL,
    ledger_entries,
    unsent,
    upload_rows,
    window_candidates,
    with_posting_day,
)
from admill.sinks.files import exists
from admill.sinks.partner import write_partner_file
from admill.sinks.tables import (
    add_partition,
    make_folder,
    partition_path,
    register_external_table,
    replace_partition,
    replace_partitions,
    write_snapshot,
)

LEDGER_DDL = "order_id string, posting_date string, exec_date string"
PARALLEL_WRITES = 8


@dataclass(frozen=True)
class FeedRun:
    start: dt.date
    end: dt.date
    run_date: dt.date
    publishers: tuple[int, ...]
    floor: dt.date
    lookback_days: int = 4
    cid: str = "1"
    subid: str = "2"

    @staticmethod
    def of(start, end, run_date, publishers: Iterable[int], floor, lookback_days=4, cid="1", subid="2"):
        d = lambda v: v if isinstance(v, dt.date) else dt.date.fromisoformat(v)
        return FeedRun(d(start), d(end), d(run_date), tuple(int(p) for p in publishers), d(floor),
                       int(lookback_days), str(cid), str(subid))


@dataclass(frozen=True)
class FeedLayout:
    """Where a feed keeps its state; table names are registered in the session catalog."""
    snapshot_dir: str
    export_root: str
    ledger_dir: str
    rejects_dir: str
    snapshot_table: str = "bonus_upload"
    ledger_table: str = "sent_orders_ledger"
    #: With buckets, the ledger lies ready for joins by order and is never shuffled; choose them when the ledger is new.
    ledger_buckets: int = 0

    @property
    def true_up_dir(self) -> str:
        """What true-ups sent. Regular runs replace their own date's entries, so these lie apart."""
        return f"{self.ledger_dir.rstrip('/')}_true_up"

    def run_folder(self, run_date: dt.date) -> str:
        return f"{self.export_root.rstrip('/')}/{run_date.isoformat()}"


def register_ledger(spark: SparkSession, name: str, location: str, buckets: int = 0) -> DataFrame:
    """The sent-orders ledger as a table over its folder, partitioned by exec_date.

    Created only when missing; a new, empty folder reads as zero rows. The
    rows come from the folder itself, so a partition that a stopped run wrote
    but did not register counts as well.
    """
    table = register_external_table(spark, name, location, LEDGER_DDL, ["exec_date"], "order_id", buckets)
    return table if buckets else spark.read.schema(LEDGER_DDL).parquet(location)


def sent_ledgers(spark: SparkSession, layout: FeedLayout) -> list[DataFrame]:
    """Everything sent so far: by regular runs and by true-ups."""
    regular = register_ledger(spark, layout.ledger_table, layout.ledger_dir, layout.ledger_buckets)
    if not exists(spark, layout.true_up_dir):
        return [regular]
    return [regular, spark.read.schema(LEDGER_DDL).parquet(layout.true_up_dir)]


def record_sent(spark: SparkSession, entries: DataFrame, layout: FeedLayout, day: str) -> None:
    """Replaces the regular ledger's entries of one run date."""
    if layout.ledger_buckets:
        entries.select("order_id", "posting_date").repartition(layout.ledger_buckets, "order_id").createOrReplaceTempView("_sent_entries")
        spark.sql(f"INSERT OVERWRITE TABLE {layout.ledger_table} PARTITION (exec_date = '{day}') SELECT * FROM _sent_entries")
        spark.catalog.dropTempView("_sent_entries")
        if not exists(spark, partition_path(layout.ledger_dir, "exec_date", day)):
            make_folder(spark, partition_path(layout.ledger_dir, "exec_date", day))
    else:
        replace_partition(entries, layout.ledger_dir, "exec_date", day)
    add_partition(spark, layout.ledger_table, "exec_date", day)


def feed_rejects(feed: DataFrame, publishers: Iterable[int]) -> DataFrame:
    """Rows of listed publishers whose posting date is null or not a real date."""
    return feed.where(F.col("publisher_cid").isin([int(p) for p in publishers])).where(
        parse_posting_date(F.col("posting_date")).isNull()
    ).select(*FEED_COLUMNS)


def sent_rows(feed: DataFrame, ledgers: list[DataFrame], run: FeedRun) -> DataFrame:
    """Upload rows of one run against the ledgers, ignoring entries of the run date."""
    candidates = window_candidates(feed, run.start, run.end, run.publishers, run.floor, run.lookback_days)
    prior = [ledger.where(F.col("exec_date") != F.lit(run.run_date.isoformat())) for ledger in ledgers]
    return upload_rows(unsent(candidates, *prior))


def run_bonus_feed(
    spark: SparkSession,
    feed: DataFrame,
    layout: FeedLayout,
    run: FeedRun,
    before_ledger: Callable[[DataFrame], None] | None = None,
    undated: DataFrame | None = None,
) -> DataFrame:
    """Run one feed export end to end and return the snapshot as written.

    A feed stored by posting day is read for the run's days only; it has its
    rows without a usable date elsewhere, so pass them as ``undated``.
    """
    write_snapshot(sent_rows(feed, sent_ledgers(spark, layout), run), layout.snapshot_dir, UPLOAD_DDL)
    snapshot = register_external_table(spark, layout.snapshot_table, layout.snapshot_dir, UPLOAD_DDL)
    day = run.run_date.isoformat()
    write_partner_file(spark, snapshot, layout.run_folder(run.run_date), f"{day}_bonus.csv", run.cid, run.subid)
    replace_partition(
        feed_rejects(feed if undated is None else undated, run.publishers).withColumn("run_date", F.lit(day)),
        layout.rejects_dir, "run_date", day,
    )
    if before_ledger is not None:
        before_ledger(snapshot)
    record_sent(spark, ledger_entries(snapshot, run.run_date), layout, day)
    return spark.read.parquet(layout.snapshot_dir)


def ledger_has_run(spark: SparkSession, layout: FeedLayout, run_date: dt.date) -> bool:
    return exists(spark, partition_path(layout.ledger_dir, "exec_date", run_date.isoformat()))


def range_sends(
    feed: DataFrame, prior_ledgers: list[DataFrame], first: dt.date, last: dt.date,
    publishers: Iterable[int], floor: dt.date, lookback_days: int = 4,
) -> DataFrame:
    """Every run's sent rows of a daily catch-up over [first, last], in one pass.

    Run d sends [d - 1 - lookback, d), so a row posted on day p belongs to
    the runs p+1 .. p+1+lookback inside the range (at most lookback+1 of
    them); each row is exploded into those runs. A non-null order missing
    from the prior ledger is sent only by its first such run, which then
    records it, so later runs find it recorded; its rows of that run go
    together. Null-order rows never match and are sent by every run whose
    window holds them. The first run per order comes from a map-side
    ``min`` aggregation, so a hot order id does not land whole in one task.
    """
    lower = max(first - dt.timedelta(days=1 + lookback_days), floor)
    rows = with_posting_day(feed.where(F.col("publisher_cid").isin([int(p) for p in publishers]))).where(
        (F.col("posting_day") >= F.lit(lower)) & (F.col("posting_day") < F.lit(last))
    )
    runs = F.sequence(
        F.greatest(F.date_add("posting_day", 1), F.lit(first)),
        F.least(F.date_add("posting_day", 1 + lookback_days), F.lit(last)),
    )
    exploded = rows.withColumn("run_date", F.explode(runs))
    fresh = unsent(exploded, *prior_ledgers)
    keyed = fresh.where(F.col("order_id").isNotNull())
    first_runs = keyed.groupBy("order_id").agg(F.min("run_date").alias("run_date"))
    sent = keyed.join(first_runs, ["order_id", "run_date"], "left_semi").unionByName(
        fresh.where(F.col("order_id").isNull())
    )
    return upload_rows(sent, keep=["run_date"])


def run_range_backfill(
    spark: SparkSession,
    feed: DataFrame,
    layout: FeedLayout,
    first: str | dt.date,
    last: str | dt.date,
    publishers: Iterable[int],
    floor: str | dt.date,
    output_dir: str,
    lookback_days: int = 4,
    cid="1",
    subid="2",
) -> DataFrame:
    """Catch up day by day over [first, last]: run d sends [d-1-lookback, d) against
    the ledger its predecessors recorded.

    All runs are computed in one pass and their rows checkpointed; then each
    run's rows land in ``output_dir/run_date=<d>``, each run writes its dated
    partner file, the snapshot holds the last run's rows, and last all ledger
    partitions are written together. A stopped backfill resumes at the first
    run date without a ledger partition, with the same result.
    """
    d = lambda v: v if isinstance(v, dt.date) else dt.date.fromisoformat(v)
    first, last = d(first), d(last)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    todo = [day for day in days if not ledger_has_run(spark, layout, day)]
    if todo:
        start = todo[0]
        days = [day for day in days if day >= start]
        prior = [ledger.where(F.col("exec_date") < F.lit(start.isoformat())) for ledger in sent_ledgers(spark, layout)]
        sends = cut_lineage(range_sends(feed, prior, start, days[-1], publishers, d(floor), lookback_days))
        stamped = sends.withColumn("run_date", F.date_format("run_date", "yyyy-MM-dd"))
        replace_partitions(stamped, output_dir, ["run_date"])

        def day_rows(iso: str) -> DataFrame:
            folder = partition_path(output_dir, "run_date", iso)
            return spark.read.schema(UPLOAD_DDL).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], UPLOAD_DDL)

        def partner_file(day: dt.date) -> str:
            iso = day.isoformat()
            rows = day_rows(iso)
            return write_partner_file(spark, rows, layout.run_folder(day), f"{iso}_bonus.csv", cid, subid)

        # One small write per run folder; the writes are independent Spark jobs,
        # submitted concurrently so the scheduler packs them onto the executors.
        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            list(pool.map(partner_file, days))
        last_iso = days[-1].isoformat()
        write_snapshot(day_rows(last_iso), layout.snapshot_dir, UPLOAD_DDL)
        register_external_table(spark, layout.snapshot_table, layout.snapshot_dir, UPLOAD_DDL)
        replace_partition(
            feed_rejects(feed, publishers).withColumn("run_date", F.lit(last_iso)),
            layout.rejects_dir, "run_date", last_iso,
        )
        entries = (
            stamped.where(F.col("order_id").isNotNull())
            .select("order_id", iso_date(F.to_date("paid_order_ts", "MM/dd/yyyy")).alias("posting_date"),
                    F.col("run_date").alias("exec_date"))
            .distinct()
        )
        if not layout.ledger_buckets:
            replace_partitions(entries, layout.ledger_dir, ["exec_date"])
        for day in days:
            iso = day.isoformat()
            if layout.ledger_buckets:
                record_sent(spark, entries.where(F.col("exec_date") == iso), layout, iso)
            elif not ledger_has_run(spark, layout, day):
                # A run that sent nothing is recorded too, so that a finished backfill stays finished.
                record_sent(spark, entries.limit(0), layout, iso)
            else:
                add_partition(spark, layout.ledger_table, "exec_date", iso)
    if not exists(spark, output_dir):
        return spark.createDataFrame([], f"run_date date, {UPLOAD_DDL}")
    return spark.read.schema(f"{UPLOAD_DDL}, run_date string").parquet(output_dir).select(
        F.to_date(F.col("run_date").cast("string")).alias("run_date"),
        "ad_id", "website_id", "cid", "commission_usd_amt", "action_id", "sid", "paid_order_ts", "order_id",
    )
