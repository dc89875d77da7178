"""Transforms of the affiliate commission feed and the sent-orders ledger.

The feed carries one row per posted commission with a text ``posting_date``;
the ledger records which ``order_id`` values a run (``exec_date``) already
delivered. Order ids compare as exact text: case and spaces count, and a
null id matches nothing.
"""
from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admill.functions.dates import iso_date, parse_posting_date, us_date
from admill.functions.numbers import overflows, partner_amount
from admill.session import cut_lineage

FEED_COLUMNS = [
    "ad_id", "website_id", "cid", "commission_usd_amt", "action_id", "sid",
    "order_id", "posting_date", "publisher_cid", "loaded_at",
]
# Column order of the partner upload; the CSV has no header, so the partner reads fields by position.
UPLOAD_COLUMNS = [
    "ad_id", "website_id", "cid", "commission_usd_amt", "action_id", "sid",
    "paid_order_ts", "order_id",
]
UPLOAD_DDL = (
    "ad_id string, website_id string, cid int, commission_usd_amt decimal(4,1), "
    "action_id string, sid string, paid_order_ts string, order_id string"
)
LEDGER_COLUMNS = ["order_id", "posting_date", "exec_date"]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def with_posting_day(feed: DataFrame) -> DataFrame:
    """Adds ``posting_day``, the parsed posting date (null when invalid), unless the feed has it already.

    A stored feed that is partitioned by it then reads only the days asked for.
    """
    if "posting_day" in feed.columns:
        return feed
    return feed.withColumn("posting_day", parse_posting_date(F.col("posting_date")))


def window_candidates(
    feed: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    publishers: Iterable[int],
    floor: str | dt.date,
    lookback_days: int = 4,
) -> DataFrame:
    """Rows a run may send: valid date in [start - lookback, end), on or after
    the floor, and a listed publisher. The publisher test reaches the Parquet
    scan; a text date cannot be pushed down and is parsed once."""
    lower = max(_date(start) - dt.timedelta(days=lookback_days), _date(floor))
    day = F.col("posting_day")
    return with_posting_day(
        feed.where(F.col("publisher_cid").isin([int(p) for p in publishers]))
    ).where((day >= F.lit(lower)) & (day < F.lit(_date(end))))


def date_rejects(feed: DataFrame) -> DataFrame:
    """Rows the export cannot send: a null or invalid posting date ('bad_date'),
    else an amount that overflows decimal(4,1) after rounding ('amount_overflow')."""
    day = parse_posting_date(F.col("posting_date"))
    reason = F.when(day.isNull(), F.lit("bad_date")).when(
        overflows(F.col("commission_usd_amt")), F.lit("amount_overflow")
    )
    return feed.select(*FEED_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def unsent(feed: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Feed rows whose order id is in no ledger row, repeats kept; a null id never matches.

    One anti join with each ledger as it is: adaptive execution can split a hot
    order only while no aggregation stands between the shuffle and the join,
    and a ledger stored in buckets of its order ids is not shuffled at all.
    """
    left = feed
    for ledger in ledgers:
        left = left.join(ledger.select("order_id"), "order_id", "left_anti")
    return left.select(*feed.columns)


def ledger_left_join(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each candidate with every ledger row of the same order, or once with nulls."""
    cols = list(candidates.columns)
    right = ledger.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.col("posting_date").alias("ledger_posting_date"),
        F.col("exec_date").alias("ledger_exec_date"),
    )
    keyed = candidates.where(F.col("order_id").isNotNull()).join(right, "order_id", "left")
    unkeyed = candidates.where(F.col("order_id").isNull()).select(
        *cols,
        F.lit(None).cast("string").alias("ledger_posting_date"),
        F.lit(None).cast("string").alias("ledger_exec_date"),
    )
    out = cols + ["ledger_posting_date", "ledger_exec_date"]
    return keyed.select(*out).unionByName(unkeyed.select(*out))


def suppressed(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates withheld because their order was sent, with the number of
    distinct runs that sent it and whether no ledger row has the same date.

    The ledger is reduced to one row per order and one per (order, date)
    before joining, so repeated ledger rows never multiply the feed side. Both
    are stored first, since adaptive execution can split a hot order only
    while no aggregation shares its stage.
    """
    keyed_ledger = ledger.where(F.col("order_id").isNotNull())
    runs = cut_lineage(keyed_ledger.groupBy("order_id").agg(
        F.count_distinct("exec_date").alias("sent_runs")
    ))
    dated = cut_lineage(keyed_ledger.select(
        "order_id", F.col("posting_date").alias("_ledger_day"), F.lit(True).alias("_same_day")
    ).distinct())
    matched = candidates.join(runs, "order_id", "inner")
    joined = matched.join(
        dated,
        (matched["order_id"] == dated["order_id"])
        & (iso_date(matched["posting_day"]) == dated["_ledger_day"]),
        "left",
    )
    return joined.select(
        *[matched[c] for c in candidates.columns],
        matched["sent_runs"],
        F.col("_same_day").isNull().alias("date_differs"),
    )


def upload_rows(feed_with_day: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The eight-column partner layout of rows with a valid posting day.

    The amount is rounded half away from zero and cast to decimal(4,1);
    a value that does not fit fails the job. ``keep`` columns lead the result.
    """
    return feed_with_day.where(F.col("posting_day").isNotNull()).select(
        *keep, "ad_id", "website_id", "cid",
        partner_amount(F.col("commission_usd_amt")).alias("commission_usd_amt"),
        "action_id", "sid",
        us_date(F.col("posting_day")).alias("paid_order_ts"),
        "order_id",
    )


def ledger_entries(upload: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Distinct non-null (order_id, yyyy-MM-dd posting date) pairs of sent upload rows."""
    day = F.to_date(F.col("paid_order_ts"), "MM/dd/yyyy")
    return (
        upload.where(F.col("order_id").isNotNull())
        .select("order_id", iso_date(day).alias("posting_date"))
        .distinct()
        .withColumn("exec_date", F.lit(_date(run_date).isoformat()))
    )


def ledger_reconciliation(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Per recorded order: distinct runs, ledger rows, feed rows with the same id,
    and whether some ledger date equals some valid feed posting day.

    Each side is read once and combined map-side to one row per order, whose
    sets hold calendar days only; the join then uses the same partitioning.
    """
    recorded = ledger.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.size(F.collect_set("exec_date")).cast("bigint").alias("sent_runs"),
        F.count(F.lit(1)).alias("ledger_rows"),
        F.collect_set("posting_date").alias("_sent_days"),
    )
    posted = with_posting_day(feed.where(F.col("order_id").isNotNull())).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.collect_set(iso_date(F.col("posting_day"))).alias("_feed_days")
    )
    return recorded.join(posted, "order_id", "left").select(
        "order_id", "sent_runs", "ledger_rows",
        F.coalesce(F.col("feed_rows"), F.lit(0)).cast("bigint").alias("feed_rows"),
        F.coalesce(F.arrays_overlap("_sent_days", "_feed_days"), F.lit(False)).alias("date_match"),
    )


def true_up(feed: DataFrame, ledger: DataFrame, before: dt.date, publishers: Iterable[int], floor: dt.date) -> DataFrame:
    """Upload rows, with a ``reason``, that regular runs no longer reach because they were posted before ``before``.

    'missed': the ledger never had the order. 'reversal': a negative amount of
    a recorded order whose posting day was not recorded with it. Rows without
    an order stay out, since the ledger cannot tell whether they were sent.
    """
    listed = F.col("publisher_cid").isin([int(p) for p in publishers])
    day = F.col("posting_day")
    late = with_posting_day(feed.where(listed & F.col("order_id").isNotNull())).where(
        (day >= F.lit(_date(floor))) & (day < F.lit(_date(before)))
    )
    sent_days = ledger.select("order_id", F.col("posting_date").alias("_day"))
    reversals = (
        late.where(F.col("commission_usd_amt") < 0).withColumn("_day", iso_date(day))
        .join(ledger.select("order_id"), "order_id", "left_semi").join(sent_days, ["order_id", "_day"], "left_anti")
    )
    rows = unsent(late, ledger).withColumn("reason", F.lit("missed")).unionByName(
        reversals.select(*late.columns, F.lit("reversal").alias("reason"))
    )
    return upload_rows(rows, keep=["reason"]).select(*UPLOAD_COLUMNS, "reason")


def publisher_daily(feed: DataFrame) -> DataFrame:
    """Per publisher and valid posting day: rows, distinct orders, gross commissions,
    reversals (negative amounts) and the net, for reconciling partner payouts.

    Two plain aggregations instead of a distinct aggregate: first per order
    (which also collapses repeated rows), then per publisher and day, where
    counting the non-null order keys gives the distinct orders. Both combine
    map-side, so a publisher holding a large share of the rows does not load
    one task; rows with an unusable date are left out.
    """
    amount = F.col("commission_usd_amt")
    per_order = with_posting_day(feed).where(F.col("posting_day").isNotNull()).groupBy(
        "publisher_cid", "posting_day", "order_id"
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(amount > 0, amount)).alias("_gross"),
        F.sum(F.when(amount < 0, amount)).alias("_reversed"),
        F.sum(amount).alias("_net"),
    )
    return per_order.groupBy("publisher_cid", "posting_day").agg(
        F.sum("_rows").alias("rows"),
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("_gross"), F.lit(0)).cast("decimal(18,2)").alias("gross_usd"),
        F.coalesce(F.sum("_reversed"), F.lit(0)).cast("decimal(18,2)").alias("reversed_usd"),
        F.coalesce(F.sum("_net"), F.lit(0)).cast("decimal(18,2)").alias("net_usd"),
    )
