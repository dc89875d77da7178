"""Feed audits and transforms over the commission feed and the sent-orders ledger."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from admill.operators import feed as ops
from admill.plans.bonus_feed import FeedRun, sent_rows
from admill.plans.feed_store import load_feed_days
from admill.sinks.partner import partner_file_lines as numbered_lines
from admill.session import prepare, scratch_dir
from admill.sources.tables import COMMISSION_FEED, SENT_ORDERS, read_table

# The standard weekly run: a week of postings for the two bonus publishers.
STANDARD_RUN = FeedRun.of(
    start="2021-03-01", end="2021-03-08", run_date="2021-03-08",
    publishers=(3100007, 2000591), floor="2021-01-27", lookback_days=4,
    cid="1", subid="2",
)

SECOND_LOAD = dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, tables_dir, COMMISSION_FEED), read_table(spark, tables_dir, SENT_ORDERS)


def _candidates(feed: DataFrame, run: FeedRun = STANDARD_RUN) -> DataFrame:
    return ops.window_candidates(feed, run.start, run.end, run.publishers, run.floor, run.lookback_days)


def feed_window_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows the standard run may send: valid posting date in the lookback window, on or after the floor, listed publisher; adds the parsed posting_day."""
    feed, _ = _inputs(spark, tables_dir)
    return _candidates(feed)


def feed_date_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row the export cannot send: unusable posting date ('bad_date') or an amount that overflows decimal(4,1) ('amount_overflow')."""
    feed, _ = _inputs(spark, tables_dir)
    return ops.date_rejects(feed)


def ledger_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window candidate paired with every ledger row of the same order (exact text), or once with null ledger columns."""
    feed, ledger = _inputs(spark, tables_dir)
    return ops.ledger_left_join(_candidates(feed).drop("posting_day"), ledger)


def unsent_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feed rows whose order id the ledger never recorded; null ids are always unsent."""
    feed, ledger = _inputs(spark, tables_dir)
    return ops.unsent(feed.select(*ops.FEED_COLUMNS), ledger)


def suppressed_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window candidates withheld because their order was already sent, with the number of distinct sending runs and whether the ledger date differs."""
    feed, ledger = _inputs(spark, tables_dir)
    return ops.suppressed(_candidates(feed), ledger).drop("posting_day")


def upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed in the partner's eight-column layout (rows with a valid posting date); an amount that does not fit decimal(4,1) fails the job."""
    feed, _ = _inputs(spark, tables_dir)
    return ops.upload_rows(ops.with_posting_day(feed))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded order: distinct sending runs, ledger rows, feed rows with the same id, and whether a ledger date matches a feed posting day."""
    feed, ledger = _inputs(spark, tables_dir)
    return ops.ledger_reconciliation(ledger, feed)


def partner_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered text lines of the standard run's partner file: the three preamble
    lines, then one CSV line per sent row in code-point order."""
    feed, ledger = _inputs(spark, tables_dir)
    run = STANDARD_RUN
    return numbered_lines(spark, sent_rows(feed, [ledger], run), run.cid, run.subid)


def feed_publisher_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher and posting day: rows, distinct orders, gross, reversed and net commissions."""
    feed, _ = _inputs(spark, tables_dir)
    return ops.publisher_daily(feed)


def feed_day_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed in a store partitioned by posting day, after a first load up to the end of March and a second of the rest."""
    feed, _ = _inputs(spark, tables_dir)
    root = scratch_dir(spark, "feed-days")
    load_feed_days(spark, feed, root, end=SECOND_LOAD)
    return load_feed_days(spark, feed, root, start=SECOND_LOAD)


# Reference SQL (DuckDB) for the runs above, over views named like the tables.
_DAY = (
    r"TRY_CAST(NULLIF(regexp_extract(regexp_replace({c}, '^\s+|\s+$', '', 'g'), "
    r"'(?s)^(\d{{4}}-\d{{1,2}}-\d{{1,2}})(?:[ T].*)?$', 1), '') AS DATE)"
)
_FEED_DAY = _DAY.format(c="posting_date")
_CANDIDATES = f"""
    SELECT *, {_FEED_DAY} AS posting_day FROM commission_feed
    WHERE publisher_cid IN (3100007, 2000591)
      AND {_FEED_DAY} >= DATE '2021-02-25' AND {_FEED_DAY} < DATE '2021-03-08'
"""

FEED_WINDOW_CANDIDATES_SQL = _CANDIDATES

FEED_DATE_REJECTS_SQL = f"""
    SELECT *, CASE WHEN {_FEED_DAY} IS NULL THEN 'bad_date' ELSE 'amount_overflow' END AS reason
    FROM commission_feed
    WHERE {_FEED_DAY} IS NULL OR abs(round(commission_usd_amt, 1)) >= 1000
"""

LEDGER_LEFT_JOIN_SQL = f"""
    WITH c AS ({_CANDIDATES})
    SELECT c.* EXCLUDE (posting_day), s.posting_date AS ledger_posting_date, s.exec_date AS ledger_exec_date
    FROM c LEFT JOIN sent_orders s ON c.order_id = s.order_id
"""

UNSENT_COMMISSIONS_SQL = """
    SELECT f.* FROM commission_feed f
    WHERE NOT EXISTS (SELECT 1 FROM sent_orders s WHERE s.order_id = f.order_id)
"""

SUPPRESSED_COMMISSIONS_SQL = f"""
    WITH c AS ({_CANDIDATES})
    SELECT c.* EXCLUDE (posting_day),
      (SELECT count(DISTINCT s.exec_date) FROM sent_orders s WHERE s.order_id = c.order_id) AS sent_runs,
      NOT EXISTS (SELECT 1 FROM sent_orders s WHERE s.order_id = c.order_id
                  AND s.posting_date = strftime(c.posting_day, '%Y-%m-%d')) AS date_differs
    FROM c WHERE EXISTS (SELECT 1 FROM sent_orders s WHERE s.order_id = c.order_id)
"""

UPLOAD_ROWS_SQL = f"""
    SELECT ad_id, website_id, cid, CAST(round(commission_usd_amt, 1) AS DECIMAL(4,1)) AS commission_usd_amt,
           action_id, sid, strftime(day, '%m/%d/%Y') AS paid_order_ts, order_id
    FROM (SELECT *, {_FEED_DAY} AS day FROM commission_feed) WHERE day IS NOT NULL
"""

LEDGER_RECONCILIATION_SQL = f"""
    WITH l AS (SELECT * FROM sent_orders WHERE order_id IS NOT NULL),
    per AS (SELECT order_id, count(DISTINCT exec_date) AS sent_runs, count(*) AS ledger_rows FROM l GROUP BY 1),
    fc AS (SELECT order_id, count(*) AS n FROM commission_feed WHERE order_id IS NOT NULL GROUP BY 1),
    fd AS (SELECT DISTINCT order_id, strftime({_FEED_DAY}, '%Y-%m-%d') AS day FROM commission_feed
           WHERE order_id IS NOT NULL AND {_FEED_DAY} IS NOT NULL),
    m AS (SELECT DISTINCT l.order_id FROM l JOIN fd ON l.order_id = fd.order_id AND l.posting_date = fd.day)
    SELECT per.order_id, per.sent_runs, per.ledger_rows, coalesce(fc.n, 0) AS feed_rows,
           m.order_id IS NOT NULL AS date_match
    FROM per LEFT JOIN fc ON per.order_id = fc.order_id LEFT JOIN m ON per.order_id = m.order_id
"""

FEED_DAY_STORE_SQL = f"""
    SELECT * FROM (SELECT *, {_FEED_DAY} AS posting_day FROM commission_feed) WHERE posting_day IS NOT NULL
"""

FEED_PUBLISHER_DAILY_SQL = f"""
    SELECT publisher_cid, day AS posting_day, count(*) AS rows, count(DISTINCT order_id) AS orders,
           coalesce(sum(commission_usd_amt) FILTER (WHERE commission_usd_amt > 0), 0)::DECIMAL(18,2) AS gross_usd,
           coalesce(sum(commission_usd_amt) FILTER (WHERE commission_usd_amt < 0), 0)::DECIMAL(18,2) AS reversed_usd,
           coalesce(sum(commission_usd_amt), 0)::DECIMAL(18,2) AS net_usd
    FROM (SELECT *, {_FEED_DAY} AS day FROM commission_feed) WHERE day IS NOT NULL GROUP BY ALL
"""


def _csv_field_sql(expr: str) -> str:
    t = f"regexp_replace(CAST({expr} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN {expr} IS NULL THEN '' WHEN {t} = '' THEN '\"\"' "
            f"WHEN contains({t}, ',') OR contains({t}, '\"') THEN '\"' || replace({t}, '\"', '\\\"') || '\"' "
            f"ELSE {t} END")


_SENT_STANDARD = f"""
    SELECT *, {_FEED_DAY} AS day FROM commission_feed f
    WHERE publisher_cid IN (3100007, 2000591)
      AND {_FEED_DAY} >= DATE '2021-02-25' AND {_FEED_DAY} < DATE '2021-03-08'
      AND NOT EXISTS (SELECT 1 FROM sent_orders s WHERE s.order_id = f.order_id AND s.exec_date <> '2021-03-08')
"""
_LINE = " || ',' || ".join(_csv_field_sql(e) for e in [
    "ad_id", "website_id", "cid", "CAST(round(commission_usd_amt, 1) AS DECIMAL(4,1))", "action_id", "sid",
    "strftime(day, '%m/%d/%Y')", "order_id"])
# The CSV lines of the standard run's sent rows, without the preamble.
PARTNER_CSV_LINES_SQL = f"SELECT {_LINE} AS line FROM ({_SENT_STANDARD})"
PARTNER_FILE_LINES_SQL = f"""
    SELECT * FROM (VALUES (1, '&CID=1'), (2, '&SUBID=2'), (3, '&DATEFMT=MM/DD/YYYY')) AS p(line_no, line)
    UNION ALL
    SELECT CAST(3 + row_number() OVER (ORDER BY line) AS INTEGER) AS line_no, line
    FROM (SELECT {_LINE} AS line FROM ({_SENT_STANDARD}))
"""
