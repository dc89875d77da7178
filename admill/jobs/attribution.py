"""TV spot response over the aired spots and the action history."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admill.operators import attribution as ops
from admill.session import prepare, scratch_dir
from admill.sinks.mart import replace_changed
from admill.sources.tables import ACTION_HISTORY, TV_SPOTS, read_table

# Minutes after an airing during which web actions count as responses.
RESPONSE_WINDOW_MINUTES = 10


def spot_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aired spot, the web actions in its market within the response window after airing."""
    prepare(spark)
    return ops.spot_responses(
        read_table(spark, tables_dir, TV_SPOTS), read_table(spark, tables_dir, ACTION_HISTORY), RESPONSE_WINDOW_MINUTES
    )


def cost_per_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a response costs per network and daypart: spot cost over the web actions that followed the spots."""
    prepare(spark)
    return ops.cost_per_response(
        read_table(spark, tables_dir, TV_SPOTS), read_table(spark, tables_dir, ACTION_HISTORY), RESPONSE_WINDOW_MINUTES
    )


def spot_action_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web action with the one spot credited for it, the latest airing in its market."""
    prepare(spark)
    return ops.credited_spots(
        read_table(spark, tables_dir, TV_SPOTS), read_table(spark, tables_dir, ACTION_HISTORY), RESPONSE_WINDOW_MINUTES
    )


def tv_return_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of the credited web actions against spend, per air week and creative, stored as a table by air week."""
    prepare(spark)
    report = ops.return_report(
        read_table(spark, tables_dir, TV_SPOTS), read_table(spark, tables_dir, ACTION_HISTORY), RESPONSE_WINDOW_MINUTES
    )
    return replace_changed(spark, report, scratch_dir(spark, "tv-return"), "week_start")


# Reference SQL (DuckDB): the same pairs found with a direct range join.
SPOT_RESPONSE_SQL = """
    WITH s AS (SELECT spot_id, first(aired_ts) AS aired_ts, first(network) AS network, first(market) AS market
               FROM tv_spots GROUP BY spot_id),
    a AS (SELECT action_id, first(action_ts) AS action_ts, first(dma) AS dma, first(user_id) AS user_id,
                 first(action_type) AS action_type, first(value) AS value FROM action_history GROUP BY action_id),
    p AS (SELECT s.spot_id, a.* FROM s JOIN a
          ON a.action_ts >= s.aired_ts AND a.action_ts < s.aired_ts + INTERVAL 10 MINUTE
         AND (s.market = 'national' OR s.market = 'dma-' || CAST(a.dma AS VARCHAR)))
    SELECT s.spot_id, s.aired_ts, s.network, s.market,
           count(p.action_id) AS actions, count(p.action_id) FILTER (WHERE p.action_type = 'purchase') AS purchases,
           coalesce(sum(p.value), 0.0) AS revenue, count(DISTINCT p.user_id) AS users
    FROM s LEFT JOIN p ON s.spot_id = p.spot_id GROUP BY ALL
"""
_REACHED_SQL = """
    WITH s AS (SELECT spot_id, first(aired_ts) AS aired_ts, first(network) AS network, first(daypart) AS daypart,
                      first(market) AS market, first(cost) AS cost FROM tv_spots GROUP BY spot_id),
    a AS (SELECT action_id, first(action_ts) AS action_ts, first(dma) AS dma, first(action_type) AS action_type,
                 first(value) AS value FROM action_history GROUP BY action_id),
    p AS (SELECT s.spot_id, s.aired_ts, s.market, a.action_id FROM s JOIN a
          ON a.action_ts >= s.aired_ts AND a.action_ts <= s.aired_ts + INTERVAL 10 MINUTE
         AND (s.market = 'national' OR s.market = 'dma-' || CAST(a.dma AS VARCHAR)))
"""
COST_PER_RESPONSE_SQL = _REACHED_SQL + """
    SELECT network, daypart, count(*) AS spots, sum(cost)::DECIMAL(22,2) AS cost, coalesce(sum(n), 0)::BIGINT AS responses,
           sum(cost)::DOUBLE / nullif(sum(n), 0)::DOUBLE AS cost_per_response
    FROM s LEFT JOIN (SELECT spot_id, count(*) AS n FROM p GROUP BY spot_id) c ON s.spot_id = c.spot_id
    WHERE cost IS NOT NULL GROUP BY network, daypart
"""
SPOT_ACTION_ATTRIBUTION_SQL = _REACHED_SQL + """
    SELECT a.action_id, action_ts, action_type, value, b.spot_id, b.aired_ts, b.market
    FROM a LEFT JOIN (SELECT * FROM p QUALIFY row_number() OVER (
        PARTITION BY action_id ORDER BY aired_ts DESC, market = 'national', spot_id) = 1) b ON a.action_id = b.action_id
"""
TV_RETURN_REPORT_SQL = f"""
    WITH credit AS ({SPOT_ACTION_ATTRIBUTION_SQL}),
    per AS (SELECT spot_id, count(*) AS n, count(*) FILTER (WHERE action_type = 'purchase') AS bought,
                   coalesce(sum(value), 0) AS earned FROM credit WHERE spot_id IS NOT NULL GROUP BY spot_id),
    one AS (SELECT spot_id, first(air_date) AS air_date, first(creative_id) AS creative_id, first(cost) AS cost
            FROM tv_spots GROUP BY spot_id)
    SELECT date_trunc('week', air_date)::DATE AS week_start, creative_id, count(*) AS spots, sum(cost)::DECIMAL(22,2) AS cost,
           coalesce(sum(n), 0)::BIGINT AS actions, coalesce(sum(bought), 0)::BIGINT AS purchases, coalesce(sum(earned), 0.0) AS revenue,
           coalesce(sum(earned) FILTER (WHERE cost IS NOT NULL), 0) / nullif(sum(cost), 0)::DOUBLE AS return_on_spend
    FROM one LEFT JOIN per ON one.spot_id = per.spot_id GROUP BY ALL
"""
