"""TV spot response against a direct range join, and on small made-up spots and actions."""
from __future__ import annotations

import datetime as dt

import pytest

from admill.jobs import attribution as J
from admill.operators.attribution import cost_per_response, credited_spots, spot_responses
from conftest import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_range_join(spark, request, scale):
    tables = request.getfixturevalue(scale)
    got = J.spot_response(spark, tables)
    assert_same_rows(got, duck(tables, J.SPOT_RESPONSE_SQL))
    assert sum(r.actions for r in got.collect()) > 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_costs_and_credit_match_range_join(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same_rows(J.cost_per_response(spark, tables), duck(tables, J.COST_PER_RESPONSE_SQL))
    assert_same_rows(J.spot_action_attribution(spark, tables), duck(tables, J.SPOT_ACTION_ATTRIBUTION_SQL))


def test_bursts_of_airings_add_no_rows(spark):
    # Made-up spots and actions for the test: 300 airings reach each of 200 actions.
    t0 = dt.datetime(2021, 3, 1, 20, 0)
    spots = spark.range(300).selectExpr(
        "id AS spot_id", f"timestamp'{t0}' + make_interval(0, 0, 0, 0, 0, 0, id) AS aired_ts", "'N1' AS network",
        "'prime' AS daypart", "if(id % 2 = 0, 'national', 'dma-501') AS market", "CAST(2 AS DECIMAL(12,2)) AS cost",
    )
    actions = spark.range(200).selectExpr(
        "id AS action_id", f"timestamp'{t0}' + make_interval(0, 0, 0, 0, 0, 5, id) AS action_ts", "id AS user_id",
        "'visit' AS action_type", "0.0D AS value", "501 AS dma",
    )
    credit = {r.action_id: r.spot_id for r in credited_spots(spots, actions).collect()}
    assert credit == {i: min(299, 300 + i) for i in range(200)}
    (row,) = cost_per_response(spots, actions).collect()
    assert (row.spots, row.responses) == (300, 300 * 200)
    plan = credited_spots(spots, actions)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1 and "Window" in plan  # the one join puts the credit beside its action


def test_responses_to_bursts_of_airings_add_no_rows(spark):
    # Made-up spots and actions for the test: users come back within and across ten-minute marks, and some are unknown.
    t0 = dt.datetime(2021, 3, 1, 20, 0)
    spots = spark.range(300).selectExpr(
        "id AS spot_id", f"timestamp'{t0}' + make_interval(0, 0, 0, 0, 0, 0, 7 * id) AS aired_ts", "'N1' AS network",
        "if(id % 2 = 0, 'national', 'dma-501') AS market",
    ).cache()
    actions = spark.range(400).selectExpr(
        "id AS action_id", f"timestamp'{t0}' + make_interval(0, 0, 0, 0, 0, 0, 7 * (id * id % 331)) AS action_ts",
        "if(id % 9 = 0, NULL, id % 23) AS user_id", "if(id % 3 = 0, 'purchase', 'visit') AS action_type", "id / 4D AS value", "500 + id % 2 AS dma",
    ).cache()
    got = {r.spot_id: (r.actions, r.purchases, r.revenue, r.users) for r in spot_responses(spots, actions).collect()}
    acted = actions.collect()
    for s in spots.collect():
        of = [a for a in acted if s.aired_ts <= a.action_ts < s.aired_ts + dt.timedelta(minutes=10) and s.market in ("national", f"dma-{a.dma}")]
        users = {a.user_id for a in of} - {None}
        assert got[s.spot_id] == (len(of), sum(a.action_type == "purchase" for a in of), sum(a.value for a in of), len(users))
    plan = spot_responses(spots, actions)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan  # sums along timelines, not over pairs
