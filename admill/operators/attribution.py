"""TV spot response: web actions that follow an airing in the spot's market.

An action responds to a spot when it happens in ``[aired_ts, aired_ts + window)``
and in the spot's market: a ``dma-<code>`` spot matches actions of that DMA, a
``national`` spot matches every market. An action may respond to several
spots.

Time is cut into buckets one window wide, so an airing reaches actions of two
buckets at most. No question needs the pairs of airings and actions: airings and actions are sorted into one timeline per
market and bucket, along which actions are counted or the last airing is
carried forward. Each timeline is cut into slices of its actions, with every
airing in all of them, so that a burst of actions is spread over tasks.

Spot responses add up purchases, revenue and distinct users in the same way. An
airing's window is the rest of its own bucket and the head of the next one, so
an action counts for the airings of its bucket that come no later, and for those
of the bucket before whose window is still open. A user counts once per airing:
only the last action in the one bucket and the first in the next one matter.
Spots aired together in one market (one national spot on many networks) share
the result.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

NATIONAL = "national"
#: Parts into which the actions of one market and bucket are dealt.
SLICES = 16
#: Order of what happens at the same moment: an airing starts, actions happen, its window ends.
STARTS, ACTS, ENDS = 0, 1, 2
#: Sides of an airing's window: the rest of its own bucket, and the head of the next one.
REST, HEAD = 0, 1


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def _once(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key; repeated rows count once."""
    return rows.groupBy(key).agg(*[F.first(c).alias(c) for c in columns])


def _in_market(dma: Column) -> Column:
    return F.concat(F.lit("dma-"), dma.cast("string"))


def _timeline(marks: DataFrame, actions: DataFrame, window_minutes: int) -> tuple[DataFrame, WindowSpec]:
    """Marks (market, bucket, at, turn and more) and actions (action_id, action_ts, dma) as one table, and its order in time.

    An action stands in the timeline of its own market and in the national one.
    """
    acted = actions.where(F.col("action_ts").isNotNull()).select(
        "action_id", F.explode(F.array(_in_market(F.col("dma")), F.lit(NATIONAL))).alias("market"),
        _bucket(F.col("action_ts"), window_minutes * 60).alias("bucket"), F.col("action_ts").alias("at"),
        F.lit(ACTS).alias("turn"), F.pmod(F.xxhash64("action_id"), F.lit(SLICES)).cast("int").alias("slice"),
    ).where(F.col("market").isNotNull())
    marked = marks.where(F.col("market").isNotNull() & F.col("at").isNotNull()).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    )
    return marked.unionByName(acted, allowMissingColumns=True), Window.partitionBy("market", "bucket", "slice").orderBy("at", "turn")


def _response_counts(airings: DataFrame, actions: DataFrame, window_minutes: int) -> DataFrame:
    """Actions per airing (aired_ts, market), the window's end included: the rest of its first bucket and the head of the next."""
    start, first = F.col("aired_ts"), _bucket(F.col("aired_ts"), window_minutes * 60)
    edge = lambda at, bucket, turn: F.struct(at.alias("at"), bucket.alias("bucket"), F.lit(turn).alias("turn"))
    end = start + F.make_interval(mins=F.lit(window_minutes))
    marks = airings.select("aired_ts", "market", F.inline(F.array(edge(start, first, STARTS), edge(end, first + 1, ENDS))))
    lines, in_time = _timeline(marks, actions, window_minutes)
    acts = F.count_if(F.col("turn") == ACTS)
    so_far = acts.over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_all = acts.over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    counted = lines.withColumn("actions", F.when(F.col("turn") == STARTS, in_all - so_far).otherwise(so_far))
    return counted.where(F.col("turn") != ACTS).groupBy("aired_ts", "market").agg(F.sum("actions").alias("actions"))


def _latest_airings(airings: DataFrame, actions: DataFrame, window_minutes: int) -> DataFrame:
    """(action_id, spot) with the latest airing that reaches the action in its own market, and the latest national one."""
    first = _bucket(F.col("aired_ts"), window_minutes * 60)
    marks = airings.select(
        "market", F.explode(F.array(first, first + 1)).alias("bucket"), F.col("aired_ts").alias("at"),
        F.lit(STARTS).alias("turn"), F.struct("spot_id", "aired_ts", "market").alias("spot"),
    )
    lines, in_time = _timeline(marks, actions, window_minutes)
    carried = F.last("spot", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reaches = F.col("at") <= F.col("spot.aired_ts") + F.make_interval(mins=F.lit(window_minutes))
    return lines.withColumn("spot", carried).where((F.col("turn") == ACTS) & reaches).select("action_id", "spot")


def _from_then_on(airings: DataFrame, actions: DataFrame, width: int) -> DataFrame:
    """Each action once per market and bucket whose airings it may respond to, with the place from which it counts.

    Times are microseconds. The rest of an airing's own bucket is walked
    backwards, so places there are negative times; in the head of the next
    bucket an action counts for airings less than ``width`` before it.
    """
    side = lambda name, after: F.struct(F.lit(name).alias("side"), (F.col("bucket") + after).alias("acted"))
    aired = airings.select("market", "bucket").distinct().select("*", F.inline(F.array(side(REST, 0), side(HEAD, 1))))
    time = F.unix_micros("action_ts")
    acted = actions.where(F.col("action_ts").isNotNull()).select(
        "action_id", "user_id", "action_type", "value", time.alias("time"), F.floor(time / F.lit(width)).cast("bigint").alias("acted"),
        F.explode(F.array(_in_market(F.col("dma")), F.lit(NATIONAL))).alias("market"),
    )
    at = F.when(F.col("side") == REST, -F.col("time")).otherwise(F.col("time") - width + 1)
    return acted.join(aired, ["market", "acted"]).withColumn("at", at)


def _users_from_then_on(acted: DataFrame, width: int) -> DataFrame:
    """Each user once per market, bucket and side, or only once if some action of theirs is in the window of every airing."""
    first = lambda side: F.min(F.when(F.col("side") == side, F.col("at")))
    users = acted.where(F.col("user_id").isNotNull()).groupBy("market", "bucket", "user_id").agg(
        first(REST).alias("rest"), first(HEAD).alias("head")
    )
    always = F.coalesce(F.col("head") <= -F.col("rest"), F.lit(False))
    side = lambda name, at: F.struct(F.lit(name).alias("side"), at.alias("at"))
    return users.select("market", "bucket", "user_id", F.inline(F.array(
        side(REST, F.when(always, -(F.col("bucket") + 1) * width).otherwise(F.col("rest"))), side(HEAD, F.when(~always, F.col("head"))),
    ))).where(F.col("at").isNotNull())


def _response_sums(airings: DataFrame, actions: DataFrame, window_minutes: int) -> DataFrame:
    """Per airing (aired_ts, market) the actions before its window's end, their purchases, revenue and distinct users."""
    width = window_minutes * 60_000_000
    dealt = lambda key: F.pmod(F.xxhash64(key), F.lit(SLICES)).cast("int").alias("slice")
    place, time = ["market", "bucket", "side", "at"], F.unix_micros("aired_ts")
    aired = airings.where(F.col("market").isNotNull() & F.col("aired_ts").isNotNull()).withColumn(
        "bucket", _bucket(F.col("aired_ts"), window_minutes * 60)
    )
    acted = _from_then_on(aired, actions, width)
    acts = acted.select(
        *place, dealt("action_id"), F.lit(1).alias("actions"), (F.col("action_type") == "purchase").cast("int").alias("purchases"),
        F.col("value").alias("revenue"),
    )
    users = _users_from_then_on(acted, width).select(*place, dealt("user_id"), F.lit(1).alias("users"))
    side = lambda name, at: F.struct(F.lit(name).alias("side"), at.alias("at"))
    marks = aired.select("*", F.inline(F.array(side(REST, -time), side(HEAD, time)))).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    )
    lines = acts.unionByName(users, allowMissingColumns=True).unionByName(marks, allowMissingColumns=True)
    # What happens at an airing's place counts for it, so airings come last there.
    so_far = Window.partitionBy("market", "bucket", "side", "slice").orderBy("at", F.col("aired_ts").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = ["actions", "purchases", "revenue", "users"]
    return lines.select("aired_ts", "market", *[F.sum(c).over(so_far).alias(c) for c in sums]).where(F.col("aired_ts").isNotNull()).groupBy(
        "aired_ts", "market"
    ).agg(*[F.sum(c).alias(c) for c in sums])


def spot_responses(spots: DataFrame, actions: DataFrame, window_minutes: int = 10) -> DataFrame:
    """One row per spot: responding actions, purchases, revenue and distinct users."""
    one_spot = _once(spots, "spot_id", ["aired_ts", "network", "market"])
    one_action = _once(actions, "action_id", ["action_ts", "dma", "user_id", "action_type", "value"])
    per_airing = _response_sums(one_spot.select("aired_ts", "market").distinct(), one_action, window_minutes)
    return one_spot.join(per_airing, ["aired_ts", "market"], "left").select(
        "spot_id", "aired_ts", "network", "market",
        F.coalesce("actions", F.lit(0)).cast("bigint").alias("actions"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
    )


def cost_per_response(spots: DataFrame, actions: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Per network and daypart: spots with a known cost, their cost, the actions they reached, and cost over actions.

    The window's end counts as inside. An action counts for every spot that
    reaches it; without any the ratio is null.
    """
    one_spot = _once(spots, "spot_id", ["aired_ts", "network", "daypart", "market", "cost"]).where(F.col("cost").isNotNull())
    one_action = _once(actions, "action_id", ["action_ts", "dma"])
    airings = one_spot.select("aired_ts", "market").distinct()
    per_airing = _response_counts(airings, one_action, window_minutes)
    totals = one_spot.join(per_airing, ["aired_ts", "market"], "left").groupBy("network", "daypart").agg(
        F.count(F.lit(1)).alias("spots"), F.sum("cost").cast("decimal(22,2)").alias("cost"),
        F.coalesce(F.sum("actions"), F.lit(0)).cast("bigint").alias("responses"),
    )
    ratio = F.when(F.col("responses") > 0, F.col("cost").cast("double") / F.col("responses"))
    return totals.withColumn("cost_per_response", ratio)


def credited_spots(spots: DataFrame, actions: DataFrame, window_minutes: int = 10) -> DataFrame:
    """One row per action with the one spot credited for it: the latest airing that reaches it, else nulls.

    The window's end counts as inside. Of spots aired at the same time a local
    one wins over a national one, then the smallest id. Only that smallest id
    of each air time and market takes part in the search.
    """
    airings = _once(spots, "spot_id", ["aired_ts", "market"]).groupBy("aired_ts", "market").agg(F.min("spot_id").alias("spot_id"))
    one_action = _once(actions, "action_id", ["action_ts", "dma", "action_type", "value"])
    credited = _latest_airings(airings, one_action, window_minutes).groupBy("action_id").agg(
        F.max_by("spot", F.struct("spot.aired_ts", F.col("spot.market") != NATIONAL)).alias("spot")
    )
    return one_action.join(credited, "action_id", "left").select("action_id", "action_ts", "action_type", "value", "spot.*")


def return_report(spots: DataFrame, actions: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Per air week (from Monday) and creative: spots, their cost, and the actions, purchases and revenue credited to them.

    Every action counts for the one spot credited for it, in the week the spot
    aired. The return on spend leaves out spots without a known cost.
    """
    credit = credited_spots(spots, actions, window_minutes).where(F.col("spot_id").isNotNull()).groupBy("spot_id").agg(
        F.count(F.lit(1)).alias("_actions"),
        F.count_if(F.col("action_type") == "purchase").alias("_purchases"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("_revenue"),
    )
    priced_revenue = F.sum(F.when(F.col("cost").isNotNull(), F.coalesce("_revenue", F.lit(0.0))))
    return _once(spots, "spot_id", ["air_date", "creative_id", "cost"]).join(credit, "spot_id", "left").groupBy(
        F.trunc("air_date", "week").alias("week_start"), "creative_id"
    ).agg(
        F.count(F.lit(1)).alias("spots"),
        F.sum("cost").cast("decimal(22,2)").alias("cost"),
        F.coalesce(F.sum("_actions"), F.lit(0)).cast("bigint").alias("actions"),
        F.coalesce(F.sum("_purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
        F.try_divide(priced_revenue, F.sum("cost").cast("double")).alias("return_on_spend"),
    )
