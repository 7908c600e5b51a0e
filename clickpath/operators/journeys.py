"""Customer journeys: the sessions of a user in order, and what they did for a purchase.

A journey ends with each session that holds a purchase, and with the user's last
session.  The id of unknown users stands for many people, so each of its
sessions is a journey of its own.  That also keeps the sessions of that id, which
can be a large share of all, out of a single task.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage
from clickpath.functions.money import as_money, to_double
from clickpath.operators.clicks import PREPARED_CLICKS_SQL
from clickpath.operators.sessions import INTERVAL_FACTS_SQL_CTE, matches, numbered_sessions, placed_events
from clickpath.schemas import SHARED_USER

#: Channels that the removal effects are worked out for at once, on the driver.
MOST_CHANNELS = 2_000

#: One person: a known user, or a single session of the unknown ones.
_PERSON = ["userId", "_alone"]


def _with_person(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("_alone", F.when(F.col("userId") == SHARED_USER, F.col("num")))


def markov_channel_attribution(clicks: DataFrame) -> DataFrame:
    """Conversions credited to each channel by the share that would be lost without it.

    The steps of all journeys, from the start over channels to a conversion or a
    loss, form a Markov chain.  A channel's removal effect is the share of
    conversions that pass through it: the chance to reach it from the start times
    the chance to convert from there, over the chance to convert at all.  Only the
    counts of steps between channels come to the driver.
    """
    by_num = Window.partitionBy(*_PERSON).orderBy("num")
    rows = _with_person(numbered_sessions(placed_events(clicks))).select(
        "channelId", "converted",
        F.lag(F.struct("channelId", "converted")).over(by_num).alias("_before"),
        F.lead("num").over(by_num).isNull().alias("_last"),
    )
    first = F.coalesce(F.col("_before.converted"), F.lit(True))
    steps = rows.groupBy(first.alias("first"), F.when(~first, F.col("_before.channelId")).alias("before"), "channelId").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("converted"), 1)).alias("converted"),
        F.count(F.when(F.col("_last") & ~F.col("converted"), 1)).alias("lost"),
    )
    steps = cut_lineage(steps)
    if steps.select("channelId").distinct().count() > MOST_CHANNELS:
        raise ValueError(f"more than {MOST_CHANNELS} channels; group the rare ones first")
    found = removal_effects([tuple(row) for row in steps.collect()])
    return clicks.sparkSession.createDataFrame(found, "channelId string, sessions long, conversions long, removal_effect double, credit double")


def removal_effects(steps: list[tuple]) -> list[tuple]:
    """``channel, sessions, conversions, removal effect, credit`` from counted steps.

    A step is ``(first, before, channel, n, converted, lost)``: how many sessions of
    ``channel`` come first in their journey or after a session of ``before``, and how
    many of them end their journey.
    """
    channels = sorted({step[2] for step in steps}, key=lambda name: (name is None, name or ""))
    place = {name: k for k, name in enumerate(channels)}
    moves = np.zeros((len(channels), len(channels)))
    start, converted, ended = (np.zeros(len(channels)) for _ in range(3))
    for first, before, channel, n, won, lost in steps:
        k = place[channel]
        if first:
            start[k] += n
        else:
            moves[place[before], k] += n
        converted[k] += won
        ended[k] += won + lost
    sessions = start + moves.sum(axis=0)
    total = converted.sum()
    if not total:
        return [(name, int(sessions[k]), 0, None, 0.0) for name, k in place.items()]
    leaving = moves.sum(axis=1) + ended
    # Expected visits of each channel, from each channel.
    visits = np.linalg.inv(np.eye(len(channels)) - moves / leaving[:, None])
    chance = visits @ (converted / leaving)
    reached = (start / start.sum()) @ visits / visits.diagonal()
    effect = reached * chance / (start / start.sum() @ chance)
    credit = total * effect / effect.sum()
    return [(name, int(sessions[k]), int(converted[k]), float(effect[k]), float(credit[k])) for name, k in place.items()]


def multi_touch_attribution(clicks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Confirmed revenue credited to the campaigns of the buyer's sessions up to the purchase.

    ``first_touch`` credits the buyer's earliest session, ``last_touch`` the one of
    the purchase, ``linear`` all of them equally.  A purchase in a person's j-th session
    gives each of the first j sessions its j-th part, so a session's linear credit is
    a sum over the sessions after it, and no session is paired with later purchases.
    """
    placed = placed_events(clicks)
    cost = F.col("billingCost")
    bills = ledger.where(F.col("isConfirmed") & cost.isNotNull() & ~F.isnan(cost) & (F.abs(cost) < float("inf")))
    bills = bills.select("purchaseId", as_money(cost).alias("_cost"))
    paid = matches(placed).select("userId", "num", "purchaseId").join(bills, "purchaseId")
    paid = paid.groupBy("userId", "num").agg(F.sum("_cost").alias("_cost"), F.count(F.lit(1)).alias("_n"))
    rows = _with_person(numbered_sessions(placed).select("userId", "num", "campaignId").join(paid, ["userId", "num"], "left"))
    person = Window.partitionBy(*_PERSON)
    rows = rows.withColumn("_j", F.row_number().over(person.orderBy("num")))
    onwards = person.orderBy(F.desc("num")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "campaignId",
        F.count("_n").over(onwards).alias("_touches"),
        F.when(F.col("_j") == 1, F.sum("_cost").over(onwards)).alias("first_touch"),
        F.col("_cost").alias("last_touch"),
        F.sum(to_double(F.col("_cost")) / F.col("_j")).over(onwards).alias("linear"),
    )
    total = {name: F.coalesce(to_double(F.sum(name)), F.lit(0.0)).alias(name) for name in ("first_touch", "last_touch", "linear")}
    return rows.where("_touches > 0").groupBy("campaignId").agg(*total.values())


MULTI_TOUCH_ATTRIBUTION_SQL = PREPARED_CLICKS_SQL + INTERVAL_FACTS_SQL_CTE + """
, s AS (
  SELECT userId, num, campaignId, eventTime AS "start", nextTime AS "end"
  FROM session_markers WHERE eventType = 'app_open' AND num % 2 = 1 AND eventId IS NOT NULL
), paid AS (
  SELECT s.userId, s.num, l.billingCost AS cost, ROW_NUMBER() OVER () AS id
  FROM s JOIN clicks p ON p.userId = s.userId AND p.eventType = 'purchase' AND p.eventTime BETWEEN s."start" AND s."end"
  JOIN purchase_ledger l ON l.purchaseId = p.purchaseId AND l.isConfirmed AND isfinite(l.billingCost)
), touches AS (
  SELECT t.campaignId, p.cost, t.num = p.num AS own, t.num = MIN(t.num) OVER (PARTITION BY p.id) AS earliest,
         COUNT(*) OVER (PARTITION BY p.id) AS n
  FROM paid p JOIN s t ON t.userId = p.userId AND (t.num = p.num OR (t.num < p.num AND t.userId != 'u0000000000'))
)
SELECT campaignId, SUM(CASE WHEN earliest THEN cost ELSE 0 END) AS first_touch, SUM(CASE WHEN own THEN cost ELSE 0 END) AS last_touch,
       SUM(cost / n) AS linear
FROM touches GROUP BY campaignId"""


def journeys(clicks: DataFrame) -> DataFrame:
    """Different journeys of known users: ``channels``, how many took each, and how many of those ``converted``."""
    known = numbered_sessions(placed_events(clicks)).where(F.col("userId") != SHARED_USER)
    earlier = Window.partitionBy("userId").orderBy("num").rowsBetween(Window.unboundedPreceding, -1)
    rows = known.withColumn("_journey", F.count(F.when(F.col("converted"), 1)).over(earlier))
    # A struct keeps sessions without a channel in the list.
    each = rows.groupBy("userId", "_journey").agg(
        F.array_sort(F.collect_list(F.struct("num", "channelId"))).alias("_steps"), F.max("converted").alias("_converted")
    )
    return each.groupBy(F.col("_steps.channelId").alias("channels")).agg(
        F.count(F.lit(1)).alias("journeys"), F.count(F.when(F.col("_converted"), 1)).alias("converted")
    )


def frequent_channel_paths(clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """Sequences of channels that at least ``share`` of all journeys contain, other sessions in between allowed.

    Frequent sequences grow by one channel at a time.  Each is kept with what remains
    of the journeys after its earliest fit; equal remainders are counted together, so
    the tables stay small where journeys are alike.
    """
    rest = F.transform("channels", lambda channel: F.struct(channel.alias("id")))
    rows = cut_lineage(journeys(clicks).select(F.array().cast("array<struct<id: string>>").alias("path"), rest.alias("rest"), "journeys", "converted"))
    total = rows.agg(F.coalesce(F.sum("journeys"), F.lit(0))).first()[0]
    least = -(-total * Fraction(str(share)) // 1)
    found = []
    while True:
        grown = rows.select("*", F.explode(F.array_distinct("rest")).alias("next"))
        after = F.slice("rest", F.array_position("rest", F.col("next")).cast("int") + 1, F.size("rest"))
        grown = grown.select(F.array_append("path", F.col("next")).alias("path"), after.alias("rest"), "journeys", "converted")
        sums = [F.sum(name).alias(name) for name in ("journeys", "converted")]
        frequent = cut_lineage(grown.groupBy("path").agg(*sums).where(F.col("journeys") >= int(least)))
        found.append(frequent)
        if frequent.isEmpty():
            break
        rows = cut_lineage(grown.join(frequent.select("path"), "path", "left_semi").groupBy("path", "rest").agg(*sums))
    rate = F.col("converted") / F.col("journeys")
    return reduce(DataFrame.unionByName, found).select(F.col("path.id").alias("channels"), "journeys", "converted", rate.alias("rate"))
