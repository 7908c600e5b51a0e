"""One table with sessions, users, buyers and revenue at every level of campaign, channel and day."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.money import exact_sum, to_double
from clickpath.functions.timeutil import utc_date
from clickpath.operators.clicks import PREPARED_CLICKS_SQL, filter_confirmed
from clickpath.operators.sessions import INTERVAL_FACTS_SQL_CTE, matches, numbered_sessions, placed_events

DIMENSIONS = {"campaign": "campaignId", "channel": "channelId", "day": "day"}


def marketing_rollup(clicks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sessions, distinct users and buyers, and confirmed revenue for every choice of the three dimensions.

    ``level`` names the choice, which tells a session without a campaign from a
    total over all campaigns.  Every level is grouped by user as well before it is
    summed up, so users are counted once without a list of them.
    """
    placed = placed_events(clicks)
    bills = filter_confirmed(ledger).select("purchaseId", "billingCost")
    bills = matches(placed).select("userId", "num", "purchaseId").join(bills, "purchaseId")
    bills = bills.groupBy("userId", "num").agg(exact_sum(F.col("billingCost")).alias("revenue"), F.count(F.lit(1)).alias("bills"))
    sessions = numbered_sessions(placed).select("userId", "num", "campaignId", "channelId", utc_date(F.col("start")).alias("day"))
    columns = [*DIMENSIONS.values()]
    rows = sessions.join(bills, ["userId", "num"], "left").groupBy(*columns, "userId").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("bills").alias("bills"), F.sum("revenue").alias("revenue")
    )
    choices = [choice for n in range(4) for choice in combinations(DIMENSIONS, n)]
    sets = [[*(DIMENSIONS[name] for name in choice), "userId"] for choice in choices]
    # A bit of the grouping id is set for each column that is summed over, the first column's being the highest.
    names = {sum(8 >> k for k, name in enumerate(DIMENSIONS) if name not in choice): "+".join(choice) or "total" for choice in choices}
    by_user = rows.groupingSets(sets, *columns, "userId").agg(
        F.grouping_id().alias("_id"), F.sum("sessions").alias("sessions"), F.sum("bills").alias("bills"), F.sum("revenue").alias("revenue")
    )
    level = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("_id").cast("int"))
    return by_user.groupBy(level.alias("level"), *columns).agg(
        F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("users"), F.count("bills").alias("buyers"), to_double(F.sum("revenue")).alias("revenue")
    )


MARKETING_ROLLUP_SQL = PREPARED_CLICKS_SQL + INTERVAL_FACTS_SQL_CTE + """
, s AS (
  SELECT userId, num, campaignId, channelId, CAST(eventTime AS DATE) AS day, eventTime AS "start", nextTime AS "end"
  FROM session_markers WHERE eventType = 'app_open' AND num % 2 = 1 AND eventId IS NOT NULL
), bills AS (
  SELECT s.userId, s.num, SUM(CAST(l.billingCost AS DECIMAL(28, 4))) AS revenue, COUNT(*) AS bills
  FROM s JOIN clicks p ON p.userId = s.userId AND p.eventType = 'purchase' AND p.eventTime BETWEEN s."start" AND s."end"
  JOIN purchase_ledger l ON l.purchaseId = p.purchaseId AND l.isConfirmed GROUP BY ALL
)
SELECT CASE GROUPING(campaignId, channelId, day) WHEN 0 THEN 'campaign+channel+day' WHEN 1 THEN 'campaign+channel' WHEN 2 THEN 'campaign+day'
         WHEN 3 THEN 'campaign' WHEN 4 THEN 'channel+day' WHEN 5 THEN 'channel' WHEN 6 THEN 'day' ELSE 'total' END AS level,
       campaignId, channelId, day, CAST(COUNT(*) AS BIGINT) AS sessions, CAST(COUNT(DISTINCT s.userId) AS BIGINT) AS users,
       CAST(COUNT(DISTINCT s.userId) FILTER (WHERE bills > 0) AS BIGINT) AS buyers, CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM s LEFT JOIN bills b ON s.userId = b.userId AND s.num = b.num
GROUP BY CUBE (campaignId, channelId, day)"""
