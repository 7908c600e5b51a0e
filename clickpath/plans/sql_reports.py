"""The two marketing reports as Spark SQL over a named view of the fact table.

The fact table is registered with ``createOrReplaceTempView`` (replacing an
earlier view of the same name) and the cut-off is a named parameter of the
query text.  The SQL form puts the rank column first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.money import as_money

FACT_VIEW = "attributed_purchases"

# Campaigns by exact confirmed revenue; rank() keeps ties at the cut.
TOP_CAMPAIGNS_SQL = """
SELECT rate, campaignId, revenue
FROM (
  SELECT campaignId,
         CAST(rev AS DOUBLE) AS revenue,
         CAST(RANK() OVER (ORDER BY rev DESC NULLS LAST) AS INT) AS rate
  FROM (
    SELECT campaignId, SUM(amount) AS rev
    FROM {view}
    WHERE isConfirmed
    GROUP BY campaignId
  ) revenue_per_campaign
) ranked
WHERE rate <= :n
"""

# Each campaign's channel with the most fact rows; ties to the smallest channel id.
TOP_CHANNEL_SQL = """
SELECT channelRate, channelId, campaignId
FROM (
  SELECT channelId, campaignId,
         CAST(ROW_NUMBER() OVER (PARTITION BY campaignId ORDER BY cnt DESC, channelId ASC NULLS LAST) AS INT)
           AS channelRate
  FROM (
    SELECT campaignId, channelId, COUNT(sessionId) AS cnt
    FROM {view}
    GROUP BY campaignId, channelId
  ) rows_per_channel
) ranked
WHERE channelRate <= :k
"""


def register_facts(facts: DataFrame, view: str = FACT_VIEW) -> str:
    """Register the facts, with their cost as an exact ``amount``, as a view."""
    facts.withColumn("amount", as_money(F.col("billingCost"))).createOrReplaceTempView(view)
    return view


def sql_top_campaigns(facts: DataFrame, n: int = 10, view: str = FACT_VIEW) -> DataFrame:
    """``rate, campaignId, revenue`` for campaigns ranked at most ``n`` by confirmed revenue."""
    register_facts(facts, view)
    return facts.sparkSession.sql(TOP_CAMPAIGNS_SQL.format(view=view), args={"n": int(n)})


def sql_top_channel(facts: DataFrame, k: int = 1, view: str = FACT_VIEW) -> DataFrame:
    """``channelRate, channelId, campaignId`` for each campaign's leading channel(s)."""
    register_facts(facts, view)
    return facts.sparkSession.sql(TOP_CHANNEL_SQL.format(view=view), args={"k": int(k)})
