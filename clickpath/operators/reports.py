"""Marketing reports over the attributed-purchase fact table.

All revenue is summed as decimals (see :mod:`clickpath.functions.money`) and
ranked on the exact sums, then reported as doubles.  Global ranks are written
as ``rank()`` directly under a ``rate <= n`` filter, which Spark executes as a
partial top-k per partition before the single-partition window, so only
candidate rows cross the final exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.money import exact_sum, exact_sum_where, to_double
from clickpath.functions.timeutil import utc_date
from clickpath.operators.clicks import filter_confirmed

# Report sizes of the marketing job.
TOP_CAMPAIGNS = 10
TOP_CHANNELS = 1


def campaign_revenue_exact(facts: DataFrame) -> DataFrame:
    """``campaignId, revenue`` (decimal), ``purchases`` over confirmed fact rows."""
    return filter_confirmed(facts).groupBy("campaignId").agg(
        exact_sum(F.col("billingCost")).alias("revenue"), F.count(F.lit(1)).alias("purchases")
    )


def campaign_revenue(facts: DataFrame) -> DataFrame:
    """Confirmed revenue and confirmed row count per campaign (NULL campaign is a group)."""
    r = campaign_revenue_exact(facts)
    return r.select("campaignId", to_double(F.col("revenue")).alias("revenue"), "purchases")


def rank_campaigns(revenue: DataFrame, n: int, partition: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows whose ``rate`` (1 + number of strictly greater revenues, NULL last) is at most ``n``."""
    w = Window.partitionBy(*partition).orderBy(F.col("revenue").desc_nulls_last())
    return revenue.withColumn("rate", F.rank().over(w)).where(F.col("rate") <= n)


def top_campaigns(facts: DataFrame, n: int = TOP_CAMPAIGNS) -> DataFrame:
    """Campaigns ranked by confirmed revenue with ``rate <= n``; every tie at the cut is kept."""
    ranked = rank_campaigns(campaign_revenue_exact(facts), n)
    return ranked.select("campaignId", to_double(F.col("revenue")).alias("revenue"), F.col("rate").cast("int"))


def channel_counts(facts: DataFrame, metric: str = "rows") -> DataFrame:
    """Per ``(campaignId, channelId)``: ``sessions``, the count of fact rows with a session id.

    ``metric="sessions"`` counts distinct session ids instead.
    """
    if metric == "rows":
        agg = F.count("sessionId")
    elif metric == "sessions":
        agg = F.count_distinct("sessionId")
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return facts.groupBy("campaignId", "channelId").agg(agg.alias("sessions"))


def rank_channels(counts: DataFrame, k: int) -> DataFrame:
    """Number each campaign's channels by count (desc), then channel id (code point order, NULL last)."""
    w = Window.partitionBy("campaignId").orderBy(F.col("sessions").desc(), F.col("channelId").asc_nulls_last())
    return counts.withColumn("channelRate", F.row_number().over(w)).where(F.col("channelRate") <= k)


def top_channel_per_campaign(facts: DataFrame, k: int = TOP_CHANNELS, metric: str = "rows") -> DataFrame:
    """Each campaign's leading channel(s) by attributed fact rows; the count is not output."""
    ranked = rank_channels(channel_counts(facts, metric), k)
    return ranked.select("channelId", "campaignId", F.col("channelRate").cast("int"))


def top_channels_with_counts(facts: DataFrame, k: int, metric: str = "rows") -> DataFrame:
    ranked = rank_channels(channel_counts(facts, metric), k)
    return ranked.select("channelId", "campaignId", F.col("channelRate").cast("int"), "sessions")


def campaign_channel_revenue(facts: DataFrame) -> DataFrame:
    """Fact rows, confirmed rows and confirmed revenue per campaign and channel."""
    conf = F.coalesce(F.col("isConfirmed"), F.lit(False))
    return facts.groupBy("campaignId", "channelId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(conf, 1)).alias("confirmed_rows"),
        to_double(exact_sum_where(conf, F.col("billingCost"))).alias("confirmed_revenue"),
    )


def daily_revenue_exact(facts: DataFrame) -> DataFrame:
    conf = filter_confirmed(facts).where(F.col("purchaseTime").isNotNull())
    return conf.groupBy(utc_date(F.col("purchaseTime")).alias("day"), "campaignId").agg(
        exact_sum(F.col("billingCost")).alias("revenue"), F.count(F.lit(1)).alias("purchases")
    )


def daily_campaign_revenue(facts: DataFrame) -> DataFrame:
    """Confirmed revenue per campaign and billing day (UTC)."""
    r = daily_revenue_exact(facts)
    return r.select("day", "campaignId", to_double(F.col("revenue")).alias("revenue"), "purchases")


def daily_top_campaigns(facts: DataFrame, n: int = 3) -> DataFrame:
    """Per billing day, campaigns with ``rate <= n`` by confirmed revenue, ties kept."""
    ranked = rank_campaigns(daily_revenue_exact(facts), n, partition=("day",))
    return ranked.select("day", "campaignId", to_double(F.col("revenue")).alias("revenue"), F.col("rate").cast("int"))


def confirmation_by_campaign(facts: DataFrame) -> DataFrame:
    """Confirmed, unconfirmed and unknown fact rows and amounts per campaign."""
    c = F.col("isConfirmed")
    confirmed = F.count(F.when(c, 1))
    unconfirmed = F.count(F.when(~c, 1))
    out = facts.groupBy("campaignId").agg(
        confirmed.alias("confirmed_rows"),
        unconfirmed.alias("unconfirmed_rows"),
        F.count(F.when(c.isNull(), 1)).alias("unknown_rows"),
        to_double(exact_sum_where(c, F.col("billingCost"))).alias("confirmed_amount"),
        to_double(exact_sum_where(~c, F.col("billingCost"))).alias("unconfirmed_amount"),
    )
    decided = F.col("confirmed_rows") + F.col("unconfirmed_rows")
    return out.withColumn(
        "confirmation_rate",
        F.when(decided > 0, F.col("confirmed_rows").cast("double") / decided.cast("double")),
    )


def campaign_revenue_share(facts: DataFrame) -> DataFrame:
    """Each channel's share of its campaign's confirmed revenue."""
    per = filter_confirmed(facts).groupBy("campaignId", "channelId").agg(
        exact_sum(F.col("billingCost")).alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("campaignId"))
    per = per.withColumn("_total", total)
    share = F.when(
        F.col("revenue").isNotNull() & F.col("_total").isNotNull() & (F.col("_total") != 0),
        F.col("revenue").cast("double") / F.col("_total").cast("double"),
    )
    return per.select("campaignId", "channelId", to_double(F.col("revenue")).alias("revenue"), share.alias("share"))


def approx_cost_quantiles_per_campaign(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median / 90th percentile of confirmed costs per campaign.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank
    error at most ``n / accuracy``), merged across partitions.
    """
    f = filter_confirmed(facts).where(F.col("billingCost").isNotNull())
    q = F.percentile_approx("billingCost", [0.5, 0.9], accuracy)
    out = f.groupBy("campaignId").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("campaignId", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_sessions_per_channel(facts: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct attributed sessions per campaign and channel."""
    return facts.groupBy("campaignId", "channelId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sessionId", precision)).cast("double").alias("sessions_est")
    )


def attribution_strategy_diff(interval: DataFrame, sequence: DataFrame) -> DataFrame:
    """Attribution tuples whose multiplicity differs between the interval and the stack rule."""
    keys = ["purchaseId", "sessionId", "campaignId", "channelId"]
    both = interval.select(*keys, F.lit(1).alias("_i")).unionByName(sequence.select(*keys, F.lit(0).alias("_i")))
    both = both.where(F.col("purchaseId").isNotNull())
    out = both.groupBy(*keys).agg(
        F.sum("_i").cast("long").alias("interval_rows"), F.sum(1 - F.col("_i")).cast("long").alias("sequence_rows")
    )
    return out.where(F.col("interval_rows") != F.col("sequence_rows"))


# Reference SQL (DuckDB) for the reports over the interval fact table.
def _facts_sql(body: str) -> str:
    from clickpath.operators.clicks import PREPARED_CLICKS_SQL
    from clickpath.operators.sessions import INTERVAL_FACTS_SQL_CTE

    return PREPARED_CLICKS_SQL + INTERVAL_FACTS_SQL_CTE + body


_REVENUE_CTE = """, revenue AS (
  SELECT campaignId, SUM(CAST(billingCost AS DECIMAL(28, 4))) AS revenue, COUNT(*) AS purchases
  FROM facts WHERE isConfirmed GROUP BY campaignId
)"""

CAMPAIGN_REVENUE_SQL = _facts_sql(_REVENUE_CTE + """
SELECT campaignId, CAST(revenue AS DOUBLE) AS revenue, CAST(purchases AS BIGINT) AS purchases FROM revenue""")

TOP_CAMPAIGNS_SQL = _facts_sql(_REVENUE_CTE + """
SELECT campaignId, revenue, rate FROM (
  SELECT campaignId, CAST(revenue AS DOUBLE) AS revenue,
         CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rate
  FROM revenue) ranked
WHERE rate <= 10""")

CHANNEL_COUNTS_SQL = _facts_sql("""
SELECT campaignId, channelId, CAST(COUNT(sessionId) AS BIGINT) AS sessions FROM facts GROUP BY campaignId, channelId""")

TOP_CHANNEL_PER_CAMPAIGN_SQL = _facts_sql("""
SELECT channelId, campaignId, channelRate FROM (
  SELECT channelId, campaignId,
         CAST(ROW_NUMBER() OVER (PARTITION BY campaignId ORDER BY COUNT(sessionId) DESC, channelId ASC NULLS LAST)
              AS INTEGER) AS channelRate
  FROM facts GROUP BY campaignId, channelId) ranked
WHERE channelRate = 1""")

CAMPAIGN_CHANNEL_REVENUE_SQL = _facts_sql("""
SELECT campaignId, channelId, CAST(COUNT(*) AS BIGINT) AS "rows",
       CAST(COUNT(*) FILTER (WHERE isConfirmed) AS BIGINT) AS confirmed_rows,
       CAST(SUM(CAST(billingCost AS DECIMAL(28, 4))) FILTER (WHERE isConfirmed) AS DOUBLE) AS confirmed_revenue
FROM facts GROUP BY campaignId, channelId""")

CONFIRMATION_BY_CAMPAIGN_SQL = _facts_sql("""
SELECT campaignId,
       CAST(COUNT(*) FILTER (WHERE isConfirmed) AS BIGINT) AS confirmed_rows,
       CAST(COUNT(*) FILTER (WHERE NOT isConfirmed) AS BIGINT) AS unconfirmed_rows,
       CAST(COUNT(*) FILTER (WHERE isConfirmed IS NULL) AS BIGINT) AS unknown_rows,
       CAST(SUM(CAST(billingCost AS DECIMAL(28, 4))) FILTER (WHERE isConfirmed) AS DOUBLE) AS confirmed_amount,
       CAST(SUM(CAST(billingCost AS DECIMAL(28, 4))) FILTER (WHERE NOT isConfirmed) AS DOUBLE) AS unconfirmed_amount,
       CASE WHEN COUNT(isConfirmed) > 0
            THEN COUNT(*) FILTER (WHERE isConfirmed) / COUNT(isConfirmed) END AS confirmation_rate
FROM facts GROUP BY campaignId""")

CAMPAIGN_REVENUE_SHARE_SQL = _facts_sql("""
, per AS (
  SELECT campaignId, channelId, SUM(CAST(billingCost AS DECIMAL(28, 4))) AS revenue
  FROM facts WHERE isConfirmed GROUP BY campaignId, channelId
)
SELECT campaignId, channelId, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN revenue IS NOT NULL AND SUM(revenue) OVER (PARTITION BY campaignId) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY campaignId) AS DOUBLE) END AS share
FROM per""")

_DAILY_CTE = """, daily AS (
  SELECT CAST(timezone('UTC', purchaseTime) AS DATE) AS day, campaignId,
         SUM(CAST(billingCost AS DECIMAL(28, 4))) AS revenue, COUNT(*) AS purchases
  FROM facts WHERE isConfirmed AND purchaseTime IS NOT NULL GROUP BY ALL
)"""

DAILY_CAMPAIGN_REVENUE_SQL = _facts_sql(_DAILY_CTE + """
SELECT day, campaignId, CAST(revenue AS DOUBLE) AS revenue, CAST(purchases AS BIGINT) AS purchases FROM daily""")

DAILY_TOP_CAMPAIGNS_SQL = _facts_sql(_DAILY_CTE + """
SELECT day, campaignId, revenue, rate FROM (
  SELECT day, campaignId, CAST(revenue AS DOUBLE) AS revenue,
         CAST(RANK() OVER (PARTITION BY day ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rate
  FROM daily) r
WHERE rate <= 3""")

TOP_CHANNELS_PER_CAMPAIGN_SQL = _facts_sql("""
SELECT channelId, campaignId, channelRate, sessions FROM (
  SELECT channelId, campaignId, CAST(COUNT(sessionId) AS BIGINT) AS sessions,
         CAST(ROW_NUMBER() OVER (PARTITION BY campaignId ORDER BY COUNT(sessionId) DESC, channelId ASC NULLS LAST)
              AS INTEGER) AS channelRate
  FROM facts GROUP BY campaignId, channelId) r
WHERE channelRate <= 3""")

TOP_CHANNEL_BY_DISTINCT_SESSIONS_SQL = _facts_sql("""
SELECT channelId, campaignId, channelRate, sessions FROM (
  SELECT channelId, campaignId, CAST(COUNT(DISTINCT sessionId) AS BIGINT) AS sessions,
         CAST(ROW_NUMBER() OVER (PARTITION BY campaignId
                                 ORDER BY COUNT(DISTINCT sessionId) DESC, channelId ASC NULLS LAST) AS INTEGER)
           AS channelRate
  FROM facts GROUP BY campaignId, channelId) r
WHERE channelRate = 1""")
