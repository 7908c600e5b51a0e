"""Session-level metrics: contents, durations, conversion and marker anomalies.

Counting the events inside each session would be a range join of sessions
against events per user.  Instead every ``(user, eventTime)`` instant gets the
number of the user's events strictly before it (a bounded prefix sum, see
:mod:`clickpath.operators.timeline`).  A session's start and end are both
marker instants, so its content is ``count(<= end) - count(< start)``: two
equi-joins on ``(userId, eventTime)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.money import exact_sum_where, to_double
from clickpath.functions.timeutil import whole_seconds_between
from clickpath.operators import timeline as T
from clickpath.operators.sessions import (
    SESSION_COLUMNS,
    build_sessions,
    interval_matches,
    matches,
    numbered_markers,
    numbered_sessions,
    placed_events,
)
from clickpath.schemas import APP_CLOSE, APP_OPEN, PURCHASE, SEARCH_PRODUCT, TIMELINE_TYPES, VIEW_PRODUCT_DETAILS


def _event_prefix(clicks: DataFrame) -> DataFrame:
    ev = clicks.where(F.col("userId").isNotNull() & F.col("eventTime").isNotNull())
    sec = ev.groupBy(T.USER, T.TIME).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("eventType") == PURCHASE, 1)).alias("_p")
    )
    return T.seconds_prefix(sec, ["_n", "_p"])


def session_summary(clicks: DataFrame) -> DataFrame:
    """Each session with its duration and the events and purchase events inside it."""
    sessions = build_sessions(clicks)
    sec = _event_prefix(clicks)
    lo = sec.select(T.USER, F.col(T.TIME).alias("start"), F.col("_n_before").alias("_n0"), F.col("_p_before").alias("_p0"))
    hi = sec.select(
        T.USER,
        F.col(T.TIME).alias("end"),
        (F.col("_n_before") + F.col("_n")).alias("_n1"),
        (F.col("_p_before") + F.col("_p")).alias("_p1"),
    )
    out = sessions.join(lo, [T.USER, "start"], "left").join(hi, [T.USER, "end"], "left")
    closed = F.col("end").isNotNull()
    return out.select(
        *SESSION_COLUMNS,
        F.when(closed, whole_seconds_between(F.col("end"), F.col("start"))).alias("duration_s"),
        F.when(closed, F.col("_n1") - F.col("_n0")).otherwise(F.lit(0)).cast("long").alias("events"),
        F.when(closed, F.col("_p1") - F.col("_p0")).otherwise(F.lit(0)).cast("long").alias("purchases"),
    )


def sessions_without_purchase(clicks: DataFrame) -> DataFrame:
    """Sessions containing no purchase event (open-ended sessions always qualify)."""
    return numbered_sessions(placed_events(clicks)).where(~F.col("converted")).select(*SESSION_COLUMNS)


def campaign_conversion(clicks: DataFrame) -> DataFrame:
    """Sessions, converting sessions and conversion rate per campaign."""
    s = numbered_sessions(placed_events(clicks))
    out = s.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("converted"), 1)).alias("converting")
    )
    return out.withColumn("rate", F.col("converting") / F.col("sessions"))


def session_duration_by_campaign(clicks: DataFrame) -> DataFrame:
    """Count, mean, extremes and lower median of closed-session durations per campaign."""
    s = build_sessions(clicks).where(F.col("end").isNotNull())
    s = s.withColumn("d", whole_seconds_between(F.col("end"), F.col("start")))
    return s.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("d").alias("avg_s"),
        F.min("d").alias("min_s"),
        F.max("d").alias("max_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").cast("long").alias("median_s"),
    )


def time_to_purchase(clicks: DataFrame) -> DataFrame:
    """Seconds from session start to each purchase event inside it."""
    m = interval_matches(clicks)
    return m.select(
        T.USER, "eventId", "purchaseId", "sessionId", "campaignId",
        whole_seconds_between(F.col(T.TIME), F.col("start")).alias("seconds"),
    )


def marker_anomalies(clicks: DataFrame) -> DataFrame:
    """Per user: marker counts and the patterns that break open/close alternation."""
    mk = numbered_markers(placed_events(clicks)).select(T.USER, "num", "eventType")
    prev = mk.select(T.USER, (F.col("num") + 1).alias("num"), F.col("eventType").alias("_prev"))
    mk = mk.join(prev, [T.USER, "num"], "left")
    is_open = F.col("eventType") == APP_OPEN
    is_close = F.col("eventType") == APP_CLOSE
    out = mk.groupBy(T.USER).agg(
        F.count(F.lit(1)).alias("markers"),
        F.count(F.when(is_open, 1)).alias("opens"),
        F.count(F.when(is_close, 1)).alias("closes"),
        F.count(F.when(is_open & (F.col("_prev") == APP_OPEN), 1)).alias("double_opens"),
        F.count(F.when(is_close & (F.col("_prev").isNull() | (F.col("_prev") == APP_CLOSE)), 1)).alias("double_closes"),
        F.max_by(F.col("eventType"), F.col("num")).alias("_last"),
        F.count(F.when(is_open & (F.col("num") % 2 == 0), 1)).alias("even_opens"),
    )
    return out.select(
        T.USER, "markers", "opens", "closes", "double_opens", "double_closes",
        (F.col("_last") == APP_OPEN).cast("int").alias("unclosed"), "even_opens",
    )


def user_timelines(clicks: DataFrame) -> DataFrame:
    """Each user's opens, purchases and closes as one time-ordered list.

    The list is the requested output, so a user's timeline necessarily ends
    up in one row; the ordering itself is computed per ``(user, instant)``.
    """
    from clickpath.operators.clicks import sessionizable

    tl = T.with_marker_parity(sessionizable(clicks, TIMELINE_TYPES))
    w = Window.partitionBy(T.USER, T.TIME).orderBy(*T.tie_order(F.col("_mk_before")))
    tl = tl.withColumn("_r", F.row_number().over(w))
    item = F.struct(
        F.col(T.TIME).alias("_t"), F.col("_r"), "eventId", "eventTime", "eventType", "campaignId", "channelId", "purchaseId"
    )
    out = tl.groupBy(T.USER).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    events = F.transform(
        F.col("_items"),
        lambda x: F.struct(
            x["eventId"].alias("eventId"),
            x["eventTime"].alias("eventTime"),
            x["eventType"].alias("eventType"),
            x["campaignId"].alias("campaignId"),
            x["channelId"].alias("channelId"),
            x["purchaseId"].alias("purchaseId"),
        ),
    )
    return out.select(T.USER, events.alias("events"), F.size("_items").cast("long").alias("n"))


def channel_summary(clicks: DataFrame, facts: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """Per session channel: sessions started, fact rows and confirmed revenue.

    ``sessions`` are those of ``clicks``, if the caller has them.
    """
    s = (build_sessions(clicks) if sessions is None else sessions).groupBy("channelId").agg(F.count(F.lit(1)).alias("sessions"))
    f = facts.groupBy(F.col("channelId").alias("_ch")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        to_double(exact_sum_where(F.coalesce(F.col("isConfirmed"), F.lit(False)), F.col("billingCost"))).alias(
            "confirmed_revenue"
        ),
    )
    out = s.join(f, s["channelId"].eqNullSafe(f["_ch"]), "left")
    return out.select(
        "channelId", "sessions", F.coalesce(F.col("fact_rows"), F.lit(0)).alias("fact_rows"), "confirmed_revenue"
    )


def user_revenue_summary(clicks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per user with a session: sessions, attributed fact rows and confirmed revenue."""
    placed = placed_events(clicks)
    s = numbered_sessions(placed).groupBy(T.USER).agg(F.count(F.lit(1)).alias("sessions"))
    m = matches(placed).where(F.col("purchaseId").isNotNull()).select(T.USER, "purchaseId")
    led = ledger.where(F.col("purchaseId").isNotNull()).select("purchaseId", "billingCost", "isConfirmed")
    f = m.join(led, "purchaseId").groupBy(T.USER).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        to_double(exact_sum_where(F.coalesce(F.col("isConfirmed"), F.lit(False)), F.col("billingCost"))).alias(
            "confirmed_revenue"
        ),
    )
    out = s.join(f, T.USER, "left")
    return out.select(T.USER, "sessions", F.coalesce(F.col("fact_rows"), F.lit(0)).alias("fact_rows"), "confirmed_revenue")


def approx_distinct_users_per_campaign(clicks: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct users starting sessions of each campaign."""
    s = build_sessions(clicks)
    return s.groupBy("campaignId").agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", precision)).cast("double").alias("users_est"))


# Reference SQL (DuckDB): session contents counted with correlated subqueries.
def _sessions_sql(body: str) -> str:
    from clickpath.operators.clicks import PREPARED_CLICKS_SQL
    from clickpath.operators.sessions import INTERVAL_FACTS_SQL_CTE

    return PREPARED_CLICKS_SQL + INTERVAL_FACTS_SQL_CTE + body


_SUMMARY_CTE = """, summary AS (
  SELECT s.*,
         CASE WHEN s."end" IS NOT NULL
              THEN CAST(FLOOR((epoch_us(s."end") - epoch_us(s."start")) / 1000000) AS BIGINT) END AS duration_s,
         CAST((SELECT COUNT(*) FROM app_events e
               WHERE e.userId = s.userId AND e.eventTime BETWEEN s."start" AND s."end") AS BIGINT) AS events,
         CAST((SELECT COUNT(*) FROM app_events e
               WHERE e.userId = s.userId AND e.eventType = 'purchase'
                 AND e.eventTime BETWEEN s."start" AND s."end") AS BIGINT) AS purchases
  FROM sessions s
)"""

SESSION_SUMMARY_SQL = _sessions_sql(_SUMMARY_CTE + """
SELECT userId, sessionId, campaignId, channelId, "start", "end", duration_s, events, purchases FROM summary""")

SESSIONS_WITHOUT_PURCHASE_SQL = _sessions_sql(_SUMMARY_CTE + """
SELECT userId, sessionId, campaignId, channelId, "start", "end" FROM summary WHERE purchases = 0""")

CAMPAIGN_CONVERSION_SQL = _sessions_sql(_SUMMARY_CTE + """
SELECT campaignId, CAST(COUNT(*) AS BIGINT) AS sessions, CAST(COUNT(*) FILTER (WHERE purchases > 0) AS BIGINT) AS converting,
       COUNT(*) FILTER (WHERE purchases > 0) / COUNT(*) AS rate
FROM summary GROUP BY campaignId""")

SESSION_DURATION_BY_CAMPAIGN_SQL = _sessions_sql("""
, d AS (
  SELECT campaignId, CAST(FLOOR((epoch_us("end") - epoch_us("start")) / 1000000) AS BIGINT) AS d
  FROM sessions WHERE "end" IS NOT NULL
), ranked AS (
  SELECT campaignId, d, ROW_NUMBER() OVER (PARTITION BY campaignId ORDER BY d) AS pos,
         COUNT(*) OVER (PARTITION BY campaignId) AS n
  FROM d
)
SELECT campaignId, CAST(COUNT(*) AS BIGINT) AS sessions, AVG(d) AS avg_s, MIN(d) AS min_s, MAX(d) AS max_s,
       MAX(CASE WHEN pos = CAST(CEIL(n / 2.0) AS BIGINT) THEN d END) AS median_s
FROM ranked GROUP BY campaignId""")

TIME_TO_PURCHASE_SQL = _sessions_sql("""
SELECT userId, eventId, purchaseId, sessionId, campaignId,
       CAST(FLOOR((epoch_us(eventTime) - epoch_us("start")) / 1000000) AS BIGINT) AS seconds
FROM interval_matches""")

CHANNEL_SUMMARY_SQL = _sessions_sql("""
, s AS (SELECT channelId, COUNT(*) AS sessions FROM sessions GROUP BY channelId),
f AS (SELECT channelId, COUNT(*) AS fact_rows,
             CAST(SUM(CAST(billingCost AS DECIMAL(28, 4))) FILTER (WHERE isConfirmed) AS DOUBLE) AS confirmed_revenue
      FROM facts GROUP BY channelId)
SELECT s.channelId, CAST(s.sessions AS BIGINT) AS sessions, CAST(COALESCE(f.fact_rows, 0) AS BIGINT) AS fact_rows,
       f.confirmed_revenue
FROM s LEFT JOIN f ON s.channelId IS NOT DISTINCT FROM f.channelId""")

USER_REVENUE_SUMMARY_SQL = _sessions_sql("""
, s AS (SELECT userId, COUNT(*) AS sessions FROM sessions GROUP BY userId),
f AS (SELECT m.userId, COUNT(*) AS fact_rows,
             CAST(SUM(CAST(l.billingCost AS DECIMAL(28, 4))) FILTER (WHERE l.isConfirmed) AS DOUBLE) AS confirmed_revenue
      FROM interval_matches m JOIN purchase_ledger l ON m.purchaseId = l.purchaseId GROUP BY m.userId)
SELECT s.userId, CAST(s.sessions AS BIGINT) AS sessions, CAST(COALESCE(f.fact_rows, 0) AS BIGINT) AS fact_rows,
       f.confirmed_revenue
FROM s LEFT JOIN f ON s.userId = f.userId""")

MARKER_ANOMALIES_SQL = _sessions_sql("""
, p AS (
  SELECT userId, num, eventType, LAG(eventType) OVER (PARTITION BY userId ORDER BY num) AS prev,
         MAX(num) OVER (PARTITION BY userId) AS last_num
  FROM session_markers
)
SELECT userId, CAST(COUNT(*) AS BIGINT) AS markers,
       CAST(COUNT(*) FILTER (WHERE eventType = 'app_open') AS BIGINT) AS opens,
       CAST(COUNT(*) FILTER (WHERE eventType = 'app_close') AS BIGINT) AS closes,
       CAST(COUNT(*) FILTER (WHERE eventType = 'app_open' AND prev = 'app_open') AS BIGINT) AS double_opens,
       CAST(COUNT(*) FILTER (WHERE eventType = 'app_close' AND (prev IS NULL OR prev = 'app_close')) AS BIGINT)
         AS double_closes,
       CAST(MAX(CASE WHEN num = last_num AND eventType = 'app_open' THEN 1 ELSE 0 END) AS INTEGER) AS unclosed,
       CAST(COUNT(*) FILTER (WHERE eventType = 'app_open' AND num % 2 = 0) AS BIGINT) AS even_opens
FROM p GROUP BY userId""")


BROWSE_TYPES = (SEARCH_PRODUCT, VIEW_PRODUCT_DETAILS)


def session_event_counts(clicks: DataFrame, counts: dict[str, F.Column]) -> DataFrame:
    """Sessions with, per named condition, the number of the user's events inside ``[start, end]``.

    Uses per-instant prefix counts and two equi-joins on ``(userId, time)``,
    like :func:`session_summary`; open-ended sessions count 0.
    """
    sessions = build_sessions(clicks)
    ev = clicks.where(F.col("userId").isNotNull() & F.col("eventTime").isNotNull())
    names = list(counts)
    sec = ev.groupBy(T.USER, T.TIME).agg(*[F.count(F.when(counts[n], 1)).alias(f"_c{i}") for i, n in enumerate(names)])
    cols = [f"_c{i}" for i in range(len(names))]
    sec = T.seconds_prefix(sec, cols)
    lo = sec.select(T.USER, F.col(T.TIME).alias("start"), *[F.col(f"{c}_before").alias(f"{c}_lo") for c in cols])
    hi = sec.select(T.USER, F.col(T.TIME).alias("end"), *[(F.col(f"{c}_before") + F.col(c)).alias(f"{c}_hi") for c in cols])
    out = sessions.join(lo, [T.USER, "start"], "left").join(hi, [T.USER, "end"], "left")
    closed = F.col("end").isNotNull()
    return out.select(
        *SESSION_COLUMNS,
        *[
            F.when(closed, F.col(f"{c}_hi") - F.col(f"{c}_lo")).otherwise(F.lit(0)).cast("long").alias(n)
            for c, n in zip(cols, names)
        ],
    )


def campaign_funnel(clicks: DataFrame) -> DataFrame:
    """Per campaign: sessions, sessions that browsed products, sessions with a purchase, and their rates.

    Browsing is a ``search_product`` or ``view_product_details`` event inside
    the session, a purchase an exact ``purchase`` event, both by the session
    bounds of :func:`build_sessions`.
    """
    et = F.col("eventType")
    s = session_event_counts(clicks, {"browse": et.isin(list(BROWSE_TYPES)), "purchases": et == PURCHASE})
    out = s.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("browse") > 0, 1)).alias("browsing"),
        F.count(F.when(F.col("purchases") > 0, 1)).alias("purchasing"),
        F.count(F.when((F.col("browse") > 0) & (F.col("purchases") > 0), 1)).alias("browsing_purchasing"),
    )
    return out.select(
        "*",
        (F.col("browsing") / F.col("sessions")).alias("browse_rate"),
        (F.col("purchasing") / F.col("sessions")).alias("purchase_rate"),
        F.when(F.col("browsing") > 0, F.col("browsing_purchasing") / F.col("browsing")).alias("browse_to_purchase"),
    )


CAMPAIGN_FUNNEL_SQL = _sessions_sql("""
, c AS (
  SELECT s.campaignId,
         (SELECT COUNT(*) FROM app_events e WHERE e.userId = s.userId AND e.eventTime BETWEEN s."start" AND s."end"
            AND e.eventType IN ('search_product', 'view_product_details')) AS browse,
         (SELECT COUNT(*) FROM app_events e WHERE e.userId = s.userId AND e.eventTime BETWEEN s."start" AND s."end"
            AND e.eventType = 'purchase') AS purchases
  FROM sessions s
)
SELECT campaignId, CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE browse > 0) AS BIGINT) AS browsing,
       CAST(COUNT(*) FILTER (WHERE purchases > 0) AS BIGINT) AS purchasing,
       CAST(COUNT(*) FILTER (WHERE browse > 0 AND purchases > 0) AS BIGINT) AS browsing_purchasing,
       COUNT(*) FILTER (WHERE browse > 0) / COUNT(*) AS browse_rate,
       COUNT(*) FILTER (WHERE purchases > 0) / COUNT(*) AS purchase_rate,
       CASE WHEN COUNT(*) FILTER (WHERE browse > 0) > 0
            THEN COUNT(*) FILTER (WHERE browse > 0 AND purchases > 0) / COUNT(*) FILTER (WHERE browse > 0) END
         AS browse_to_purchase
FROM c GROUP BY campaignId""")


# Gap buckets of the re-engagement report: upper bounds in seconds.
GAP_HOUR = 3_600
GAP_DAY = 86_400
GAP_WEEK = 7 * 86_400


def session_gaps(clicks: DataFrame) -> DataFrame:
    """Sessions with ``gap_s``: whole seconds since the same user's previous session started.

    Sessions are ordered per user by marker number; the first has a NULL gap.
    The previous start is a running maximum over the user's sessions, computed
    with the bounded levels of :func:`timeline.running` on the session start.
    """
    s = numbered_sessions(placed_events(clicks))
    s = T.running(s, [F.col("num")], [T.Scan("_prev", F.unix_micros("start"), "max", inclusive=False)], time="start")
    gap = F.floor((F.unix_micros("start") - F.col("_prev")) / F.lit(1_000_000)).cast("long")
    return s.select(*SESSION_COLUMNS, gap.alias("gap_s"))


def session_gap_report(clicks: DataFrame) -> DataFrame:
    """Per campaign: sessions by the gap since the user's previous session (first, <=1h, <=1d, <=7d, later)."""
    g = session_gaps(clicks)
    gap = F.col("gap_s")
    return g.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(gap.isNull(), 1)).alias("first_sessions"),
        F.count(F.when(gap <= GAP_HOUR, 1)).alias("within_hour"),
        F.count(F.when((gap > GAP_HOUR) & (gap <= GAP_DAY), 1)).alias("within_day"),
        F.count(F.when((gap > GAP_DAY) & (gap <= GAP_WEEK), 1)).alias("within_week"),
        F.count(F.when(gap > GAP_WEEK, 1)).alias("later"),
    )


SESSION_GAP_REPORT_SQL = _sessions_sql("""
, ordered AS (
  SELECT campaignId,
         CAST(FLOOR((epoch_us(eventTime) - epoch_us(LAG(eventTime) OVER (PARTITION BY userId ORDER BY num)))
                    / 1000000) AS BIGINT) AS gap_s
  FROM session_markers
  WHERE eventType = 'app_open' AND num % 2 = 1 AND eventId IS NOT NULL
)
SELECT campaignId, CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE gap_s IS NULL) AS BIGINT) AS first_sessions,
       CAST(COUNT(*) FILTER (WHERE gap_s <= 3600) AS BIGINT) AS within_hour,
       CAST(COUNT(*) FILTER (WHERE gap_s > 3600 AND gap_s <= 86400) AS BIGINT) AS within_day,
       CAST(COUNT(*) FILTER (WHERE gap_s > 86400 AND gap_s <= 604800) AS BIGINT) AS within_week,
       CAST(COUNT(*) FILTER (WHERE gap_s > 604800) AS BIGINT) AS later
FROM ordered GROUP BY campaignId""")
