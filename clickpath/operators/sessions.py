"""Session rebuilding from open/close markers, and the interval attribution.

Markers (exact ``app_open`` / ``app_close`` rows with a user and a time) are
numbered per user in time order; ties follow :func:`timeline.tie_order`.  An
open with an odd number and an event id starts a session that lasts until the
user's next marker of either kind, both bounds inclusive.  One missing or
extra marker flips the parity, hiding later sessions until it flips back.

Sessions run from one marker to the next, so the sessions of one user never
overlap.  A purchase can only lie in the session of the last marker before it or
in one that starts at the same instant; both are known once the events of a
user stand in order, and no purchase is ever joined with sessions.

The order is found without bringing a user's events together
(:func:`placed_events`).  The events are dealt out once, by user and hour.
Windows within an hour find what one hour can tell, a small table with a row for
each user and active hour adds up the hours, and the sums are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage
from clickpath.operators import timeline as T
from clickpath.operators.clicks import PREPARED_CLICKS_SQL, sessionizable
from clickpath.schemas import APP_CLOSE, APP_OPEN, PURCHASE, TIMELINE_TYPES

MARKER_COLUMNS = ["userId", "eventId", "eventTime", "eventType", "campaignId", "channelId", "num", "nextTime"]
SESSION_COLUMNS = ["userId", "sessionId", "campaignId", "channelId", "start", "end"]

TIMELINE_COLUMNS = ["userId", "eventId", "eventTime", "eventType", "attributes", "campaignId", "channelId", "purchaseId"]


def timeline_events(clicks: DataFrame) -> DataFrame:
    """Opens, purchases and closes with a known user and time, written once for several readers."""
    return cut_lineage(sessionizable(clicks, TIMELINE_TYPES).select(*TIMELINE_COLUMNS))


def _hour_places(clicks: DataFrame) -> DataFrame:
    """What the events of a user's hour tell about each other.

    ``_before`` counts the hour's markers at earlier instants, ``_opens``,
    ``_closes`` and ``_purchases`` the events of the row's own instant, and ``_k``
    numbers those of one type.  ``_later`` and ``_buy`` are the times of the next
    marker and the next purchase after the instant.  Purchases also hold the opens
    of their instant, ``_here``, and the last earlier marker, ``_last``.
    """
    is_open, is_buy = F.col("eventType") == APP_OPEN, F.col("eventType") == PURCHASE
    rows = sessionizable(clicks, TIMELINE_TYPES).select(*TIMELINE_COLUMNS, T.hour_bucket(F.col(T.TIME)).alias("_hour"))
    rows = rows.withColumn("_t", F.unix_micros(T.TIME))
    rows = rows.withColumn("_m", F.when(T.is_marker(), F.col("_t"))).withColumn("_p", F.when(is_buy, F.col("_t")))
    # All windows go along one order, so the rows of an hour are sorted once.
    tie = "eventId NULLS LAST, attributes NULLS LAST"
    of_hour = f"PARTITION BY userId, _hour ORDER BY _t, eventType, {tie}"
    rows = rows.select(
        "*",
        F.expr(f"row_number() OVER (PARTITION BY userId, _hour, _t, eventType ORDER BY {tie})").alias("_k"),
        F.expr(f"lead(_m) IGNORE NULLS OVER ({of_hour})").alias("_m1"),
        F.expr(f"lead(_p) IGNORE NULLS OVER ({of_hour})").alias("_p1"),
    )
    instant = Window.partitionBy(T.USER, "_hour", "_t")
    opened = F.struct("_k", "eventId", "campaignId", "channelId")
    rows = rows.select(
        *TIMELINE_COLUMNS, "_hour", "_t", "_m", "_p", "_k",
        F.count(F.when(is_open, 1)).over(instant).alias("_opens"),
        F.count(F.when(F.col("eventType") == APP_CLOSE, 1)).over(instant).alias("_closes"),
        F.count("_p").over(instant).alias("_purchases"),
        # The last row of an instant sees beyond it.
        F.max(F.when(F.col("_m1") > F.col("_t"), F.col("_m1"))).over(instant).alias("_later"),
        F.max(F.when(F.col("_p1") > F.col("_t"), F.col("_p1"))).over(instant).alias("_buy"),
        F.when(is_buy, F.collect_list(F.when(is_open & F.col("eventId").isNotNull(), opened)).over(instant)).alias("_here"),
    )
    earlier = Window.partitionBy(T.USER, "_hour").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.count("_m").over(earlier))
    return rows.withColumn("_last", F.when(is_buy, F.max(_last_marker()).over(earlier)))


def _last_marker() -> Column:
    """A marker for which the greatest value is the latest instant's, and its last open if it has one."""
    last = (F.col("eventType") == APP_OPEN) & (F.col("_k") == F.col("_opens"))
    return F.when(T.is_marker(), F.struct("_t", last.alias("last"), "_before", "_opens", "_closes", "eventId", "campaignId", "channelId"))


def _session_of(marker: Column, offset: Column) -> Column:
    """The session that the last marker of an instant starts, or NULL; ``offset`` counts the markers of earlier hours."""
    before = offset + marker["_before"]
    # After an odd count the opens come last, otherwise the closes.
    is_open = marker["last"] & ((before % 2 == 1) | (marker["_closes"] == 0))
    starts = is_open & ((before + marker["_opens"] + marker["_closes"]) % 2 == 1) & marker["eventId"].isNotNull()
    found = F.struct(marker["eventId"].alias("sessionId"), marker["campaignId"].alias("campaignId"),
                     marker["channelId"].alias("channelId"), marker["_t"].alias("start"))
    return F.when(starts, found)


def placed_events(clicks: DataFrame) -> DataFrame:
    """Opens, purchases and closes with their place in their user's timeline.

    ``_offset`` counts the user's markers of earlier hours and ``_total`` all of
    them; ``_later`` and ``_buy`` reach into later hours, and ``_session`` is the
    session that the last marker of earlier hours starts.  The other columns are
    those of one hour.  The events are written once and read for both the hours and the rows.
    """
    rows = cut_lineage(_hour_places(clicks))
    hours = rows.groupBy(T.USER, "_hour").agg(
        F.count("_m").alias("_n"), F.min("_m").alias("_m"), F.min("_p").alias("_p"), F.max(_last_marker()).alias("_marker")
    )
    by_hour = "PARTITION BY userId ORDER BY _hour"
    ahead = f"{by_hour} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    hours = hours.select(
        "*",
        F.expr(f"coalesce(sum(_n) OVER ({ahead}), 0L)").alias("_offset"),
        F.expr(f"lead(_m) IGNORE NULLS OVER ({by_hour})").alias("_m1"),
        F.expr(f"lead(_p) IGNORE NULLS OVER ({by_hour})").alias("_p1"),
    )
    started = F.struct(_session_of(F.col("_marker"), F.col("_offset")).alias("found"))
    hours = hours.withColumn("_started", F.when(F.col("_marker").isNotNull(), started))
    hours = hours.select(
        T.USER, "_hour", "_offset", "_m1", "_p1",
        F.sum("_n").over(Window.partitionBy(T.USER)).alias("_total"),
        F.expr(f"last(_started) IGNORE NULLS OVER ({ahead})")["found"].alias("_session"),
    )
    ahead_of = {"_later": F.coalesce("_later", "_m1"), "_buy": F.coalesce("_buy", "_p1")}
    return rows.join(hours, [T.USER, "_hour"]).withColumns(ahead_of).drop("_m", "_p", "_m1", "_p1")


def _number(is_open: Column, k: Column) -> Column:
    """A marker's number: after an odd count of earlier markers an instant's closes precede its opens, else they follow."""
    before = F.col("_offset") + F.col("_before")
    odd = before % 2 == 1
    return before + k + F.when(is_open & odd, F.col("_closes")).when(~is_open & ~odd, F.col("_opens")).otherwise(0)


def _end(num: Column) -> Column:
    """Time of the marker after marker ``num`` of a row's instant, in microseconds."""
    through = F.col("_offset") + F.col("_before") + F.col("_opens") + F.col("_closes")
    return F.when(num < through, F.col("_t")).otherwise(F.col("_later"))


def numbered_markers(placed: DataFrame) -> DataFrame:
    """The markers of :func:`placed_events` with ``num``, from 1 for each user, and ``nextTime`` on opens."""
    is_open = F.col("eventType") == APP_OPEN
    found = placed.where(T.is_marker()).withColumn("num", _number(is_open, F.col("_k")))
    return found.withColumn("nextTime", F.when(is_open, F.timestamp_micros(_end(F.col("num")))))


def session_markers(clicks: DataFrame) -> DataFrame:
    """Each user's markers numbered in time order, with the next marker's time on opens."""
    # The table's column is a 32-bit one; everything else works with the long number.
    return numbered_markers(placed_events(clicks)).withColumn("num", F.col("num").cast("int")).select(*MARKER_COLUMNS)


def numbered_sessions(placed: DataFrame) -> DataFrame:
    """The sessions of :func:`placed_events` with the ``num`` of their open, and whether they hold a purchase: ``converted``."""
    found = numbered_markers(placed).where((F.col("eventType") == APP_OPEN) & (F.col("num") % 2 == 1) & F.col("eventId").isNotNull())
    first_purchase = F.when(F.col("_purchases") > 0, F.col("_t")).otherwise(F.col("_buy"))
    converted = F.coalesce(first_purchase <= F.unix_micros("nextTime"), F.lit(False))
    return found.select(
        T.USER, F.col("eventId").alias("sessionId"), "campaignId", "channelId",
        F.col(T.TIME).alias("start"), F.col("nextTime").alias("end"), "num", converted.alias("converted"),
    )


def build_sessions(clicks: DataFrame) -> DataFrame:
    """Sessions started by odd-numbered opens, each ending at the user's next marker."""
    return numbered_sessions(placed_events(clicks)).select(*SESSION_COLUMNS)


def matches(placed: DataFrame) -> DataFrame:
    """Every (purchase event, session) pair of :func:`placed_events` with ``start <= eventTime <= end``.

    Columns: the purchase event's ``userId, eventId, eventTime, purchaseId``,
    then the session's ``sessionId, campaignId, channelId, start, end, num``.
    """
    before = F.col("_offset") + F.col("_before")
    earlier = F.when(F.col("_last").isNotNull(), _session_of(F.col("_last"), F.col("_offset"))).otherwise(F.col("_session"))
    at_instant = F.col("_opens") + F.col("_closes")
    fields = ["sessionId", "campaignId", "channelId", "start", "end", "num"]

    def session(values: list[Column]) -> Column:
        return F.struct(*[value.alias(name) for name, value in zip(fields, values, strict=True)])

    lasting = session([
        earlier["sessionId"], earlier["campaignId"], earlier["channelId"], earlier["start"],
        F.when(at_instant > 0, F.col("_t")).otherwise(F.col("_later")), before,
    ])

    def starting(opened: Column) -> Column:
        num = _number(F.lit(True), opened["_k"])
        return session([opened["eventId"], opened["campaignId"], opened["channelId"], F.col("_t"), _end(num), num])

    found = F.concat(
        F.when(earlier.isNotNull(), F.array(lasting)).otherwise(F.array().cast(f"array<{_MATCHED}>")),
        F.filter(F.transform("_here", starting), lambda one: one["num"] % 2 == 1),
    )
    # A session without a next marker has no end and holds nothing.
    pairs = placed.where(F.col("eventType") == PURCHASE).select(
        T.USER, "eventId", T.TIME, "purchaseId", F.inline(F.filter(found, lambda one: one["end"].isNotNull()))
    )
    return pairs.withColumns({bound: F.timestamp_micros(bound) for bound in ("start", "end")})


_MATCHED = "struct<sessionId: string, campaignId: string, channelId: string, start: long, end: long, num: long>"


def interval_matches(clicks: DataFrame) -> DataFrame:
    """Every (purchase event, session) pair whose session time range holds the purchase; see :func:`matches`."""
    return matches(placed_events(clicks))


def attribute_interval(clicks: DataFrame) -> DataFrame:
    """Interval attribution: ``purchaseId, sessionId, campaignId, channelId`` per matching pair."""
    return interval_matches(clicks).select("purchaseId", "sessionId", "campaignId", "channelId")


# Reference SQL (DuckDB): markers numbered with one window per user, the plain
# formulation of what the bounded scans above compute.
_MARKERS_SQL_CTE = """, markers AS (
  SELECT * FROM clicks
  WHERE userId IS NOT NULL AND eventTime IS NOT NULL AND eventType IN ('app_open', 'app_close')
), marker_instants AS (
  SELECT userId, eventTime,
         COALESCE(SUM(n) OVER (PARTITION BY userId ORDER BY eventTime
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM (SELECT userId, eventTime, COUNT(*) AS n FROM markers GROUP BY userId, eventTime) per_instant
), numbered AS (
  SELECT m.userId, m.eventId, m.eventTime, m.eventType, m.campaignId, m.channelId,
         CAST(i.before + ROW_NUMBER() OVER (
           PARTITION BY m.userId, m.eventTime
           ORDER BY CASE WHEN i.before % 2 = 1 THEN (CASE WHEN m.eventType = 'app_close' THEN 1 ELSE 2 END)
                         ELSE (CASE WHEN m.eventType = 'app_open' THEN 0 ELSE 2 END) END,
                    m.eventId ASC NULLS LAST, m.attributes ASC NULLS LAST) AS INTEGER) AS num
  FROM markers m JOIN marker_instants i ON m.userId = i.userId AND m.eventTime = i.eventTime
), session_markers AS (
  SELECT *, CASE WHEN eventType = 'app_open' THEN LEAD(eventTime) OVER (PARTITION BY userId ORDER BY num) END AS nextTime
  FROM numbered
), sessions AS (
  SELECT userId, eventId AS sessionId, campaignId, channelId, eventTime AS "start", nextTime AS "end"
  FROM session_markers
  WHERE eventType = 'app_open' AND num % 2 = 1 AND eventId IS NOT NULL
), interval_matches AS (
  SELECT p.userId, p.eventId, p.eventTime, p.purchaseId, s.sessionId, s.campaignId, s.channelId, s."start", s."end"
  FROM clicks p JOIN sessions s
    ON p.userId = s.userId AND s."end" IS NOT NULL AND p.eventTime BETWEEN s."start" AND s."end"
  WHERE p.eventType = 'purchase' AND p.eventTime IS NOT NULL
)"""

SESSION_MARKERS_SQL = PREPARED_CLICKS_SQL + _MARKERS_SQL_CTE + """
SELECT userId, eventId, eventTime, eventType, campaignId, channelId, num, nextTime FROM session_markers"""

BUILD_SESSIONS_SQL = PREPARED_CLICKS_SQL + _MARKERS_SQL_CTE + """
SELECT userId, sessionId, campaignId, channelId, "start", "end" FROM sessions"""

ATTRIBUTE_INTERVAL_SQL = PREPARED_CLICKS_SQL + _MARKERS_SQL_CTE + """
SELECT purchaseId, sessionId, campaignId, channelId FROM interval_matches"""

# Interval fact table: ledger rows joined to interval attributions on purchase id.
INTERVAL_FACTS_SQL_CTE = _MARKERS_SQL_CTE + """, facts AS (
  SELECT l.purchaseId, l.purchaseTime, l.billingCost, l.isConfirmed, a.sessionId, a.campaignId, a.channelId
  FROM purchase_ledger l JOIN interval_matches a ON l.purchaseId = a.purchaseId
)"""

ATTRIBUTED_PURCHASES_INTERVAL_SQL = PREPARED_CLICKS_SQL + INTERVAL_FACTS_SQL_CTE + """
SELECT * FROM facts"""
