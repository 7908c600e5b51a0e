"""Data-quality checks on the event log and the billing ledger.

Every check is an aggregation with map-side partial aggregation, so a hot
user or purchase id is pre-aggregated inside each task before the shuffle.
"Distinct versions" are counted with a two-level ``groupBy`` (NULLs compare
equal in grouping keys), not with ``count(DISTINCT ...)``, which skips NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import payload as P
from clickpath.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, micros_between, utc_date
from clickpath.operators.clicks import prepare_clicks
from clickpath.schemas import APP_OPEN, CAMPAIGN_KEY, KNOWN_EVENT_TYPES, PURCHASE, PURCHASE_KEY

EVENT_VERSION = ["userId", "eventTime", "eventType", "attributes"]
LEDGER_VERSION = ["purchaseTime", "billingCost", "isConfirmed"]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct ``(userId, eventId, eventTime, eventType, attributes)``, earliest ``receivedAt``."""
    keys = ["userId", "eventId", "eventTime", "eventType", "attributes"]
    return events.groupBy(*keys).agg(F.min("receivedAt").alias("receivedAt")).select(*keys, "receivedAt")


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids on two or more rows, with how many distinct versions they carry."""
    ev = events.where(F.col("eventId").isNotNull())
    versions = ev.groupBy("eventId", *EVENT_VERSION).agg(F.count(F.lit(1)).alias("_n"))
    out = versions.groupBy("eventId").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return out.where(F.col("rows") >= 2).select(
        "eventId", "rows", "versions", (F.col("versions") > 1).alias("conflict")
    )


def quarantine_reason(prepared: DataFrame) -> F.Column:
    """The first failed check of a prepared click row, NULL when it is clean."""
    et = F.col("eventType")
    return (
        F.when(F.col("userId").isNull(), F.lit("no_user"))
        .when(F.col("eventTime").isNull(), F.lit("no_time"))
        .when(F.col("eventId").isNull(), F.lit("no_event_id"))
        .when(~et.isin(list(KNOWN_EVENT_TYPES)), F.lit("unknown_type"))
        .when(
            ((et == APP_OPEN) & (F.col("campaignId").isNull() | F.col("channelId").isNull()))
            | ((et == PURCHASE) & F.col("purchaseId").isNull()),
            F.lit("bad_payload"),
        )
    )


def quarantine_events(events: DataFrame) -> DataFrame:
    """Every event row with ``reason``: the first rule it breaks, or NULL when clean."""
    prepared = prepare_clicks(events, keep=["receivedAt"])
    return prepared.select(
        "eventId", "userId", "eventTime", "eventType", "receivedAt", quarantine_reason(prepared).alias("reason")
    )


def ledger_versions(ledger: DataFrame) -> DataFrame:
    """Per purchase id: all its rows and its distinct versions (NULLs equal), with cost and flag summaries."""
    v = ledger.groupBy("purchaseId", *LEDGER_VERSION).agg(F.count(F.lit(1)).alias("_n"))
    return v.groupBy("purchaseId").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("billingCost").alias("min_cost"),
        F.max("billingCost").alias("max_cost"),
        F.coalesce(F.max(F.col("isConfirmed") == F.lit(True)), F.lit(False)).alias("any_confirmed"),
        F.coalesce(F.max(F.col("isConfirmed") == F.lit(False)), F.lit(False)).alias("any_unconfirmed"),
    )


def ledger_conflicts(ledger: DataFrame) -> DataFrame:
    """Purchase ids whose ledger rows disagree in time, amount or confirmation."""
    return ledger_versions(ledger).where(F.col("versions") >= 2).select(
        "purchaseId", "rows", "versions", "min_cost", "max_cost", "any_confirmed", "any_unconfirmed"
    )


def ledger_quality(ledger: DataFrame) -> DataFrame:
    """One-row summary of ledger defects.

    Row-level counts are carried through the per-version and per-id
    aggregates as weighted sums, so the whole summary is one aggregation chain.
    """
    v = ledger.groupBy("purchaseId", *LEDGER_VERSION).agg(F.count(F.lit(1)).alias("_n"))

    def weighted(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0)))

    per_id = v.groupBy("purchaseId").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        weighted(F.col("purchaseTime").isNull()).alias("_null_time"),
        weighted(F.col("billingCost").isNull()).alias("_null_cost"),
        weighted(F.col("isConfirmed").isNull()).alias("_null_flag"),
        weighted(F.col("billingCost") == 0).alias("_zero_cost"),
    )
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count("purchaseId").alias("distinct_ids"),
        F.count(F.when(F.col("_rows") >= 2, 1)).alias("repeated_ids"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("conflicting_ids"),
        F.coalesce(F.sum("_null_time"), F.lit(0)).cast("long").alias("null_time"),
        F.coalesce(F.sum("_null_cost"), F.lit(0)).cast("long").alias("null_cost"),
        F.coalesce(F.sum("_null_flag"), F.lit(0)).cast("long").alias("null_flag"),
        F.coalesce(F.sum("_zero_cost"), F.lit(0)).cast("long").alias("zero_cost"),
    )


def payload_quality(events: DataFrame) -> DataFrame:
    """Payload forms per event type, with how many yield a campaign id or a purchase id.

    A payload in doubled braces is no JSON before its repair, and any other is
    left as it is, so one parse of the repaired text tells all forms apart.
    """
    attributes = F.col("attributes")
    ev = events.select("eventType", "attributes", P.parsed(P.repaired(attributes)).alias("_j"))
    form = (
        F.when(attributes.isNull(), "null")
        .when(F.length(P.trimmed(attributes)) == 0, "empty")
        .when(F.col("_j").isNull(), "broken")
        .when(P.is_double_braced(attributes), "double")
        .otherwise("single")
    )
    return ev.groupBy("eventType", form.alias("form")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.col(f"_j.{CAMPAIGN_KEY}")).alias("with_campaign"),
        F.count(F.col(f"_j.{PURCHASE_KEY}")).alias("with_purchase"),
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and exact event type."""
    ev = events.where(F.col("eventTime").isNotNull()).withColumn("day", utc_date(F.col("eventTime")))
    return ev.groupBy("day", "eventType").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("userId").alias("users")
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per UTC event day: rows, rows later than 1 hour and 1 day, early rows, largest lag in seconds."""
    ev = events.where(F.col("eventTime").isNotNull()).select(
        utc_date(F.col("eventTime")).alias("day"), micros_between(F.col("receivedAt"), F.col("eventTime")).alias("lag")
    )
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag") > MICROS_PER_HOUR, 1)).alias("late_1h"),
        F.count(F.when(F.col("lag") > MICROS_PER_DAY, 1)).alias("late_1d"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early"),
        F.floor(F.max("lag") / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_lag_s"),
    )


def user_activity_skew(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most rows (ties kept) and their share of all rows, NULL users included."""
    per_user = events.groupBy("userId").agg(F.count(F.lit(1)).alias("events"))
    total = per_user.agg(F.sum("events")).scalar()
    w = Window.orderBy(F.col("events").desc())
    top = per_user.where(F.col("userId").isNotNull()).withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)
    return top.select("userId", "events", (F.col("events") / total).alias("share"), F.col("rank").cast("int"))


def orphan_purchase_events(prepared: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exact purchase events whose id is missing (``no_id``) or billed nowhere (``not_billed``)."""
    pe = prepared.where(F.col("eventType") == PURCHASE)
    billed = ledger.select("purchaseId").where(F.col("purchaseId").isNotNull())
    orphans = pe.join(billed, "purchaseId", "left_anti")
    reason = F.when(F.col("purchaseId").isNull(), F.lit("no_id")).otherwise(F.lit("not_billed"))
    return orphans.select("userId", "eventId", "eventTime", "purchaseId", reason.alias("reason"))


def unattributed_purchases(prepared: DataFrame, ledger: DataFrame, attributions: DataFrame) -> DataFrame:
    """Ledger rows with no attribution row, and whether any purchase event carries their id."""
    attributed = attributions.select("purchaseId").where(F.col("purchaseId").isNotNull()).distinct()
    left_out = ledger.join(attributed, "purchaseId", "left_anti")
    seen = (
        prepared.where((F.col("eventType") == PURCHASE) & F.col("purchaseId").isNotNull())
        .select("purchaseId").distinct().withColumn("_seen", F.lit(True))
    )
    out = left_out.join(seen, "purchaseId", "left")
    reason = F.when(F.col("_seen"), F.lit("no_session")).otherwise(F.lit("no_event"))
    return out.select("purchaseId", "purchaseTime", "billingCost", "isConfirmed", reason.alias("reason"))


def purchase_fanout(attributions: DataFrame) -> DataFrame:
    """Purchase ids attributed to two or more distinct sessions."""
    a = attributions.where(F.col("purchaseId").isNotNull())
    out = a.groupBy("purchaseId").agg(
        F.count_distinct("sessionId").alias("sessions"),
        F.array_sort(F.collect_set("sessionId")).alias("sessionIds"),
        F.count_distinct("campaignId").alias("campaigns"),
    )
    return out.where(F.col("sessions") >= 2)


# Reference SQL (DuckDB) for the table-level checks.
DEDUP_EVENTS_SQL = """
SELECT userId, eventId, eventTime, eventType, attributes, MIN(receivedAt) AS receivedAt
FROM app_events GROUP BY userId, eventId, eventTime, eventType, attributes"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT eventId, CAST(SUM(n) AS BIGINT) AS "rows", CAST(COUNT(*) AS BIGINT) AS versions, COUNT(*) > 1 AS conflict
FROM (SELECT eventId, userId, eventTime, eventType, attributes, COUNT(*) AS n
      FROM app_events WHERE eventId IS NOT NULL GROUP BY ALL) v
GROUP BY eventId HAVING SUM(n) >= 2"""

LEDGER_CONFLICTS_SQL = """
SELECT purchaseId, CAST(SUM(n) AS BIGINT) AS "rows", CAST(COUNT(*) AS BIGINT) AS versions,
       MIN(billingCost) AS min_cost, MAX(billingCost) AS max_cost,
       COALESCE(BOOL_OR(isConfirmed = TRUE), FALSE) AS any_confirmed,
       COALESCE(BOOL_OR(isConfirmed = FALSE), FALSE) AS any_unconfirmed
FROM (SELECT purchaseId, purchaseTime, billingCost, isConfirmed, COUNT(*) AS n FROM purchase_ledger GROUP BY ALL) v
GROUP BY purchaseId HAVING COUNT(*) >= 2"""

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(timezone('UTC', eventTime) AS DATE) AS day, eventType,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT userId) AS BIGINT) AS users
FROM app_events WHERE eventTime IS NOT NULL GROUP BY ALL"""

LATE_ARRIVALS_SQL = """
SELECT day, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE lag > 3600000000) AS BIGINT) AS late_1h,
       CAST(COUNT(*) FILTER (WHERE lag > 86400000000) AS BIGINT) AS late_1d,
       CAST(COUNT(*) FILTER (WHERE lag < 0) AS BIGINT) AS early,
       CAST(FLOOR(MAX(lag) / 1000000) AS BIGINT) AS max_lag_s
FROM (SELECT CAST(timezone('UTC', eventTime) AS DATE) AS day, epoch_us(receivedAt) - epoch_us(eventTime) AS lag
      FROM app_events WHERE eventTime IS NOT NULL) t
GROUP BY day"""

LEDGER_QUALITY_SQL = """
WITH v AS (SELECT purchaseId, purchaseTime, billingCost, isConfirmed, COUNT(*) AS n FROM purchase_ledger GROUP BY ALL),
ids AS (SELECT purchaseId, SUM(n) AS r, COUNT(*) AS versions FROM v GROUP BY purchaseId)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM purchase_ledger) AS "rows",
       (SELECT CAST(COUNT(purchaseId) AS BIGINT) FROM ids) AS distinct_ids,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ids WHERE r >= 2) AS repeated_ids,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ids WHERE versions >= 2) AS conflicting_ids,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM purchase_ledger WHERE purchaseTime IS NULL) AS null_time,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM purchase_ledger WHERE billingCost IS NULL) AS null_cost,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM purchase_ledger WHERE isConfirmed IS NULL) AS null_flag,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM purchase_ledger WHERE billingCost = 0) AS zero_cost"""


def _clicks_sql(body: str) -> str:
    from clickpath.operators.clicks import PREPARED_CLICKS_SQL
    from clickpath.operators.sessions import INTERVAL_FACTS_SQL_CTE

    return PREPARED_CLICKS_SQL + INTERVAL_FACTS_SQL_CTE + body


ORPHAN_PURCHASE_EVENTS_SQL = _clicks_sql("""
SELECT userId, eventId, eventTime, purchaseId, CASE WHEN purchaseId IS NULL THEN 'no_id' ELSE 'not_billed' END AS reason
FROM clicks c
WHERE eventType = 'purchase'
  AND (purchaseId IS NULL OR NOT EXISTS (SELECT 1 FROM purchase_ledger l WHERE l.purchaseId = c.purchaseId))""")

UNATTRIBUTED_PURCHASES_SQL = _clicks_sql("""
SELECT purchaseId, purchaseTime, billingCost, isConfirmed,
       CASE WHEN EXISTS (SELECT 1 FROM clicks c WHERE c.eventType = 'purchase' AND c.purchaseId = l.purchaseId)
            THEN 'no_session' ELSE 'no_event' END AS reason
FROM purchase_ledger l
WHERE purchaseId IS NULL OR NOT EXISTS (SELECT 1 FROM interval_matches m WHERE m.purchaseId = l.purchaseId)""")

PURCHASE_FANOUT_SQL = _clicks_sql("""
SELECT purchaseId, CAST(COUNT(DISTINCT sessionId) AS BIGINT) AS sessions,
       list_sort(list(DISTINCT sessionId) FILTER (WHERE sessionId IS NOT NULL)) AS sessionIds,
       CAST(COUNT(DISTINCT campaignId) AS BIGINT) AS campaigns
FROM interval_matches WHERE purchaseId IS NOT NULL
GROUP BY purchaseId HAVING COUNT(DISTINCT sessionId) >= 2""")

QUARANTINE_EVENTS_SQL = _clicks_sql("""
SELECT eventId, userId, eventTime, eventType, receivedAt,
       CASE WHEN userId IS NULL THEN 'no_user'
            WHEN eventTime IS NULL THEN 'no_time'
            WHEN eventId IS NULL THEN 'no_event_id'
            WHEN eventType NOT IN ('app_open', 'search_product', 'view_product_details', 'purchase', 'app_close')
              THEN 'unknown_type'
            WHEN (eventType = 'app_open' AND (campaignId IS NULL OR channelId IS NULL))
              OR (eventType = 'purchase' AND purchaseId IS NULL) THEN 'bad_payload' END AS reason
FROM clicks""")

USER_ACTIVITY_SKEW_SQL = """
WITH per_user AS (SELECT userId, COUNT(*) AS events FROM app_events GROUP BY userId),
ranked AS (SELECT userId, events, RANK() OVER (ORDER BY events DESC) AS r FROM per_user WHERE userId IS NOT NULL)
SELECT userId, CAST(events AS BIGINT) AS events, events / (SELECT COUNT(*) FROM app_events) AS share,
       CAST(r AS INTEGER) AS rank
FROM ranked WHERE r <= 20"""

PAYLOAD_QUALITY_SQL = r"""
WITH t AS (
  SELECT eventType, attributes, trim(attributes, ' ' || chr(9) || chr(10) || chr(13)) AS tr FROM app_events
), r AS (
  SELECT *, CASE WHEN attributes IS NULL THEN NULL WHEN tr LIKE '{{%}}' THEN substr(tr, 2, length(tr) - 2)
                 ELSE attributes END AS rep
  FROM t
), j AS (
  SELECT *,
         CASE WHEN json_valid(rep) THEN json_type(rep::JSON) = 'OBJECT' ELSE FALSE END AS rep_obj,
         CASE WHEN json_valid(attributes) THEN json_type(attributes::JSON) = 'OBJECT' ELSE FALSE END AS raw_obj
  FROM r
)
SELECT eventType,
       CASE WHEN attributes IS NULL THEN 'null' WHEN length(tr) = 0 THEN 'empty'
            WHEN tr LIKE '{{%}}' AND rep_obj THEN 'double' WHEN raw_obj THEN 'single' ELSE 'broken' END AS form,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE rep_obj AND json_extract_string(CASE WHEN rep_obj THEN rep END, '$.campaign_id') IS NOT NULL)
            AS BIGINT) AS with_campaign,
       CAST(COUNT(*) FILTER (WHERE rep_obj AND json_extract_string(CASE WHEN rep_obj THEN rep END, '$.purchase_id') IS NOT NULL)
            AS BIGINT) AS with_purchase
FROM j GROUP BY ALL"""


def write_quarantine_split(events: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean rows to ``clean_path`` and rows with a reason to ``quarantine_path``.

    Both tables are overwritten, so a rerun gives the same tables.  Returns
    both read back, clean rows with a NULL reason, together equal to the input.
    """
    checked = quarantine_events(events)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    spark = events.sparkSession
    clean = spark.read.parquet(clean_path).withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(quarantine_path))
