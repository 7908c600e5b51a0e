"""How reported revenue changes as late events and bills come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.money import as_money, to_double
from clickpath.functions.timeutil import MICROS_PER_HOUR, utc_date
from clickpath.operators.clicks import filter_confirmed, sessionizable
from clickpath.operators.sessions import interval_matches
from clickpath.operators.timeline import hour_bucket, is_marker
from clickpath.schemas import APP_OPEN, PURCHASE

_NEVER = "9999-12-31"
_PAYLOAD = ("attributes", "campaignId", "channelId")


def _reopened(rows: DataFrame) -> DataFrame:
    """The days that brought news of each user, ``at``, and the part of the user's history that the news can change.

    News from hour ``h`` on leaves alone the purchases before ``_from``, the last hour
    ahead of ``h`` with a known marker: they already have a next marker.  Purchases from
    ``_from`` on need the markers from ``_start`` on, the hour with markers before that.
    ``_odd`` tells whether the number of known markers before ``_start`` is odd.
    Days on which no known purchase is from ``_from`` or later are left out.
    """
    cells = rows.groupBy("userId", "_received", "_hour").agg(
        F.count(F.when(is_marker(), 1)).alias("_n"), F.max(F.when(~is_marker(), F.col("_hour"))).alias("_bought")
    )
    news = cells.groupBy("userId", F.col("_received").alias("at")).agg(F.min("_hour").alias("_news"), F.max("_bought").alias("_bought"))
    news = news.withColumn("_bought", F.max("_bought").over(Window.partitionBy("userId").orderBy("at"))).where("_bought IS NOT NULL")
    known = cells.where("_n > 0").select(F.col("userId").alias("_user"), "_received", "_hour", "_n")
    earlier = (F.col("userId") == F.col("_user")) & (F.col("_received") <= F.col("at")) & (F.col("_hour") < F.col("_news"))
    hours = news.join(known, earlier, "left").groupBy("userId", "at", "_news", "_bought", "_hour").agg(F.sum("_n").alias("_n"))
    latest_first = Window.partitionBy("userId", "at").orderBy(F.desc("_hour"))
    hours = hours.withColumn("_place", F.row_number().over(latest_first))
    found = hours.groupBy("userId", "at", "_bought").agg(
        F.coalesce(F.max("_hour"), F.max("_news")).alias("_from"),
        F.coalesce(F.min(F.when(F.col("_place") <= 2, F.col("_hour"))), F.max("_news")).alias("_start"),
        (F.coalesce(F.sum(F.when(F.col("_place") > 2, F.col("_n"))), F.lit(0)) % 2 == 1).alias("_odd"),
    )
    return found.where("_bought >= _from").drop("_bought")


def known_histories(clicks: DataFrame, payload: bool = False) -> DataFrame:
    """What was known of each user on every day that brought something new, as far as the news can matter.

    ``clicks`` has ``receivedAt``.  Each such day has events under a user id of its own:
    the day and the user.  The settled part of a history is left out; one marker
    without an event id stands for it if it has an odd number of markers.  The event id of a
    purchase is the next day that looks at this purchase again.  Campaigns and channels
    are only kept with ``payload``.
    """
    rows = sessionizable(clicks).where((F.col("eventType") != PURCHASE) | F.col("purchaseId").isNotNull())
    kept = ["eventId", "eventTime", "eventType", "purchaseId", *(_PAYLOAD if payload else ())]
    rows = rows.select("userId", *kept, utc_date(F.col("receivedAt")).alias("_received"))
    rows = rows.withColumn("_hour", hour_bucket(F.col("eventTime")))
    days = _reopened(rows)
    # One row for each user and day of arrival, so that a busy user's events spread out.
    latest_first = Window.partitionBy("userId").orderBy(F.desc("at"))
    last_hours = rows.groupBy("userId", F.col("_received").alias("at")).agg(F.max("_hour").alias("_last"))
    known = last_hours.join(days, ["userId", "at"], "left")
    looks = F.when(F.col("_from").isNotNull(), F.struct("at", "_from", "_start"))
    known = known.withColumn("_known", F.collect_list(looks).over(latest_first)).select(
        "userId", F.col("at").alias("_received"), F.array_sort(F.filter("_known", lambda day: day["_start"] <= F.col("_last"))).alias("_known")
    )
    is_purchase = F.col("eventType") == PURCHASE
    seen = F.filter("_known", lambda day: F.when(is_purchase, day["_from"]).otherwise(day["_start"]) <= F.col("_hour"))
    copies = rows.join(known, ["userId", "_received"]).withColumn("_days", F.transform(seen, lambda day: day["at"]))
    copies = copies.select("*", F.posexplode("_days").alias("_k", "at"))
    until = F.coalesce(F.get("_days", F.col("_k") + 1), F.lit(_NEVER).cast("date")).cast("string")
    copies = copies.withColumn("eventId", F.when(is_purchase, until).otherwise(F.col("eventId")))
    settled = days.where("_odd").select(
        "userId", "at", F.timestamp_micros(F.col("_start") * MICROS_PER_HOUR - 1).alias("eventTime"), F.lit(APP_OPEN).alias("eventType")
    )
    found = copies.select("userId", "at", *kept).unionByName(settled, allowMissingColumns=True)
    # Without campaigns, repeated openings that payloads would put in order are alike.
    unused = {name: F.lit(None).cast("string") for name in _PAYLOAD if not payload}
    return found.withColumn("userId", F.concat_ws("|", F.col("at").cast("string"), "userId")).drop("at").withColumns(unused)


def dated_attributions(clicks: DataFrame, payload: bool = False) -> DataFrame:
    """Every interval attribution that held on some day, from the day ``since`` to the one before ``until``.

    Columns: ``userId, purchaseId, sessionId, campaignId, channelId, since, until``.  The
    rows of one day ``d``, ``since <= d < until``, are the attributions of the events received until
    its end.  Campaigns and channels are only known with ``payload``.
    """
    return interval_matches(known_histories(clicks, payload)).select(
        F.expr("substring(userId, 12)").alias("userId"), "purchaseId", "sessionId", "campaignId", "channelId",
        F.substring("userId", 1, 10).cast("date").alias("since"), F.col("eventId").cast("date").alias("until"),
    )


def attribution_changes(clicks: DataFrame) -> DataFrame:
    """Days on which the number of sessions that hold a purchase changes: ``purchaseId, at, change``."""
    found = dated_attributions(clicks)
    steps = F.inline(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))))
    changes = found.select("purchaseId", steps).where(F.col("at") < F.lit(_NEVER).cast("date"))
    return changes.groupBy("purchaseId", "at").agg(F.sum("change").alias("change")).where("change != 0")


def revenue_restatements(clicks: DataFrame, ledger: DataFrame, last: DataFrame) -> DataFrame:
    """Confirmed revenue of each billing day as the report of every day ``as_of`` gives it.

    A report knows the events received and the bills made until its day ends.
    ``last`` has one row with the day of the last report.  Only changes are
    computed for each purchase; they are added up after they have shrunk to one
    row for each billing day and day of change.
    """
    bills = filter_confirmed(ledger).where(F.col("purchaseTime").isNotNull())
    bills = bills.select("purchaseId", utc_date(F.col("purchaseTime")).alias("day"), as_money(F.col("billingCost")).alias("_cost"))
    each = F.explode(F.array_repeat(F.signum("change").cast("int"), F.abs("change").cast("int"))).alias("_sign")
    facts = bills.join(attribution_changes(clicks), "purchaseId").select("day", F.greatest("day", "at").alias("at"), "_cost", each)
    changes = facts.groupBy("day", "at").agg(
        F.sum("_sign").alias("purchases"),
        F.sum(F.when(F.col("_cost").isNotNull(), F.col("_sign"))).alias("_priced"),
        F.sum(F.when(F.col("_sign") > 0, F.col("_cost")).otherwise(-F.col("_cost"))).alias("revenue"),
    )
    reports = changes.join(F.broadcast(last.select(F.col(last.columns[0]).alias("_last")))).where("at <= _last")
    reports = reports.withColumn("as_of", F.explode(F.sequence("at", "_last")))
    totals = reports.groupBy("as_of", "day").agg(*[F.sum(name).alias(name) for name in ("purchases", "_priced", "revenue")])
    revenue = F.when(F.col("_priced") > 0, to_double(F.col("revenue"))).alias("revenue")
    return totals.where("purchases > 0").select("as_of", "day", revenue, "purchases")
