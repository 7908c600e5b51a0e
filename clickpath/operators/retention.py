"""Who comes back: weekly cohorts of new users, and the risk that a user won't open the app again."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage
from clickpath.functions.timeutil import MICROS_PER_DAY, utc_date
from clickpath.operators.clicks import PREPARED_CLICKS_SQL
from clickpath.operators.sessions import INTERVAL_FACTS_SQL_CTE, numbered_sessions, placed_events
from clickpath.schemas import APP_OPEN, PURCHASE

CUTOFF = datetime(2026, 5, 4, tzinfo=UTC)
#: Users whose id ends in one of these digits are scored and never trained on.
TEST_DIGITS = ("0", "1", "2")
#: Days after the cutoff in which a user who stays opens the app again.
AHEAD = 28


def monday(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def cohort_retention(clicks: DataFrame) -> DataFrame:
    """Users of each channel and first week, and how many of them start a session in the weeks after.

    A user counts to the channel and the week of the session with the lowest number.
    Sessions shrink to one row for each user and week before anything else.
    """
    week = monday(utc_date(F.col("start"))).alias("_week")
    first = F.min(F.struct("num", "channelId", week)).alias("_first")
    weeks = numbered_sessions(placed_events(clicks)).groupBy("userId", week).agg(first)
    weeks = weeks.withColumn("_first", F.min("_first").over(Window.partitionBy("userId")))
    cohort = [F.col("_first.channelId").alias("channelId"), F.col("_first._week").alias("cohort_week")]
    number = (F.datediff("_week", "_first._week") / 7).cast("int").alias("week")
    rows = weeks.groupBy(*cohort, number).agg(F.count(F.lit(1)).alias("active"))
    users = F.max(F.when(F.col("week") == 0, F.col("active"))).over(Window.partitionBy("channelId", "cohort_week"))
    rows = rows.withColumn("users", users)
    return rows.select("channelId", "cohort_week", "week", "users", "active", (F.col("active") / F.col("users")).alias("retention"))


COHORT_RETENTION_SQL = PREPARED_CLICKS_SQL + INTERVAL_FACTS_SQL_CTE + """
, s AS (
  SELECT userId, channelId, num, CAST(date_trunc('week', eventTime) AS DATE) AS week
  FROM session_markers WHERE eventType = 'app_open' AND num % 2 = 1 AND eventId IS NOT NULL
), firsts AS (
  SELECT userId, channelId, week AS cohort_week FROM s
  WHERE (userId, num) IN (SELECT (userId, MIN(num)) FROM s GROUP BY userId)
), sizes AS (SELECT channelId, cohort_week, COUNT(*) AS users FROM firsts GROUP BY ALL),
active AS (
  SELECT f.channelId, f.cohort_week, CAST((s.week - f.cohort_week) / 7 AS INTEGER) AS week, COUNT(DISTINCT s.userId) AS active
  FROM s JOIN firsts f ON s.userId = f.userId GROUP BY ALL
)
SELECT a.channelId, a.cohort_week, a.week, CAST(z.users AS BIGINT) AS users, CAST(a.active AS BIGINT) AS active, a.active / z.users AS retention
FROM active a JOIN sizes z ON a.channelId IS NOT DISTINCT FROM z.channelId AND a.cohort_week = z.cohort_week"""


def user_history(events: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """What each user with an open before ``cutoff`` did until then, and whether the user is ``lost`` after it.

    Everything but ``lost`` comes from events before the cutoff.
    """
    at = int(cutoff.timestamp()) * 1_000_000
    # Days before the cutoff; negative after it.
    days = (F.lit(at) - F.unix_micros("eventTime")) / MICROS_PER_DAY
    rows = events.where(F.col("userId").isNotNull()).select("userId", "eventType", days.alias("_days"))
    is_open, before = F.col("eventType") == APP_OPEN, F.col("_days") > 0

    def count(condition: Column) -> Column:
        return F.count(F.when(before & condition, 1))

    users = rows.groupBy("userId").agg(
        F.min(F.when(is_open & before, F.col("_days"))).alias("since_last"),
        F.max(F.when(is_open & before, F.col("_days"))).alias("since_first"),
        *[count(is_open & (F.col("_days") <= n)).alias(f"opens_{n}") for n in (7, 14, 28, 56)],
        count(is_open).alias("opens"),
        count(F.col("eventType") == PURCHASE).alias("purchases"),
        count(~is_open).alias("actions"),
        (F.count(F.when(is_open & ~before & (F.col("_days") > -AHEAD), 1)) == 0).alias("lost"),
    )
    return users.where(F.col("since_last").isNotNull())


def churn_risk(events: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Probability of each test user not to open the app in the ``AHEAD`` days after ``cutoff``.

    A logistic regression on logarithms of counts and days, trained on all
    other users.
    """
    users = cut_lineage(user_history(events, cutoff))
    names = [name for name in users.columns if name not in ("userId", "lost")]
    pace = F.col("since_last") * F.col("opens") / (F.col("since_first") + 1)
    values = {name: F.log1p(name) for name in names} | {"pace": F.log1p(pace)}
    users = users.select("userId", F.col("lost").cast("double").alias("label"), *[value.alias(name) for name, value in values.items()])
    tested = F.substring("userId", -1, 1).isin(*TEST_DIGITS)
    train, test = users.where(~tested), users.where(tested).drop("label")
    known = train.agg(F.avg("label")).first()[0]
    if known in (None, 0.0, 1.0):
        # Without users of both kinds there is nothing to learn.
        return test.select("userId", F.lit(0.5 if known is None else known).alias("score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[*values], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=100, regParam=0.01),
    ]).fit(train)
    return model.transform(test).select("userId", vector_to_array("probability")[1].alias("score"))
