"""Distinct users of any range of days, from a summary of each day.

A day's summary is one HyperLogLog sketch for each channel.  Sketches merge without
counting a user twice, so a range needs those of its days alone.  New openings
add files to their days' folders; nothing that is stored is written again, and
openings that were added before change no estimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.timeutil import utc_date
from clickpath.schemas import APP_OPEN, SHARED_USER

#: Registers of a sketch as a power of two; 14 gives a standard error below 1%.
PRECISION = 14
DAYS_EACH = (1, 7, 28)


def add_openings(clicks: DataFrame, path: str) -> None:
    """Add the app openings of known users to the summaries under ``path``."""
    opens = clicks.where((F.col("eventType") == APP_OPEN) & F.col("eventTime").isNotNull() & (F.col("userId") != SHARED_USER))
    days = opens.groupBy(utc_date(F.col("eventTime")).alias("day"), "channelId").agg(F.hll_sketch_agg("userId", PRECISION).alias("users"))
    days.write.partitionBy("day").mode("append").parquet(path)


def summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored ``day, channelId, users``."""
    return spark.read.schema("channelId string, users binary, day date").parquet(path)


def recent_ranges(days: DataFrame, lengths: Sequence[int] = DAYS_EACH) -> DataFrame:
    """``first_day, last_day`` of the ranges of each length that end on a stored day."""
    length = F.explode(F.array(*map(F.lit, lengths))).alias("length")
    return days.select("day").distinct().select("day", length).select(F.date_sub("day", F.col("length") - 1).alias("first_day"), F.col("day").alias("last_day"))


def reach(spark: SparkSession, path: str, ranges: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Estimated distinct users of each channel in each range of days, both ends included."""
    stored = summaries(spark, path)
    asked = recent_ranges(stored) if ranges is None else spark.createDataFrame(list(ranges), "first_day date, last_day date").distinct()
    asked = asked.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    found = stored.join(asked, "day").groupBy("channelId", "first_day", "last_day").agg(F.hll_union_agg("users").alias("users"))
    return found.select("channelId", "first_day", "last_day", F.hll_sketch_estimate("users").cast("double").alias("users_est"))
