"""Forecasts of campaign revenue, tuned on the most recent weeks that are already known."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage
from clickpath.operators.attribution import attributed_purchases
from clickpath.operators.reports import daily_campaign_revenue

CUTOFF = datetime(2026, 5, 4, tzinfo=UTC)
#: Days that a forecast covers.
AHEAD = 28
#: Days after which a day counts half; with the last value all days count alike.
HALF_LIVES = (28.0, 14.0, 7.0, 56.0, float("inf"))
#: Parts of a campaign's usual revenue that may be expected.  Most campaigns fade, and
#: one large order makes a campaign look better than it is.
PARTS = (1.0, 1.1, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)


def usual_revenue(first: date, end: date, half_life: float) -> Column:
    """Revenue of ``AHEAD`` usual days before ``end``: a mean since ``first`` in which later days count more.

    An aggregate over rows of ``day`` and ``revenue``; days without a row count 0.
    """
    weights = sum(0.5 ** (age / half_life) for age in range(1, (end - first).days + 1))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(end), "day") / half_life)
    total = F.sum(F.when(F.col("day") < F.lit(end), weight * F.col("revenue")))
    return F.greatest(F.lit(0.0), F.coalesce(total, F.lit(0.0)) * (AHEAD / weights if weights else 0.0))


def campaign_revenue_forecast(clicks: DataFrame, ledger: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Expected confirmed revenue of each campaign in the ``AHEAD`` days from ``cutoff``, a UTC midnight.

    Only events and bills before the cutoff count.  The half-life and the part are those
    that would have forecast the last ``AHEAD`` days before it with the smallest sum of absolute
    errors; of equal ones the first.  Campaigns without revenue so far get 0.
    """
    clicks = clicks.where(F.col("eventTime") < F.lit(cutoff))
    end = cutoff.astimezone(UTC).date()
    tested = end - timedelta(AHEAD)
    daily = daily_campaign_revenue(attributed_purchases(clicks, ledger.where(F.col("purchaseTime") < F.lit(cutoff))))
    daily = cut_lineage(daily.where(F.col("campaignId").isNotNull()))
    first = daily.agg(F.min("day")).first()[0] or end
    levels = cut_lineage(daily.groupBy("campaignId").agg(
        F.sum(F.when(F.col("day") >= F.lit(tested), F.col("revenue")).otherwise(0.0)).alias("actual"),
        *[usual_revenue(first, tested, half_life).alias(f"before_{k}") for k, half_life in enumerate(HALF_LIVES)],
        *[usual_revenue(first, end, half_life).alias(f"now_{k}") for k, half_life in enumerate(HALF_LIVES)],
    ))
    choices = [(k, part) for k in range(len(HALF_LIVES)) for part in PARTS]
    errors = levels.agg(*[F.sum(F.abs(F.col(f"before_{k}") * part - F.coalesce("actual", F.lit(0.0)))) for k, part in choices]).first()
    k, part = min(zip(errors, choices, strict=True), key=lambda pair: pair[0] or 0.0)[1]
    campaigns = clicks.where(F.col("campaignId").isNotNull()).select("campaignId").distinct()
    return campaigns.join(levels, "campaignId", "left").select("campaignId", F.coalesce(F.col(f"now_{k}") * part, F.lit(0.0)).alias("forecast"))
