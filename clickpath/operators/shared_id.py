"""Revenue of purchases under the one id that many unknown users share.

Sessions of different devices overlap there, so the next marker says nothing about
the end of a session.  How long sessions last is known from other users, and each
bill is split over the openings that may have led to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.money import exact_sum, to_double
from clickpath.functions.timeutil import MICROS_PER_SECOND
from clickpath.operators.clicks import filter_confirmed, sessionizable
from clickpath.operators.sessions import numbered_markers, placed_events
from clickpath.schemas import APP_CLOSE, APP_OPEN, PURCHASE

SHARED_ID = "u0000000000"
#: Longest time from an opening to a purchase, in seconds.
WITHIN = 3 * 3600


def _second(time: str) -> Column:
    return F.floor(F.unix_micros(time) / MICROS_PER_SECOND).cast("long")


def session_lengths(clicks: DataFrame, within: int = WITHIN) -> DataFrame:
    """How many openings are followed by a close after each number of ``seconds``, up to ``within``."""
    marks = numbered_markers(placed_events(clicks)).select("userId", "num", "eventType", _second("eventTime").alias("_at"))
    opens = marks.where(F.col("eventType") == APP_OPEN).select("userId", (F.col("num") + 1).alias("num"), F.col("_at").alias("_opened"))
    closes = marks.where(F.col("eventType") == APP_CLOSE).drop("eventType")
    seconds = (F.col("_at") - F.col("_opened")).alias("seconds")
    return opens.join(closes, ["userId", "num"]).select(seconds).where(F.col("seconds") <= within).groupBy("seconds").count()


def shares_of_openings(seconds: np.ndarray, opens: np.ndarray, bills: np.ndarray, lasting: np.ndarray) -> np.ndarray:
    """What one opening of each second gets of the ``bills``, which has a column for each measure.

    ``seconds`` ascend, and ``lasting`` has the weight of an opening by its distance to the purchase.
    """
    credit = np.zeros(bills.shape)
    first = np.searchsorted(seconds, seconds - len(lasting) + 1)
    for at in np.flatnonzero(bills[:, 0]):
        near = slice(first[at], at + 1)
        weights = lasting[seconds[at] - seconds[near]]
        total = weights @ opens[near]
        if total > 0:
            credit[near] += np.outer(weights / total, bills[at])
    return credit


def shared_id_revenue(clicks: DataFrame, ledger: DataFrame, shared_id: str = SHARED_ID, within: int = WITHIN) -> DataFrame:
    """Estimated ``purchases`` and confirmed ``revenue`` of each campaign from the purchases of ``shared_id``.

    A bill is split over the openings at most ``within`` seconds before its purchase.
    An opening's weight is the share of other users' sessions that last at least as
    long as the time between; a bill without any weight is left out.  Times count in
    whole seconds, as the log has them.

    Openings and bills are added up by second first.  A task then sees two spans of
    ``within`` seconds with a few numbers for each second, however many events there are.
    """
    known = sessionizable(clicks)
    lengths = session_lengths(known.where(F.col("userId") != shared_id), within).toPandas()  # a row for each second of ``within`` at most
    lasting = np.bincount(lengths["seconds"].astype(int), lengths["count"].astype(float), within + 1)[::-1].cumsum()[::-1]

    shared = known.where(F.col("userId") == shared_id).withColumn("second", _second("eventTime"))
    opens = shared.where(F.col("eventType") == APP_OPEN).groupBy("second", "campaignId").agg(F.count(F.lit(1)).alias("opens"))
    priced = filter_confirmed(ledger).where(F.col("billingCost").isNotNull()).select("purchaseId", "billingCost")
    bills = shared.where(F.col("eventType") == PURCHASE).select("purchaseId", "second").join(priced, "purchaseId")
    bills = bills.groupBy("second").agg(F.count(F.lit(1)).alias("bills"), to_double(exact_sum(F.col("billingCost"))).alias("cost"))

    # The openings of a span serve the purchases of the same span and of the next.
    span = F.floor(F.col("second") / within)
    by_second = opens.groupBy("second").agg(F.sum("opens").alias("opens"))
    parts = by_second.select(F.explode(F.array(span, span + 1)).alias("span"), "second", "opens", F.lit(0).alias("bills"), F.lit(0.0).alias("cost"))
    parts = parts.unionByName(bills.select(span.alias("span"), "second", F.lit(0).alias("opens"), "bills", "cost"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.groupby("second", as_index=False)[["opens", "bills", "cost"]].sum()
        credit = shares_of_openings(rows["second"].to_numpy(), rows["opens"].to_numpy(float), rows[["bills", "cost"]].to_numpy(float), lasting)
        found = pd.DataFrame({"second": rows["second"], "purchases": credit[:, 0], "revenue": credit[:, 1]})
        return found[(rows["opens"] > 0) & (credit[:, 0] > 0)]

    credit = parts.groupBy("span").applyInPandas(split, "second long, purchases double, revenue double")
    of_campaign = [F.sum(F.col("opens") * F.col(name)).alias(name) for name in ("purchases", "revenue")]
    return opens.join(credit, "second").groupBy("campaignId").agg(*of_campaign)
