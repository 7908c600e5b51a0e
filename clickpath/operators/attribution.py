"""Attributed purchases: the billing ledger joined to an attribution.

Both sides grow with the data, so the join is a plain equi-join on the
purchase id and Catalyst (with adaptive execution) chooses between a
broadcast and a shuffle join at run time.  Repeated ledger rows, repeated
purchase events and a purchase inside two sessions all multiply rows, which
the reports then count each time.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.sequence import attribute_sequence
from clickpath.operators.sessions import attribute_interval

Strategy = Literal["interval", "sequence", "sequence_collapsed"]

FACT_COLUMNS = [
    "purchaseId", "purchaseTime", "billingCost", "isConfirmed", "sessionId", "campaignId", "channelId",
]


def attribute(clicks: DataFrame, strategy: Strategy = "interval") -> DataFrame:
    """Attribution rows ``purchaseId, sessionId, campaignId, channelId`` by the chosen rule."""
    if strategy == "interval":
        return attribute_interval(clicks)
    if strategy == "sequence":
        return attribute_sequence(clicks)
    if strategy == "sequence_collapsed":
        return attribute_sequence(clicks, collapse_ties=True)
    raise ValueError(f"unknown strategy {strategy!r}")


def join_purchases(ledger: DataFrame, attributions: DataFrame) -> DataFrame:
    """Ledger rows paired with every attribution row of the same purchase id (inner)."""
    a = attributions.where(F.col("purchaseId").isNotNull()).select(
        F.col("purchaseId").alias("_pid"), "sessionId", "campaignId", "channelId"
    )
    led = ledger.where(F.col("purchaseId").isNotNull())
    joined = led.join(a, led["purchaseId"] == a["_pid"])
    return joined.select(*FACT_COLUMNS)


def attributed_purchases(clicks: DataFrame, ledger: DataFrame, strategy: Strategy = "interval") -> DataFrame:
    """The seven-column fact table: ledger columns, then the session's id, campaign and channel."""
    return join_purchases(ledger, attribute(clicks, strategy))
