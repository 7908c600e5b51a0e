"""Confirmation propensity: will an attributed purchase be confirmed?

Rows are the interval fact rows with a known ``isConfirmed``.  Rows whose
purchase id ends in hex digit 0, 1 or 2 are held out for scoring; the model
is trained on the rest only, and held-out labels are never read.

Features, all computed with Spark expressions:

* amount: ``log1p(billingCost)`` and a large-amount flag;
* channel: its smoothed confirmation rate over training rows only;
* user: whether it is the id that is sent before a user is known, whose
  purchases confirm less often.

Campaign one-hot, time of day and per-user target rates were tried and left
out: with a few hundred training rows they added variance, not accuracy.

The model is Spark ML logistic regression; training and scoring are
distributed.  Each held-out purchase id is scored once, as the mean
probability over its rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage
from clickpath.operators.sessions import interval_matches
from clickpath.schemas import SHARED_USER

# Last hex digits of the purchase ids that are held out for scoring.
HOLDOUT_DIGITS = ("0", "1", "2")
# Pseudo-count of the smoothed per-channel confirmation rate.
CHANNEL_PRIOR_WEIGHT = 20.0
# Amounts above this are flagged as large.
LARGE_AMOUNT = 300.0


def labelled_rows(clicks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fact rows with a known confirmation flag, with the purchase event's user and time."""
    m = interval_matches(clicks).where(F.col("purchaseId").isNotNull()).select(
        "purchaseId", "userId", "eventTime", "campaignId", "channelId"
    )
    led = ledger.where(F.col("purchaseId").isNotNull() & F.col("isConfirmed").isNotNull()).select(
        F.col("purchaseId").alias("_pid"), "billingCost", "isConfirmed"
    )
    rows = m.join(led, m["purchaseId"] == led["_pid"]).drop("_pid")
    holdout = F.lower(F.substring(F.col("purchaseId"), -1, 1)).isin(list(HOLDOUT_DIGITS))
    return rows.withColumn("holdout", holdout).withColumn("label", F.col("isConfirmed").cast("double"))


def _features(rows: DataFrame, train: DataFrame) -> DataFrame:
    prior = train.agg(F.avg("label")).first()[0]
    prior = 0.5 if prior is None else float(prior)
    channel = F.coalesce(F.col("channelId"), F.lit("<null>"))
    rate = train.groupBy(channel.alias("_ch")).agg(
        ((F.sum("label") + F.lit(CHANNEL_PRIOR_WEIGHT * prior)) / (F.count(F.lit(1)) + F.lit(CHANNEL_PRIOR_WEIGHT))).alias(
            "channel_rate"
        )
    )
    out = rows.withColumn("_ch", channel).join(rate, "_ch", "left")
    cost = F.coalesce(F.col("billingCost"), F.lit(0.0))
    return out.select(
        "*",
        F.log1p(F.greatest(cost, F.lit(0.0))).alias("log_cost"),
        F.coalesce(F.col("userId") == SHARED_USER, F.lit(False)).cast("double").alias("shared_user"),
        (cost > LARGE_AMOUNT).cast("double").alias("large"),
    ).fillna({"channel_rate": prior})


def pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=["channel_rate", "shared_user", "large", "log_cost"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def confirmation_propensity(clicks: DataFrame, ledger: DataFrame) -> DataFrame:
    """``purchaseId, score`` for every held-out purchase id: predicted probability of confirmation."""
    rows = cut_lineage(labelled_rows(clicks, ledger))
    train = rows.where(~F.col("holdout"))
    feats = cut_lineage(_features(rows, train))
    model = pipeline().fit(feats.where(~F.col("holdout")))
    scored = model.transform(feats.where(F.col("holdout")).drop("label"))
    p = vector_to_array(F.col("probability"))[1]
    return scored.groupBy("purchaseId").agg(F.avg(p).alias("score"))
