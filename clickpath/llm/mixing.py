"""Mixing documents to target weights of their domains, with soft membership.

A text seldom belongs to one domain alone.  A softmax classifier, trained on a
bounded sample of labelled rows, gives each document its share in every
domain.  A projected-gradient least-squares fit then finds a rate for each
document, so that the expected tokens of the domains (rate times tokens times
share, summed over all documents) match the target weights.  Every step of the
fit is one distributed sum over all documents; only one number for each domain
comes back.  The steps add up to one slope for each domain, from which a rate is
projected to at least ``min_rate``.  With a least rate of one or more, the total is
chosen so that no domain has to shrink, otherwise it stays as it is.

Domains without a target keep the tokens they have.  A target of a domain that no
document belongs to can't be met: a warning says so, and the other targets keep
their proportions.  Without labelled rows there are no domains, and all rates are one.

Null text has no tokens; documents without tokens keep the rate at which the
fit starts, one.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage

_BUCKETS = 4096
_BYTES_AT_ONCE = 1 << 20


def byte_pair_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed pairs of neighbouring bytes."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    counts = np.zeros(_BUCKETS)
    for start in range(0, len(data) - 1, _BYTES_AT_ONCE):
        part = data[start : start + _BYTES_AT_ONCE + 1].astype(np.int64)
        counts += np.bincount((part[:-1] * 37 + part[1:]) % _BUCKETS, minlength=_BUCKETS)
    return np.sqrt(counts / max(1, len(data) - 1))


@dataclass
class DomainModel:
    """Softmax regression over byte-pair profiles."""

    domains: list[str]
    weights: np.ndarray  # a row for each bucket and one for the bias

    def shares(self, text: str) -> np.ndarray:
        if not self.domains:
            return np.zeros(0)
        scores = byte_pair_profile(text) @ self.weights[:-1] + self.weights[-1]
        shares = np.exp(scores - scores.max())
        return shares / shares.sum()

    def membership(self, text: Column) -> Column:
        """``tokens`` (words) and ``shares`` of a string column."""

        @F.arrow_udf("tokens bigint, shares array<double>")
        def domain_shares(texts: pa.Array) -> pa.Array:
            texts = [text.as_py() or "" for text in texts]
            tokens = pa.array([len(text.split()) for text in texts], pa.int64())
            return pa.StructArray.from_arrays([tokens, pa.array([self.shares(text) for text in texts], pa.list_(pa.float64()))], ["tokens", "shares"])

        return domain_shares(text)


def train(texts: list[str], domains: list[str], steps: int = 200, decay: float = 1e-4) -> DomainModel:
    """Fit the classifier by accelerated gradient descent."""
    names = sorted(set(domains))
    if not names:
        return DomainModel([], np.zeros((_BUCKETS + 1, 0)))
    x = np.stack([np.append(byte_pair_profile(text), 1.0) for text in texts])
    y = np.array(domains)[:, None] == np.array(names)
    weights = ahead = np.zeros((x.shape[1], len(names)))
    for step in range(steps):
        scores = x @ ahead
        found = np.exp(scores - scores.max(axis=1, keepdims=True))
        found /= found.sum(axis=1, keepdims=True)
        moved = ahead - (x.T @ (found - y) / len(x) + decay * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return DomainModel(names, weights)


def train_on(docs: DataFrame, labelled: DataFrame, *, key: str = "doc_id", text: str = "text", domain: str = "domain", max_rows: int = 2_000) -> DomainModel:
    """Train on at most ``max_rows`` rows of ``labelled`` (key and domain), picked by a hash of their keys."""
    picked = labelled.where(F.col(domain).isNotNull() & F.col(key).isNotNull()).select(key, F.col(domain).alias("is_domain"))
    picked = picked.orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.select(key, F.col(text).alias("words")).join(picked, key).where("words != ''").select("words", "is_domain").toPandas()
    return train(rows["words"].tolist(), rows["is_domain"].tolist())


def rate_of(shares: Column, slopes: list[float], min_rate: float = 1.0) -> Column:
    """Rate of a document, given the slope of every domain."""
    rate = sum((shares[k] * slope for k, slope in enumerate(slopes)), F.lit(1.0))
    return F.when(F.size(shares) > 0, F.greatest(F.lit(min_rate), rate)).otherwise(1.0)


def goal_of(present: np.ndarray, domains: list[str], targets: dict[str, float], min_rate: float) -> np.ndarray:
    """Tokens that each domain shall have, given those it has."""
    wanted = np.array([targets.get(domain, 0.0) for domain in domains])
    if missing := [name for name, weight in targets.items() if weight > 0 and (name not in domains or not present[domains.index(name)])]:
        warnings.warn(f"no documents of {', '.join(map(str, missing))}: their targets can't be met", stacklevel=3)
    named = np.array([domain in targets for domain in domains]) & ((wanted > 0) | (min_rate < 1))
    wanted = np.where(present > 0, wanted, 0.0)
    if not wanted.any():
        return present
    wanted = wanted / wanted.sum()
    total = (present[wanted > 0] / wanted[wanted > 0]).max() if min_rate >= 1 else present[named].sum()
    return np.where(named, wanted * total, present)


def fit_rates(members: DataFrame, domains: list[str], targets: dict[str, float], *, min_rate: float = 1.0, max_steps: int = 200, tolerance: float = 0.002) -> list[float]:
    """Slopes for :func:`rate_of`; ``members`` has ``tokens`` and ``shares``.

    Warns if the totals are still off by more than ``tolerance`` after ``max_steps``.
    """
    slopes = np.zeros(len(domains))
    if not domains:
        return []

    def totals() -> np.ndarray:
        tokens = rate_of(F.col("shares"), slopes.tolist(), min_rate) * F.col("tokens")
        row = members.agg(*[F.sum(tokens * F.col("shares")[k]) for k in range(len(domains))]).first()
        return np.array([value or 0.0 for value in row])

    now = present = totals()
    goal = goal_of(present, domains, targets, min_rate)
    for _ in range(max_steps):
        if np.abs(now - goal).max() <= tolerance * goal.sum():
            return slopes.tolist()
        # In units of the tokens that a domain has, the quadratic is well scaled and a step of one is safe.
        slopes += (goal - now) / np.maximum(present, 1.0)
        now = totals()
    warnings.warn(f"targets not met: tokens by domain {dict(zip(domains, now.round().tolist(), strict=True))}", stacklevel=2)
    return slopes.tolist()


def _copies(rate: Column, key: str) -> Column:
    """The rate rounded up or down, by a hash of the key that leaves the expected number as it is."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + chance).cast("int")


def _members(docs: DataFrame, model: DomainModel, columns: list[str], text: str) -> DataFrame:
    found = docs.select(*columns, model.membership(F.col(text)).alias("member"))
    return cut_lineage(found.select(*columns, "member.tokens", "member.shares"))


def document_rates(docs: DataFrame, model: DomainModel, targets: dict[str, float], *, key: str = "doc_id", text: str = "text", min_rate: float = 1.0) -> DataFrame:
    """``key, tokens, shares, rate, copies`` for each row of ``docs``."""
    members = _members(docs, model, [key], text)
    rate = rate_of(F.col("shares"), fit_rates(members, model.domains, targets, min_rate=min_rate), min_rate)
    return members.withColumn("rate", rate).withColumn("copies", _copies(F.col("rate"), key))


def mixed(docs: DataFrame, model: DomainModel, targets: dict[str, float], *, key: str = "doc_id", text: str = "text", min_rate: float = 1.0) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says.

    The texts themselves are never shuffled or stored: their shares are worked
    out once for the fit and once more for the result.
    """
    slopes = fit_rates(_members(docs, model, [], text), model.domains, targets, min_rate=min_rate)
    repeats = F.array_repeat(F.lit(1), _copies(rate_of(model.membership(F.col(text))["shares"], slopes, min_rate), key))
    repeated = docs.select("*", repeats.alias("mix_repeats"))
    return repeated.select("*", F.explode("mix_repeats").alias("mix_copy")).drop("mix_repeats", "mix_copy")
