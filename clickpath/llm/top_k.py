"""Exact top-k search by inner product over integer vectors.

Scores are gathered term by term: for each non-zero component of a query, its
weight times the postings of that component is added to a dense array with one
score for every candidate.  Queries and candidates are dealt out by hash into
blocks of bounded size.  A task holds one block of each, keeps the best of its
candidates for every query, and the blocks' lists are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Every candidate goes to each block of queries, and every query to each block of candidates.
QUERIES_EACH = 5_000
CANDIDATES_EACH = 10_000
_LONG = float(1 << 63)


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that are null, empty or hold null, NaN or infinity.

    A component beyond 64 bits is an error.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size(vector) > 0)
    too_large = F.raise_error(F.lit("a component of a vector is too large for 64 bits"))

    def floor(x: Column) -> Column:
        scaled = scale * x.cast("double")
        return F.when(F.abs(scaled) < _LONG, F.floor(scaled)).otherwise(too_large)

    return F.when(whole, F.transform(vector, floor))


def _matrix(vectors: pd.Series, width: int, exact: type) -> np.ndarray:
    out = np.zeros((len(vectors), width), exact)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector.tolist()
    return out


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of every query, ties to the smaller id; both have ``id`` and ``vector``."""
    queries = queries.sort_values("id").drop_duplicates("id")
    candidates = candidates.sort_values("id").drop_duplicates("id")
    ids = candidates["id"].to_numpy()
    width = max(map(len, [*queries["vector"], *candidates["vector"]]))
    largest = [max((max(map(abs, vector.tolist()), default=0) for vector in side["vector"]), default=0) for side in (queries, candidates)]
    # Sums that 64 bits may not hold are worked out with integers of any size.
    exact = np.int64 if width * largest[0] * largest[1] < 1 << 63 else object
    weights = np.ascontiguousarray(_matrix(candidates["vector"], width, exact).T)
    postings = [(at, weight[at]) if len(at := np.flatnonzero(weight)) < len(ids) else (slice(None), weight) for weight in weights]
    found = []
    for query, vector in zip(queries["id"], _matrix(queries["vector"], width, exact), strict=True):
        scores = np.zeros(len(ids), exact)
        for term in np.flatnonzero(vector):
            at, weight = postings[term]
            scores[at] += vector[term] * weight
        own = np.searchsorted(ids, query)
        others = np.arange(len(ids))
        if own < len(ids) and ids[own] == query:
            others = np.delete(others, own)
        if len(others) > k:  # everything that reaches the k-th best score, then by score and id
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        others = others[np.argsort(-scores[others], kind="stable")][:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[others], "score": scores[others]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(queries: DataFrame, candidates: DataFrame, *, key: str = "vec_id", vector: str = "vector", k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best candidates of each query, itself left out.

    ``vector`` holds arrays of integers, and a score beyond 64 bits is an error; a shorter one counts as filled up
    with zeros.  Rows with a null key or vector take no part, and of rows that
    share a key one stands for all.
    """
    columns = [F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")]
    queries = queries.select(*columns).dropna()
    candidates = candidates.select(*columns).dropna()
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_EACH))
    candidate_blocks = max(1, math.ceil(candidates.count() / CANDIDATES_EACH))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own), every)

    left = dealt(queries, "q", query_blocks, "c", candidate_blocks).groupBy("q", "c")
    right = dealt(candidates, "c", candidate_blocks, "q", query_blocks).groupBy("q", "c")

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_of_block(queries, candidates, k)

    best = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
