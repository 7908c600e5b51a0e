"""Quality rules: plain limits on text statistics, then robust outliers of their distribution.

Every text gets a few counts.  Texts that are too short or mostly repeat
themselves fail the plain limits.  For the others the counts become a vector
of transformed rates, and the vectors of one language and source are compared
with that group's own centre and spread.  Both come from the minimum
covariance determinant estimate: from each of several starts, medians and
quartiles, the estimate is refined by concentration steps until it settles.  A
step keeps the half of the rows nearest to the current centre and takes mean
and covariance from those alone, and of the settled estimates the one with the
smallest determinant counts.  So junk doesn't shape the standard by which it is
judged, even where a third of a group is copies of one bad text.  A small constant added to
the diagonal of the covariance keeps it invertible where most rows of a group
agree.  A text is rejected when its squared Mahalanobis distance is beyond the
chi-square quantile of ``confidence``.

All rows of a group count, in aggregates that Spark combines before the
shuffle.  A few rows say little about their group, so each estimate is blended
with that of the whole language, which counts like ``language_rows`` rows of the
group: the fewer rows a group has, the more it is judged by its language, with no
size at which verdicts turn.  Null language or source is a group value like any
other, and null text is an empty text.
"""

from __future__ import annotations

import string
from collections import Counter
from functools import reduce
from operator import and_
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()
_UPPER = string.ascii_uppercase.encode()
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_punctuation", "n_upper"]
#: Added to the spread of each transformed rate, in the order of ``_rates``.
_LEAST_SPREAD = [0.05, 0.15, 0.15, 0.1, 0.1]
#: Shares of a group that a concentration step may keep: half, and more of groups of a few dozen rows.
_KEPT_SHARES = [0.5 + k / 20 for k in range(11)]
#: An estimate has settled when a step lowers the logarithm of its determinant by less.
_SETTLED = 1e-3


def count_text(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; words are parted by ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    if len(seen) < len(windows):
        covered = -1  # the last word that counts already
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(data) - len(data.translate(None, _PUNCTUATION)),
        len(data) - len(data.translate(None, _UPPER)),
    )


def text_counts(text: Column) -> Column:
    """A struct of the ``COUNTS`` of a string column, each ``bigint``."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def count_texts(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(text.as_py() or "") for text in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], COUNTS)

    return count_texts(text)


def _rates() -> list[Column]:
    """Word length, punctuation, upper case, repeated lines and repeated words, on scales where prose is roughly normal."""
    per_word = {name: F.col(name) / F.col("n_words") for name in COUNTS}
    return [
        F.log(per_word["word_chars"]),
        F.log1p(10 * per_word["n_punctuation"]),
        F.log1p(10 * per_word["n_upper"]),
        F.sqrt(per_word["n_dup_lines"]),
        F.sqrt(per_word["n_repeat_words"]),
    ]


def _distance(x: list[Column], centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance; ``precision`` is the inverse covariance, row by row."""
    off = [value - centre[i] for i, value in enumerate(x)]
    terms = [
        off[i] * off[j] * precision[i * len(x) + j] * (1 if i == j else 2) for i in range(len(x)) for j in range(i, len(x))
    ]
    return sum(terms[1:], terms[0])


def chi_square_quantile(share: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(share) * part**0.5) ** 3


def _estimates(moments: DataFrame, size: int) -> DataFrame:
    """Centre, inverse covariance and log determinant of each estimate from its count, sums and sums of products."""
    least = np.diag(np.square(_LEAST_SPREAD))

    def invert(batches):
        for batch in batches:
            centres, inverses, determinants = [], [], []
            for n, total, sums, products in zip(batch["n"], batch["total"], batch["sums"], batch["products"], strict=True):
                centre = np.asarray(sums, float) / n
                spread = np.zeros((size, size))
                spread[np.triu_indices(size)] = np.asarray(products, float) / n
                spread = spread + np.triu(spread, 1).T - np.outer(centre, centre)
                # The nearest rows alone show too small a spread.
                spread = spread * _consistency(size, n / total) + least
                inverses.append(np.linalg.inv(spread).ravel())
                determinants.append(np.linalg.slogdet(spread)[1])
                centres.append(centre)
            found = batch[["language", "origin", "start", "before", "total"]]
            yield found.assign(centre=centres, precision=inverses, determinant=determinants)

    return moments.mapInPandas(
        invert, "language string, origin string, start int, before double, total bigint, centre array<double>, precision array<double>, determinant double"
    )


def _consistency(size: int, share: float) -> float:
    """Covariance of a normal sample over that of its nearest ``share``."""
    return share / _chi_square_share(chi_square_quantile(share, size), size + 2) if share < 1 else 1.0


def _chi_square_share(value: float, degrees: int) -> float:
    return NormalDist().cdf(((value / degrees) ** (1 / 3) - 1 + 2 / (9 * degrees)) / (2 / (9 * degrees)) ** 0.5)


def _by_group(rows: DataFrame, groups: DataFrame, keys: tuple[str, ...] = ("language", "origin")) -> DataFrame:
    same = reduce(and_, [F.col(f"r.{name}").eqNullSafe(F.col(f"g.{name}")) for name in keys])
    return rows.alias("r").join(groups.alias("g"), same).select("r.*", *[f"g.{name}" for name in groups.columns if name not in keys])


def _starts(vectors: DataFrame, x: list[Column]) -> DataFrame:
    """First centres and inverse covariances of each group: its medians with a fixed and with its own spread, and both quartiles."""
    quartiles = vectors.groupBy("language", "origin").agg(
        F.array(*[F.percentile_approx(value, [0.25, 0.5, 0.75], 1000) for value in x]).alias("quartiles")
    )
    centre = lambda k: F.transform("quartiles", lambda of: of[k])
    diagonal = lambda values: F.array(*[values[i] if i == j else F.lit(0.0) for i in range(len(x)) for j in range(len(x))])
    fixed = diagonal([F.lit(float(1 / (least + 0.1) ** 2)) for least in _LEAST_SPREAD])
    # Quartiles of a normal sample are 1.35 standard deviations apart.
    width = [(F.col("quartiles")[i][2] - F.col("quartiles")[i][0]) / 1.35 for i in range(len(x))]
    own = diagonal([1 / (width[i] * width[i] + least**2) for i, least in enumerate(_LEAST_SPREAD)])
    starts = [(centre(1), fixed), (centre(1), own), (centre(0), fixed), (centre(2), fixed)]
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("start"), c.alias("centre"), p.alias("precision")) for k, (c, p) in enumerate(starts)]))
    return quartiles.select("language", "origin", each.alias("s")).select("language", "origin", "s.*")


def group_standards(vectors: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate of each group, and its number of rows, ``total``.

    ``vectors`` has ``language``, ``origin`` and the array ``x``.
    """
    size = len(_LEAST_SPREAD)
    x = [F.col("x")[i] for i in range(size)]
    keys = ("language", "origin", "start")
    going = cut_lineage(_starts(vectors, x).withColumn("determinant", F.lit(float("inf"))))
    settled = []
    while not going.isEmpty():
        far = _by_group(vectors, going).withColumn("distance", _distance(x, F.col("centre"), F.col("precision")))
        far = far.select(*keys, "x", "distance", "determinant")
        cut = far.groupBy(*keys).agg(F.count("*").alias("total"), F.percentile_approx("distance", _KEPT_SHARES, 1000).alias("cuts"))
        # Half of the rows and half of one more than the dimensions, as fewer show no spread.
        more = F.least(F.lit(len(_KEPT_SHARES) - 1), F.round(10 * (size + 1) / F.col("total")).cast("int"))
        near = _by_group(far, cut.select(*keys, "total", F.col("cuts")[more].alias("cut")), keys).where("distance <= cut")
        moments = near.groupBy(*keys).agg(
            F.max("determinant").alias("before"),
            F.max("total").alias("total"),
            F.count("*").alias("n"),
            F.array(*map(F.sum, x)).alias("sums"),
            F.array(*[F.sum(x[i] * x[j]) for i in range(size) for j in range(i, size)]).alias("products"),
        )
        found = cut_lineage(_estimates(moments, size))
        moving = F.col("determinant") < F.col("before") - _SETTLED
        settled.append(found.where(~moving))
        going = found.where(moving).drop("before", "total")
    if not settled:
        return going.select("language", "origin", F.lit(0).cast("bigint").alias("total"), "centre", "precision")
    best = F.min_by(F.struct("total", "centre", "precision"), F.struct("determinant", "start")).alias("best")
    return cut_lineage(reduce(DataFrame.unionByName, settled).groupBy("language", "origin").agg(best).select("language", "origin", "best.*"))


def blended_standards(standards: DataFrame, language_rows: int) -> DataFrame:
    """Standards of the groups, each blended with the one of its language, whose ``origin`` is null.

    Centre and spread are those of a mixture of both, weighted by ``total`` and ``language_rows``.
    """
    size = len(_LEAST_SPREAD)

    def blend(batches):
        for batch in batches:
            centres, inverses = [], []
            for own, total in zip(batch.itertuples(), batch["total"], strict=True):
                share = total / (total + language_rows)
                apart = np.asarray(own.centre) - np.asarray(own.wide_centre)
                spreads = [np.linalg.inv(np.asarray(p, float).reshape(size, size)) for p in (own.precision, own.wide_precision)]
                spread = share * spreads[0] + (1 - share) * spreads[1] + share * (1 - share) * np.outer(apart, apart)
                centres.append(own.wide_centre + share * apart)
                inverses.append(np.linalg.inv(spread).ravel())
            yield batch[["language", "origin"]].assign(centre=centres, precision=inverses)

    wide = standards.where("origin is null").select("language", F.col("centre").alias("wide_centre"), F.col("precision").alias("wide_precision"))
    pairs = _by_group(standards.where("origin is not null"), wide, ("language",))
    return pairs.mapInPandas(blend, "language string, origin string, centre array<double>, precision array<double>")


def quality_verdicts(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    source: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    language_rows: int = 200,
    confidence: float = 0.99999,
) -> DataFrame:
    """One row for each row of ``docs``: its key, counts, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is null for texts that fail the plain limits.
    """
    counted = cut_lineage(
        docs.select(
            F.col(key), F.col(language).alias("language"), F.col(source).alias("source"), text_counts(F.col(text)).alias("c")
        )
        .select(key, "language", "source", "c.*")
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        )
    )
    origin = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    judged = counted.withColumn("origin", origin).withColumn("x", F.when(~F.col("base_failed"), F.array(*_rates())))
    # Every vector counts for its group and, with a null origin, for its language.
    both = F.explode(F.array("origin", F.lit(None))).alias("origin")
    standards = group_standards(judged.where("not base_failed").select("language", both, "x"))
    standards = cut_lineage(blended_standards(standards, language_rows))
    x = [F.col("x")[i] for i in range(len(_LEAST_SPREAD))]
    limit = chi_square_quantile(confidence, len(_LEAST_SPREAD))
    same = F.expr("r.language <=> g.language and r.origin <=> g.origin")
    return (
        judged.alias("r")
        .join(standards.alias("g"), same, "left")
        .withColumn("distance", _distance(x, F.col("centre"), F.col("precision")))
        .select(key, *COUNTS, "base_failed", "distance", (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"))
    )
