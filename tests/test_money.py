"""Exact sums of amounts, and amounts that have none."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickpath.functions.money import exact_sum, to_double


def _total(spark, amounts):
    return spark.createDataFrame([(a,) for a in amounts], "cost double").agg(to_double(exact_sum(F.col("cost"))).alias("t")).first()["t"]


def test_every_decimal_counts(spark):
    assert _total(spark, [0.1, 0.2, None]) == 0.3
    assert _total(spark, [2.00005, 1.0]) == 3.00005
    assert _total(spark, [1e15, 0.01, -1e15]) == 0.01
    assert _total(spark, [None, None]) is None


@pytest.mark.parametrize("amount", [float("nan"), float("inf"), 1e25])
def test_amounts_without_an_exact_value_are_errors(spark, amount):
    with pytest.raises(PySparkException, match="can be summed exactly"):
        _total(spark, [1.0, amount])
