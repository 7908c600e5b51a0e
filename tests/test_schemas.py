"""Binding tables to their schemas by column name."""

import pytest

from clickpath.schemas import LEDGER, conform_schema


def test_binds_by_name_and_casts(spark):
    df = spark.createDataFrame([("x", "1.5", "p1", "true", None)],
                               "extra string, billingCost string, purchaseId string, isConfirmed string, purchaseTime string")
    out = conform_schema(df, LEDGER)
    assert out.columns == ["purchaseId", "purchaseTime", "billingCost", "isConfirmed"]
    assert tuple(out.first()) == ("p1", None, 1.5, True)


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("p1",)], "purchaseId string")
    with pytest.raises(ValueError, match="billingCost"):
        conform_schema(df, LEDGER)


def test_safe_mode_turns_bad_values_into_null(spark):
    df = spark.createDataFrame([("p1", "not a time", "abc", "maybe")],
                               "purchaseId string, purchaseTime string, billingCost string, isConfirmed string")
    assert tuple(conform_schema(df, LEDGER, safe=True).first()) == ("p1", None, None, None)
    with pytest.raises(Exception):
        conform_schema(df, LEDGER).collect()
