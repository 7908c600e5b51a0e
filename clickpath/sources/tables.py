"""Readers for the event log and the billing ledger stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpath.schemas import APP_EVENT, LEDGER, conform_schema


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_app_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw app event log (``userId, eventId, eventTime, eventType, attributes, receivedAt``)."""
    return conform_schema(spark.read.parquet(path), APP_EVENT)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The billing ledger (``purchaseId, purchaseTime, billingCost, isConfirmed``)."""
    return conform_schema(spark.read.parquet(path), LEDGER)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` bound to its schema when it is a known table."""
    path = table_path(data_dir, name)
    if name == "app_events":
        return read_app_events(spark, path)
    if name == "purchase_ledger":
        return read_ledger(spark, path)
    return spark.read.parquet(path)
