"""Click preparation: payload repair, id extraction and event-type filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import payload as P
from clickpath.schemas import MARKER_TYPES, PURCHASE, TIMELINE_TYPES


def repair_attributes(df: DataFrame) -> DataFrame:
    """Replace ``attributes`` by its repaired text, keeping every other column and row."""
    return df.withColumn("attributes", P.repaired(F.col("attributes")))


def extract_attributes(df: DataFrame) -> DataFrame:
    """Add ``campaignId``, ``channelId`` (opens) and ``purchaseId`` (purchases) from ``attributes``."""
    return P.with_ids(df)


def prepare_clicks(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Repair payloads and extract ids on any click table.

    The result has the five click columns, the columns named in ``keep`` (for
    example ``receivedAt``), then ``campaignId``, ``channelId``, ``purchaseId``.
    """
    base = ["userId", "eventId", "eventTime", "eventType", "attributes", *keep]
    return extract_attributes(repair_attributes(df.select(*base)))


def filter_event_types(df: DataFrame, types: Iterable[str]) -> DataFrame:
    """Keep rows whose ``eventType`` is exactly one of ``types``."""
    return df.where(F.col("eventType").isin(list(types)))


def sessionizable(df: DataFrame, types: Iterable[str] = TIMELINE_TYPES) -> DataFrame:
    """Rows that can take part in sessionization: known user and time, listed types."""
    return filter_event_types(df, types).where(F.col("userId").isNotNull() & F.col("eventTime").isNotNull())


def markers(df: DataFrame) -> DataFrame:
    return sessionizable(df, MARKER_TYPES)


def purchase_events(df: DataFrame) -> DataFrame:
    """Purchase events with a known user and time (their purchase id may be NULL)."""
    return sessionizable(df, (PURCHASE,))


def filter_confirmed(df: DataFrame) -> DataFrame:
    """Rows whose ``isConfirmed`` is true; false and NULL are dropped."""
    return df.where(F.col("isConfirmed"))


# Reference SQL (DuckDB) for the prepared clicks, as a CTE named ``clicks`` over
# the ``app_events`` table.  Other reference queries start from it.
PREPARED_CLICKS_SQL = r"""
WITH trimmed AS (
  SELECT *, trim(attributes, ' ' || chr(9) || chr(10) || chr(13)) AS _t FROM app_events
), repaired AS (
  SELECT userId, eventId, eventTime, eventType, receivedAt,
         CASE WHEN attributes IS NULL THEN NULL
              WHEN _t LIKE '{{%}}' THEN substr(_t, 2, length(_t) - 2)
              ELSE attributes END AS attributes
  FROM trimmed
), parsed AS (
  SELECT *, CASE WHEN eventType IN ('app_open', 'purchase') AND json_valid(attributes)
                 THEN CASE WHEN json_type(attributes::JSON) = 'OBJECT' THEN attributes::JSON END END AS _j
  FROM repaired
), clicks AS (
  SELECT userId, eventId, eventTime, eventType, attributes, receivedAt,
         CASE WHEN eventType = 'app_open' THEN json_extract_string(_j, '$.campaign_id') END AS campaignId,
         CASE WHEN eventType = 'app_open' THEN json_extract_string(_j, '$.channel_id') END AS channelId,
         CASE WHEN eventType = 'purchase' THEN json_extract_string(_j, '$.purchase_id') END AS purchaseId
  FROM parsed
)"""

PREPARE_CLICKS_SQL = PREPARED_CLICKS_SQL + """
SELECT userId, eventId, eventTime, eventType, attributes, campaignId, channelId, purchaseId FROM clicks"""
