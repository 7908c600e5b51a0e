"""Table schemas and the event-type vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types as the app sends them; matching is exact and case-sensitive.
APP_OPEN = "app_open"
APP_CLOSE = "app_close"
PURCHASE = "purchase"
SEARCH_PRODUCT = "search_product"
VIEW_PRODUCT_DETAILS = "view_product_details"
KNOWN_EVENT_TYPES = (APP_OPEN, SEARCH_PRODUCT, VIEW_PRODUCT_DETAILS, PURCHASE, APP_CLOSE)
MARKER_TYPES = (APP_OPEN, APP_CLOSE)
TIMELINE_TYPES = (APP_OPEN, PURCHASE, APP_CLOSE)

# Sent by the app before a user id is known, so many people share it.
SHARED_USER = "u0000000000"

# Payload keys read from the event attributes.
CAMPAIGN_KEY = "campaign_id"
CHANNEL_KEY = "channel_id"
PURCHASE_KEY = "purchase_id"

CLICK_COLUMNS = ("userId", "eventId", "eventTime", "eventType", "attributes")
LEDGER_COLUMNS = ("purchaseId", "purchaseTime", "billingCost", "isConfirmed")

RAW_CLICK = StructType(
    [
        StructField("userId", StringType()),
        StructField("eventId", StringType()),
        StructField("eventTime", TimestampType()),
        StructField("eventType", StringType()),
        StructField("attributes", StringType()),
    ]
)

APP_EVENT = StructType(RAW_CLICK.fields + [StructField("receivedAt", TimestampType())])

LEDGER = StructType(
    [
        StructField("purchaseId", StringType()),
        StructField("purchaseTime", TimestampType()),
        StructField("billingCost", DoubleType()),
        StructField("isConfirmed", BooleanType()),
    ]
)

ENRICHED_CLICK = StructType(
    RAW_CLICK.fields
    + [
        StructField("campaignId", StringType()),
        StructField("channelId", StringType()),
        StructField("purchaseId", StringType()),
    ]
)

ATTRIBUTION = StructType(
    [
        StructField("purchaseId", StringType()),
        StructField("sessionId", StringType()),
        StructField("campaignId", StringType()),
        StructField("channelId", StringType()),
    ]
)

FACT = StructType(
    LEDGER.fields
    + [
        StructField("sessionId", StringType()),
        StructField("campaignId", StringType()),
        StructField("channelId", StringType()),
    ]
)


def conform_schema(df: DataFrame, schema: StructType, safe: bool = False) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name, casting each field.

    Extra columns are dropped and the schema's order is used.  A missing column
    raises ``ValueError``.  With ``safe=True`` malformed values become NULL
    instead of failing the query (``try_cast``).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}; found {df.columns}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.try_cast(f.dataType) if safe else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
