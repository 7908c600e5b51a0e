"""Column expressions for the JSON-like event payload.

The app wraps its payload in doubled outer braces (``{{"campaign_id": ...}}``).
Repair strips one brace on each side when, and only when, the trimmed text has
both doubled braces; anything else is left as it was.  Parsing happens once per
row with ``from_json`` against a fixed struct, so Spark keeps it inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.schemas import APP_OPEN, CAMPAIGN_KEY, CHANNEL_KEY, PURCHASE, PURCHASE_KEY

# White space removed around a payload before looking for doubled braces.
PAYLOAD_WHITESPACE = " \t\r\n"

PAYLOAD_STRUCT = f"`{CAMPAIGN_KEY}` string, `{CHANNEL_KEY}` string, `{PURCHASE_KEY}` string"


def trimmed(c: Column) -> Column:
    """``c`` without leading and trailing spaces, tabs, CRs and LFs."""
    return F.trim(c, F.lit(PAYLOAD_WHITESPACE))


def is_double_braced(c: Column) -> Column:
    t = trimmed(c)
    return t.startswith("{{") & t.endswith("}}")


def repaired(c: Column) -> Column:
    """Repaired payload text: NULL stays NULL, ``{{...}}`` loses one outer brace each side."""
    t = trimmed(c)
    inner = F.substring(t, F.lit(2), F.length(t) - F.lit(2))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(is_double_braced(c), inner).otherwise(c)


#: Of JSON, numbers such as NaN and strings in single quotes are not part.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed(c: Column) -> Column:
    """The repaired payload parsed to ``struct<campaign_id, channel_id, purchase_id>``.

    String values come back decoded, numbers and nested values as JSON text; a
    missing key, a JSON null or text that is not a JSON object gives NULL.
    """
    # Parsed on its own, a text would also pass with anything after the object,
    # so it is read as the elements of an array, of which there must be one.
    found = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<struct<{PAYLOAD_STRUCT}>>", _STRICT)
    return F.get(found, 1 - F.size(found))


def _as_written(payload: Column, key: str, value: Column) -> Column:
    """``value`` of ``key``, but a number as it stands in the text.

    The JSON parser gives some numbers a form of its own, ``1.1`` for ``1.10`` and
    ``0`` for ``-0``.  Only values that look like numbers are read again, from
    a text with all its numbers in quotes.
    """
    unescaped = F.regexp_replace(payload, r"\\.", "")
    quoted = F.regexp_replace(unescaped, r'"([^"]*+)"|(-?[0-9][0-9.eE+-]*+)', '"$1$2"')
    written = F.from_json(quoted, f"`{key}` string", _STRICT)[key]
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike("^-?[0-9]"), F.when(same, written).otherwise(value)).otherwise(value)


def with_ids(df: DataFrame) -> DataFrame:
    """Add ``campaignId``/``channelId`` of exact ``app_open`` rows and ``purchaseId`` of exact ``purchase`` rows."""
    payload = F.col("attributes")
    is_open, is_purchase = F.col("eventType") == APP_OPEN, F.col("eventType") == PURCHASE
    # Only opens and purchases can yield ids, so only their payloads are parsed, each once.
    found = df.select("*", parsed(F.when(is_open | is_purchase, payload)).alias("_payload"))
    return found.select(
        *df.columns,
        F.when(is_open, _as_written(payload, CAMPAIGN_KEY, F.col(f"_payload.{CAMPAIGN_KEY}"))).alias("campaignId"),
        F.when(is_open, _as_written(payload, CHANNEL_KEY, F.col(f"_payload.{CHANNEL_KEY}"))).alias("channelId"),
        F.when(is_purchase, _as_written(payload, PURCHASE_KEY, F.col(f"_payload.{PURCHASE_KEY}"))).alias("purchaseId"),
    )


def is_json_object(c: Column) -> Column:
    """True when ``c`` parses as a JSON object (NULL input gives false)."""
    return parsed(c).isNotNull()
