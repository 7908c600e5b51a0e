"""Small hand-built event and ledger tables for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from clickpath.schemas import APP_EVENT, LEDGER

T0 = datetime(2026, 3, 2, 10, 0, 0)


def t(seconds: int) -> datetime:
    return T0 + timedelta(seconds=seconds)


def open_(user, eid, sec, campaign="cmp1", channel="Search Ads"):
    return (user, eid, t(sec), "app_open", f'{{{{"campaign_id": "{campaign}",  "channel_id": "{channel}"}}}}')


def close(user, eid, sec):
    return (user, eid, t(sec), "app_close", None)


def buy(user, eid, sec, pid):
    attrs = None if pid is None else f'{{{{"purchase_id": "{pid}"}}}}'
    return (user, eid, t(sec), "purchase", attrs)


def browse(user, eid, sec):
    return (user, eid, t(sec), "view_product_details", None)


def events_df(spark, rows):
    full = [r + (r[2] if r[2] is not None else T0,) for r in rows]
    return spark.createDataFrame(full, APP_EVENT)


def ledger_df(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def as_dicts(rows):
    keys = ["userId", "eventId", "eventTime", "eventType", "attributes"]
    return [dict(zip(keys, r)) for r in rows]
