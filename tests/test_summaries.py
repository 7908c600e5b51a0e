"""Summaries and checks over a small shop whose every figure can be counted by hand.

All users, orders and amounts are made up for the tests.
"""

import os
from datetime import date

import pytest

from clickpath.operators import quality as QL
from clickpath.operators import reports as R
from clickpath.operators import session_metrics as SM
from clickpath.operators.attribution import attributed_purchases
from clickpath.operators.clicks import prepare_clicks
from clickpath.operators.sessions import attribute_interval
from clickpath.plans import queries as Q
from tests.builders import browse, buy, close, events_df, ledger_df, open_, t

EVENTS = [
    open_("ana", "a1", 0, "spring", "Radio"), browse("ana", "a-look", 10), buy("ana", "a-buy", 45, "tulips"),
    buy("ana", "a-buy2", 50, "spade"), buy("ana", "a-buy3", 60, "fern"), close("ana", "a-end", 90),
    open_("ben", "b1", 30, "harvest", "Flyer"), close("ben", "b-end", 31),
    open_("cho", "c1", 500, "harvest", "Podcast"), buy("cho", "c-buy", 777, "cider"), close("cho", "c-end", 900),
    buy("cho", "c-late", 950, "jam"), buy("dee", "d-buy", 20, None),
]
LEDGER = [
    ("tulips", t(46), 12.25, True), ("spade", t(51), 40.0, False), ("cider", t(800), 17.5, True), ("cider", t(800), 17.5, True),
    ("jam", t(960), 3.0, True), ("rake", t(5), 9.0, True),
]


@pytest.fixture(scope="module")
def shop(spark):
    """Clicks, ledger and attributed purchases; the order of cider is billed twice."""
    clicks, ledger = prepare_clicks(events_df(spark, EVENTS)), ledger_df(spark, LEDGER)
    return clicks, ledger, attributed_purchases(clicks, ledger).cache()


def _rows(df, *columns):
    return {tuple(row) for row in df.select(*columns or df.columns).collect()}


def test_sessions_and_what_they_hold(shop):
    clicks, _, _ = shop
    assert _rows(SM.campaign_conversion(clicks)) == {("spring", 1, 1, 1.0), ("harvest", 2, 1, 0.5)}
    assert _rows(SM.sessions_without_purchase(clicks), "sessionId") == {("b1",)}
    assert _rows(SM.campaign_funnel(clicks), "campaignId", "sessions", "browsing", "purchasing") == {("spring", 1, 1, 1), ("harvest", 2, 0, 1)}
    seconds = _rows(SM.time_to_purchase(clicks), "purchaseId", "sessionId", "seconds")
    assert seconds == {("tulips", "a1", 45), ("spade", "a1", 50), ("fern", "a1", 60), ("cider", "c1", 277)}
    durations = _rows(SM.session_duration_by_campaign(clicks), "campaignId", "sessions", "avg_s", "min_s", "max_s", "median_s")
    assert durations == {("spring", 1, 90.0, 90, 90, 90), ("harvest", 2, 200.5, 1, 400, 1)}


def test_revenue_of_channels_and_users(shop):
    clicks, ledger, facts = shop
    columns = ["sessions", "fact_rows", "confirmed_revenue"]
    assert _rows(SM.channel_summary(clicks, facts), "channelId", *columns) == {("Radio", 1, 2, 12.25), ("Flyer", 1, 0, None), ("Podcast", 1, 2, 35.0)}
    assert _rows(SM.user_revenue_summary(clicks, ledger), "userId", *columns) == {("ana", 1, 2, 12.25), ("ben", 1, 0, None), ("cho", 1, 2, 35.0)}


def test_reports_by_campaign_channel_and_day(shop):
    facts, day = shop[2], date(2026, 3, 2)
    assert _rows(R.campaign_channel_revenue(facts)) == {("spring", "Radio", 2, 1, 12.25), ("harvest", "Podcast", 2, 2, 35.0)}
    assert _rows(R.confirmation_by_campaign(facts)) == {("spring", 1, 1, 0, 12.25, 40.0, 0.5), ("harvest", 2, 0, 0, 35.0, None, 1.0)}
    assert _rows(R.daily_campaign_revenue(facts)) == {(day, "harvest", 35.0, 2), (day, "spring", 12.25, 1)}
    assert _rows(R.daily_top_campaigns(facts, 1)) == {(day, "harvest", 35.0, 1)}
    assert _rows(R.top_channels_with_counts(facts, 2)) == {("Radio", "spring", 1, 2), ("Podcast", "harvest", 1, 2)}
    assert _rows(R.approx_cost_quantiles_per_campaign(facts)) == {("spring", 1, 12.25, 12.25), ("harvest", 2, 17.5, 17.5)}


def test_purchases_without_a_session_or_a_bill(shop):
    clicks, ledger, _ = shop
    assert _rows(QL.unattributed_purchases(clicks, ledger, attribute_interval(clicks)), "purchaseId", "reason") == {("jam", "no_session"), ("rake", "no_event")}
    assert _rows(QL.orphan_purchase_events(clicks, ledger), "eventId", "reason") == {("a-buy3", "not_billed"), ("d-buy", "no_id")}


def test_fanout_and_difference_of_attributions(spark):
    columns = "purchaseId string, sessionId string, campaignId string, channelId string"
    one = spark.createDataFrame([("kite", "s2", "x", "r"), ("kite", "s1", "x", "r"), ("drum", "s1", "x", "r"), ("drum", "s1", "x", "r"), (None, "s1", "x", "r")], columns)
    other = spark.createDataFrame([("kite", "s2", "x", "r"), ("drum", "s1", "x", "r"), ("bell", "s3", None, None)], columns)
    assert [(r["purchaseId"], r["sessions"], r["sessionIds"], r["campaigns"]) for r in QL.purchase_fanout(one).collect()] == [("kite", 2, ["s1", "s2"], 1)]
    assert _rows(R.attribution_strategy_diff(one, other)) == {("kite", "s1", "x", "r", 1, 0), ("drum", "s1", "x", "r", 2, 1), ("bell", "s3", None, None, 0, 1)}


def test_clean_top_campaigns_count_repeated_rows_once(spark, workdir):
    events_df(spark, EVENTS + EVENTS[8:10]).write.parquet(os.path.join(workdir, "app_events.parquet"))
    ledger_df(spark, LEDGER).write.parquet(os.path.join(workdir, "purchase_ledger.parquet"))
    assert _rows(Q.top_campaigns_clean(spark, workdir)) == {("harvest", 17.5, 1), ("spring", 12.25, 2)}
