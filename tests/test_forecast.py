"""Campaign forecasts on the tables and on small made-up histories."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickpath.operators import forecast as FC
from clickpath.operators.clicks import prepare_clicks
from clickpath.plans import queries as Q
from tests.builders import T0, buy, close, events_df, ledger_df, open_, t

DAY = 86_400


def test_forecasts_beat_the_last_weeks_and_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    end = FC.CUTOFF.date()
    found = {row["campaignId"]: row["forecast"] for row in Q.campaign_revenue_forecast(spark, folder).collect()}
    actual, last = dict.fromkeys(found, 0.0), dict.fromkeys(found, 0.0)
    for row in Q.daily_campaign_revenue(spark, folder).collect():
        for days, start in ((actual, end), (last, end - timedelta(FC.AHEAD))):
            if row["campaignId"] in days and start <= row["day"] < start + timedelta(FC.AHEAD):
                days[row["campaignId"]] += row["revenue"] or 0.0
    error = lambda forecast: sum(abs(forecast[name] - actual[name]) for name in actual)
    assert min(found.values()) >= 0 and sum(value > 0 for value in actual.values()) >= 200
    assert error(found) <= 0.9 * min(error(last), error(dict.fromkeys(actual, 0.0)))


def test_steady_revenue_goes_on_and_the_future_is_unknown(spark):
    """One order of 10 a day: its forecast is 28 of them, whatever comes after the cutoff."""
    days = 70
    rows = [event for k in range(days) for event in (open_("ann", f"a{k}", k * DAY, "steady"), buy("ann", f"b{k}", k * DAY + 5, f"o{k}"), close("ann", f"c{k}", k * DAY + 9))]
    rows += [open_("bob", "x", 0, "idle"), close("bob", "y", 5), open_("bob", "z", (days - 1) * DAY, "new")]
    bills = [(f"o{k}", t(k * DAY + 7), 10.0 if k < 60 else 999.0, True) for k in range(days)]
    cutoff = FC.CUTOFF.replace(year=T0.year, month=T0.month, day=T0.day) + timedelta(60)
    clicks, ledger = prepare_clicks(events_df(spark, rows)), ledger_df(spark, bills)
    found = {row["campaignId"]: row["forecast"] for row in FC.campaign_revenue_forecast(clicks, ledger, cutoff).collect()}
    assert found == {"steady": pytest.approx(280.0), "idle": 0.0}
    assert FC.campaign_revenue_forecast(clicks.where(F.lit(False)), ledger, cutoff).count() == 0
    early = FC.campaign_revenue_forecast(clicks, ledger, cutoff - timedelta(58)).collect()
    assert {row["campaignId"]: row["forecast"] for row in early} == {"steady": pytest.approx(280.0), "idle": 0.0}
