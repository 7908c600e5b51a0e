"""Reports restated by late news, and purchases under a shared id, against plain versions.  All users and orders are made up."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from clickpath.functions.timeutil import utc_date
from clickpath.operators import restatements as RS
from clickpath.operators import shared_id as SH
from clickpath.operators.clicks import prepare_clicks
from clickpath.schemas import APP_EVENT
from tests.builders import buy, close, events_df, ledger_df, open_, t
from tests.support import interval

DAY = 86_400


def _late_log(seed):
    """Random markers and purchases of three users over six days, some received up to four days late, with repeated rows."""
    rng = random.Random(seed)
    rows = []
    for k in range(160):
        user, at = rng.choice(["ann", "bob", "a|b"]), rng.randrange(0, 6 * DAY, 3600)
        event = rng.choice([open_(user, f"e{k}", at), open_(user, f"e{k}", at), close(user, f"e{k}", at), buy(user, f"e{k}", at, f"o{rng.randint(0, 40)}")])
        rows += [(*event, t(at + rng.choice([60, 60, 60, DAY, 4 * DAY])))] * rng.choice([1, 1, 1, 2])
    bills = [(f"o{k}", rng.choice([t(rng.randrange(-DAY, 8 * DAY)), None]) if k % 9 == 0 else t(rng.randrange(0, 6 * DAY)),
              rng.choice([None, 1.5, 2.25, 10.0]), rng.choice([True, True, True, False, None])) for k in [*range(41), *range(5)]]
    return rows, bills


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_equal_those_made_on_each_day(spark, seed):
    rows, bills = _late_log(seed)
    days = [row[5].date() for row in rows]
    expected = {}
    for as_of in (min(days) + timedelta(k) for k in range((max(days) - min(days)).days + 1)):
        known = [row for row in rows if row[5].date() <= as_of]
        events = [dict(zip(["userId", "eventId", "eventTime", "eventType", "attributes"], row, strict=False), campaignId=None, channelId=None,
                       purchaseId=row[4].split('"')[3] if row[3] == "purchase" else None) for row in known]
        facts = defaultdict(list)
        for purchase, *_ in interval(events):
            for bill, at, cost, confirmed in bills:
                if bill == purchase and at is not None and at.date() <= as_of and confirmed:
                    facts[at.date()].append(cost)
        for day, costs in facts.items():
            priced = [cost for cost in costs if cost is not None]
            expected[as_of, day] = (sum(priced) if priced else None, len(costs))
    log = spark.createDataFrame(rows, APP_EVENT)
    last = log.agg(F.max(utc_date(F.col("receivedAt"))))
    found = RS.revenue_restatements(prepare_clicks(log, keep=["receivedAt"]), ledger_df(spark, bills), last).collect()
    assert len(found) == len(expected) > 10
    assert {(row["as_of"], row["day"]): (row["revenue"], row["purchases"]) for row in found} == expected


def test_a_late_marker_takes_revenue_away(spark):
    rows = [(*open_("ann", "a", 0), t(0)), (*buy("ann", "b", 60, "o1"), t(60)), (*close("ann", "c", 90), t(90)), (*close("ann", "d", -50), t(2 * DAY))]
    log = spark.createDataFrame(rows, APP_EVENT)
    clicks, bills = prepare_clicks(log, keep=["receivedAt"]), ledger_df(spark, [("o1", t(100), 5.0, True)])
    last = log.agg(F.max(utc_date(F.col("receivedAt"))))
    first = date(2026, 3, 2)
    found = {tuple(row) for row in RS.revenue_restatements(clicks, bills, last).collect()}
    assert found == {(first, first, 5.0, 1), (first + timedelta(1), first, 5.0, 1)}
    assert RS.revenue_restatements(clicks.where(F.lit(False)), bills, last).count() == 0


def test_settled_history_is_not_copied(spark):
    """Forty days with a visit each, all received at once: a day looks back at two visits, not at all of them."""
    rows = [event for k in range(40) for event in (
        open_("ann", f"a{k}", k * DAY), buy("ann", f"b{k}", k * DAY + 60, f"o{k}"), close("ann", f"c{k}", k * DAY + 90))]
    clicks = prepare_clicks(events_df(spark, rows), keep=["receivedAt"])
    assert RS.known_histories(clicks).count() <= 4 * len(rows)
    assert {(row["purchaseId"], row["change"]) for row in RS.attribution_changes(clicks).collect()} == {(f"o{k}", 1) for k in range(40)}


def _shared_log(seed, within):
    rng = random.Random(seed)
    rows = [event for k in range(30) for event in (open_("ann", f"s{k}", 10_000 * k), close("ann", f"c{k}", 10_000 * k + rng.randint(0, within + 40)))]
    times = [rng.randrange(0, 12 * within) for _ in range(90)]
    rows += [open_(SH.SHARED_ID, f"x{k}", at, f"camp{k % 5}") if k % 5 else (*open_(SH.SHARED_ID, f"x{k}", at)[:4], None) for k, at in enumerate(times[:60])]
    rows += [buy(SH.SHARED_ID, f"y{k}", at, f"o{k % 25}" if k % 7 else None) for k, at in enumerate(times[60:])]
    bills = [(f"o{k}", t(0), rng.choice([None, 1.5, 20.25]), rng.choice([True, True, None, False])) for k in [*range(25), *range(10)]]
    return rows, bills


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shared_bills_split_over_the_openings_before(spark, seed):
    within = 300
    rows, bills = _shared_log(seed, within)
    second = lambda row: int((row[2] - t(0)).total_seconds())
    own = [second(row) for row in rows if row[0] == "ann"]
    lengths = [end - start for start, end in zip(own[::2], own[1::2], strict=True) if end - start <= within]
    expected = defaultdict(lambda: [0.0, 0.0])
    for purchase in (row for row in rows if row[3] == "purchase" and row[4]):
        for bill, _, cost, confirmed in bills:
            if bill != purchase[4].split('"')[3] or cost is None or not confirmed:
                continue
            near = [(row, second(purchase) - second(row)) for row in rows if row[0] == SH.SHARED_ID and row[3] == "app_open"]
            weights = [(row, sum(length >= lag for length in lengths)) for row, lag in near if 0 <= lag <= within]
            total = sum(weight for _, weight in weights)
            for row, weight in weights:
                if weight:
                    part = expected[row[4].split('"')[3] if row[4] else None]
                    part[0] += weight / total
                    part[1] += cost * weight / total
    found = SH.shared_id_revenue(prepare_clicks(events_df(spark, rows)), ledger_df(spark, bills), within=within).collect()
    assert {row["campaignId"]: [row["purchases"], row["revenue"]] for row in found} == {key: pytest.approx(value) for key, value in expected.items()}


def test_shared_bills_without_known_sessions_are_left_out(spark):
    rows = [open_(SH.SHARED_ID, "x", 0), buy(SH.SHARED_ID, "y", 5, "o1")]
    assert SH.shared_id_revenue(prepare_clicks(events_df(spark, rows)), ledger_df(spark, [("o1", t(0), 2.0, True)])).count() == 0
