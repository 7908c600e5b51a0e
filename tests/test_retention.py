"""Cohorts, churn, reach and revenue levels on small made-up histories."""

import os
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.operators import reach as RE
from clickpath.operators import retention as RT
from clickpath.operators import trends as TR
from clickpath.operators.clicks import prepare_clicks
from clickpath.plans import queries as Q
from tests.builders import close, events_df, open_

DAY = 86_400


def test_cohorts_counted_by_hand(spark):
    # The first day is a Monday.  Ann comes back twice in one week, by another channel; Bob's first week is the second.
    rows = [("ann", 0, "Radio"), ("ann", 8 * DAY, "Flyer"), ("ann", 9 * DAY, "Radio"), ("cem", DAY, "Radio"), ("bob", 7 * DAY, "Flyer"), ("bob", 29 * DAY, "Flyer")]
    events = [event for k, (user, at, channel) in enumerate(rows) for event in (open_(user, f"e{k}", at, channel=channel), close(user, f"c{k}", at + 60))]
    first, second = date(2026, 3, 2), date(2026, 3, 9)
    assert {tuple(row) for row in RT.cohort_retention(prepare_clicks(events_df(spark, events))).collect()} == {
        ("Radio", first, 0, 2, 2, 1.0), ("Radio", first, 1, 2, 1, 0.5), ("Flyer", second, 0, 1, 1, 1.0), ("Flyer", second, 3, 1, 1, 1.0),
    }


def _auc(pairs):
    lost, stayed = ([score for score, label in pairs if label == side] for side in (True, False))
    return np.mean([(a > b) + (a == b) / 2 for a in lost for b in stayed])


def test_churn_scores_see_nothing_after_the_cutoff(spark, data_root):
    events = Q.app_events(spark, os.path.join(data_root, "sf0.01"))
    scores = {row["userId"]: row["score"] for row in RT.churn_risk(events).collect()}
    labels = {row["userId"]: row["lost"] for row in RT.user_history(events).collect() if row["userId"][-1] in "012"}
    assert scores.keys() == labels.keys() and _auc([(scores[user], labels[user]) for user in scores]) >= 0.7
    # Test users who do other things later, or nothing, keep their scores.
    later = (F.col("eventTime") >= F.lit(RT.CUTOFF)) & F.substring("userId", -1, 1).isin(*RT.TEST_DIGITS)
    changed = events.where(~F.coalesce(later, F.lit(False)))
    assert {row["userId"]: pytest.approx(row["score"], abs=1e-6) for row in RT.churn_risk(changed).collect()} == scores


def test_churn_without_anything_to_learn(spark):
    events = events_df(spark, [open_("u1", "a", 0), open_("u2", "b", 0), open_("u5", "c", 0), close("u0", "d", 0)])
    assert {tuple(row) for row in RT.churn_risk(events).collect()} == {("u1", 1.0), ("u2", 1.0)}
    assert RT.churn_risk(events.where(F.lit(False))).count() == 0


def _files(path):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_reach_of_any_range_from_stored_days(spark, workdir):
    rng = random.Random(8)
    path = os.path.join(workdir, "reach")
    seen = {}

    def added(days):
        rows = []
        for day in days:
            for _ in range(400):
                user, channel = f"u{rng.randint(1, 900)}", rng.choice(["Radio", "Flyer"])
                seen.setdefault((channel, day), set()).add(user)
                rows += [open_(user, f"e{len(rows)}", day * DAY, channel=channel)] * 2
        rows += [open_("u0000000000", "x", days[0] * DAY), open_(None, "y", days[0] * DAY)]
        RE.add_openings(prepare_clicks(events_df(spark, rows)), path)

    added(range(5))
    stored = _files(path)
    added([5])
    assert stored.items() <= _files(path).items()
    start = date(2026, 3, 2)
    ranges = [(a, b) for a in range(6) for b in range(a, 6)]
    found = RE.reach(spark, path, [(start + timedelta(a), start + timedelta(b)) for a, b in ranges]).collect()
    assert len(found) == 2 * len(ranges)
    for row in found:
        first, last = (row["first_day"] - start).days, (row["last_day"] - start).days
        assert row["users_est"] == pytest.approx(len(set().union(*(seen[row["channelId"], day] for day in range(first, last + 1)))), rel=0.05)
    assert RE.reach(spark, path).select("first_day", "last_day").distinct().count() == 18


def _cost(values, starts, penalty):
    n = len(values)
    noise = np.square(np.diff(values)).mean() / 2
    parts = np.split(values, starts[1:])
    return sum(np.square(part - part.mean()).sum() for part in parts) + len(parts) * penalty * noise * np.log(n)


def test_periods_equal_an_exhaustive_search():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n = int(rng.integers(2, 14))
        values = rng.integers(0, 3, n) + 20.0 * (np.arange(n) > rng.integers(0, n)) * rng.integers(0, 2)
        cuts = [[0, *cut] for k in range(n) for cut in combinations(range(2, n), k) if min(np.diff([0, *cut, n])) >= 2] or [[0]]
        costs = [_cost(values, cut, 1.0) for cut in cuts]
        best = min((len(cut), cut) for cut, cost in zip(cuts, costs, strict=True) if cost <= min(costs) * (1 + 1e-9) + 1e-9)[1]
        assert TR.periods(values, shortest=2, penalty=1.0) == best


def test_levels_of_daily_revenue(spark):
    start = datetime(2026, 3, 2).date()
    rows = [(start + timedelta(k), "up", 10.0 + k % 2 + 50 * (k >= 12)) for k in range(30) if k != 3] + [(start, None, 4.0), (start + timedelta(1), "none", None)]
    daily = spark.createDataFrame(rows, "day date, campaignId string, revenue double")
    order = ["campaignId", "first_day"]
    found = [tuple(row) for row in TR.revenue_change_points(daily).orderBy(order).collect()]
    assert [row[:3] for row in found if row[0] == "up"] == [("up", start, start + timedelta(11)), ("up", start + timedelta(12), start + timedelta(29))]
    assert [row for row in found if row[0] != "up"] == [(None, start, start + timedelta(29), pytest.approx(4 / 30)), ("none", start, start + timedelta(29), 0.0)]
    doubled = daily.withColumn("revenue", 2 * F.col("revenue"))
    assert [tuple(row)[:3] for row in TR.revenue_change_points(doubled).orderBy(order).collect()] == [row[:3] for row in found]
    assert TR.revenue_change_points(daily.where(F.lit(False))).count() == 0
