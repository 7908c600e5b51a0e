"""Attribution over whole journeys, against enumerated paths and plain counts.  All users and orders are made up."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickpath.operators import journeys as J
from clickpath.operators.clicks import prepare_clicks
from tests.builders import buy, close, events_df, ledger_df, open_, t

UNKNOWN = "u0000000000"


def _visits(users):
    """Events of sessions ``(channel, converts)`` of each user, one after another."""
    rows = []
    for user, sessions in users.items():
        for k, (channel, converts) in enumerate(sessions):
            event, name, at = open_(user, f"{user}-{k}", 100 * k), f"{user}-{k}", 100 * k
            rows.append((*event[:4], None) if channel is None else open_(user, name, at, f"camp-{channel}", channel))
            rows += [buy(user, f"{name}b", at + 10, f"o-{name}")] * converts
            rows.append(close(user, f"{name}c", at + 20))
    return rows


def _users(seed, n=40):
    rng = random.Random(seed)
    users = {f"u{i}": [(rng.choice(["A", "B", "C", None]), rng.random() < 0.3) for _ in range(rng.randint(1, 6))] for i in range(1, n)}
    return users | {UNKNOWN: [("A", True), ("B", False), ("B", True)]}


def _paths(users):
    """Channels and outcome of each journey."""
    for user, sessions in users.items():
        path = []
        for k, (channel, converts) in enumerate(sessions):
            path.append(channel)
            if converts or k == len(sessions) - 1 or user == UNKNOWN:
                yield path, converts
                path = []


def _chance(paths, without=None):
    """Chance to convert in the chain of all paths, following its states step by step until nearly all have ended."""
    steps = {}
    for path, converts in paths:
        states = ["start", *((channel,) for channel in path), "won" if converts else "lost"]
        for a, b in zip(states, states[1:], strict=False):
            steps.setdefault(a, []).append(b)
    at, won = {"start": 1.0}, 0.0
    for _ in range(2_000):
        after = {}
        for state, weight in at.items():
            for to in steps[state]:
                part = weight / len(steps[state])
                if to == "won":
                    won += part
                elif to != "lost" and to != without:
                    after[to] = after.get(to, 0.0) + part
        at = after
    return won


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_effects_equal_followed_paths(spark, seed):
    users = _users(seed)
    paths = [*_paths(users)]
    found = {row["channelId"]: row for row in J.markov_channel_attribution(prepare_clicks(events_df(spark, _visits(users)))).collect()}
    whole = _chance(paths)
    sessions = [session for visits in users.values() for session in visits]
    assert set(found) == {channel for channel, _ in sessions}
    for channel, row in found.items():
        assert (row["sessions"], row["conversions"]) == (sum(c == channel for c, _ in sessions), sum(w for c, w in sessions if c == channel))
        assert row["removal_effect"] == pytest.approx(1 - _chance(paths, (channel,)) / whole)
    assert sum(row["credit"] for row in found.values()) == pytest.approx(sum(w for _, w in sessions))


def test_channels_without_conversions_or_sessions(spark):
    rows = J.markov_channel_attribution(prepare_clicks(events_df(spark, _visits({"u1": [("A", False)]})))).collect()
    assert [tuple(row) for row in rows] == [("A", 1, 0, None, 0.0)]
    assert J.markov_channel_attribution(prepare_clicks(events_df(spark, []))).count() == 0


def test_credit_of_all_touches(spark):
    users = {"u1": [("A", False), ("B", True), ("A", True)], UNKNOWN: [("C", True), ("A", True)], "u2": [("D", False)]}
    ledger = [("o-u1-1", t(9), 10.0, True), ("o-u1-2", t(9), 30.0, True), ("o-u1-2", t(9), 3.0, False), (f"o-{UNKNOWN}-0", t(9), 5.0, True),
              (f"o-{UNKNOWN}-1", t(9), None, True), ("o-u1-1", t(9), float("inf"), True)]
    found = J.multi_touch_attribution(prepare_clicks(events_df(spark, _visits(users))), ledger_df(spark, ledger)).collect()
    expected = {"camp-A": (40.0, 30.0, 25.0), "camp-B": (0.0, 10.0, 15.0), "camp-C": (5.0, 5.0, 5.0)}
    assert {row[0]: tuple(row)[1:] for row in found} == {name: pytest.approx(values) for name, values in expected.items()}


def test_frequent_paths_equal_a_count_of_every_subsequence(spark):
    users = _users(3, 60)
    counts, total = {}, 0
    for path, converts in _paths({user: visits for user, visits in users.items() if user != UNKNOWN}):
        total += 1
        for part in {tuple(path[i] for i in at) for n in range(1, len(path) + 1) for at in combinations(range(len(path)), n)}:
            n, won = counts.get(part, (0, 0))
            counts[part] = n + 1, won + converts
    clicks = prepare_clicks(events_df(spark, _visits(users)))
    for share in (0.05, 0.2):
        found = {tuple(row["channels"]): (row["journeys"], row["converted"]) for row in J.frequent_channel_paths(clicks, share).collect()}
        assert found == {part: count for part, count in counts.items() if count[0] >= share * total}
    assert J.frequent_channel_paths(clicks.where(F.lit(False))).count() == 0
