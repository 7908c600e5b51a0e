"""The stack rule and timelines on the sf0.01 event log against the brute-force fold."""

import os
from collections import defaultdict

import pytest

from clickpath.operators.sequence import attribute_sequence
from clickpath.operators.session_metrics import user_timelines
from clickpath.operators.sessions import timeline_events
from clickpath.plans import queries as Q
from tests import support


@pytest.fixture(scope="module")
def real(spark, data_root):
    clicks = Q.prepared(spark, os.path.join(data_root, "sf0.01"))
    return clicks, [r.asDict() for r in clicks.collect()]


def test_stack_rule_matches_brute_force(real):
    clicks, dicts = real
    tl = timeline_events(clicks)
    got = support.spark_rows(attribute_sequence(tl, materialized=True))
    assert got == support.rows_of(support.sequence(dicts)), "plain"
    got = support.spark_rows(attribute_sequence(tl, collapse_ties=True, materialized=True))
    assert got == support.rows_of(support.sequence(dicts, collapse=True)), "collapsed"


def test_user_timelines_match_brute_force(real):
    clicks, dicts = real
    users = defaultdict(list)
    for e in dicts:
        if e["userId"] is not None and e["eventTime"] is not None and e["eventType"] in ("app_open", "purchase", "app_close"):
            users[e["userId"]].append(e)
    want = {u: [e["eventId"] for e in support.order_user(evs)] for u, evs in users.items()}
    got = {r["userId"]: [e["eventId"] for e in r["events"]] for r in user_timelines(clicks).collect()}
    assert got == want
