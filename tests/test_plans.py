"""Physical plan checks: no Python in the hot path, no cartesian joins, pruned and filtered scans."""

import os

import pytest

from clickpath.plans import queries as Q

CORE = ["session_markers", "build_sessions", "attribute_interval", "attributed_purchases_interval", "top_campaigns",
        "top_channel_per_campaign", "session_summary", "daily_event_counts", "user_activity_skew"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_timeline_scan_prunes_columns_and_pushes_filters(spark, data_root):
    from clickpath.operators.clicks import sessionizable
    from clickpath.operators.sessions import TIMELINE_COLUMNS
    from clickpath.schemas import TIMELINE_TYPES

    df = sessionizable(Q.prepared(spark, os.path.join(data_root, "sf0.001")), TIMELINE_TYPES).select(*TIMELINE_COLUMNS)
    plan = _plan(df)
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "receivedAt" not in read_schema
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "IsNotNull(userId)" in pushed and "IsNotNull(eventTime)" in pushed and "eventType" in pushed


def test_interval_rule_deals_the_events_out_once(spark, data_root):
    """One exchange before the events are written, then only those that bring the hours of a user together."""
    from clickpath.operators.sessions import _hour_places

    folder = os.path.join(data_root, "sf0.001")
    assert _plan(_hour_places(Q.prepared(spark, folder))).count("Exchange hashpartitioning") == 1
    plan = _plan(Q.attribute_interval(spark, folder))
    assert plan.count("Exchange hashpartitioning") <= 4 and plan.count("Join") == 1


def test_sequence_plan_has_no_python(spark, data_root):
    plan = _plan(Q.attribute_sequence(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "CartesianProduct" not in plan
