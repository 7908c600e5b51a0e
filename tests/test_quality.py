"""Data-quality checks and session metrics on small hand-built tables."""

from datetime import datetime, timedelta

from clickpath.operators import quality as QL
from clickpath.operators import session_metrics as SM
from clickpath.operators.clicks import prepare_clicks
from clickpath.schemas import APP_EVENT
from tests.builders import T0, buy, close, events_df, ledger_df, open_, t


def _events(spark, rows):
    return spark.createDataFrame(rows, APP_EVENT)


def test_dedup_and_duplicate_ids(spark):
    r1 = ("u", "e1", T0, "app_open", "x", T0 + timedelta(seconds=5))
    rows = [r1, r1[:5] + (T0 + timedelta(hours=3),), r1, ("u", "e1", T0, "app_open", "y", T0),
            ("u", "e2", T0, "app_close", None, T0), (None, None, None, "app_close", None, T0),
            (None, None, None, "app_close", None, T0 + timedelta(seconds=1))]
    ev = _events(spark, rows)
    dedup = {(r["eventId"], r["attributes"], r["receivedAt"]) for r in QL.dedup_events(ev).collect()}
    assert dedup == {("e1", "x", T0 + timedelta(seconds=5)), ("e1", "y", T0), ("e2", None, T0), (None, None, T0)}
    assert QL.dedup_events(QL.dedup_events(ev)).count() == QL.dedup_events(ev).count()
    dup = {r["eventId"]: (r["rows"], r["versions"], r["conflict"]) for r in QL.duplicate_event_ids(ev).collect()}
    assert dup == {"e1": (4, 2, True)}


def test_ledger_quality_and_conflicts(spark):
    d = datetime(2026, 3, 3)
    led = ledger_df(spark, [("a", d, 1.0, True), ("a", d, 1.0, True), ("b", d, 2.0, True), ("b", d, 2.0, False),
                             ("c", None, None, None), ("d", d, 0.0, None), ("d", d, 0.0, None)])
    q = QL.ledger_quality(led).first().asDict()
    assert q == {"rows": 7, "distinct_ids": 4, "repeated_ids": 3, "conflicting_ids": 1, "null_time": 1,
                 "null_cost": 1, "null_flag": 3, "zero_cost": 2}
    c = [tuple(r) for r in QL.ledger_conflicts(led).collect()]
    assert c == [("b", 2, 2, 2.0, 2.0, True, True)]


def test_quarantine_first_failing_rule(spark):
    rows = [
        (None, "e1", T0, "app_open", None, T0),
        ("u", "e2", None, "app_open", None, T0),
        ("u", None, T0, "app_open", None, T0),
        ("u", "e4", T0, "APP_OPEN", None, T0),
        ("u", "e5", T0, "app_open", '{{"campaign_id": "c"}}', T0),
        ("u", "e6", T0, "purchase", "{{}}", T0),
        ("u", "e7", T0, "app_open", '{{"campaign_id": "c", "channel_id": "x"}}', T0),
    ]
    out = {r["eventId"]: r["reason"] for r in QL.quarantine_events(_events(spark, rows)).collect()}
    assert out == {"e1": "no_user", "e2": "no_time", None: "no_event_id", "e4": "unknown_type",
                   "e5": "bad_payload", "e6": "bad_payload", "e7": None}


def test_payload_forms(spark):
    rows = [("u", f"e{i}", T0, et, a, T0) for i, (et, a) in enumerate([
        ("app_open", None), ("app_open", " \t"), ("app_open", '{{"campaign_id": "c"}}'),
        ("app_open", '{"campaign_id": "c"}'), ("app_open", '{{"campaign_id'), ("purchase", '{{"purchase_id": "p"}}'),
        ("search_product", "{{}}"),
    ])]
    out = {(r["eventType"], r["form"]): (r["events"], r["with_campaign"], r["with_purchase"])
           for r in QL.payload_quality(_events(spark, rows)).collect()}
    assert out == {("app_open", "null"): (1, 0, 0), ("app_open", "empty"): (1, 0, 0), ("app_open", "double"): (1, 1, 0),
                   ("app_open", "single"): (1, 1, 0), ("app_open", "broken"): (1, 0, 0),
                   ("purchase", "double"): (1, 0, 1), ("search_product", "double"): (1, 0, 0)}


def test_session_summary_counts_events_inside(spark):
    ev = [open_("u", "O1", 0), buy("u", "b1", 5, "p"), buy("u", "b1", 5, "p"), close("u", "C1", 10),
          ("u", "v", t(10), "view_product_details", None), open_("u", "O2", 20), buy("u", "b2", 25, None)]
    s = {r["sessionId"]: (r["duration_s"], r["events"], r["purchases"])
         for r in SM.session_summary(prepare_clicks(events_df(spark, ev))).collect()}
    assert s == {"O1": (10, 5, 2), "O2": (None, 0, 0)}
    without = [r["sessionId"] for r in SM.sessions_without_purchase(prepare_clicks(events_df(spark, ev))).collect()]
    assert without == ["O2"]


def test_marker_anomalies(spark):
    ev = [close("u", "C0", 0), open_("u", "O1", 5), open_("u", "O2", 6), close("u", "C1", 7), close("u", "C2", 8),
          open_("u", "O3", 9)]
    r = SM.marker_anomalies(prepare_clicks(events_df(spark, ev))).first().asDict()
    assert r == {"userId": "u", "markers": 6, "opens": 3, "closes": 3, "double_opens": 1, "double_closes": 2,
                 "unclosed": 1, "even_opens": 2}


def test_user_timelines_keep_tie_order(spark):
    ev = [open_("u", "O1", 0), close("u", "C1", 10), open_("u", "O2", 10), buy("u", "a", 10, "p"), close("u", "C2", 20)]
    r = SM.user_timelines(prepare_clicks(events_df(spark, ev))).first()
    assert [e["eventId"] for e in r["events"]] == ["O1", "a", "C1", "O2", "C2"] and r["n"] == 5


def test_late_arrivals_and_skew(spark):
    rows = [("u1", "e1", T0, "x", None, T0 + timedelta(hours=2)), ("u1", "e2", T0, "x", None, T0 - timedelta(seconds=1)),
            ("u2", "e3", T0, "x", None, T0 + timedelta(days=2, seconds=1.5)), (None, "e4", None, "x", None, T0)]
    ev = _events(spark, rows)
    late = QL.late_arrivals(ev).first().asDict()
    assert late["events"] == 3 and late["late_1h"] == 2 and late["late_1d"] == 1 and late["early"] == 1
    assert late["max_lag_s"] == 2 * 86400 + 1
    skew = {r["userId"]: (r["events"], r["share"], r["rank"]) for r in QL.user_activity_skew(ev).collect()}
    assert skew == {"u1": (2, 0.5, 1), "u2": (1, 0.25, 2)}


def test_quarantine_split_writes_both_tables(spark, workdir):
    import os

    rows = [(None, "e1", T0, "app_open", None, T0), ("u", "e7", T0, "app_open", '{{"campaign_id": "c", "channel_id": "x"}}', T0)]
    out = QL.write_quarantine_split(_events(spark, rows), os.path.join(workdir, "clean"), os.path.join(workdir, "bad"))
    assert sorted((r["eventId"], r["reason"]) for r in out.collect()) == [("e1", "no_user"), ("e7", None)]
    assert spark.read.parquet(os.path.join(workdir, "clean")).count() == 1
    assert spark.read.parquet(os.path.join(workdir, "bad")).count() == 1


def test_session_gaps_and_report(spark):
    ev = [open_("u", "O1", 0, "c1"), close("u", "C1", 10), open_("u", "O2", 10, "c1"), close("u", "C2", 20),
          open_("u", "O3", 20 + 2 * 3600, "c2"), close("u", "C3", 30 + 2 * 3600),
          open_("u", "O4", 8 * 86400, "c2"), close("u", "C4", 8 * 86400 + 5), open_("v", "P1", 50, "c1")]
    clicks = prepare_clicks(events_df(spark, ev))
    gaps = {r["sessionId"]: r["gap_s"] for r in SM.session_gaps(clicks).collect()}
    assert gaps == {"O1": None, "O2": 10, "O3": 2 * 3600 + 10, "O4": 8 * 86400 - (20 + 2 * 3600), "P1": None}
    rep = {r["campaignId"]: tuple(r)[1:] for r in SM.session_gap_report(clicks).collect()}
    assert rep == {"c1": (3, 2, 1, 0, 0, 0), "c2": (2, 0, 0, 1, 0, 1)}
