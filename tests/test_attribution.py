"""Sessionization and both attribution rules on hand-written timelines and random ones."""

import random
from collections import Counter

import pytest

from clickpath.operators.clicks import prepare_clicks
from clickpath.operators.sequence import attribute_sequence
from clickpath.operators.sessions import attribute_interval, build_sessions, session_markers
from tests import support
from tests.builders import browse, buy, close, events_df, open_, t

# One user's timeline per case; times in seconds, equal numbers are ties.
CASES = {
    "E1_normal": [open_("u", "O1", 0), buy("u", "a", 10, "pa"), buy("u", "b", 20, "pb"), close("u", "C", 30)],
    "E2_no_purchase": [open_("u", "O1", 0), close("u", "C", 30)],
    "E3_never_closed": [open_("u", "O1", 0), buy("u", "a", 10, "pa")],
    "E4_after_close": [open_("u", "O1", 0), buy("u", "a", 10, "pa"), close("u", "C", 20), buy("u", "b", 30, "pb")],
    "E5_after_empty": [open_("u", "O1", 0), close("u", "C", 10), buy("u", "a", 20, "pa")],
    "E6_skipping_back": [open_("u", "O1", 0), buy("u", "a", 5, "pa"), close("u", "C1", 10), open_("u", "O2", 20),
                         close("u", "C2", 30), buy("u", "b", 40, "pb")],
    "E7_missing_close": [open_("u", "O1", 0), buy("u", "a", 5, "pa"), open_("u", "O2", 10, "cmp2"), buy("u", "b", 15, "pb"),
                         close("u", "C", 20)],
    "E8_leading_close": [close("u", "C0", 0), open_("u", "O1", 5), buy("u", "a", 10, "pa"), close("u", "C", 20)],
    "E9_close_then_purchase": [close("u", "C0", 0), buy("u", "a", 10, "pa")],
    "E10_nested": [open_("u", "O1", 0), open_("u", "O2", 5, "cmp2"), close("u", "C1", 10), buy("u", "a", 15, "pa"),
                   close("u", "C2", 20)],
    "E11_tie_with_close": [open_("u", "O1", 0), buy("u", "a", 10, "pa"), close("u", "C", 10)],
    "E11_tie_with_open": [open_("u", "O1", 0), buy("u", "a", 0, "pa"), close("u", "C", 10)],
    "E12_tied_purchases": [open_("u", "O1", 0), buy("u", "a", 5, "pa"), buy("u", "b", 5, "pb"), close("u", "C", 10)],
    "E13_back_to_back": [open_("u", "O1", 0), close("u", "C1", 10), open_("u", "O2", 10, "cmp2"), buy("u", "a", 10, "pa"),
                         close("u", "C2", 20)],
    "zero_length_then_normal": [open_("u", "O1", 0), close("u", "C1", 0), open_("u", "O2", 5), buy("u", "a", 6, "pa"),
                                close("u", "C2", 9)],
    "idless_purchase_on_empty": [buy("u", "n", 0, None), buy("u", "a", 5, "pa"), close("u", "C", 6), buy("u", "b", 7, "pb")],
    "idless_then_close": [buy("u", "n", 0, None), close("u", "C", 1), close("u", "C2", 2), buy("u", "a", 3, "pa")],
    "repeated_open_row": [open_("u", "O1", 0), open_("u", "O1", 0), buy("u", "a", 5, "pa"), close("u", "C", 9),
                          open_("u", "O2", 10), buy("u", "b", 11, "pb"), close("u", "C2", 12)],
    "null_event_id_open": [open_("u", None, 0), buy("u", "a", 5, "pa"), close("u", "C", 9)],
    "browse_ignored": [open_("u", "O1", 0), browse("u", "v", 1), buy("u", "a", 2, "pa"), browse("u", "v2", 3), close("u", "C", 4)],
}

EXPECTED_INTERVAL = {
    "E1_normal": [("pa", "O1"), ("pb", "O1")],
    "E2_no_purchase": [],
    "E3_never_closed": [],
    "E4_after_close": [("pa", "O1")],
    "E5_after_empty": [],
    "E6_skipping_back": [("pa", "O1")],
    "E7_missing_close": [("pa", "O1")],
    "E8_leading_close": [],
    "E9_close_then_purchase": [],
    "E10_nested": [],
    "E13_back_to_back": [("pa", "O1"), ("pa", "O2")],
    "zero_length_then_normal": [("pa", "O2")],
}

EXPECTED_SEQUENCE = {
    "E1_normal": [("pa", "O1"), ("pb", "O1")],
    "E2_no_purchase": [],
    "E3_never_closed": [("pa", "O1")],
    "E4_after_close": [("pa", "O1"), ("pb", "O1")],
    "E5_after_empty": [("pa", "a")],
    "E6_skipping_back": [("pa", "O1"), ("pb", "O1")],
    "E7_missing_close": [("pa", "O1"), ("pb", "O2")],
    "E8_leading_close": [("pa", "O1")],
    "E9_close_then_purchase": [("pa", "C0")],
    "E10_nested": [("pa", "O1")],
    "E13_back_to_back": [("pa", "O1")],
    "zero_length_then_normal": [("pa", "O2")],
}


def _as_user(case: str, rows):
    """The case's rows under user ``case``, purchase ids prefixed by the case so they stay unique."""
    out = []
    for r in rows:
        attrs = r[4].replace('"purchase_id": "', f'"purchase_id": "{case}:') if r[4] else r[4]
        out.append((case if r[0] is not None else None, r[1], r[2], r[3], attrs))
    return out


@pytest.fixture(scope="module")
def case_results(spark):
    """All cases in one table, one user per case, each rule run once."""
    rows = [r for case, rs in CASES.items() for r in _as_user(case, rs)]
    m = prepare_clicks(events_df(spark, rows))
    dicts = [r.asDict() for r in m.collect()]
    out = {}
    for name, df in [
        ("interval", attribute_interval_with_user(m)),
        ("sequence", attribute_sequence_with_user(m, False)),
    ]:
        by_case = {}
        for r in df.collect():
            by_case.setdefault(r["userId"], []).append((r["purchaseId"].split(":", 1)[1], r["sessionId"]))
        out[name] = by_case
    return m, dicts, out


def attribute_interval_with_user(clicks):
    from clickpath.operators.sessions import interval_matches

    return interval_matches(clicks).select("userId", "purchaseId", "sessionId")


def attribute_sequence_with_user(clicks, collapse):
    # Attribution rows carry no user; purchase ids are unique per case here.
    seq = attribute_sequence(clicks, collapse_ties=collapse)
    owners = clicks.where("eventType = 'purchase' AND purchaseId IS NOT NULL").select("userId", "purchaseId").distinct()
    return seq.join(owners, "purchaseId").select("userId", "purchaseId", "sessionId")


@pytest.mark.parametrize("case", sorted(EXPECTED_INTERVAL))
def test_interval_cases(case_results, case):
    assert sorted(case_results[2]["interval"].get(case, [])) == sorted(EXPECTED_INTERVAL[case])


@pytest.mark.parametrize("case", sorted(EXPECTED_SEQUENCE))
def test_sequence_cases(case_results, case):
    assert sorted(case_results[2]["sequence"].get(case, [])) == sorted(EXPECTED_SEQUENCE[case])


def test_all_cases_match_brute_force(case_results):
    clicks, dicts, _ = case_results
    assert support.spark_rows(attribute_interval(clicks)) == support.rows_of(support.interval(dicts))
    assert support.spark_rows(attribute_sequence(clicks)) == support.rows_of(support.sequence(dicts))
    assert support.spark_rows(attribute_sequence(clicks, collapse_ties=True)) == support.rows_of(
        support.sequence(dicts, collapse=True)
    )
    assert support.spark_rows(session_markers(clicks)) == support.rows_of(support.markers_numbered(dicts))


def _random_timeline(rng: random.Random, users: int, n: int, spread: int, prefix: str = ""):
    rows = []
    for i in range(n):
        u = rng.choice([f"{prefix}u{k}" for k in range(users)] + [None] * (users // 10))
        sec = rng.randrange(spread) if rng.random() > 0.01 else None
        ts = t(sec) if sec is not None else None
        kind = rng.random()
        eid = f"e{rng.randrange(n)}" if rng.random() > 0.05 else None
        if kind < 0.3:
            attrs = f'{{{{"campaign_id": "c{rng.randrange(3)}", "channel_id": "ch{rng.randrange(2)}"}}}}'
            rows.append((u, eid, ts, "app_open", attrs))
        elif kind < 0.6:
            rows.append((u, eid, ts, "app_close", None))
        elif kind < 0.8:
            pid = f"{prefix}p{rng.randrange(n // 2)}" if rng.random() > 0.1 else None
            rows.append((u, eid, ts, "purchase", None if pid is None else f'{{{{"purchase_id": "{pid}"}}}}'))
        else:
            rows.append((u, eid, ts, "search_product", None))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


def test_random_timelines_match_brute_force(spark):
    rows = []
    # Short spreads force many ties; long spreads cross hour and day boundaries.
    for seed, (users, spread) in enumerate([(1, 20), (3, 200), (5, 5000), (2, 200_000), (1, 50), (8, 2_000_000)]):
        rows += _random_timeline(random.Random(seed), users=users, n=400, spread=spread, prefix=f"s{seed}")
    clicks = prepare_clicks(events_df(spark, rows))
    dicts = [r.asDict() for r in clicks.collect()]
    for got, want in [
        (attribute_interval(clicks), support.interval(dicts)),
        (attribute_sequence(clicks), support.sequence(dicts)),
        (attribute_sequence(clicks, collapse_ties=True), support.sequence(dicts, collapse=True)),
        (session_markers(clicks), support.markers_numbered(dicts)),
        (build_sessions(clicks), support.sessions(dicts)),
    ]:
        g, w = support.spark_rows(got), support.rows_of(want)
        assert g == w, support.diff(g, w)


def _pairs(df):
    return sorted((r["purchaseId"], r["sessionId"]) for r in df.collect())


def test_strategies_agree_on_tidy_timelines(spark):
    rows = []
    for u in range(5):
        sec = 0
        for s in range(6):
            rows.append(open_(f"u{u}", f"o{u}-{s}", sec, f"c{s % 3}"))
            rows.append(buy(f"u{u}", f"b{u}-{s}", sec + 5, f"p{u}-{s}"))
            rows.append(close(f"u{u}", f"x{u}-{s}", sec + 10))
            sec += 4000
    clicks = prepare_clicks(events_df(spark, rows))
    assert Counter(_pairs(attribute_interval(clicks))) == Counter(_pairs(attribute_sequence(clicks)))


def test_row_order_and_partitioning_do_not_change_results(spark):
    rows = _random_timeline(random.Random(42), users=3, n=300, spread=300)
    base = prepare_clicks(events_df(spark, rows))
    shuffled = prepare_clicks(events_df(spark, list(reversed(rows))).repartition(7))
    for op in (attribute_interval, attribute_sequence):
        assert support.spark_rows(op(base)) == support.spark_rows(op(shuffled))
