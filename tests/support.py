"""Helpers for the tests: result comparison and brute-force reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    """Multiset of normalized row tuples (floats rounded, times naive UTC)."""
    return Counter(tuple(_norm(x) for x in r) for r in records)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    res = con.execute(sql)
    return rows_of(res.fetchall())


def diff(a: Counter, b: Counter, k: int = 5) -> str:
    return f"only left: {list((a - b).items())[:k]}\nonly right: {list((b - a).items())[:k]}"


# --- brute force ---------------------------------------------------------------

def _nl(v):
    return (v is None, "" if v is None else v)


def order_user(evs: list[dict]) -> list[dict]:
    """A user's opens/purchases/closes in the documented tie order."""
    by_t = defaultdict(list)
    for e in evs:
        by_t[e["eventTime"]].append(e)
    out, before = [], 0
    for t in sorted(by_t):
        grp = by_t[t]
        odd = before % 2 == 1

        def rank(e):
            et = e["eventType"]
            if odd:
                return {"purchase": 0, "app_close": 1}.get(et, 2)
            return {"app_open": 0, "purchase": 1}.get(et, 2)

        grp.sort(key=lambda e: (rank(e), _nl(e["eventId"]), _nl(e.get("attributes"))))
        out.extend(grp)
        before += sum(1 for e in grp if e["eventType"] in ("app_open", "app_close"))
    return out


def _known(events):
    return [e for e in events if e["userId"] is not None and e["eventTime"] is not None]


def fold(seq: list[dict]) -> list[tuple]:
    stack: list[list] = []
    for e in seq:
        et = e["eventType"]
        if not stack:
            stack.append([e.get("purchaseId") if et == "purchase" else None, e["eventId"],
                          e.get("campaignId") if et == "app_open" else None,
                          e.get("channelId") if et == "app_open" else None])
            continue
        top = stack[-1]
        if et == "app_open":
            stack.append([None, e["eventId"], e.get("campaignId"), e.get("channelId")])
        elif et == "purchase":
            if top[0] is None:
                top[0] = e.get("purchaseId")
            else:
                stack.append([e.get("purchaseId"), top[1], top[2], top[3]])
        elif et == "app_close" and top[0] is None:
            stack.pop()
    return [tuple(x) for x in stack if x[0] is not None]


def sequence(events: list[dict], collapse: bool = False) -> list[tuple]:
    users = defaultdict(list)
    for e in _known(events):
        if e["eventType"] in ("app_open", "purchase", "app_close"):
            users[e["userId"]].append(e)
    out = []
    for evs in users.values():
        seq = order_user(evs)
        if collapse:
            seen, kept = set(), []
            for e in seq:
                if e["eventTime"] not in seen:
                    seen.add(e["eventTime"])
                    kept.append(e)
            seq = kept
        out.extend(fold(seq))
    return out


def markers_numbered(events: list[dict]) -> list[tuple]:
    users = defaultdict(list)
    for e in _known(events):
        if e["eventType"] in ("app_open", "app_close"):
            users[e["userId"]].append(e)
    res = []
    for u, evs in users.items():
        seq = order_user(evs)
        for i, e in enumerate(seq):
            nxt = seq[i + 1]["eventTime"] if (i + 1 < len(seq) and e["eventType"] == "app_open") else None
            res.append((u, e["eventId"], e["eventTime"], e["eventType"], e.get("campaignId"), e.get("channelId"), i + 1, nxt))
    return res


def sessions(events: list[dict]) -> list[tuple]:
    return [(m[0], m[1], m[4], m[5], m[2], m[7]) for m in markers_numbered(events)
            if m[3] == "app_open" and m[6] % 2 == 1 and m[1] is not None]


def interval(events: list[dict]) -> list[tuple]:
    by_user = defaultdict(list)
    for s in sessions(events):
        by_user[s[0]].append(s)
    out = []
    for e in _known(events):
        if e["eventType"] != "purchase":
            continue
        for s in by_user[e["userId"]]:
            if s[5] is not None and s[4] <= e["eventTime"] <= s[5]:
                out.append((e.get("purchaseId"), s[1], s[2], s[3]))
    return out
