"""Ordered per-user scans that stay distributed when one user is huge.

Sessionization needs running counts along each user's timeline: how many
markers came strictly earlier, the running open/close balance, its running
minimum, and so on.  A plain ``Window.partitionBy("userId")`` would send every
row of a user to one task, and the event log has users (shared device ids)
holding a large share of all rows.

These helpers compute the same running aggregates in three levels, none of
which holds a whole user:

1. rows of one ``(user, eventTime)`` instant, ordered by the tie order;
2. instants of one ``(user, hour)``, at most one row per distinct time;
3. hours of one user, one row per active hour.

Each level is a bounded window, and the offsets of the coarser levels are
joined back on ``(user, hour)`` and ``(user, eventTime)``.  Only associative
aggregates (sum, min, max) are used, so the levels compose exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.schemas import APP_CLOSE, APP_OPEN, MARKER_TYPES, PURCHASE

USER = "userId"
TIME = "eventTime"
_HOUR = "_hour"


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``name = op(value)`` over rows up to the current one.

    ``inclusive=False`` excludes the current row.  ``op`` is ``sum``, ``min`` or ``max``.
    """

    name: str
    value: Column
    op: str
    inclusive: bool = True


_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(op: str, a: Column, b: Column) -> Column:
    if op == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if op == "min":
        return F.least(a, b)
    return F.greatest(a, b)


def hour_bucket(ts: Column) -> Column:
    """Whole UTC hours since the epoch; independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")


def _before(key: Sequence[str], order: Sequence[Column | str]) -> Window:
    return Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def seconds_prefix(
    seconds: DataFrame,
    counts: Sequence[str],
    key: str = USER,
    time: str = TIME,
) -> DataFrame:
    """For a table with one row per ``(key, time)``, add ``<c>_before``: the sum of ``c`` over earlier times.

    Two bounded windows (instants within an hour, hours within a user) replace
    one window over the whole user.  The hour totals are aggregated from the
    hour-partitioned window output, so they need no extra exchange.
    """
    s = seconds.withColumn(_HOUR, hour_bucket(F.col(time)))
    w_in = _before([key, _HOUR], [time])
    local = s.select("*", *[F.sum(c).over(w_in).alias(f"_lb_{c}") for c in counts])
    hours = local.groupBy(key, _HOUR).agg(*[F.sum(c).alias(f"_ht_{c}") for c in counts])
    w_h = _before([key], [_HOUR])
    hours = hours.select(key, _HOUR, *[F.sum(f"_ht_{c}").over(w_h).alias(f"_ho_{c}") for c in counts])
    return local.join(hours, [key, _HOUR]).select(
        *[F.col(c) for c in seconds.columns],
        *[_combine("sum", F.col(f"_ho_{c}"), F.col(f"_lb_{c}")).alias(f"{c}_before") for c in counts],
    )


def running(
    df: DataFrame,
    order: Sequence[Column],
    scans: Sequence[Scan],
    key: str = USER,
    time: str = TIME,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add one column per ``Scan``: its running aggregate along each key's timeline.

    Rows are ordered by ``time`` and, within equal times, by ``order``, which
    must make the order total up to identical rows.  ``totals`` names scans
    whose whole-key aggregate is also added, as ``<name>_total``.
    """
    vals = df.select("*", *[s.value.alias(f"_v_{s.name}") for s in scans])
    w_i = Window.partitionBy(key, time).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    w_e = Window.partitionBy(key, time).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    w_t = Window.partitionBy(key, time).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local = vals.select(
        "*",
        *[_AGG[s.op](f"_v_{s.name}").over(w_i if s.inclusive else w_e).alias(f"_l_{s.name}") for s in scans],
        *[_AGG[s.op](f"_v_{s.name}").over(w_t).alias(f"_t_{s.name}") for s in scans],
    )
    # Per-instant totals, taken from the (key, time)-partitioned window output.
    sec = local.groupBy(key, time).agg(*[F.first(f"_t_{s.name}").alias(f"_s_{s.name}") for s in scans])
    sec = sec.withColumn(_HOUR, hour_bucket(F.col(time)))
    w_s = _before([key, _HOUR], [time])
    sec = sec.select(
        key, time, _HOUR,
        *[F.col(f"_s_{s.name}") for s in scans],
        *[_AGG[s.op](f"_s_{s.name}").over(w_s).alias(f"_so_{s.name}") for s in scans],
    )
    hrs = sec.groupBy(key, _HOUR).agg(*[_AGG[s.op](f"_s_{s.name}").alias(f"_h_{s.name}") for s in scans])
    w_h = _before([key], [_HOUR])
    w_all = Window.partitionBy(key)
    by_name = {s.name: s for s in scans}
    hrs = hrs.select(
        key, _HOUR,
        *[_AGG[s.op](f"_h_{s.name}").over(w_h).alias(f"_ho_{s.name}") for s in scans],
        *[_AGG[by_name[n].op](f"_h_{n}").over(w_all).alias(f"{n}_total") for n in totals],
    )
    sec = sec.join(hrs, [key, _HOUR]).select(
        key, time,
        *[_combine(s.op, F.col(f"_ho_{s.name}"), F.col(f"_so_{s.name}")).alias(f"_off_{s.name}") for s in scans],
        *[F.col(f"{n}_total") for n in totals],
    )
    out = local.join(sec, [key, time])
    return out.select(
        *[F.col(c) for c in df.columns],
        *[_combine(s.op, F.col(f"_off_{s.name}"), F.col(f"_l_{s.name}")).alias(s.name) for s in scans],
        *[F.col(f"{n}_total") for n in totals],
    )


def is_marker(event_type: Column | None = None) -> Column:
    et = F.col("eventType") if event_type is None else event_type
    return et.isin(list(MARKER_TYPES))


def tie_order(markers_before: Column) -> list[Column]:
    """Order of events sharing a user and a timestamp.

    When the user has an odd number of strictly earlier markers (a session is
    open), a purchase comes first, then a close, then an open; otherwise an open
    comes first, then a purchase, then a close.  This keeps both back-to-back
    sessions (close and next open in one second) and zero-length sessions
    paired.  Then event id ascending, NULL last; the payload text only makes
    the order total (rows equal up to it are interchangeable).
    """
    et = F.col("eventType")
    odd = (markers_before % 2) == 1
    rank = F.when(
        odd, F.when(et == PURCHASE, 0).when(et == APP_CLOSE, 1).otherwise(2)
    ).otherwise(F.when(et == APP_OPEN, 0).when(et == PURCHASE, 1).otherwise(2))
    return [
        rank.asc(),
        F.col("eventId").asc_nulls_last(),
        F.col("attributes").asc_nulls_last(),
    ]


def with_marker_parity(events: DataFrame) -> DataFrame:
    """Add ``_mk_before`` (the user's markers strictly earlier than each row) and ``_mk`` (markers at its time)."""
    sec = events.groupBy(USER, TIME).agg(F.sum(is_marker().cast("long")).alias("_mk"))
    sec = seconds_prefix(sec, ["_mk"])
    return events.join(sec.select(USER, TIME, "_mk_before", "_mk"), [USER, TIME])
