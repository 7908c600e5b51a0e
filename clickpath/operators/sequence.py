"""Stack ("sequence") attribution without gathering a user's events in one place.

Each user's opens, purchases and closes, in time order, drive a stack of
entries ``(purchaseId, sessionId, campaignId, channelId)``:

* on an empty stack any event pushes an entry made from itself;
* an open pushes an unfilled entry;
* a purchase fills the top entry if it is unfilled, otherwise pushes a filled
  copy of the top's session;
* a close pops an unfilled top and leaves a filled top alone.

Every remaining entry with a purchase id is an output row.  Filled entries are
never popped, so each purchase with an id yields exactly one row, attributed
to the session of the top entry at that moment (itself on an empty stack).

Copies never change which session is on top: a filled copy sits on a filled
entry of the same session, and an id-less purchase on a filled top pushes an
unfilled copy that a close can only pop back to the same session.  So only
opens, closes, purchases with an id, and id-less purchases on an empty stack
(which push themselves) matter, and the stack can be tracked by its height.

The fold is evaluated with prefix sums instead of a per-user loop.  Purchases
with an id split a user's timeline into segments.  After such a purchase the
top is filled and nothing below it can surface again, so inside a segment the
number of unfilled entries is the open/close walk clamped at zero, whose value
is ``V - min(V_start, min V)`` for the running balance ``V``.  The top entry at
a purchase is then the last open of the segment whose balance equals the
purchase's; when nothing is open the purchase inherits the previous purchase's
session.  Before a user's first purchase the stack can empty, and closes and
id-less purchases on an empty stack push themselves; the stack height there is
``V - m + q`` with ``m`` the running minimum of ``V`` and ``q`` a parity bit
recovered from running maxima.  All running values come from
:func:`timeline.running`, which never holds one user's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage
from clickpath.operators import timeline as T
from clickpath.operators.sessions import timeline_events
from clickpath.schemas import APP_CLOSE, APP_OPEN, PURCHASE

OUTPUT = ["purchaseId", "sessionId", "campaignId", "channelId"]


def ordered_timeline(
    clicks: DataFrame, collapse_ties: bool = False, materialized: bool = False
) -> tuple[DataFrame, list]:
    """Opens, purchases and closes of known users and times, with their tie order.

    With ``collapse_ties`` only the first event of each ``(user, time)`` in tie
    order is kept, which is how a time-keyed sorted set treats ties.
    """
    tl = T.with_marker_parity(clicks if materialized else timeline_events(clicks))
    order = T.tie_order(F.col("_mk_before"))
    if collapse_ties:
        w = Window.partitionBy(T.USER, T.TIME).orderBy(*order)
        tl = tl.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return tl, order


def _kind() -> F.Column:
    et = F.col("eventType")
    return (
        F.when(et == APP_OPEN, F.lit("O"))
        .when(et == APP_CLOSE, F.lit("C"))
        .when((et == PURCHASE) & F.col("purchaseId").isNotNull(), F.lit("P"))
        .otherwise(F.lit("N"))
    )


def _info(open_session: bool) -> F.Column:
    """Session fields an event contributes when it becomes a stack entry."""
    if open_session:
        return F.struct(
            F.col("eventId").alias("sessionId"),
            F.col("campaignId").alias("campaignId"),
            F.col("channelId").alias("channelId"),
        )
    return F.struct(
        F.col("eventId").alias("sessionId"),
        F.lit(None).cast("string").alias("campaignId"),
        F.lit(None).cast("string").alias("channelId"),
    )


def _q(k: F.Column, last: F.Column) -> F.Column:
    return F.when(last == k, F.lit(1)).otherwise(F.pmod(k - last - 1, F.lit(2)))


def attribute_sequence(clicks: DataFrame, collapse_ties: bool = False, materialized: bool = False) -> DataFrame:
    """Stack attribution: one ``purchaseId, sessionId, campaignId, channelId`` row per purchase with an id.

    ``materialized=True`` says ``clicks`` already is the output of ``sessions.timeline_events``.
    """
    tl, order = ordered_timeline(clicks, collapse_ties, materialized)
    kind = _kind()
    tl = tl.withColumn("_k", kind)
    step = F.when(F.col("_k") == "O", 1).when(F.col("_k") == "C", -1).otherwise(0)
    pid = (F.col("_k") == "P").cast("long")
    ev = T.running(
        tl,
        order,
        [
            T.Scan("V", step.cast("long"), "sum"),
            T.Scan("seg", pid, "sum", inclusive=False),
            T.Scan("pos", F.lit(1).cast("long"), "sum"),
        ],
        totals=["seg"],
    )
    ev = cut_lineage(ev)

    pids = ev.where(F.col("_k") == "P").select(
        T.USER, T.TIME, "seg", "pos", "eventId", "purchaseId", F.col("V").alias("Vp")
    )

    # Purchases after the user's first one: the clamped walk inside each segment.
    later = pids.where(F.col("seg") >= 1)
    start = pids.select(T.USER, (F.col("seg") + 1).alias("seg"), F.col("Vp").alias("Vstart"))
    seg_min = ev.where(F.col("seg") >= 1).groupBy(T.USER, "seg").agg(F.min("V").alias("segmin"))
    later = later.join(start, [T.USER, "seg"]).join(seg_min, [T.USER, "seg"])
    later = later.withColumn("depth", F.col("Vp") - F.least(F.col("Vstart"), F.col("segmin")))
    last_open = (
        ev.where((F.col("_k") == "O") & (F.col("seg") >= 1))
        .groupBy(T.USER, "seg", F.col("V").alias("Vp"))
        .agg(F.max_by(_info(True), F.col("pos")).alias("info"))
    )
    found_later = later.where(F.col("depth") > 0).join(last_open, [T.USER, "seg", "Vp"]).select(
        T.USER, "seg", "info"
    )

    # The first purchase: the stack may have emptied before it.
    first = ev.where((F.col("seg") == 0) & (F.col("seg_total") > 0))
    # Later scans follow the positions the first scan assigned, so rows that
    # are identical up to those positions keep one consistent order.
    by_pos = [F.col("pos")]
    first = T.running(first, by_pos, [T.Scan("_mn", F.col("V"), "min"), T.Scan("_mnx", F.col("V"), "min", False)])
    first = (
        first.withColumn("m", F.least(F.lit(0), F.col("_mn")))
        .withColumn("mx", F.least(F.lit(0), F.coalesce(F.col("_mnx"), F.lit(0))))
        .withColumn("kk", -F.col("m"))
        .withColumn("kx", -F.col("mx"))
        .withColumn("_pam", F.when((F.col("_k") == "N") & (F.col("V") == F.col("m")), F.col("kk")))
    )
    first = T.running(first, by_pos, [T.Scan("_L", F.col("_pam"), "max"), T.Scan("_Lx", F.col("_pam"), "max", False)])
    b = F.when(F.col("_k") == "O", 1).when(F.col("_k") == "C", -1).otherwise(0)
    first = (
        first.withColumn("L", F.coalesce(F.col("_L"), F.lit(-1)))
        .withColumn("Lx", F.coalesce(F.col("_Lx"), F.lit(-1)))
        .withColumn("g", F.col("V") - F.col("m") + _q(F.col("kk"), F.col("L")))
        .withColumn("gx", (F.col("V") - b) - F.col("mx") + _q(F.col("kx"), F.col("Lx")))
    )
    pushes = first.where(
        (F.col("_k") == "O") | (F.col("_k").isin("C", "N") & (F.col("gx") == 0))
    ).groupBy(T.USER, F.col("g").alias("height")).agg(
        F.max_by(F.when(F.col("_k") == "O", _info(True)).otherwise(_info(False)), F.col("pos")).alias("info")
    )
    p0 = first.where(F.col("_k") == "P").select(T.USER, "seg", F.col("g").alias("height"), _info(False).alias("own"))
    found_first = p0.join(pushes, [T.USER, "height"], "left").select(
        T.USER, "seg", F.when(F.col("height") == 0, F.col("own")).otherwise(F.col("info")).alias("info")
    )

    # Purchases with nothing open inherit the session of the latest purchase that had one.
    found = found_first.unionByName(found_later)
    flagged = pids.join(later.select(T.USER, "seg", "depth"), [T.USER, "seg"], "left").withColumn(
        "_good", (F.col("seg") == 0) | (F.col("depth") > 0)
    )
    flagged = T.running(flagged, by_pos, [T.Scan("src", F.when(F.col("_good"), F.col("seg")), "max")])
    out = flagged.join(found.withColumnRenamed("seg", "src"), [T.USER, "src"])
    out = out.select(
        "purchaseId",
        F.col("info.sessionId").alias("sessionId"),
        F.col("info.campaignId").alias("campaignId"),
        F.col("info.channelId").alias("channelId"),
    )
    return out.select(*OUTPUT)
