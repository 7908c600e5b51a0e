"""Query functions of ``(spark, data_dir)`` over the event log and the ledger.

``data_dir`` holds ``app_events.parquet`` and ``purchase_ledger.parquet``.  Each
function reads what it needs and returns a DataFrame.  Intermediates that
several branches read are written to the checkpoint folder while the plan is
built.  The names match the operators they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.timeutil import utc_date
from clickpath.operators import attribution as A
from clickpath.operators import clicks as C
from clickpath.operators import forecast as FC
from clickpath.operators import journeys as J
from clickpath.operators import propensity as PR
from clickpath.operators import quality as QL
from clickpath.operators import reach as RE
from clickpath.operators import reports as R
from clickpath.operators import restatements as RS
from clickpath.operators import retention as RT
from clickpath.operators import rollup as RU
from clickpath.operators import sequence as Q
from clickpath.operators import session_metrics as SM
from clickpath.operators import sessions as S
from clickpath.operators import shared_id as SH
from clickpath.operators import trends as TR
from clickpath.plans import job as JOB
from clickpath.plans import sql_reports as SQL
from clickpath.sources.tables import read_table


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log table of ``data_dir``."""
    return read_table(spark, data_dir, "app_events")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing ledger table of ``data_dir``."""
    return read_table(spark, data_dir, "purchase_ledger")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared clicks of the event log (payload repaired, ids extracted)."""
    return C.prepare_clicks(app_events(spark, data_dir))


def facts(spark: SparkSession, data_dir: str, strategy: A.Strategy = "interval") -> DataFrame:
    """The attributed-purchase fact table by the given attribution rule."""
    return A.attributed_purchases(prepared(spark, data_dir), ledger(spark, data_dir), strategy)


# --- payloads and sessions -------------------------------------------------

def repair_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with repaired payload text."""
    return C.repair_attributes(app_events(spark, data_dir))


def prepare_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared clicks: repaired payloads plus campaign, channel and purchase ids."""
    return prepared(spark, data_dir)


def session_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's markers numbered in time order, with the next marker's time on opens."""
    return S.session_markers(prepared(spark, data_dir))


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions started by odd-numbered opens, ending at the user's next marker."""
    return S.build_sessions(prepared(spark, data_dir))


def attribute_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (purchase event, session) pair whose session time range holds the purchase."""
    return S.attribute_interval(prepared(spark, data_dir))


def attribute_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases attributed by folding each user's timeline through a stack of sessions."""
    return Q.attribute_sequence(prepared(spark, data_dir))


def attribute_sequence_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stack attribution with events sharing a user and timestamp collapsed to one."""
    return Q.attribute_sequence(prepared(spark, data_dir), collapse_ties=True)


# --- fact tables -----------------------------------------------------------

def attributed_purchases_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows joined to interval attributions: the seven-column fact table."""
    return facts(spark, data_dir, "interval")


def attributed_purchases_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows joined to stack attributions: the seven-column fact table."""
    return facts(spark, data_dir, "sequence")


# --- reports ---------------------------------------------------------------

def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue and confirmed fact rows per campaign."""
    return R.campaign_revenue(facts(spark, data_dir))


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed fact rows per campaign and channel, confirmed or not."""
    return R.channel_counts(facts(spark, data_dir))


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns ranked by confirmed revenue, rank 10 and better, ties kept."""
    return R.top_campaigns(facts(spark, data_dir))


def top_channel_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's channel with the most fact rows."""
    return R.top_channel_per_campaign(facts(spark, data_dir))


def top_campaigns_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-campaign report over the stack-attributed fact table."""
    return R.top_campaigns(facts(spark, data_dir, "sequence"))


def top_channel_per_campaign_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-channel report over the stack-attributed fact table."""
    return R.top_channel_per_campaign(facts(spark, data_dir, "sequence"))


def top_channel_by_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's channel with the most distinct attributed sessions."""
    return R.top_channels_with_counts(facts(spark, data_dir), 1, metric="sessions")


def top_channels_per_campaign(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` leading channels of each campaign by fact rows, numbered without ties."""
    return R.top_channels_with_counts(facts(spark, data_dir), k)


def campaign_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, confirmed rows and confirmed revenue per campaign and channel."""
    return R.campaign_channel_revenue(facts(spark, data_dir))


def daily_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per campaign and UTC billing day."""
    return R.daily_campaign_revenue(facts(spark, data_dir))


def daily_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three leading campaigns of each billing day by confirmed revenue, ties kept."""
    return R.daily_top_campaigns(facts(spark, data_dir))


def confirmation_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed, unconfirmed and unknown fact rows and amounts per campaign."""
    return R.confirmation_by_campaign(facts(spark, data_dir))


def campaign_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of its campaign's confirmed revenue."""
    return R.campaign_revenue_share(facts(spark, data_dir))


def top_campaigns_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top campaigns after dropping repeated event deliveries and repeated ledger rows."""
    events = QL.dedup_events(app_events(spark, data_dir))
    clean_ledger = ledger(spark, data_dir).distinct()
    return R.top_campaigns(A.attributed_purchases(C.prepare_clicks(events), clean_ledger))


def approx_cost_quantiles_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of confirmed costs per campaign."""
    return R.approx_cost_quantiles_per_campaign(facts(spark, data_dir))


def approx_distinct_sessions_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct attributed sessions per campaign and channel."""
    return R.approx_distinct_sessions_per_channel(facts(spark, data_dir))


def approx_distinct_users_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users starting sessions of each campaign."""
    return SM.approx_distinct_users_per_campaign(prepared(spark, data_dir))


def attribution_strategy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution tuples whose counts differ between the interval and the stack rule."""
    tl = S.timeline_events(prepared(spark, data_dir))
    return R.attribution_strategy_diff(S.attribute_interval(tl), Q.attribute_sequence(tl, materialized=True))


# --- sessions --------------------------------------------------------------

def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session with its duration and the events and purchase events inside it."""
    return SM.session_summary(prepared(spark, data_dir))


def sessions_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that hold no purchase event."""
    return SM.sessions_without_purchase(prepared(spark, data_dir))


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, converting sessions and conversion rate per campaign."""
    return SM.campaign_conversion(prepared(spark, data_dir))


def session_duration_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-session duration statistics per campaign."""
    return SM.session_duration_by_campaign(prepared(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from session start to each purchase event inside the session."""
    return SM.time_to_purchase(prepared(spark, data_dir))


def marker_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, marker patterns that break open/close alternation."""
    return SM.marker_anomalies(prepared(spark, data_dir))


def user_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's opens, purchases and closes as one ordered list."""
    return SM.user_timelines(prepared(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: sessions started, fact rows and confirmed revenue."""
    clicks = prepared(spark, data_dir)
    placed = S.placed_events(clicks)
    return SM.channel_summary(clicks, A.join_purchases(ledger(spark, data_dir), S.matches(placed)), S.numbered_sessions(placed))


def user_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions, attributed fact rows and confirmed revenue."""
    return SM.user_revenue_summary(prepared(spark, data_dir), ledger(spark, data_dir))


# --- data quality ----------------------------------------------------------

def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows without repeated deliveries, keeping the earliest arrival."""
    return QL.dedup_events(app_events(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids used by several rows, with how many distinct versions."""
    return QL.duplicate_event_ids(app_events(spark, data_dir))


def quarantine_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and quarantined event rows, written as two tables and read back."""
    out = out_dir or JOB.run_folder(spark, "quarantine")
    return QL.write_quarantine_split(app_events(spark, data_dir), f"{out}/events", f"{out}/quarantine")


def ledger_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of ledger defects."""
    return QL.ledger_quality(ledger(spark, data_dir))


def ledger_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids whose ledger rows disagree."""
    return QL.ledger_conflicts(ledger(spark, data_dir))


def payload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload forms per event type, with how many yield ids."""
    return QL.payload_quality(app_events(spark, data_dir))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per UTC day and event type."""
    return QL.daily_event_counts(app_events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, how late rows reach the collector."""
    return QL.late_arrivals(app_events(spark, data_dir))


def user_activity_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users with most events and their share of all events."""
    return QL.user_activity_skew(app_events(spark, data_dir))


def orphan_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events with no id or no ledger row."""
    return QL.orphan_purchase_events(prepared(spark, data_dir), ledger(spark, data_dir))


def unattributed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows the interval attribution leaves out, with the reason."""
    c = prepared(spark, data_dir)
    return QL.unattributed_purchases(c, ledger(spark, data_dir), S.attribute_interval(c))


def purchase_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids attributed to two or more sessions."""
    return QL.purchase_fanout(S.attribute_interval(prepared(spark, data_dir)))


# --- SQL form, CSV reports and exports -------------------------------------

def sql_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-campaign report answered as SQL over a view of the fact table."""
    return SQL.sql_top_campaigns(facts(spark, data_dir))


def sql_top_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-channel report answered as SQL over a view of the fact table."""
    return SQL.sql_top_channel(facts(spark, data_dir))


def marketing_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "overwrite") -> DataFrame:
    """The marketing job over the event log and ledger tables; returns both report folders read back."""
    out = out_dir or JOB.run_folder(spark, "marketing-reports")
    camp, chan = f"{out}/top_campaigns", f"{out}/top_channel"
    JOB.write_reports(facts(spark, data_dir), camp, chan, mode)
    return JOB.read_reports(spark, camp, chan)


def confirmation_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out purchase ids scored with the probability of confirmation."""
    return PR.confirmation_propensity(prepared(spark, data_dir), ledger(spark, data_dir))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, browsing sessions and purchasing sessions per campaign."""
    return SM.campaign_funnel(prepared(spark, data_dir))


def session_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per campaign by the time since the user's previous session."""
    return SM.session_gap_report(prepared(spark, data_dir))


# --- journeys, cohorts and trends -------------------------------------------

def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions credited to each channel by the share that would be lost without it."""
    return J.markov_channel_attribution(prepared(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per campaign under first-touch, last-touch and linear credit."""
    return J.multi_touch_attribution(prepared(spark, data_dir), ledger(spark, data_dir))


def frequent_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of channels that at least 1% of all journeys contain, and how many of those convert."""
    return J.frequent_channel_paths(prepared(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each channel and first week who start sessions in later weeks."""
    return RT.cohort_retention(prepared(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each test user not to open the app in the four weeks after the cutoff."""
    return RT.churn_risk(app_events(spark, data_dir))


def marketing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, users, buyers and revenue at every level of campaign, channel and day."""
    return RU.marketing_rollup(prepared(spark, data_dir), ledger(spark, data_dir))


def reach_by_date_range(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct users of each channel in the 1, 7 and 28 days up to every day, from stored daily summaries."""
    path = path or JOB.run_folder(spark, "daily-reach")
    RE.add_openings(prepared(spark, data_dir), path)
    return RE.reach(spark, path)


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of each campaign's daily revenue between changes of its level."""
    return TR.revenue_change_points(daily_campaign_revenue(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue of each billing day as every later daily report gives it."""
    events = app_events(spark, data_dir)
    last = events.agg(F.max(utc_date(F.col("receivedAt"))))
    return RS.revenue_restatements(C.prepare_clicks(events, keep=["receivedAt"]), ledger(spark, data_dir), last)


def shared_id_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated confirmed revenue per campaign from purchases under the shared id of unknown users."""
    return SH.shared_id_revenue(prepared(spark, data_dir), ledger(spark, data_dir))


def campaign_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected confirmed revenue of each campaign in the four weeks from the cutoff."""
    return FC.campaign_revenue_forecast(prepared(spark, data_dir), ledger(spark, data_dir))
