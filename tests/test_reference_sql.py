"""Spark queries against their reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from clickpath.operators import clicks as C
from clickpath.operators import journeys as J
from clickpath.operators import quality as QL
from clickpath.operators import reports as R
from clickpath.operators import retention as RT
from clickpath.operators import rollup as RU
from clickpath.operators import session_metrics as SM
from clickpath.operators import sessions as S
from clickpath.plans import queries as Q
from tests.support import diff, duckdb_rows, spark_rows

CASES = {
    "prepare_clicks": (Q.prepare_clicks, C.PREPARE_CLICKS_SQL),
    "session_markers": (Q.session_markers, S.SESSION_MARKERS_SQL),
    "build_sessions": (Q.build_sessions, S.BUILD_SESSIONS_SQL),
    "attribute_interval": (Q.attribute_interval, S.ATTRIBUTE_INTERVAL_SQL),
    "attributed_purchases_interval": (Q.attributed_purchases_interval, S.ATTRIBUTED_PURCHASES_INTERVAL_SQL),
    "campaign_revenue": (Q.campaign_revenue, R.CAMPAIGN_REVENUE_SQL),
    "top_campaigns": (Q.top_campaigns, R.TOP_CAMPAIGNS_SQL),
    "channel_counts": (Q.channel_counts, R.CHANNEL_COUNTS_SQL),
    "top_channel_per_campaign": (Q.top_channel_per_campaign, R.TOP_CHANNEL_PER_CAMPAIGN_SQL),
    "campaign_channel_revenue": (Q.campaign_channel_revenue, R.CAMPAIGN_CHANNEL_REVENUE_SQL),
    "dedup_events": (Q.dedup_events, QL.DEDUP_EVENTS_SQL),
    "duplicate_event_ids": (Q.duplicate_event_ids, QL.DUPLICATE_EVENT_IDS_SQL),
    "ledger_conflicts": (Q.ledger_conflicts, QL.LEDGER_CONFLICTS_SQL),
    "ledger_quality": (Q.ledger_quality, QL.LEDGER_QUALITY_SQL),
    "daily_event_counts": (Q.daily_event_counts, QL.DAILY_EVENT_COUNTS_SQL),
    "late_arrivals": (Q.late_arrivals, QL.LATE_ARRIVALS_SQL),
    "session_summary": (Q.session_summary, SM.SESSION_SUMMARY_SQL),
    "sessions_without_purchase": (Q.sessions_without_purchase, SM.SESSIONS_WITHOUT_PURCHASE_SQL),
    "campaign_conversion": (Q.campaign_conversion, SM.CAMPAIGN_CONVERSION_SQL),
    "session_duration_by_campaign": (Q.session_duration_by_campaign, SM.SESSION_DURATION_BY_CAMPAIGN_SQL),
    "time_to_purchase": (Q.time_to_purchase, SM.TIME_TO_PURCHASE_SQL),
    "channel_summary": (Q.channel_summary, SM.CHANNEL_SUMMARY_SQL),
    "user_revenue_summary": (Q.user_revenue_summary, SM.USER_REVENUE_SUMMARY_SQL),
    "marker_anomalies": (Q.marker_anomalies, SM.MARKER_ANOMALIES_SQL),
    "confirmation_by_campaign": (Q.confirmation_by_campaign, R.CONFIRMATION_BY_CAMPAIGN_SQL),
    "campaign_revenue_share": (Q.campaign_revenue_share, R.CAMPAIGN_REVENUE_SHARE_SQL),
    "daily_campaign_revenue": (Q.daily_campaign_revenue, R.DAILY_CAMPAIGN_REVENUE_SQL),
    "daily_top_campaigns": (Q.daily_top_campaigns, R.DAILY_TOP_CAMPAIGNS_SQL),
    "top_channels_per_campaign": (Q.top_channels_per_campaign, R.TOP_CHANNELS_PER_CAMPAIGN_SQL),
    "top_channel_by_distinct_sessions": (Q.top_channel_by_distinct_sessions, R.TOP_CHANNEL_BY_DISTINCT_SESSIONS_SQL),
    "orphan_purchase_events": (Q.orphan_purchase_events, QL.ORPHAN_PURCHASE_EVENTS_SQL),
    "unattributed_purchases": (Q.unattributed_purchases, QL.UNATTRIBUTED_PURCHASES_SQL),
    "purchase_fanout": (Q.purchase_fanout, QL.PURCHASE_FANOUT_SQL),
    "quarantine_events": (Q.quarantine_events, QL.QUARANTINE_EVENTS_SQL),
    "user_activity_skew": (Q.user_activity_skew, QL.USER_ACTIVITY_SKEW_SQL),
    "payload_quality": (Q.payload_quality, QL.PAYLOAD_QUALITY_SQL),
    "campaign_funnel": (Q.campaign_funnel, SM.CAMPAIGN_FUNNEL_SQL),
    "multi_touch_attribution": (Q.multi_touch_attribution, J.MULTI_TOUCH_ATTRIBUTION_SQL),
    "cohort_retention": (Q.cohort_retention, RT.COHORT_RETENTION_SQL),
    "marketing_rollup": (Q.marketing_rollup, RU.MARKETING_ROLLUP_SQL),
    "session_gap_report": (Q.session_gap_report, SM.SESSION_GAP_REPORT_SQL),
}


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("app_events", "purchase_ledger"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    query, sql = CASES[name]
    got = spark_rows(query(spark, data_dir))
    want = duckdb_rows(_duck(data_dir), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["daily_event_counts", "daily_campaign_revenue", "session_duration_by_campaign"])
def test_results_do_not_depend_on_time_zones(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    query, sql = CASES[name]
    con = _duck(data_dir)
    con.execute("SET TimeZone = 'Asia/Tokyo'")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(query(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = duckdb_rows(con, sql)
    assert got == want, diff(got, want)
