"""Reports over small hand-built fact tables, DataFrame and SQL forms."""

import pytest

from clickpath.operators import reports as R
from clickpath.operators.attribution import attributed_purchases
from clickpath.operators.clicks import prepare_clicks
from clickpath.plans import sql_reports as SQL
from clickpath.schemas import FACT
from tests.builders import buy, close, events_df, ledger_df, open_, t


def _garden_shop(spark):
    """Three shoppers and two campaigns; one order is refused, one has no event, one session is empty."""
    ev = [
        open_("ana", "a-open", 0, "spring", "Radio"), buy("ana", "a-buy", 45, "tulips"), buy("ana", "a-buy2", 50, "spade"),
        close("ana", "a-close", 90),
        open_("ben", "b-open", 30, "harvest", "Flyer"), close("ben", "b-close", 31),
        open_("cho", "c-open", 500, "harvest", "Podcast"), buy("cho", "c-buy", 777, "cider"), close("cho", "c-close", 900),
    ]
    led = [
        ("tulips", t(46), 12.25, True), ("spade", t(51), 40.0, False), ("cider", t(800), 17.5, True), ("rake", t(5), 9.0, True),
    ]
    return attributed_purchases(prepare_clicks(events_df(spark, ev)), ledger_df(spark, led))


def test_fact_rows(spark):
    rows = {r["purchaseId"]: (r["sessionId"], r["campaignId"], r["channelId"]) for r in _garden_shop(spark).collect()}
    assert rows == {
        "tulips": ("a-open", "spring", "Radio"), "spade": ("a-open", "spring", "Radio"), "cider": ("c-open", "harvest", "Podcast"),
    }


def test_top_campaigns_and_channels(spark):
    facts = _garden_shop(spark)
    top = {r["campaignId"]: (r["revenue"], r["rate"]) for r in R.top_campaigns(facts).collect()}
    assert top == {"harvest": (17.5, 1), "spring": (12.25, 2)}
    ch = {r["campaignId"]: (r["channelId"], r["channelRate"]) for r in R.top_channel_per_campaign(facts).collect()}
    assert ch == {"spring": ("Radio", 1), "harvest": ("Podcast", 1)}


def test_sql_forms_equal_dataframe_forms(spark):
    facts = _garden_shop(spark)
    df_top = sorted((r["rate"], r["campaignId"], r["revenue"]) for r in R.top_campaigns(facts).collect())
    sql_top = sorted(tuple(r) for r in SQL.sql_top_campaigns(facts).collect())
    assert df_top == sql_top
    assert SQL.sql_top_campaigns(facts).columns == ["rate", "campaignId", "revenue"]
    df_ch = sorted((r["channelRate"], r["channelId"], r["campaignId"]) for r in R.top_channel_per_campaign(facts).collect())
    assert df_ch == sorted(tuple(r) for r in SQL.sql_top_channel(facts).collect())


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT)


@pytest.mark.parametrize("n,expected", [(1, 3), (4, 4), (5, 6)])
def test_ties_at_the_cut_are_kept(spark, n, expected):
    revenue = [64, 64, 64, 32, 8, 8, 2]  # ties at the top and in fifth place
    rows = [(f"p{i}", None, float(v), True, f"s{i}", f"cmp{i}", "ch") for i, v in enumerate(revenue)]
    assert R.top_campaigns(_facts(spark, rows), n).count() == expected


def test_revenue_is_exact_and_null_campaign_is_a_group(spark):
    rows = [("a", None, 0.1, True, "s", None, "x"), ("b", None, 0.2, True, "s", None, "x"),
            ("c", None, 0.3, True, "s", "k", "x"), ("d", None, None, True, "s", "n", "x"),
            ("e", None, 5.0, None, "s", "k", "x"), ("f", None, 5.0, False, "s", "k", "x")]
    out = {r["campaignId"]: (r["revenue"], r["purchases"]) for r in R.campaign_revenue(_facts(spark, rows)).collect()}
    assert out == {None: (0.3, 2), "k": (0.3, 1), "n": (None, 1)}
    top = {r["campaignId"]: r["rate"] for r in R.top_campaigns(_facts(spark, rows)).collect()}
    assert top == {None: 1, "k": 1, "n": 3}


def test_channel_ties_go_to_smallest_id_null_last(spark):
    rows = [("a", None, 1.0, True, "s1", "c", "b"), ("b", None, 1.0, True, "s2", "c", "a"),
            ("c", None, 1.0, True, "s3", "c", None), ("d", None, 1.0, True, "s4", "d", None),
            ("e", None, 1.0, False, "s5", "d", " z")]
    out = {r["campaignId"]: r["channelId"] for r in R.top_channel_per_campaign(_facts(spark, rows)).collect()}
    assert out == {"c": "a", "d": " z"}


def test_channel_counts_count_rows_not_sessions(spark):
    rows = [("a", None, 1.0, True, "s1", "c", "x"), ("a", None, 1.0, True, "s1", "c", "x"),
            ("b", None, 1.0, False, "s1", "c", "y"), ("c", None, 1.0, None, None, "c", "y")]
    counts = {(r["campaignId"], r["channelId"]): r["sessions"] for r in R.channel_counts(_facts(spark, rows)).collect()}
    assert counts == {("c", "x"): 2, ("c", "y"): 1}
    distinct = {(r["campaignId"], r["channelId"]): r["sessions"]
                for r in R.channel_counts(_facts(spark, rows), metric="sessions").collect()}
    assert distinct == {("c", "x"): 1, ("c", "y"): 1}


def test_revenue_share_sums_to_one(spark):
    rows = [("a", None, 10.0, True, "s", "c", "x"), ("b", None, 30.0, True, "s", "c", "y"),
            ("c", None, 0.0, True, "s", "z", "x")]
    out = {(r["campaignId"], r["channelId"]): r["share"] for r in R.campaign_revenue_share(_facts(spark, rows)).collect()}
    assert out == {("c", "x"): 0.25, ("c", "y"): 0.75, ("z", "x"): None}


def test_duplicate_ids_fan_out(spark):
    ev = [open_("u", "O1", 0, "c1"), buy("u", "b1", 5, "p"), close("u", "C1", 10),
          open_("u", "O2", 20, "c2"), buy("u", "b2", 25, "p"), close("u", "C2", 30)]
    led = [("p", None, 10.0, True), ("p", None, 10.0, True)]
    facts = attributed_purchases(prepare_clicks(events_df(spark, ev)), ledger_df(spark, led))
    assert facts.count() == 4
    rev = {r["campaignId"]: r["revenue"] for r in R.campaign_revenue(facts).collect()}
    assert rev == {"c1": 20.0, "c2": 20.0}


def test_distinct_estimates_are_within_five_percent_on_every_row(spark):
    sizes = [*range(1, 31)] * 20 + [20_000]
    rows = spark.createDataFrame(list(enumerate(sizes)), "c int, n int").selectExpr("cast(c as string) campaignId", "'x' channelId", "n", "explode(sequence(1, n)) i")
    facts = rows.selectExpr("campaignId", "channelId", "concat(campaignId, '-', i) sessionId", "n")
    found = {r["campaignId"]: r["sessions_est"] for r in R.approx_distinct_sessions_per_channel(facts).collect()}
    assert all(abs(found[str(c)] - n) <= 0.05 * n for c, n in enumerate(sizes))
