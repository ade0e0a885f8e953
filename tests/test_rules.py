"""Hand-derived edge cases of the business rules, on small made-up frames."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from engagekit.config import SWAPPED_RULES, PersonaConfig
from engagekit.functions import first_match
from engagekit.operators import calls, emails, kol, roster, sales, scoring
from engagekit.operators.asof import as_of_frame, months_before, resolve_windows
from engagekit.operators.quantiles import approx_cut_points, exact_cut_points
from engagekit.sources.schemas import CALLS_SCHEMA, EMAIL_SCHEMA, KOL_SCHEMA, ROSTER_SCHEMA, SALES_SCHEMA

D = dt.date
UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def roster_df(spark, rows):
    return spark.createDataFrame(rows, ROSTER_SCHEMA)


def sales_df(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def email_df(spark, rows):
    return spark.createDataFrame(rows, EMAIL_SCHEMA)


def calls_df(spark, rows):
    return spark.createDataFrame(rows, CALLS_SCHEMA)


def kol_df(spark, rows):
    return spark.createDataFrame(rows, KOL_SCHEMA)


def test_flags_may_come_from_different_rows(spark):
    r = roster_df(spark, [("1", "N", None, None, None, "temporary", "ACTIVE", D(2021, 5, 1)),
                          ("1", "N", None, None, None, "PERMANENT", "terminated", D(2020, 1, 1))])
    row = roster.canonical_roster(r).first()
    assert (row.Employment_Type, row.Status, row.Join_Date) == ("Permanent", "Active", D(2020, 1, 1))


@pytest.mark.parametrize("status", [None, "On Leave", " active", "Active "])
def test_status_not_exactly_active_is_terminated(spark, status):
    r = roster_df(spark, [("1", "N", None, None, None, "x", status, None)])
    assert roster.canonical_roster(r).first().Status == "Terminated"


@pytest.mark.parametrize("parts", [1, 3])
def test_survivor_attributes_come_from_earliest_joined_row(spark, parts):
    r = roster_df(spark, [("1", "c", "C", None, None, None, None, D(2020, 1, 1)),
                          ("1", "a", "A", None, None, None, None, None),
                          ("1", "b", "B", None, None, None, None, D(2020, 1, 1))]).repartition(parts)
    row = roster.canonical_roster(r).first()
    assert (row.Name, row.City) == ("b", "B")


def test_title_case_keeps_blanks(spark):
    r = roster_df(spark, [("1", None, None, None, None, " perm", "on leave", None)])
    row = roster.normalize_case(r).first()
    assert (row.Employment_Type, row.Status) == (" Perm", "On Leave")


def test_duplicate_opens_inflate_raw_score_only(spark):
    e = email_df(spark, [("1", "T", ts(2024, 1, 1), "Delivered", "C"),
                         ("1", "T", ts(2024, 1, 2), "Opened", "C"),
                         ("1", "T", ts(2024, 1, 2), "Opened", "C")])
    assert emails.transaction_audit(e).first().events_count == 2
    assert emails.engagement(e, D(2023, 1, 1)).first().Email_Engagement_Score == 200.0
    assert emails.engagement(e, D(2023, 1, 1), dedup=True).first().Email_Engagement_Score == 100.0
    assert emails.dedup_events(emails.dedup_events(e)).count() == 2


def test_open_without_delivery_flag(spark):
    e = email_df(spark, [("1", "A", ts(2024, 1, 1), "Sent", "C"), ("1", "A", ts(2024, 1, 2), "Opened", "C"),
                         ("1", "B", ts(2024, 1, 1), "Opened", "C"), ("1", "B", ts(2024, 1, 2), "Delivered", "C"),
                         ("1", "N", None, None, "C")])
    got = {r.transaction_id: r for r in emails.transaction_audit(e).collect()}
    assert got["A"].opened_but_not_delivered and got["A"].statuses == ["Opened", "Sent"]
    assert not got["B"].opened_but_not_delivered
    assert got["N"].statuses == [] and got["N"].events_count == 1 and not got["N"].opened_but_not_delivered
    assert got["N"].first_event is None


def test_gap_fill_keeps_repeats_drops_off_grid(spark):
    active = spark.createDataFrame([("1", D(2024, 1, 8))], "HCP_ID string, Join_Date date")
    s = sales_df(spark, [("1", D(2024, 1, 1), 5.0, 1.0, "Field"), ("1", D(2024, 1, 1), 6.0, None, "Field"),
                         ("1", D(2024, 1, 10), 7.0, 1.0, "Field"), ("1", D(2024, 1, 15), 8.0, 2.0, None)])
    lo, hi = sales.week_bounds(s)
    rows = sorted(sales.gap_filled(active, s, lo, hi).collect(), key=lambda r: (r.Week_Start, r.Our_Brand_Sales))
    assert [(r.Week_Start, r.Our_Brand_Sales, r.Competitor_Brand_Sales, r.in_tenure) for r in rows] == [
        (D(2024, 1, 1), 5.0, 1.0, False), (D(2024, 1, 1), 6.0, 0.0, False),
        (D(2024, 1, 8), 0.0, 0.0, True), (D(2024, 1, 15), 8.0, 2.0, True)]
    gaps = sales.gap_weeks_per_hcp(active, s, lo, hi).first()
    assert (gaps.weeks_in_tenure, gaps.weeks_with_sales, gaps.gap_weeks) == (2, 1, 1)
    off = sales.off_grid_rows(s, lo).collect()
    assert [(r.Week_Start, r.days_off) for r in off] == [(D(2024, 1, 10), 2)]


def test_no_sales_gives_empty_calendar(spark):
    s = sales_df(spark, [])
    lo, hi = sales.week_bounds(s)
    assert sales.week_calendar(spark, lo, hi).count() == 0
    active = spark.createDataFrame([("1", D(2024, 1, 8))], "HCP_ID string, Join_Date date")
    assert sales.gap_filled(active, s, lo, hi).count() == 0


def test_as_of_ignores_emails_and_clamps_months(spark):
    s = sales_df(spark, [("1", D(2024, 1, 1), 1.0, 1.0, None)])
    k = kol_df(spark, [("9", "E", None, D(2024, 2, 29), None, None)])
    row = as_of_frame(s, k).first()
    assert (row.as_of_date, row.start_24m, row.start_12m) == (D(2024, 2, 29), D(2022, 2, 28), D(2023, 2, 28))
    assert months_before(D(2023, 3, 31), 1) == D(2023, 2, 28)


def test_email_window_starts_at_utc_midnight(spark):
    e = email_df(spark, [("1", "T", ts(2022, 2, 27, 23, 59, 59), "Opened", "C"),
                         ("2", "T", ts(2022, 2, 28), "Opened", "C"),
                         ("3", "T", ts(2024, 6, 1), "Opened", "C")])
    open_ = {r.HCP_ID for r in emails.status_counts(e, D(2022, 2, 28)).collect()}
    assert open_ == {"2", "3"}
    capped = {r.HCP_ID for r in emails.status_counts(e, D(2022, 2, 28), D(2024, 2, 29)).collect()}
    assert capped == {"2"}


def test_sales_mean_and_sample_deviation_skip_nulls(spark):
    s = sales_df(spark, [("1", D(2024, 1, 1), 10.0, None, None), ("1", D(2024, 1, 8), 30.0, None, None),
                         ("1", D(2024, 1, 15), None, None, None)])
    r = sales.sales_features(s, D(2023, 1, 1)).first()
    assert (r.Total_Our_Sales_24m, r.Avg_Weekly_Our_Sales_24m) == (40.0, 20.0)
    assert math.isclose(r.Sales_Volatility_24m, 14.142135623730951)
    assert r.Total_Competitor_Sales_24m is None and r.Last_Sale_Date == D(2024, 1, 15)


def test_unlisted_statuses_count_nowhere(spark):
    e = email_df(spark, [("1", "T", ts(2024, 1, 1), "Bounced", "C"), ("1", "T", ts(2024, 1, 1), "opened", "C")])
    r = emails.engagement(e, D(2023, 1, 1)).first()
    assert (r.Sent, r.Delivered, r.Opened, r.Email_Engagement_Score) == (0, 0, 0, 0.0)


def test_attainment_ratios_and_flags(spark):
    rows = []
    for i, (p, a) in enumerate([(0, 0), (0, 3), (4, 6), (10, 7), (10, 6)]):
        rows.append((str(i), D(2024, 1, 1), "Planned", float(p), None, None, "2024-Q1"))
        rows.append((str(i), D(2024, 1, 1), "Actual", None, float(a), None, "2024-Q1"))
    got = {r.HCP_ID: r for r in calls.quarterly_attainment(calls_df(spark, rows)).collect()}
    assert [got[str(i)].call_attainment_pct for i in range(5)] == [0.0, 100.0, 150.0, 70.0, 60.0]
    assert [got[str(i)].flag_below_70pct for i in range(5)] == [False, False, False, False, True]


def test_negative_actual_over_zero_plan(spark):
    c = calls_df(spark, [("1", D(2024, 1, 1), "Actual", None, -1.0, None, "2024-Q1")])
    assert calls.quarterly_attainment(c).first().call_attainment_pct == 0.0
    cov = calls.call_coverage(c, D(2023, 1, 1))
    assert cov.first().Call_Coverage_12m == 0.0
    assert cov.select(scoring.call_score_col()).first()[0] is None


def test_null_keys_are_not_matched(spark):
    c = calls_df(spark, [("1", D(2024, 1, 1), "Planned", 2.0, None, None, None),
                         ("1", D(2024, 1, 1), "Actual", None, 1.0, None, None),
                         ("1", D(2024, 1, 1), "Cancelled", 5.0, None, None, "2024-Q1")])
    got = calls.quarterly_attainment(c).collect()
    assert sorted((r.Planned_Calls_Quarter, r.Actual_Calls_Quarter) for r in got) == [(0.0, 1.0), (2.0, 0.0)]


@pytest.mark.parametrize("counts,scores", [([0, 1, 2, 3, 4, 9], [0, 40, 60, 80, 100, 100])])
def test_kol_score_map(spark, counts, scores):
    df = spark.createDataFrame([(c,) for c in counts], "KOL_Count_24m bigint")
    assert [r[0] for r in df.select(scoring.kol_score_col(PersonaConfig())).collect()] == scores


@pytest.mark.parametrize("totals,cuts,scores", [
    ([10.0, 20.0, 30.0, 40.0, 50.0], [10.0, 20.0, 30.0, 40.0], [40, 60, 80, 100, 100]),
    ([0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0], [100, 100, 100]),
])
def test_exact_cuts_ties_go_up(spark, totals, cuts, scores):
    cfg = PersonaConfig(exact_cuts=True)
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(totals)], "HCP_ID string, Total_Our_Sales_24m double")
    got = scoring.resolve_cuts(df, cfg)
    assert got == cuts
    assert [r[0] for r in df.orderBy("HCP_ID").select(scoring.sales_score_col(got, cfg)).collect()] == scores


def brute_cut(values, p):
    s = sorted(values)
    return s[max(math.ceil(round(p * len(s), 9)), 1) - 1]


@pytest.mark.parametrize("seed,n,parts", [(1, 1, 1), (2, 7, 3), (3, 500, 8), (4, 2000, 13)])
def test_exact_cuts_match_sorted_positions_under_any_partitioning(spark, seed, n, parts):
    rnd = random.Random(seed)
    values = [float(rnd.choice([0, 0, 0, rnd.randint(1, 50)])) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
    probs = (0.2, 0.4, 0.6, 0.8)
    got = {r.percentile: r.cut_point for r in exact_cut_points(df, "v", probs, num_partitions=parts).collect()}
    assert got == {p: brute_cut(values, p) for p in probs}


def test_grouped_exact_cuts(spark):
    rows = [("a", float(v)) for v in range(1, 11)] + [("b", float(v)) for v in (5, 5, 7)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.percentile): r.cut_point for r in exact_cut_points(df, "v", (0.5,), ["g"]).collect()}
    assert got == {("a", 0.5): 5.0, ("b", 0.5): 5.0}


def test_approx_cuts_within_one_percent_rank(spark):
    rnd = random.Random(7)
    values = [rnd.random() * 1000 for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    s = sorted(values)
    n = len(s)
    for r in approx_cut_points(df, "v", (0.2, 0.4, 0.6, 0.8), 100).collect():
        positions = [i + 1 for i, x in enumerate(s) if x == r.cut_point]
        assert positions and min(abs(k - r.percentile * n) for k in positions) <= 0.01 * n


BOUNDARIES = [
    (100, 100.0, 100.0, 100, 179, "Unknown"),
    (80, 60.0, 80.0, 60, 180, "High Performer"),
    (80, 60.0, 80.0, 60, None, "High Performer"),
    (60, 40.0, 50.0, 40, 400, "Growth Potential"),
    (60, 79.0, 79.0, 60, 400, "Growth Potential"),
    (60, 79.5, 60.0, 40, 400, "Unknown"),
    (60, 50.0, 60.0, 80, 400, "Unknown"),
    (40, 30.0, 90.0, 100, 400, "At Risk"),
    (40, 30.1, 90.0, 100, 400, "Unknown"),
    (20, 0.0, 0.0, 0, 400, "At Risk"),
]


@pytest.mark.parametrize("row", BOUNDARIES)
def test_persona_boundaries(spark, row):
    cfg = PersonaConfig()
    df = spark.createDataFrame([row[:5]], "Sales_Score int, Email_Engagement_Score double, "
                               "Call_Attainment_Score double, KOL_Score int, tenure_days int")
    df = df.withColumn("low_flags_sum", scoring.low_flags_col(cfg))
    assert df.select(scoring.persona_col(cfg)).first()[0] == row[5]


def test_swapped_rules_reach_low_engagement_stable(spark):
    df = spark.createDataFrame([(20, 0.0, 0.0, 0, 400, 4)], "Sales_Score int, Email_Engagement_Score double, "
                               "Call_Attainment_Score double, KOL_Score int, tenure_days int, low_flags_sum int")
    assert df.select(first_match(SWAPPED_RULES, "Unknown")).first()[0] == "Low Engagement Stable"


def test_unknown_keys_move_as_of_but_are_not_scored(spark):
    from engagekit.plans.persona import run_personas
    from engagekit.sources.tables import Feeds
    r = roster_df(spark, [("1", "N", None, None, None, "Permanent", "Terminated", D(2020, 1, 1))])
    s = sales_df(spark, [("zz", D(2024, 3, 4), 5.0, 1.0, None)])
    feeds = Feeds(r, s, email_df(spark, []), calls_df(spark, []), kol_df(spark, []))
    run = run_personas(feeds, PersonaConfig(exact_cuts=True))
    rows = run.table.collect()
    assert run.windows.as_of == D(2024, 3, 4)
    assert [(x.HCP_ID, x.Total_Our_Sales_24m, x.Status) for x in rows] == [("1", 0.0, "Terminated")]
    assert resolve_windows(s, kol_df(spark, []), PersonaConfig()).start_calls == D(2023, 3, 4)
    assert kol.kol_features(kol_df(spark, []), D(2020, 1, 1)).count() == 0


def test_persona_transitions_match_brute_force(spark):
    from engagekit.plans.backfill import persona_transitions
    rows = [("1", D(2024, 1, 31), "At Risk"), ("1", D(2024, 2, 29), "Unknown"), ("1", D(2024, 3, 31), "Unknown"),
            ("2", D(2024, 1, 31), "At Risk"), ("2", D(2024, 3, 31), "At Risk"),
            ("3", D(2024, 2, 29), "High Performer"), ("3", D(2024, 3, 31), "At Risk")]
    hist = spark.createDataFrame(rows, "HCP_ID string, as_of_date date, persona string")
    got = {(r.from_date, r.to_date, r.from_persona, r.to_persona): r.hcp_count
           for r in persona_transitions(hist).collect()}
    want = {}
    by_key = {(h, d): p for h, d, p in rows}
    for h, d, p in rows:
        nxt = D(d.year + (d.month == 12), d.month % 12 + 1, 1)
        nxt = D(nxt.year + (nxt.month == 12), nxt.month % 12 + 1, 1) - dt.timedelta(days=1)
        if (h, nxt) in by_key:
            k = (d, nxt, p, by_key[(h, nxt)])
            want[k] = want.get(k, 0) + 1
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 40).map(float)), min_size=1, max_size=80),
       parts=st.integers(1, 9), groups=st.integers(1, 3))
def test_exact_cuts_match_brute_force_for_any_input(spark, values, parts, groups):
    rows = [(f"g{i % groups}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    probs = (0.2, 0.4, 0.6, 0.8)
    got = {(r.g, r.percentile): r.cut_point
           for r in exact_cut_points(df, "v", probs, ["g"], num_partitions=parts).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        present = [v for k, v in rows if k == g and v is not None]
        if present:
            want.update({(g, p): brute_cut(present, p) for p in probs})
    assert got == want
