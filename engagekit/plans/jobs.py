"""Batch jobs over a folder of input tables, one function per report.

Every job takes ``(spark, folder)``, where ``folder`` holds the five feeds as
Parquet tables named ``hcp_demographics``, ``sales_weekly``,
``email_activity``, ``calls`` and ``kol_events`` (plus ``landing_lines`` for
the landing jobs), and returns a lazy DataFrame. Jobs that need run dates
resolve them once (a single-row aggregate) so that the window filters are
literals the Parquet scan can use.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import SWAPPED_RULES, PersonaConfig
from engagekit.functions import trailing
from engagekit.operators import audit, calls, emails, kol, people, roster, sales, scoring, summaries, touchpoints
from engagekit.operators.asof import as_of_frame, resolve_windows
from engagekit.operators.influence import influence
from engagekit.operators.quantiles import approx_cut_points, exact_cut_points
from engagekit.operators.segments import behaviour_segments
from engagekit.operators.shifts import level_shifts
from engagekit.plans.backfill import backfill_monthly, persona_transitions, read_backfill
from engagekit.plans.features import feature_table as build_feature_table
from engagekit.plans.forecast import at_risk_forecast
from engagekit.plans.persona import persona_as_of, run_personas
from engagekit.session import reliable_checkpoint, scratch_path
from engagekit.sources.copartition import copartition
from engagekit.sources.files import publish
from engagekit.sources.landing import parse_feed
from engagekit.sources.schemas import FEED_SCHEMAS
from engagekit.streaming import landing_ingest
from engagekit.sources.tables import Feeds, load_feeds, read_table

EXACT = PersonaConfig(exact_cuts=True)

# Historical as-of date used by the as-of report when no other is given.
DEFAULT_HISTORICAL_AS_OF = datetime.date(2024, 6, 30)


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    return load_feeds(spark, folder)


# --- roster -----------------------------------------------------------------

def roster_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row with Employment_Type and Status title-cased."""
    return roster.normalize_case(_feeds(spark, folder).roster)


def roster_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """One surviving roster record per HCP."""
    return roster.canonical_roster(_feeds(spark, folder).roster)


def roster_active(spark: SparkSession, folder: str) -> DataFrame:
    """Active HCPs with their earliest join date."""
    return roster.active_entities(roster.canonical_roster(_feeds(spark, folder).roster))


def roster_conflict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """HCPs with several roster rows and which attributes disagree."""
    return roster.roster_conflict_audit(_feeds(spark, folder).roster)


def roster_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """HCP_IDs whose person is registered under others too, with nearly the same name."""
    return people.duplicate_people(_feeds(spark, folder).roster)


# --- emails -----------------------------------------------------------------

def email_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Email events with exact duplicates removed."""
    return emails.dedup_events(_feeds(spark, folder).emails)


def email_resends_merged(spark: SparkSession, folder: str,
                         key: Sequence[str] = ("HCP_ID", "transaction_id", "activity_status")) -> DataFrame:
    """Email events with one event per key, so that re-sent ones no longer count twice."""
    return emails.merge_resends(_feeds(spark, folder).emails, key)


def email_transaction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: statuses, first/last event, count and Opened-without-Delivered flag."""
    return emails.transaction_audit(_feeds(spark, folder).emails)


def email_status_counts_24m(spark: SparkSession, folder: str) -> DataFrame:
    """Per HCP: raw Sent/Delivered/Opened counts over the trailing 24 months."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    return emails.status_counts(f.emails, w.start_email)


def email_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per HCP: 24-month status counts and engagement score."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    return emails.engagement(f.emails, w.start_email)


def email_engagement_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per HCP: 24-month engagement over distinct email events."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    return emails.engagement(f.emails, w.start_email, dedup=True)


def email_last_open(spark: SparkSession, folder: str) -> DataFrame:
    """Per HCP: latest email open over all history."""
    return emails.last_open(_feeds(spark, folder).emails)


def email_campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: raw funnel counts, distinct transactions and open rate."""
    return emails.campaign_funnel(_feeds(spark, folder).emails)


def campaign_audience_overlap(spark: SparkSession, folder: str, campaign: str | None = None,
                              out_path: str | None = None) -> DataFrame:
    """HCPs that each email campaign shares with a chosen one (the largest by default), from stored summaries."""
    out = out_path or scratch_path(spark, "audiences")
    summaries.campaign_audiences(_feeds(spark, folder).emails).write.parquet(out)
    stored = spark.read.parquet(out)
    return summaries.audience_overlap(stored, campaign or summaries.largest_campaign(stored))


# --- KOL --------------------------------------------------------------------

def kol_features_24m(spark: SparkSession, folder: str) -> DataFrame:
    """Per HCP: KOL attendances and latest event date over 24 months."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    return kol.kol_features(f.kol, w.start_kol)


def kol_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster HCP: 24-month KOL count and its score."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    keys = roster.roster_keys(f.roster)
    feats = keys.join(kol.kol_features(f.kol, w.start_kol), "HCP_ID", "left").select(
        "HCP_ID", F.coalesce(F.col("KOL_Count_24m"), F.lit(0)).cast("bigint").alias("KOL_Count_24m"))
    return feats.withColumn("KOL_Score", scoring.kol_score_col(EXACT))


def kol_event_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Per KOL event: attendance rows, distinct and roster-known HCPs, date range."""
    f = _feeds(spark, folder)
    return kol.event_attendance(f.kol, roster.roster_keys(f.roster))


def kol_influence(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """KOL event attendees by their own sales and those of the peers they meet."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    attended = f.kol.where(trailing("Event_Date", w.start_kol)).select("HCP_ID", "Event_ID").dropna().distinct()
    own = sales.sales_features(f.sales, w.start_sales).select("HCP_ID", F.col("Total_Our_Sales_24m").alias("own_sales"))
    return influence(attended, own, damping)


# --- calls ------------------------------------------------------------------

def calls_quarterly_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Planned versus actual calls per HCP and stored quarter label."""
    return calls.quarterly_attainment(_feeds(spark, folder).calls)


def call_coverage_12m(spark: SparkSession, folder: str) -> DataFrame:
    """Per HCP: 12-month planned and actual calls and coverage fraction."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    return calls.call_coverage(f.calls, w.start_calls)


def call_attainment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster HCP: 12-month call totals and attainment score."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    cov = calls.call_coverage(f.calls, w.start_calls)
    joined = roster.roster_keys(f.roster).join(cov, "HCP_ID", "left").select(
        "HCP_ID",
        F.coalesce(F.col("Planned_Calls_12m"), F.lit(0.0)).alias("Planned_Calls_12m"),
        F.coalesce(F.col("Actual_Calls_12m"), F.lit(0.0)).alias("Actual_Calls_12m"))
    return joined.withColumn("Call_Attainment_Score", scoring.call_score_col())


# --- run dates and sales ----------------------------------------------------

def as_of_windows(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the as-of date and the 24- and 12-month window starts."""
    f = _feeds(spark, folder)
    return as_of_frame(f.sales, f.kol)


def week_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly calendar from the first sales week to the last, in 7-day steps."""
    lo, hi = sales.week_bounds(_feeds(spark, folder).sales)
    return sales.week_calendar(spark, lo, hi)


def week_skeleton(spark: SparkSession, folder: str) -> DataFrame:
    """Every active HCP paired with every calendar week."""
    f = _feeds(spark, folder)
    lo, hi = sales.week_bounds(f.sales)
    return sales.week_skeleton(roster.active_entities(roster.canonical_roster(f.roster)), lo, hi)


def sales_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Dense weekly sales per active HCP, zero-filled, with the in-tenure flag."""
    f = _feeds(spark, folder)
    lo, hi = sales.week_bounds(f.sales)
    return sales.gap_filled(roster.active_entities(roster.canonical_roster(f.roster)), f.sales, lo, hi)


def sales_gap_weeks_per_hcp(spark: SparkSession, folder: str) -> DataFrame:
    """Per active HCP: weeks since joining, weeks with sales and gap weeks."""
    f = _feeds(spark, folder)
    lo, hi = sales.week_bounds(f.sales)
    return sales.gap_weeks_per_hcp(roster.active_entities(roster.canonical_roster(f.roster)),
                                   f.sales, lo, hi)


def sales_duplicate_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """HCP-weeks holding several sales rows."""
    return sales.duplicate_weeks(_feeds(spark, folder).sales)


def sales_off_grid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows off the weekly calendar grid."""
    s = _feeds(spark, folder).sales
    lo, _ = sales.week_bounds(s)
    return sales.off_grid_rows(s, lo)


def sales_features_24m(spark: SparkSession, folder: str) -> DataFrame:
    """Per HCP: 24-month sales totals, mean, volatility and last week."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    return sales.sales_features(f.sales, w.start_sales)


def hcp_channel_mix_24m(spark: SparkSession, folder: str) -> DataFrame:
    """Per HCP: 24-month own-brand sales by sales channel."""
    f = _feeds(spark, folder)
    return sales.channel_mix(f.sales, resolve_windows(f.sales, f.kol, EXACT).start_sales)


def brand_share_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, specialty and quarter: own-brand share and that of the quarter before."""
    f = _feeds(spark, folder)
    return sales.territory_share(f.sales, f.roster)


def touchpoint_sales_response(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Per kind of contact and month: own-brand sales before and after the contact."""
    f = _feeds(spark, folder)
    return touchpoints.sales_response(f, *sales.week_bounds(f.sales), days)


def sales_unusual_weeks(spark: SparkSession, folder: str, deviations: float = 3.0) -> DataFrame:
    """Weeks of active HCPs whose own-brand sales lie far from their 24-month mean, gaps included."""
    f = _feeds(spark, folder)
    w = resolve_windows(f.sales, f.kol, EXACT)
    return sales.unusual_weeks(roster.active_entities(roster.canonical_roster(f.roster)), copartition(f.sales),
                               *sales.week_bounds(f.sales), w.start_sales, deviations)


def sales_level_shifts(spark: SparkSession, folder: str, shortest: int = 13) -> DataFrame:
    """Stretches of steady own-brand sales of every active HCP, and by how much they differ."""
    f = _feeds(spark, folder)
    filled = sales.gap_filled(roster.active_entities(roster.canonical_roster(f.roster)), f.sales, *sales.week_bounds(f.sales))
    weekly = (filled.where(F.col("in_tenure") | F.col("Join_Date").isNull())
              .groupBy("HCP_ID", "Week_Start").agg(sales.exact_total("Our_Brand_Sales").alias("sales")))
    return level_shifts(weekly, shortest)


def sales_rolling_quantiles(spark: SparkSession, folder: str, months: Sequence[int] = (1, 3, 12, 24),
                            out_path: str | None = None) -> DataFrame:
    """Quintile cuts of weekly own-brand sales for every range of months, from one stored summary per month."""
    out = out_path or scratch_path(spark, "monthly-sales")
    summaries.monthly_sales(_feeds(spark, folder).sales).write.parquet(out)
    return summaries.rolling_quantiles(spark.read.parquet(out), months, EXACT.cut_probabilities)


def hcp_engagement_bursts(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Per HCP: runs of email opens, rep calls and KOL events without a long pause."""
    return touchpoints.bursts(_feeds(spark, folder), days)


def contact_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Credit for own-brand sales by kind of contact, from the order in which contacts lead up to them."""
    return touchpoints.attribution(_feeds(spark, folder))


def _roster_sales_totals(f: Feeds) -> DataFrame:
    """Per distinct roster HCP: 24-month own-brand total, 0.0 when absent (materialised)."""
    w = resolve_windows(f.sales, f.kol, EXACT)
    totals = roster.roster_keys(f.roster).join(
        sales.sales_features(f.sales, w.start_sales).select("HCP_ID", "Total_Our_Sales_24m"),
        "HCP_ID", "left")
    return reliable_checkpoint(totals.select(
        "HCP_ID", F.coalesce(F.col("Total_Our_Sales_24m"), F.lit(0.0)).alias("Total_Our_Sales_24m")))


def _with_empty_default(spark: SparkSession, cuts: DataFrame, probs) -> DataFrame:
    wanted = spark.createDataFrame([(float(p),) for p in probs], "percentile double")
    return wanted.join(cuts, "percentile", "left").select(
        "percentile", F.coalesce(F.col("cut_point"), F.lit(0.0)).alias("cut_point"))


def sales_cut_points_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quintile cut points of 24-month own-brand totals over the roster."""
    totals = _roster_sales_totals(_feeds(spark, folder))
    probs = EXACT.cut_probabilities
    return _with_empty_default(spark, exact_cut_points(totals, "Total_Our_Sales_24m", probs), probs)


def sales_cut_points_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Quintile cut points within 1% rank error (Greenwald-Khanna sketch)."""
    totals = _roster_sales_totals(_feeds(spark, folder))
    cfg = PersonaConfig()
    cuts = approx_cut_points(totals, "Total_Our_Sales_24m", cfg.cut_probabilities, cfg.quantile_accuracy)
    return _with_empty_default(spark, cuts, cfg.cut_probabilities)


def sales_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster HCP: 24-month total and its quintile score (exact cuts)."""
    totals = _roster_sales_totals(_feeds(spark, folder))
    cuts = scoring.resolve_cuts(totals, EXACT)
    return totals.withColumn("Sales_Score", scoring.sales_score_col(cuts, EXACT))


# --- persona ----------------------------------------------------------------

def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster HCP: every sales, email, KOL and call feature."""
    f = _feeds(spark, folder)
    return build_feature_table(f, resolve_windows(f.sales, f.kol, EXACT), EXACT)


def tenure_low_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster HCP: tenure in days and the number of low-engagement signals."""
    return run_personas(_feeds(spark, folder), EXACT).scored.select(
        "HCP_ID", "tenure_days", "low_flags_sum")


def _published(spark: SparkSession, table: DataFrame, parquet_path: str | None, csv_path: str | None) -> DataFrame:
    """Write the table in both formats, to fresh folders by default, and read it back."""
    parquet_path = parquet_path or scratch_path(spark, "personas-parquet")
    publish(table, parquet_path, csv_path or scratch_path(spark, "personas-csv"))
    return spark.read.parquet(parquet_path)


def persona_table(spark: SparkSession, folder: str, as_of: datetime.date | None = None,
                  parquet_path: str | None = None, csv_path: str | None = None) -> DataFrame:
    """The persona table with sketch cut points (1% rank error), written as Parquet and CSV."""
    table = run_personas(_feeds(spark, folder), PersonaConfig(as_of=as_of)).table
    return _published(spark, table, parquet_path, csv_path)


def persona_table_exact_cuts(spark: SparkSession, folder: str, parquet_path: str | None = None,
                             csv_path: str | None = None) -> DataFrame:
    """The persona table with exact cut points, every value reproducible, written as Parquet and CSV."""
    return _published(spark, run_personas(_feeds(spark, folder), EXACT).table, parquet_path, csv_path)


def persona_table_dedup_emails(spark: SparkSession, folder: str) -> DataFrame:
    """The persona table with email engagement over distinct events."""
    return run_personas(_feeds(spark, folder), EXACT.with_(dedup_emails=True)).table


def persona_rules_swapped(spark: SparkSession, folder: str) -> DataFrame:
    """The persona table with Low Engagement Stable tested before At Risk."""
    return run_personas(_feeds(spark, folder), EXACT.with_(rules=SWAPPED_RULES)).table


def persona_as_of_date(spark: SparkSession, folder: str,
                       day: datetime.date = DEFAULT_HISTORICAL_AS_OF) -> DataFrame:
    """The persona table as of a past date, activity after it excluded."""
    return persona_as_of(_feeds(spark, folder), day)


def persona_summary_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Head-count per roster status and persona."""
    table = run_personas(_feeds(spark, folder), EXACT).table
    return table.groupBy("Status", "persona").agg(F.count(F.lit(1)).alias("hcp_count"))


def preview_by_key(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` persona rows by HCP_ID (code-point order)."""
    return audit.preview(run_personas(_feeds(spark, folder), EXACT).table, n, "HCP_ID")


# --- audits -----------------------------------------------------------------

def input_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five inputs, the deduplicated emails and the canonical roster."""
    f = _feeds(spark, folder)
    named = dict(f.named())
    named["email_activity_dedup"] = emails.dedup_events(f.emails)
    named["roster_canonical"] = f.roster.select("HCP_ID").distinct()
    return audit.row_counts(named)


def fact_orphans_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity feed: rows with null keys and rows whose key is not on the roster."""
    f = _feeds(spark, folder)
    return audit.orphans(
        {"sales_weekly": f.sales, "email_activity": f.emails, "calls": f.calls, "kol_events": f.kol},
        roster.roster_keys(f.roster))


def label_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values of the label columns the jobs branch on, and whether each is recognised."""
    return audit.label_profile(_feeds(spark, folder))



# --- landed CSV lines -------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def landing_roster_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed roster rows from landed roster CSV lines."""
    return parse_feed(_landing(spark, folder), "hcp_demographics")


def landing_sales_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed weekly-sales rows from landed CSV lines."""
    return parse_feed(_landing(spark, folder), "sales_weekly")


def landing_email_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed email-event rows from landed CSV lines."""
    return parse_feed(_landing(spark, folder), "email_activity")


def landing_calls_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed call rows from landed CSV lines."""
    return parse_feed(_landing(spark, folder), "calls")


def landing_kol_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed KOL attendance rows from landed CSV lines."""
    return parse_feed(_landing(spark, folder), "kol_events")


def landing_validation_quarantine(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Validate all landed lines; write typed rows, quarantine and counts per file, return the verdicts."""
    out = out_path or scratch_path(spark, "landed")
    landing_ingest.route_once(_landing(spark, folder), out)
    return landing_ingest.read_validation(spark, out)


def persona_from_landed_files(spark: SparkSession, folder: str, out_path: str | None = None,
                              parquet_path: str | None = None, csv_path: str | None = None) -> DataFrame:
    """From landed lines to personas: set bad lines aside, then publish the persona table of the others."""
    out = out_path or scratch_path(spark, "landed")
    landing_ingest.route_once(_landing(spark, folder), out)
    landed = Feeds(*[landing_ingest.read_typed(spark, out, feed).drop("file_name", "line_no")
                     for feed in FEED_SCHEMAS])
    return _published(spark, run_personas(landed, EXACT).table, parquet_path, csv_path)


def hcp_at_risk_forecast(spark: SparkSession, folder: str, months: int = 3) -> DataFrame:
    """Per roster HCP: the chance of being At Risk one quarter later, with a back-test."""
    return at_risk_forecast(_feeds(spark, folder), months)


def hcp_behaviour_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """HCPs grouped by similar scores, next to their personas, to see whether the rules match real groups."""
    return behaviour_segments(run_personas(_feeds(spark, folder), EXACT).table, k)


# --- history ----------------------------------------------------------------

HISTORY_FIRST_MONTH = datetime.date(2024, 1, 1)
HISTORY_LAST_MONTH = datetime.date(2024, 6, 1)


def persona_backfill_monthly(spark: SparkSession, folder: str,
                             first: datetime.date = HISTORY_FIRST_MONTH,
                             last: datetime.date = HISTORY_LAST_MONTH,
                             out_path: str | None = None) -> DataFrame:
    """Persona rows as of every month end from ``first`` to ``last``, one partition per month.

    Without ``out_path`` the history goes to a fresh folder under the
    session's checkpoint directory.
    """
    out = out_path or scratch_path(spark, "persona-history")
    backfill_monthly(_feeds(spark, folder), first, last, out)
    return read_backfill(spark, out)


def persona_transitions_monthly(spark: SparkSession, folder: str,
                                first: datetime.date = HISTORY_FIRST_MONTH,
                                last: datetime.date = HISTORY_LAST_MONTH) -> DataFrame:
    """Month-over-month persona moves over the monthly history."""
    return persona_transitions(persona_backfill_monthly(spark, folder, first, last))
