"""Audits and small reports on made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StructField, StructType

from engagekit.operators import audit, emails, kol, roster, sales
from engagekit.sources.schemas import EMAIL_SCHEMA, KOL_SCHEMA, ROSTER_SCHEMA, SALES_SCHEMA

D = dt.date


def nullable(schema: StructType) -> StructType:
    """The schema as Spark reads it from files, where any column may hold nulls."""
    return StructType([StructField(f.name, f.dataType) for f in schema.fields])


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def events(spark):
    return spark.createDataFrame([
        ("1", "T1", at(1), "Delivered", "A"), ("1", "T1", at(2), "Opened", "A"), ("1", "T1", at(2), "Opened", "A"),
        ("1", "T2", None, "Opened", "A"), ("2", "T3", at(5), "opened", None), ("3", "T4", None, "Opened", None)], EMAIL_SCHEMA)


def test_last_open_takes_exact_status_and_keeps_undated_openers(spark):
    found = emails.last_open(events(spark)).selectExpr("HCP_ID", "cast(Last_Email_Open as date)")
    assert sorted(map(tuple, found.collect())) == [("1", D(2024, 3, 2)), ("3", None)]


def test_campaign_funnel_counts_repeats(spark):
    got = emails.campaign_funnel(events(spark))
    assert rows(got, "campaign_id", "Sent", "Delivered", "Opened", "transactions", "event_rows", "open_rate") == [
        ("A", 0, 1, 3, 2, 4, 300.0), (None, 0, 0, 1, 2, 2, 100.0)]


def test_event_attendance(spark):
    seen = [("1", "E", None, D(2024, 1, 2), None, None), ("1", "E", None, D(2024, 1, 3), None, None),
            ("9", "E", None, None, None, None), (None, "E", None, D(2024, 1, 1), None, None), ("9", "F", None, None, None, None)]
    got = kol.event_attendance(spark.createDataFrame(seen, nullable(KOL_SCHEMA)), spark.createDataFrame([("1",)], "HCP_ID string"))
    assert rows(got, "Event_ID", "attendance_rows", "distinct_hcps", "roster_hcps", "first_event_date", "last_event_date") == [
        ("E", 4, 2, 1, D(2024, 1, 1), D(2024, 1, 3)), ("F", 1, 1, 0, None, None)]


def test_orphans_and_row_counts(spark):
    facts = spark.createDataFrame([("1",), ("8",), ("8",), ("9",), (None,)], "HCP_ID string")
    keys, none = spark.createDataFrame([("1",), ("2",)], "HCP_ID string"), facts.limit(0)
    assert rows(audit.orphans({"facts": facts, "none": none}, keys), "*") == [("facts", 5, 1, 3, 2), ("none", 0, 0, 0, 0)]
    assert rows(audit.row_counts({"facts": facts, "none": none}), "*") == [("facts", 5), ("none", 0)]


def test_roster_conflicts(spark):
    people = [("1", "Ann", None, None, None, "permanent", "Active", D(2020, 1, 1)), ("1", "Ann", None, None, None, "PERMANENT", None, D(2020, 1, 1)),
              ("2", "Bo", None, None, None, None, None, None), ("2", "Bo", None, None, None, None, None, None),
              ("3", "Cy", None, None, None, None, None, None)]
    assert rows(roster.roster_conflict_audit(spark.createDataFrame(people, ROSTER_SCHEMA)), "*") == [
        ("1", 2, 2, True, False, False, False), ("2", 2, 1, False, False, False, False)]


def test_duplicate_weeks_and_skeleton(spark):
    sold = [("1", D(2024, 1, 1), 2.0, None, None), ("1", D(2024, 1, 1), 2.0, None, None), ("1", D(2024, 1, 1), 3.0, None, None),
            ("1", D(2024, 1, 8), 1.0, None, None), (None, None, None, None, None), (None, None, None, None, None)]
    assert rows(sales.duplicate_weeks(spark.createDataFrame(sold, nullable(SALES_SCHEMA))), "*") == [
        ("1", D(2024, 1, 1), 3, 2, 7.0), (None, None, 2, 1, None)]
    active = spark.createDataFrame([("1", None), ("2", D(2024, 1, 5))], "HCP_ID string, Join_Date date")
    assert rows(sales.week_skeleton(active, D(2024, 1, 1), D(2024, 1, 10)), "HCP_ID", "Week_Start") == [
        (key, day) for key in "12" for day in (D(2024, 1, 1), D(2024, 1, 8))]


def test_preview_takes_the_first_keys(spark):
    table = spark.createDataFrame([("b",), ("a",), ("10",), ("9",)], "k string")
    assert [r.k for r in audit.preview(table, 3, "k").collect()] == ["10", "9", "a"]
