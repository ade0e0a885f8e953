"""Landed-line parsing and validation against a plain-Python reading of the same rules."""

from __future__ import annotations

import calendar
import datetime
import re

import pandas as pd
import pytest

from engagekit.sources import landing
from engagekit.sources.schemas import FEED_SCHEMAS
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?")


def split_fields(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(f: str):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1].replace('""', '"')
    return f or None


def real_date(y, m, d):
    y, m, d = int(y), int(m), int(d)
    if not (1 <= m <= 12) or not (1 <= d <= calendar.monthrange(y, m)[1]):
        return None
    return datetime.date(y, m, d)


def typed(text, kind):
    if text is None:
        return None
    if kind == "date":
        m = DATE.fullmatch(text)
        return real_date(*m.groups()) if m else None
    if kind == "timestamp":
        m = TS.fullmatch(text)
        if not m:
            return None
        day = real_date(*m.groups()[:3])
        h, mi, s = int(m.group(4)), int(m.group(5)), int(m.group(6))
        if day is None or h > 23 or mi > 59 or s > 59:
            return None
        frac = int(round(float("0" + (m.group(7) or ".0")) * 1e6))
        return datetime.datetime(day.year, day.month, day.day, h, mi, s) + datetime.timedelta(microseconds=frac)
    if kind in ("double", "float"):
        return float(text) if NUMBER.fullmatch(text) else None
    return text


def kinds(feed):
    return [f.dataType.simpleString() for f in FEED_SCHEMAS[feed].fields]


def expected_rows(lines: pd.DataFrame, feed: str):
    header = ",".join(f.name for f in FEED_SCHEMAS[feed].fields)
    out = []
    for r in lines.itertuples(index=False):
        if not r.file_name.startswith(feed + "_") or r.line_no == 1 or r.line.strip(" ") == "" or r.line == header:
            continue
        vals = [unquote(f) for f in split_fields(r.line)]
        vals += [None] * (len(kinds(feed)) - len(vals))
        row = [typed(v, k) for v, k in zip(vals, kinds(feed))]
        out.append((r.file_name, r.line_no, *row))
    return out


def expected_validation(lines: pd.DataFrame):
    out = []
    for r in lines.itertuples(index=False):
        feed = r.file_name.rsplit("_", 1)[0]
        if r.line_no == 1 or r.line.strip(" ") == "":
            continue
        if feed in FEED_SCHEMAS and r.line == ",".join(f.name for f in FEED_SCHEMAS[feed].fields):
            continue
        raw = split_fields(r.line)
        vals = [unquote(f) for f in raw]
        reason = None
        if feed not in FEED_SCHEMAS or len(raw) != len(FEED_SCHEMAS[feed].fields):
            reason = "field_count"
        elif vals[0] is None:
            reason = "missing_key"
        elif any(v is not None and k != "string" and typed(v, k) is None
                 for v, k in zip(vals, kinds(feed))):
            reason = "bad_value"
        out.append((r.file_name, r.line_no, feed, len(raw), reason is None, reason))
    return out


# Made-up landed lines covering the parsing rules.
EDGE_LINES = [
    ("sales_weekly_0000009.csv", 1, "HCP,Week,Ours,Theirs,Channel"),
    ("sales_weekly_0000009.csv", 2, '1100000001,2024-01-01,"1,200",5,"Retail, ""Main"""'),
    ("sales_weekly_0000009.csv", 3, "1100000002,2024-02-30,N/A,NaN,Field"),
    ("sales_weekly_0000009.csv", 4, "1100000003,2024/01/08,1,200,Field"),
    ("sales_weekly_0000009.csv", 5, "HCP_ID,Week_Start,Our_Brand_Sales,Competitor_Brand_Sales,Channel"),
    ("sales_weekly_0000009.csv", 6, "   "),
    ("sales_weekly_0000009.csv", 7, ",2024-01-15,-3.5,+2,"),
    ("sales_weekly_0000009.csv", 8, "1100000004,2024-01-22"),
    ("email_activity_0000009.csv", 2, "1,T1,2024-01-01 10:00:00,Sent,C1"),
    ("email_activity_0000009.csv", 3, "1,T1,2024-01-01T10:00:00,Sent,C1"),
    ("email_activity_0000009.csv", 4, "1,T1,2024-01-01 10:00:00Z,Sent,C1"),
    ("email_activity_0000009.csv", 5, "1,T1,2024-01-01 10:00:00.123456,Opened ,C1"),
    ("email_activity_0000009.csv", 6, "1,T1,2024-01-01,Sent,C1"),
    ("calls_0000009.csv", 2, " 7,2024-01-01,Planned,1.5,,x,2024-Q1,extra"),
    ("kol_events_0000009.csv", 2, '9,EV-1,"Web, ""inar""",2024-12-31,"T",V'),
    ("kol_events_0000009.csv", 3, "7,EV-2,Webinar,2024-01-01," + "x," * 5000 + "end"),
    ("calls_0000009.csv", 3, '5,2024-01-01,Actual,,2,"open quote, never closed,Q'),
    ("calls_0000009.csv", 4, ',,'),
    ("calls_0000009.csv", 5, 'a"b,c"d,2024-01-01,Actual,,1,x,Q'),
]


@pytest.fixture(scope="module")
def odd_lines():
    return pd.read_parquet(data_dir() / "odd" / "landing_lines.parquet")


@pytest.fixture(scope="module")
def all_lines(odd_lines):
    edge = pd.DataFrame(EDGE_LINES, columns=["file_name", "line_no", "line"])
    return pd.concat([odd_lines, edge], ignore_index=True)


@pytest.mark.parametrize("feed", list(FEED_SCHEMAS))
def test_parse_matches_rules(spark, all_lines, feed):
    df = spark.createDataFrame(all_lines, "file_name string, line_no bigint, line string")
    got = spark_rows(landing.parse_feed(df, feed))
    want = (expected_rows(all_lines, feed), got[1])
    assert_same(got, want)


def test_validation_matches_rules(spark, all_lines):
    df = spark.createDataFrame(all_lines, "file_name string, line_no bigint, line string")
    got = spark_rows(landing.validate(df).drop("line"))
    want = (expected_validation(all_lines), got[1])
    assert_same(got, want)


def test_edge_values(spark):
    df = spark.createDataFrame(pd.DataFrame(EDGE_LINES, columns=["file_name", "line_no", "line"]),
                               "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in landing.parse_feed(df, "sales_weekly").collect()}
    assert 1 not in rows and 5 not in rows and 6 not in rows
    assert rows[2]["Our_Brand_Sales"] is None and rows[2]["Channel"] == 'Retail, "Main"'
    assert rows[3]["Week_Start"] is None and rows[3]["Our_Brand_Sales"] is None
    assert rows[4]["Our_Brand_Sales"] == 1.0 and rows[4]["Competitor_Brand_Sales"] == 200.0
    assert rows[7]["HCP_ID"] is None and rows[7]["Our_Brand_Sales"] == -3.5
    assert rows[8]["Our_Brand_Sales"] is None
    ev = {r["line_no"]: r["event_date"] for r in landing.parse_feed(df, "email_activity").collect()}
    assert ev[2] is not None and ev[3] is None and ev[4] is None and ev[6] is None


def test_route_once_writes_typed_quarantine_and_counts(spark, all_lines, tmp_path):
    from engagekit.streaming import landing_ingest
    df = spark.createDataFrame(all_lines, "file_name string, line_no bigint, line string")
    out = str(tmp_path / "routed")
    landing_ingest.route_once(df, out)
    landing_ingest.route_once(df, out)  # a re-run replaces its own output
    checked = landing.validate(df)
    n_valid = checked.where("valid").count()
    n_bad = checked.where("NOT valid").count()
    typed = sum(landing_ingest.read_typed(spark, out, f).count() for f in FEED_SCHEMAS)
    assert typed == n_valid and landing_ingest.read_quarantine(spark, out).count() == n_bad
    counts = landing_ingest.read_file_counts(spark, out).groupBy().sum().first()
    assert (counts[0], counts[1]) == (n_valid, n_bad)


def test_personas_from_landed_lines_ignore_bad_ones(spark, tmp_path):
    from engagekit.plans import jobs
    lines = {
        "hcp_demographics_1.csv": ["header", "1,Ann,,,Onc,Permanent,Active,2020-01-01", "2,Bo,,,Onc,Permanent,Active,2020-13-01"],
        "sales_weekly_1.csv": ["header", "1,2024-01-01,5,1,Field", "1,2024-01-08,7,1,Field", "1,2025-01-06,x,1,Field"],
        "email_activity_1.csv": ["header", "1,T,2024-01-02 10:00:00,Delivered,C", "1,T,2024-01-02 11:00:00,Opened,C"],
    }
    rows = [(name, i, line) for name, of_file in lines.items() for i, line in enumerate(of_file, 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "landing_lines.parquet"))
    got = jobs.persona_from_landed_files(spark, str(tmp_path)).collect()
    assert [(r.HCP_ID, r.Total_Our_Sales_24m, r.Email_Engagement_Score, r.tenure_days) for r in got] == [("1", 12.0, 100.0, 1468)]
