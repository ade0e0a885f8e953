"""End to end on five HCPs made up for the test, with every expected value worked out by hand.

The last sales week, 2024-05-06, is later than the last KOL event and so is the as-of
date; the windows start on 2022-05-06, for calls on 2023-05-06.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import types as T

from engagekit.config import SWAPPED_RULES, PersonaConfig
from engagekit.operators import emails
from engagekit.plans.persona import run_personas
from engagekit.sources.schemas import CALLS_SCHEMA, EMAIL_SCHEMA, KOL_SCHEMA, ROSTER_SCHEMA, SALES_SCHEMA
from engagekit.sources.tables import Feeds

D = dt.date


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields]))


def feeds(spark):
    def person(key, status, joined):
        return key, f"Person {key}", "Northtown", None, "Dermatology", "Permanent", status, joined

    def mail(key, send, status, minute):
        return key, send, dt.datetime(2024, 3, 4, 8, minute, tzinfo=dt.timezone.utc), status, "spring"

    roster = [person("star", "Active", D(2010, 5, 6)), person("new", "Active", D(2024, 1, 1)),
              person("quiet", "Active", D(2022, 5, 6)), person("rising", "active", D(2020, 5, 6)),
              person("gone", "TERMINATED", D(2014, 5, 6))]
    sales = [("star", D(2024, 5, 6), 300.5, 20.0, "Field"), ("star", D(2023, 7, 3), 200.25, None, None),
             ("star", D(2022, 5, 2), 999.0, 1.0, "Field"),  # four days before the window
             ("new", D(2024, 2, 5), 120.0, 3.0, "Retail"), ("quiet", D(2022, 5, 9), 40.5, 9.0, "Digital"),
             ("rising", D(2023, 1, 2), 4.0, 9.0, "Digital"), ("rising", D(2023, 1, 2), 6.0, 9.0, "Digital"),
             ("stranger", D(2023, 1, 2), 5000.0, 0.0, "Field")]
    mails = [*(mail("star", f"s{i}", "Delivered", i) for i in range(4)),
             *(mail("star", f"s{i}", "Opened", 10 + i) for i in range(3)),
             mail("rising", "r1", "Delivered", 1), mail("rising", "r2", "Delivered", 2),
             mail("rising", "r3", "Opened", 3)]
    calls = [("star", D(2023, 9, 1), "Planned", 4.0, None, None, "2023-Q3"),
             ("star", D(2023, 9, 2), "Actual", None, 1.0, None, "2023-Q3"),
             ("star", D(2023, 9, 9), "Actual", None, 3.0, None, "2023-Q3"),
             ("rising", D(2024, 1, 8), "Planned", 10.0, None, None, "2024-Q1"),
             ("rising", D(2024, 1, 9), "Actual", None, 6.0, None, "2024-Q1"),
             ("quiet", D(2023, 5, 5), "Actual", None, 7.0, None, "2023-Q2")]  # a day before the window
    kol = [("star", "k1", "Webinar", D(2024, 4, 20), None, None), ("star", "k2", "Webinar", D(2023, 4, 20), None, None),
           ("rising", "k1", "Webinar", D(2024, 4, 20), None, None)]
    return Feeds(frame(spark, roster, ROSTER_SCHEMA), frame(spark, sales, SALES_SCHEMA),
                 frame(spark, mails, EMAIL_SCHEMA), frame(spark, calls, CALLS_SCHEMA), frame(spark, kol, KOL_SCHEMA))


#: Totals in order are 0, 10, 40.5, 120 and 500.75; the first four are the cut points.
EXPECTED = {
    #          total  sales email   call  kol_n kol tenure low persona
    "star": (500.75, 100, 75.0, 100.0, 2, 60, 14 * 365 + 4, 0, "High Performer"),
    "new": (120.0, 100, 0.0, 0.0, 0, 0, 126, 3, "Unknown"),
    "quiet": (40.5, 80, 0.0, 0.0, 0, 0, 2 * 365 + 1, 3, "At Risk"),
    "rising": (10.0, 60, 50.0, 60.0, 1, 40, 4 * 365 + 1, 0, "Growth Potential"),
    "gone": (0.0, 40, 0.0, 0.0, 0, 0, 10 * 365 + 3, 4, "At Risk"),
}


def test_every_output_by_hand(spark):
    run = run_personas(feeds(spark), PersonaConfig(exact_cuts=True))
    assert (run.windows.as_of, run.windows.start_sales, run.windows.start_calls) == (
        D(2024, 5, 6), D(2022, 5, 6), D(2023, 5, 6))
    assert run.cuts == [0.0, 10.0, 40.5, 120.0]
    rows = {r.HCP_ID: r for r in run.scored.collect()}
    assert {key: (r.Total_Our_Sales_24m, r.Sales_Score, r.Email_Engagement_Score, r.Call_Attainment_Score,
                  r.KOL_Count_24m, r.KOL_Score, r.tenure_days, r.low_flags_sum, r.persona)
            for key, r in rows.items()} == EXPECTED
    assert (rows["gone"].Status, rows["rising"].Status) == ("Terminated", "Active")
    assert math.isclose(rows["star"].Sales_Volatility_24m, 100.25 / math.sqrt(2))


def test_low_engagement_stable_only_with_swapped_rules(spark):
    run = run_personas(feeds(spark), PersonaConfig(exact_cuts=True, rules=SWAPPED_RULES))
    changed = {r.HCP_ID: r.persona for r in run.table.collect() if r.persona != EXPECTED[r.HCP_ID][-1]}
    assert changed == {"gone": "Low Engagement Stable"}


def test_equal_totals_score_equally(spark):
    """Three parts that add up to 0.6 only roughly score like 0.6 itself."""
    base = feeds(spark)
    sales = [("star", D(2024, 5, 6), part, None, None) for part in (0.1, 0.2, 0.3)] + [
        (key, D(2024, 5, 6), 0.6, None, None) for key in ("new", "quiet", "rising", "gone")]
    run = run_personas(base.replace(sales=frame(spark, sales, SALES_SCHEMA)), PersonaConfig(exact_cuts=True))
    assert {r.Sales_Score for r in run.table.collect()} == {100}


def test_opened_without_delivered(spark):
    audit = {r.transaction_id: r for r in emails.transaction_audit(feeds(spark).emails).collect()}
    assert (audit["s0"].events_count, audit["s3"].events_count) == (2, 1)
    assert [key for key, r in audit.items() if r.opened_but_not_delivered] == ["r3"]
