"""Key-opinion-leader (KOL) event attendance features and the per-event audit."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions import trailing


def kol_features(kol: DataFrame, start: datetime.date, end: datetime.date | None = None) -> DataFrame:
    """Per HCP: attendance rows (not distinct events) and the latest event date in the window.

    The window has no upper bound unless ``end`` is given, so events scheduled
    after the as-of date count.
    """
    return (kol.where(trailing("Event_Date", start, end)).groupBy("HCP_ID").agg(
        F.count(F.lit(1)).alias("KOL_Count_24m"),
        F.max("Event_Date").alias("Last_KOL_Event_Date")))


def event_attendance(kol: DataFrame, roster_keys: DataFrame) -> DataFrame:
    """Per Event_ID: attendance rows, distinct HCPs, distinct HCPs known to the roster, date range.

    Popular events are far larger than others, so rows are first reduced to one
    per (event, HCP) with map-side partial aggregation; only those pairs meet
    the roster keys and the final per-event rollup.
    """
    pairs = kol.groupBy("Event_ID", "HCP_ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("Event_Date").alias("lo"),
        F.max("Event_Date").alias("hi"))
    known = roster_keys.select("HCP_ID", F.lit(True).alias("_known"))
    flagged = pairs.join(known, "HCP_ID", "left")
    return flagged.groupBy("Event_ID").agg(
        F.sum("n").alias("attendance_rows"),
        F.count("HCP_ID").alias("distinct_hcps"),
        F.count_if(F.coalesce(F.col("_known"), F.lit(False))).alias("roster_hcps"),
        F.min("lo").alias("first_event_date"),
        F.max("hi").alias("last_event_date"))
