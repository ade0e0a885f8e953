"""Email status events: dedup, per-transaction audit, status counts and engagement.

One HCP can hold a tenth of all email rows, so nothing here groups raw rows by
HCP alone without map-side partial aggregation first.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions import guarded_ratio, missing_step, utc_midnight
from engagekit.sources.schemas import EMAIL_COLUMNS

FUNNEL = ("Sent", "Delivered", "Opened")


def dedup_events(emails: DataFrame) -> DataFrame:
    """Distinct email events: rows equal in all five columns (null equal to null) once.

    Near copies that differ anywhere (seconds apart, other case, a trailing
    blank) all stay. The shuffle hashes all five columns, so a heavy HCP is
    spread over many tasks.
    """
    return emails.select(*EMAIL_COLUMNS).dropDuplicates()


def merge_resends(emails: DataFrame, key: Sequence[str]) -> DataFrame:
    """One whole event for each combination of the ``key`` columns (null equal to null).

    The earliest event stays, one without a time only if no other exists; further ties
    go to the smallest remaining values, so merging again changes nothing.
    """
    rest = [c for c in EMAIL_COLUMNS if c not in key]
    if not rest:
        return dedup_events(emails)
    order = F.struct(F.col("event_date").isNull().alias("undated"), *sorted(rest, key=lambda c: c != "event_date"))
    return (emails.groupBy(*key).agg(F.min(order).alias("first"))
            .select(*[F.col(c) if c in key else F.col("first")[c].alias(c) for c in EMAIL_COLUMNS]))


def transaction_audit(emails: DataFrame) -> DataFrame:
    """Per (HCP_ID, transaction_id): sorted status set, first/last event, count, anomaly flag.

    Exact duplicates count once. Both steps aggregate before they shuffle: the
    dedup combines copies map-side and hashes all five columns, and the rollup
    ships one partial row per transaction and task (its status set is bounded
    by the distinct statuses). So even a transaction, or a group of copies,
    holding a third of all rows never lands whole in one task.
    """
    rolled = dedup_events(emails).groupBy("HCP_ID", "transaction_id").agg(
        F.array_sort(F.collect_set("activity_status")).alias("statuses"),
        F.min("event_date").alias("first_event"),
        F.max("event_date").alias("last_event"),
        F.count(F.lit(1)).alias("events_count"),
    )
    return rolled.withColumn("opened_but_not_delivered",
                             missing_step("statuses", "Opened", "Delivered"))


def event_window(start: datetime.date | None, end: datetime.date | None = None) -> Column:
    """Events on or after midnight UTC of ``start`` and, if ``end`` is given, before
    the end of day ``end`` (UTC); null times are outside every window."""
    cond = F.col("event_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("event_date") >= utc_midnight(start))
    if end is not None:
        cond = cond & (F.col("event_date") < utc_midnight(end + datetime.timedelta(days=1)))
    return cond


def _funnel_counts(where: Column | None = None) -> list[Column]:
    out = []
    for status in FUNNEL:
        cond = F.col("activity_status") == status
        if where is not None:
            cond = cond & where
        out.append(F.count_if(cond).alias(status))
    return out


def status_counts(emails: DataFrame, start: datetime.date | None,
                  end: datetime.date | None = None) -> DataFrame:
    """Per HCP with at least one event in the window: raw Sent, Delivered and Opened counts.

    Status matching is exact ('opened' and 'Opened ' count nowhere);
    duplicates count each time. The window filter is a literal, so it reaches
    the Parquet scan.
    """
    return (emails.where(event_window(start, end))
            .groupBy("HCP_ID").agg(*_funnel_counts()))


def with_engagement_score(counts: DataFrame) -> DataFrame:
    """Add Email_Engagement_Score = (100 * Opened) / Delivered, uncapped."""
    return counts.withColumn("Email_Engagement_Score", guarded_ratio("Opened", "Delivered", 100.0))


def engagement(emails: DataFrame, start: datetime.date | None,
               end: datetime.date | None = None, dedup: bool = False) -> DataFrame:
    """Per-HCP windowed status counts and engagement score, optionally over distinct events."""
    src = emails.where(event_window(start, end))
    if dedup:
        src = dedup_events(src)
    return with_engagement_score(src.groupBy("HCP_ID").agg(*_funnel_counts()))


def last_open(emails: DataFrame, status: str = "Opened") -> DataFrame:
    """Per HCP with an exactly-'Opened' row: the latest non-null event time, all history."""
    return (emails.where(F.col("activity_status") == status)
            .groupBy("HCP_ID").agg(F.max("event_date").alias("Last_Email_Open")))


def email_feature_block(emails: DataFrame, start: datetime.date | None,
                        end: datetime.date | None = None, dedup: bool = False) -> DataFrame:
    """Engagement score and last open from one pass over the email feed.

    The window sits inside the counts because the last open spans all history
    (or up to ``end`` for a historical run), so one scan serves both features.
    With ``dedup`` the counts run over distinct events; duplicates never change
    a maximum, so the last open is the same either way.
    """
    in_window = event_window(start, end)
    opened = F.col("activity_status") == "Opened"
    # Rows outside the window that are not opens feed no feature: drop them
    # before any shuffle.
    relevant = in_window | opened
    if end is not None:
        relevant = relevant & event_window(None, end)
    src = emails.select(*EMAIL_COLUMNS).where(relevant)
    if dedup:
        src = dedup_events(src)
    agg = src.groupBy("HCP_ID").agg(
        *_funnel_counts(in_window),
        F.max(F.when(F.col("activity_status") == "Opened", F.col("event_date"))).alias("Last_Email_Open"),
    )
    return with_engagement_score(agg).select("HCP_ID", "Email_Engagement_Score", "Last_Email_Open")


def campaign_funnel(emails: DataFrame) -> DataFrame:
    """Per campaign (null as its own value): raw funnel counts, distinct transactions, open rate.

    Counts are exact-status and duplicates count, as in the engagement score;
    open_rate is (100 * Opened) / Delivered with the same zero rules.
    """
    agg = emails.groupBy("campaign_id").agg(
        *_funnel_counts(),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count(F.lit(1)).alias("event_rows"))
    return agg.withColumn("open_rate", guarded_ratio("Opened", "Delivered", 100.0))
