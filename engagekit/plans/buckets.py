"""Per-HCP daily activity buckets: the compact, mergeable state behind
incremental persona refreshes and monthly persona history.

One row per (HCP_ID, day) -- null keys kept, since unknown and null keys
still move the as-of date -- holding exactly what the persona scores read:

  sales_rows, our_sum        sales rows of that week start and the sum of own-brand sales
  delivered, opened          email events with that exact status on that UTC day
  kol_rows                   KOL attendances on that day
  planned, actual            call sums of exact 'Planned' / 'Actual' rows dated that day

Every measure is a count or a sum, so buckets merge by addition, and every
window of the persona job starts and ends on a day boundary (emails at
midnight UTC), so windowed features are sums over whole buckets.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.config import PersonaConfig
from engagekit.functions import trailing, utc_midnight
from engagekit.operators.asof import months_before
from engagekit.operators.calls import ACTUAL, PLANNED
from engagekit.operators.quantiles import exact_cut_points
from engagekit.operators.scoring import score_features
from engagekit.plans.features import fill_defaults
from engagekit.operators.sales import exact_total
from engagekit.session import reliable_checkpoint
from engagekit.sources.tables import Feeds

MEASURES = ["sales_rows", "our_sum", "delivered", "opened", "kol_rows", "planned", "actual"]
BUCKET_KEYS = ["HCP_ID", "day"]


def _shape(df: DataFrame, **cols) -> DataFrame:
    return df.select("HCP_ID", "day", *[(cols[m] if m in cols else F.lit(None)).cast(
        "double" if m in ("our_sum", "planned", "actual") else "bigint").alias(m) for m in MEASURES])


def window_edges(dates: Sequence[datetime.date], config: PersonaConfig) -> list[datetime.date]:
    """First days of the periods into which the windows of all ``dates`` cut the calendar."""
    months = (config.sales_months, config.email_months, config.kol_months, config.call_months)
    return sorted({months_before(d, m) for d in dates for m in months}
                  | {d + datetime.timedelta(days=1) for d in dates})


def daily_buckets(feeds: Feeds, since: datetime.date | None = None, until: datetime.date | None = None,
                  edges: Sequence[datetime.date] = ()) -> DataFrame:
    """Fold the four activity feeds into daily buckets (one shuffle, partial aggregation first).

    ``since`` / ``until`` keep only days in that range (inclusive); they are
    literal filters on each feed's date, so they reach the Parquet scans. A
    history run passes its widest window; a live table, which must also find
    the as-of date, passes neither. With ``edges`` (see ``window_edges``) all days of
    a period share one bucket, dated on its first day: every window holds whole periods.
    """
    def dated(df: DataFrame, col: str) -> DataFrame:
        return df.where(trailing(col, since, until))

    sales = dated(feeds.sales, "Week_Start").withColumn("day", F.col("Week_Start"))
    email_day = F.to_date(F.to_utc_timestamp(F.col("event_date"), F.current_timezone()))
    emails = feeds.emails.where(F.col("event_date").isNotNull()
                                & F.col("activity_status").isin("Delivered", "Opened"))
    if since is not None:
        emails = emails.where(F.col("event_date") >= utc_midnight(since))
    if until is not None:
        emails = emails.where(F.col("event_date") < utc_midnight(until + datetime.timedelta(days=1)))
    emails = emails.withColumn("day", email_day)
    kol = dated(feeds.kol, "Event_Date").withColumn("day", F.col("Event_Date"))
    rt = F.col("Record_Type")
    calls = dated(feeds.calls.where(rt.isin(PLANNED, ACTUAL)), "Date").withColumn("day", F.col("Date"))
    parts = [
        _shape(sales, sales_rows=F.lit(1), our_sum=F.col("Our_Brand_Sales")),
        _shape(emails, delivered=(F.col("activity_status") == "Delivered").cast("int"),
               opened=(F.col("activity_status") == "Opened").cast("int")),
        _shape(kol, kol_rows=F.lit(1)),
        _shape(calls, planned=F.when(rt == PLANNED, F.coalesce(F.col("Planned_Calls"), F.lit(0.0))),
               actual=F.when(rt == ACTUAL, F.coalesce(F.col("Actual_Calls"), F.lit(0.0)))),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    if edges:
        day = F.col("day")
        period = F.when(F.lit(False), day)
        for edge in sorted(edges, reverse=True):
            period = period.when(day >= F.lit(edge), F.lit(edge))
        stacked = stacked.withColumn("day", period.otherwise(day))
    return merge_buckets(stacked)


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """Add up bucket rows that share (HCP_ID, day)."""
    return buckets.groupBy(*BUCKET_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def as_of_from_buckets(buckets: DataFrame) -> datetime.date:
    """Later of the last sales day and the last KOL day; today when there is no sales day."""
    s, k = F.col("s"), F.col("k")
    return (buckets.agg(F.max(F.when(F.col("sales_rows") > 0, F.col("day"))).alias("s"),
                        F.max(F.when(F.col("kol_rows") > 0, F.col("day"))).alias("k"))
            .select(F.when(s.isNull(), F.current_date()).otherwise(F.greatest(s, k)).alias("d"))
            .first()["d"])


def widest_start(dates: Sequence[datetime.date], config: PersonaConfig) -> datetime.date:
    """Earliest day any window of any of ``dates`` can reach."""
    return min(months_before(d, m) for d in dates
               for m in (config.sales_months, config.email_months, config.kol_months, config.call_months))


def score_as_of(buckets: DataFrame, canonical: DataFrame, dates: Sequence[datetime.date],
                config: PersonaConfig, capped: bool) -> DataFrame:
    """Persona rows for every as-of date in ``dates``, with exact cut points per date.

    A bucket joins every as-of date whose widest window holds it (the
    candidate dates are a short literal list, so this is an ``explode``, not a
    join); per-feed windows are then conditions inside the sums. With
    ``capped`` each window also ends at its as-of date (history); without,
    windows are open-ended (the live table).
    """
    targets = []
    for d in dates:
        targets.append(F.struct(
            F.lit(d).alias("as_of_date"),
            F.lit(months_before(d, config.sales_months)).alias("s_sales"),
            F.lit(months_before(d, config.email_months)).alias("s_email"),
            F.lit(months_before(d, config.kol_months)).alias("s_kol"),
            F.lit(months_before(d, config.call_months)).alias("s_calls"),
            F.lit(d if capped else datetime.date(9999, 12, 31)).alias("end")))
    widest = widest_start(dates, config)
    day = F.col("day")
    hits = F.filter(F.array(*targets), lambda t: (day >= F.least(t["s_sales"], t["s_email"], t["s_kol"],
                                                                 t["s_calls"])) & (day <= t["end"]))
    fanned = (buckets.where(F.col("HCP_ID").isNotNull() & (day >= F.lit(widest)))
              .select("HCP_ID", "day", *MEASURES, F.explode(hits).alias("t")))

    def within(start_field):
        return (day >= F.col("t")[start_field]) & (day <= F.col("t")["end"])

    per_date = fanned.groupBy(F.col("t")["as_of_date"].alias("as_of_date"), "HCP_ID").agg(
        exact_total(F.when(within("s_sales"), F.col("our_sum"))).alias("Total_Our_Sales_24m"),
        F.sum(F.when(within("s_email"), F.col("delivered"))).alias("Delivered"),
        F.sum(F.when(within("s_email"), F.col("opened"))).alias("Opened"),
        F.sum(F.when(within("s_kol"), F.col("kol_rows"))).alias("KOL_Count_24m"),
        F.sum(F.when(within("s_calls"), F.col("planned"))).alias("Planned_Calls_12m"),
        F.sum(F.when(within("s_calls"), F.col("actual"))).alias("Actual_Calls_12m"))
    roster = canonical.select("HCP_ID", "Name", "Specialty", "Status", "Join_Date",
                              F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of_date"))
    feats = roster.join(per_date, ["as_of_date", "HCP_ID"], "left")
    feats = fill_defaults(feats, {"Total_Our_Sales_24m": 0.0, "Delivered": 0, "Opened": 0,
                                  "KOL_Count_24m": 0, "Planned_Calls_12m": 0.0, "Actual_Calls_12m": 0.0})
    delivered, opened = F.col("Delivered"), F.col("Opened")
    feats = feats.withColumn("Email_Engagement_Score", F.when(delivered == 0, F.when(
        opened > 0, F.lit(100.0)).otherwise(F.lit(0.0))).otherwise(F.lit(100.0) * opened / delivered))
    feats = reliable_checkpoint(feats)

    cuts = exact_cut_points(feats, "Total_Our_Sales_24m", config.cut_probabilities, ["as_of_date"])
    pivot = cuts.groupBy("as_of_date").agg(*[
        F.max(F.when(F.col("percentile") == float(p), F.col("cut_point"))).alias(f"_c{i}")
        for i, p in enumerate(config.cut_probabilities)])
    # One row per as-of date: bounded by the requested dates.
    with_cuts = feats.join(F.broadcast(pivot), "as_of_date", "left")
    cut_cols = [F.coalesce(F.col(f"_c{i}"), F.lit(0.0)) for i in range(len(config.cut_probabilities))]
    scored = score_features(with_cuts, cut_cols, F.col("as_of_date"), config)
    return scored
