"""Stored sketches that answer later questions without another look at the rows.

One summary per month of how sales are spread, and one per campaign of whom it reached.
Summaries merge, so any range of months and any two campaigns can be asked about.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a quantile sketch; the error of a rank is about 0.15% of all rows, after merging as well.
QUANTILE_SIZE = 2000
#: Size of an audience sketch as a power of two. Up to as many HCPs are counted exactly; beyond,
#: the standard error is 0.6%.
AUDIENCE_BITS = 15


def monthly_sales(sales: DataFrame) -> DataFrame:
    """(month, sketch): how the own-brand sales of each month's rows are spread."""
    return (sales.where(F.col("Week_Start").isNotNull() & F.col("Our_Brand_Sales").isNotNull())
            .groupBy(F.trunc("Week_Start", "month").alias("month"))
            .agg(F.kll_sketch_agg_double("Our_Brand_Sales", QUANTILE_SIZE).alias("sketch")))


def rolling_quantiles(summaries: DataFrame, months: Sequence[int], probabilities: Sequence[float]) -> DataFrame:
    """(end_month, months, sales_rows, q20, ...) for each range of ``months`` that the summaries cover.

    Ranges end with every month from the first to the last summary and start no earlier than
    the first. Those without rows have null quantiles.
    """
    first, last = F.min("month").alias("first"), F.max("month").alias("last")
    starts = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    ranges = (summaries.agg(first, last).where("first is not null").select("first", starts.alias("end_month"))
              .select("*", F.explode(F.array(*map(F.lit, months))).alias("months"))
              .where(F.add_months("end_month", 1 - F.col("months")) >= F.col("first"))
              .select("end_month", "months", F.explode(F.sequence(
                  F.add_months("end_month", 1 - F.col("months")), "end_month", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    merged = (ranges.join(summaries, "month", "left").groupBy("end_month", "months")
              .agg(F.kll_merge_agg_double("sketch").alias("sketch")))
    rows = F.coalesce(F.kll_sketch_get_n_double("sketch"), F.lit(0))
    return merged.select("end_month", "months", rows.alias("sales_rows"), *[
        F.when(rows > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(float(p)))).alias(f"q{100 * p:.0f}")
        for p in probabilities])


def campaign_audiences(emails: DataFrame) -> DataFrame:
    """(campaign_id, events, sketch): the number of rows of each campaign and the HCPs that it reached."""
    return (emails.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
            .agg(F.count("*").alias("events"), F.theta_sketch_agg("HCP_ID", AUDIENCE_BITS).alias("sketch")))


def largest_campaign(audiences: DataFrame) -> str | None:
    """The campaign with the most rows, on a tie the smallest."""
    row = audiences.orderBy(F.desc("events"), "campaign_id").first()
    return row and row["campaign_id"]


def audience_overlap(audiences: DataFrame, campaign: str | None) -> DataFrame:
    """(campaign_id, audience, shared_hcps): how many HCPs each other campaign shares with ``campaign``."""
    row = audiences.where(F.col("campaign_id") == F.lit(campaign)).first()
    own = F.lit(bytes(row["sketch"]) if row else None).cast("binary")
    return audiences.where(F.col("campaign_id") != F.lit(campaign)).select(
        "campaign_id", F.theta_sketch_estimate("sketch").alias("audience"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", own)).alias("shared_hcps"))
