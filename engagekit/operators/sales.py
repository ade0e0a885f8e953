"""Weekly sales: trailing-window features, the weekly calendar and gap filling.

The calendar starts at the earliest sales week, whatever its weekday, and steps
7 days to the latest. Its bounds are two global aggregates resolved once; every
HCP's weeks are then generated next to its own row with ``sequence``, so the
dense series needs no cross join and no broadcast of anything that grows with
the data.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions import in_tenure, title_case, trailing

SALES_COLUMNS = ["HCP_ID", "Week_Start", "Our_Brand_Sales", "Competitor_Brand_Sales", "Channel"]
CHANNELS = ["Field", "Digital", "Retail", "Hospital Pharmacy"]


def exact_total(amount) -> Column:
    """A sum without the noise of adding in another order, so equal totals are equal numbers."""
    return F.round(F.sum(amount), 6)


def sales_features(sales: DataFrame, start: datetime.date,
                   end: datetime.date | None = None) -> DataFrame:
    """Per HCP (null as its own key): totals, mean, sample deviation and last week in the window.

    Raw rows count, repeats and corrections included; the mean and deviation
    run over rows with a non-null amount, not over calendar weeks.
    """
    return sales.where(trailing("Week_Start", start, end)).groupBy("HCP_ID").agg(
        exact_total("Our_Brand_Sales").alias("Total_Our_Sales_24m"),
        F.sum("Competitor_Brand_Sales").alias("Total_Competitor_Sales_24m"),
        F.avg("Our_Brand_Sales").alias("Avg_Weekly_Our_Sales_24m"),
        F.stddev_samp("Our_Brand_Sales").alias("Sales_Volatility_24m"),
        F.max("Week_Start").alias("Last_Sale_Date"),
    )


def channel_mix(sales: DataFrame, start: datetime.date) -> DataFrame:
    """Per HCP (null as its own key): own-brand sales since ``start`` by channel, in any letter case.

    Channels that aren't in ``CHANNELS``, null among them, add up under Other.
    """
    channel, amount = title_case("Channel"), F.coalesce("Our_Brand_Sales", F.lit(0.0))
    known = F.coalesce(channel.isin(CHANNELS), F.lit(False))
    split = {name: channel == name for name in CHANNELS} | {"Other": ~known}
    return sales.where(trailing("Week_Start", start)).groupBy("HCP_ID").agg(*[
        exact_total(F.when(rows, amount).otherwise(0.0)).alias(f"{name.replace(' ', '_')}_Sales_24m")
        for name, rows in split.items()])


def territory_share(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Own-brand share per State, Specialty and quarter, with the previous quarter's share.

    An HCP whose roster rows disagree counts under the smallest value of each column;
    sales of HCPs that the roster lacks count under null. Sales are added up per HCP
    and quarter before they meet the roster.
    """
    territory = roster.groupBy("HCP_ID").agg(F.min(F.upper("State")).alias("State"),
                                             F.min(title_case("Specialty")).alias("Specialty"))
    number = F.year("Week_Start") * 4 + F.quarter("Week_Start") - 1
    ours, theirs = (F.coalesce(c, F.lit(0.0)) for c in ("Our_Brand_Sales", "Competitor_Brand_Sales"))
    per_hcp = (sales.where(F.col("Week_Start").isNotNull()).groupBy("HCP_ID", number.alias("number"))
               .agg(F.sum(ours).alias("ours"), F.sum(theirs).alias("theirs")))
    total = F.col("our_sales") + F.col("competitor_sales")
    shares = (per_hcp.join(territory, "HCP_ID", "left").groupBy("State", "Specialty", "number")
              .agg(exact_total("ours").alias("our_sales"), exact_total("theirs").alias("competitor_sales"))
              .withColumn("our_share", F.when(total > 0, F.col("our_sales") / total)))
    # A window holds one row for each quarter.
    before = Window.partitionBy("State", "Specialty").orderBy("number").rangeBetween(-1, -1)
    return shares.select(
        "State", "Specialty",
        F.format_string("%04d-Q%d", F.floor(F.col("number") / 4), F.col("number") % 4 + 1).alias("quarter"),
        "our_sales", "competitor_sales", "our_share", F.max("our_share").over(before).alias("previous_share"))


def week_bounds(sales: DataFrame) -> tuple[datetime.date | None, datetime.date | None]:
    """Earliest and latest non-null Week_Start over all rows (one tiny global aggregate)."""
    row = sales.agg(F.min("Week_Start").alias("lo"), F.max("Week_Start").alias("hi")).first()
    return row["lo"], row["hi"]


def _weeks(lo: datetime.date | None, hi: datetime.date | None) -> Column:
    return F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 7 DAYS"))


def week_calendar(spark: SparkSession, lo: datetime.date | None,
                  hi: datetime.date | None) -> DataFrame:
    """Dates from ``lo`` in 7-day steps up to ``hi`` (included only if on a step); empty if unbounded."""
    if lo is None or hi is None:
        return spark.createDataFrame([], "Week_Start date")
    n = (hi - lo).days // 7 + 1
    return spark.range(n).select(F.date_add(F.lit(lo), (F.col("id") * 7).cast("int")).alias("Week_Start"))


def week_skeleton(active: DataFrame, lo: datetime.date | None, hi: datetime.date | None) -> DataFrame:
    """Every active HCP paired with every calendar week, weeks before joining included."""
    if lo is None or hi is None:
        return active.select("HCP_ID", "Join_Date", F.lit(None).cast("date").alias("Week_Start")).limit(0)
    return active.select("HCP_ID", "Join_Date", F.explode(_weeks(lo, hi)).alias("Week_Start"))


def on_grid(lo: datetime.date) -> Column:
    """Week_Start is a whole number of weeks after ``lo``."""
    return F.pmod(F.datediff(F.col("Week_Start"), F.lit(lo)), F.lit(7)) == 0


def gap_filled(active: DataFrame, sales: DataFrame, lo: datetime.date | None,
               hi: datetime.date | None) -> DataFrame:
    """Dense weekly series: every active HCP and calendar week, with its sales rows.

    Same rows as the skeleton left-joined to sales on (HCP_ID, Week_Start),
    built skew-safely in two parts:
      * weeks with sales: on-grid sales rows inner-joined to the active HCPs
        (an inner join lets adaptive execution split a hot HCP on either side);
      * weeks without sales: each HCP's set of weeks with sales (at most one
        entry per calendar week, whatever the row count) joins its roster row,
        and the missing weeks are generated after the join, so the dense
        skeleton is never shuffled. Each gives one zero row with Channel null.
    Several sales rows in a week give several rows; off-grid rows, unknown or
    inactive HCPs and null keys do not appear.
    """
    cols = ["HCP_ID", "Week_Start", "Join_Date", "Our_Brand_Sales", "Competitor_Brand_Sales",
            "Channel", "in_tenure"]
    if lo is None or hi is None:
        return active.select("HCP_ID", F.lit(None).cast("date").alias("Week_Start"), "Join_Date",
                             F.lit(0.0).alias("Our_Brand_Sales"), F.lit(0.0).alias("Competitor_Brand_Sales"),
                             F.lit(None).cast("string").alias("Channel"),
                             F.lit(False).alias("in_tenure")).limit(0)
    facts = sales.select(*SALES_COLUMNS).where(
        F.col("HCP_ID").isNotNull() & F.col("Week_Start").isNotNull() & on_grid(lo))
    with_sales = facts.join(active, "HCP_ID").select(
        "HCP_ID", "Week_Start", "Join_Date",
        F.coalesce(F.col("Our_Brand_Sales"), F.lit(0.0)).alias("Our_Brand_Sales"),
        F.coalesce(F.col("Competitor_Brand_Sales"), F.lit(0.0)).alias("Competitor_Brand_Sales"),
        "Channel")
    have = facts.groupBy("HCP_ID").agg(F.collect_set("Week_Start").alias("_have"))
    have_weeks = F.coalesce(F.col("_have"), F.array().cast("array<date>"))
    missing = F.array_except(_weeks(lo, hi), have_weeks)
    without_sales = active.join(have, "HCP_ID", "left").select(
        "HCP_ID", F.explode(missing).alias("Week_Start"), "Join_Date", F.lit(0.0).alias("Our_Brand_Sales"),
        F.lit(0.0).alias("Competitor_Brand_Sales"), F.lit(None).cast("string").alias("Channel"))
    return (with_sales.unionByName(without_sales)
            .withColumn("in_tenure", in_tenure("Week_Start", "Join_Date")).select(*cols))


def unusual_weeks(active: DataFrame, sales: DataFrame, lo: datetime.date | None, hi: datetime.date | None,
                  start: datetime.date, deviations: float) -> DataFrame:
    """Weeks since ``start`` and since joining whose sales lie far from the HCP's mean.

    Far is more than ``deviations`` times the HCP's volatility. Weeks without sales count as
    zero. ``sales`` is read for the weekly series, for the weeks that it has and for the
    features, each by HCP_ID, so a copy partitioned by that key is moved no more.
    """
    weeks = (gap_filled(active, sales, lo, hi).where(F.col("in_tenure") & trailing("Week_Start", start))
             .groupBy("HCP_ID", "Week_Start").agg(exact_total("Our_Brand_Sales").alias("week_sales")))
    usual = sales_features(sales, start).select(
        "HCP_ID", F.col("Avg_Weekly_Our_Sales_24m").alias("usual_sales"), F.col("Sales_Volatility_24m").alias("volatility"))
    away = (F.col("week_sales") - F.col("usual_sales")) / F.col("volatility")
    return (weeks.join(usual, "HCP_ID").where("volatility > 0").withColumn("deviations", away)
            .where(F.abs("deviations") > deviations))


def gap_weeks_per_hcp(active: DataFrame, sales: DataFrame, lo: datetime.date | None,
                      hi: datetime.date | None) -> DataFrame:
    """Per active HCP: calendar weeks since joining, those with sales rows, and the gaps.

    Weeks in tenure follow from the join date by arithmetic; weeks with sales
    come from distinct on-grid (HCP, week) pairs. No dense series is built.
    """
    if lo is None or hi is None:
        return active.select("HCP_ID", *[F.lit(0).cast("bigint").alias(c) for c in
                                         ("weeks_in_tenure", "weeks_with_sales", "gap_weeks")])
    n_weeks = (hi - lo).days // 7 + 1
    first_idx = F.greatest(F.lit(0), F.ceil(F.datediff(F.col("Join_Date"), F.lit(lo)) / F.lit(7)))
    in_tenure_weeks = F.when(F.col("Join_Date").isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.lit(n_weeks) - first_idx)).cast("bigint")
    pairs = (sales.where(F.col("HCP_ID").isNotNull() & F.col("Week_Start").isNotNull() & on_grid(lo))
             .select("HCP_ID", "Week_Start").distinct())
    hits = (active.join(pairs, "HCP_ID")
            .where(F.col("Week_Start") >= F.col("Join_Date"))
            .groupBy("HCP_ID").agg(F.count(F.lit(1)).alias("weeks_with_sales")))
    out = active.join(hits, "HCP_ID", "left").select(
        "HCP_ID", in_tenure_weeks.alias("weeks_in_tenure"),
        F.coalesce(F.col("weeks_with_sales"), F.lit(0)).cast("bigint").alias("weeks_with_sales"))
    return out.withColumn("gap_weeks", F.col("weeks_in_tenure") - F.col("weeks_with_sales"))


def duplicate_weeks(sales: DataFrame) -> DataFrame:
    """(HCP_ID, Week_Start) pairs, nulls as values, holding two or more sales rows."""
    return (sales.groupBy("HCP_ID", "Week_Start").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*[F.col(c) for c in SALES_COLUMNS])).alias("distinct_rows"),
        F.sum("Our_Brand_Sales").alias("Our_Brand_Sales_total"))
        .where(F.col("row_count") >= 2))


def off_grid_rows(sales: DataFrame, lo: datetime.date | None) -> DataFrame:
    """Sales rows whose Week_Start is not a whole number of weeks after the first sales week."""
    if lo is None:
        return sales.select(*SALES_COLUMNS, F.lit(None).cast("int").alias("days_off")).limit(0)
    days_off = F.pmod(F.datediff(F.col("Week_Start"), F.lit(lo)), F.lit(7))
    return (sales.where(F.col("Week_Start").isNotNull())
            .select(*SALES_COLUMNS, days_off.cast("int").alias("days_off"))
            .where(F.col("days_off") != 0))
