"""Contacts with HCPs (email opens, rep calls, KOL events): their runs, and the sales around them."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.sources.tables import Feeds

#: Kinds of contact in the order in which those of one day count, a sale coming last.
CONTACTS = ("email_open", "kol_event", "rep_call")
START, SALE, NONE = "start", "sale", "none"


def _contact_rows(feeds: Feeds) -> dict[str, DataFrame]:
    """(HCP_ID, day) of opened emails, actual calls and KOL events, repeats included."""
    opened = F.to_date(F.to_utc_timestamp("event_date", F.current_timezone()))
    return {
        "email_open": feeds.emails.where("activity_status = 'Opened'").select("HCP_ID", opened.alias("day")),
        "rep_call": feeds.calls.where("Record_Type = 'Actual'").select("HCP_ID", F.col("Date").alias("day")),
        "kol_event": feeds.kol.select("HCP_ID", F.col("Event_Date").alias("day")),
    }


def touches(feeds: Feeds) -> DataFrame:
    """Distinct (touch_type, HCP_ID, day) of opened emails, actual calls and KOL events."""
    first, *others = [rows.select(F.lit(kind).alias("touch_type"), "HCP_ID", "day")
                      for kind, rows in _contact_rows(feeds).items()]
    for rows in others:
        first = first.union(rows)
    return first.dropna().distinct()


def contact_days(feeds: Feeds) -> DataFrame:
    """Per HCP and day with contacts or sales: whether there was each kind of contact, and own-brand sales ``sold``.

    All feeds meet in one aggregate of narrow rows, so a task holds a single table of sums.
    """
    def shaped(rows: DataFrame, kind: str | None, sold: Column) -> DataFrame:
        return rows.select("HCP_ID", "day", *[F.lit(kind == c).alias(c) for c in CONTACTS], sold.alias("sold"))

    days = shaped(feeds.sales.withColumn("day", F.col("Week_Start")), None, F.col("Our_Brand_Sales").cast("double"))
    for kind, rows in _contact_rows(feeds).items():
        days = days.union(shaped(rows, kind, F.lit(None).cast("double")))
    return (days.dropna(subset=["HCP_ID", "day"]).groupBy("HCP_ID", "day")
            .agg(*[F.bool_or(c).alias(c) for c in CONTACTS], F.sum("sold").alias("sold")))


def sales_response(feeds: Feeds, first_week: datetime.date | None, last_week: datetime.date | None,
                   days: int = 28) -> DataFrame:
    """Per touch_type and month: mean sales of the ``days`` before a touch and from it on.

    Only touches whose two periods lie between the first and last sales week count.
    Sales and touches become one row per HCP and day first, so the window over an
    HCP's days is bounded by the calendar, however busy the HCP is.
    """
    inside = ((F.date_sub("day", days) >= F.lit(first_week).cast("date"))
              & (F.date_add("day", days - 1) <= F.lit(last_week).cast("date")))
    by_day = contact_days(feeds).withColumn("number", F.unix_date("day"))
    around = Window.partitionBy("HCP_ID").orderBy("number")

    def total(start: int, end: int):
        return F.coalesce(F.sum("sold").over(around.rangeBetween(start, end)), F.lit(0.0))

    kinds = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in CONTACTS]))
    return (by_day.select("HCP_ID", "day", *CONTACTS, total(-days, -1).alias("before"), total(0, days - 1).alias("after"))
            .where(inside)
            .select("HCP_ID", "before", "after", F.trunc("day", "month").alias("touch_month"),
                    F.explode(kinds).alias("touch_type"))
            .groupBy("touch_type", "touch_month")
            .agg(F.count("*").alias("touches"), F.count_distinct("HCP_ID").alias("hcps"),
                 F.avg("before").alias("avg_sales_before"), F.avg("after").alias("avg_sales_after"))
            .withColumn("response_ratio", F.when(F.col("avg_sales_before") > 0,
                                                 F.col("avg_sales_after") / F.col("avg_sales_before"))))


def bursts(feeds: Feeds, days: int = 28) -> DataFrame:
    """Per HCP, the runs of contacts without a pause of more than ``days``, with counts by kind.

    Contacts become one row per HCP and day first, so an HCP's window is bounded by the calendar.
    """
    by_day = touches(feeds).groupBy("HCP_ID", "day").agg(*[
        F.count_if(F.col("touch_type") == kind).alias(kind) for kind in CONTACTS])
    order = Window.partitionBy("HCP_ID").orderBy("day")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(order)) > days, F.lit(True))
    return (by_day.withColumn("begins", begins)
            .withColumn("burst", F.count_if("begins").over(order)).groupBy("HCP_ID", "burst")
            .agg(F.min("day").alias("burst_start"), F.max("day").alias("burst_end"), F.sum("email_open").alias("email_opens"),
                 F.sum("rep_call").alias("rep_calls"), F.sum("kol_event").alias("kol_events")).drop("burst"))


def path_steps(feeds: Feeds) -> DataFrame:
    """(from_state, to_state, steps, amount): how often one contact or sale follows another.

    A path leads from the start over an HCP's contacts since its previous sale to the next
    sale, or to none. ``amount`` adds up the sales that such steps end in.
    """
    happened = F.array_compact(F.array(*[F.when(F.col(c), F.struct(F.lit(n).alias("rank"), F.lit(c).alias("touch_type"),
                                                                  F.lit(None).cast("double").alias("amount")))
                                         for n, c in enumerate(CONTACTS)],
                                       F.when(F.col("sold") > 0, F.struct(F.lit(len(CONTACTS)).alias("rank"), F.lit(SALE).alias("touch_type"),
                                                                          F.col("sold").alias("amount")))))
    rank = F.col("rank")
    order = Window.partitionBy("HCP_ID").orderBy("day", rank)
    state, before, after = F.col("touch_type"), F.lag("touch_type", 1, SALE).over(order), F.lead("touch_type", 1, NONE).over(order)
    moves = (contact_days(feeds).select("HCP_ID", "day", F.inline(happened))
             .select(state.alias("state"), "amount", before.alias("before"), after.alias("after")))
    # Every contact and sale is reached from what comes before it; a last contact also leads to none.
    reached = F.struct(F.when(F.col("before") == SALE, START).otherwise(F.col("before")).alias("from_state"),
                       F.col("state").alias("to_state"), "amount")
    lost = F.struct(F.col("state").alias("from_state"), F.lit(NONE).alias("to_state"), F.lit(None).cast("double").alias("amount"))
    steps = F.when((F.col("state") != SALE) & (F.col("after") == NONE), F.array(reached, lost)).otherwise(F.array(reached))
    return (moves.where(f"not (state = '{SALE}' and before = '{SALE}')").select(F.inline(steps))
            .groupBy("from_state", "to_state").agg(F.count("*").alias("steps"), F.sum("amount").alias("amount")))


def sale_chance(chances: np.ndarray, start: int, sale: int, removed: int | None = None) -> float:
    """The chance to get from ``start`` to ``sale`` by steps with the given chances, if ``removed`` leads nowhere."""
    inner = [i for i in range(len(chances)) if i not in (sale, removed)]
    within = chances[np.ix_(inner, inner)]
    return float(np.linalg.solve(np.eye(len(inner)) - within, chances[inner, sale])[inner.index(start)])


def attribution(feeds: Feeds) -> DataFrame:
    """(touch_type, touches, removal_effect, credit_share, credited_sales) by a chain of contacts.

    The removal effect of a kind is the part of all sales that would be missed if every path
    ended where this kind comes. Only the counts of steps between five states reach the driver.
    """
    steps = [row.asDict() for row in path_steps(feeds).collect()]
    states = [START, *CONTACTS, SALE, NONE]
    counts = np.zeros((len(states), len(states)))
    for step in steps:
        counts[states.index(step["from_state"]), states.index(step["to_state"])] = step["steps"]
    chances = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    number = {kind: int(counts[:, states.index(kind)].sum()) for kind in CONTACTS}
    start, sale = states.index(START), states.index(SALE)
    whole = sale_chance(chances, start, sale)
    effects = {kind: 1 - sale_chance(chances, start, sale, states.index(kind)) / whole if whole else None
               for kind in CONTACTS if number[kind]}
    amount = sum(step["amount"] or 0.0 for step in steps if step["to_state"] == SALE)
    total = sum(filter(None, effects.values()))
    rows = [(kind, number[kind], effect, effect / total if total else None, effect / total * amount if total else None)
            for kind, effect in effects.items()]
    return feeds.sales.sparkSession.createDataFrame(
        rows, "touch_type string, touches long, removal_effect double, credit_share double, credited_sales double")
