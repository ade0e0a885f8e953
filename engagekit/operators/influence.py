"""Influence of HCPs who meet at KOL events, from their own sales and those of their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.session import reliable_checkpoint

#: The search ends when no influence changes by more than this part in a step; what is missing is less.
PRECISION = 1e-4


def influence(attendances: DataFrame, own_sales: DataFrame, damping: float = 0.85) -> DataFrame:
    """(HCP_ID, events, own_sales, influence) for each HCP of the distinct pairs (HCP_ID, Event_ID).

    An HCP keeps ``1 - damping`` of its own sales. The rest of what it has, it brings in
    equal parts to its events, where all who attend share alike. Influences are what stays
    the same when this goes on for ever, and add up to all own sales. ``damping`` lies
    between 0 and 1.

    Each step moves one mean per event and one sum per HCP, never a pair of attendees. The
    steps are those of Chebyshev's iteration, which needs a third as many as plain repetition
    because the eigenvalues of the problem are known to lie between ``1 - damping`` and 1.
    """
    pairs = reliable_checkpoint(attendances.select("HCP_ID", "Event_ID"), "attendances")
    hcps = pairs.groupBy("HCP_ID").agg(F.count("*").alias("events")).join(own_sales, "HCP_ID", "left").select(
        "HCP_ID", "events", F.greatest(F.coalesce("own_sales", F.lit(0.0)), F.lit(0.0)).alias("own_sales"))
    state = reliable_checkpoint(hcps.select(
        "*", F.col("own_sales").alias("influence"), F.lit(0.0).alias("step")), "influence")
    middle, half = 1 - damping / 2, damping / 2  # of the range of eigenvalues
    keep, take, ratio = 0.0, 1 / middle, half / middle
    while True:
        given = pairs.join(state.select("HCP_ID", (F.col("influence") / F.col("events")).alias("part")), "HCP_ID")
        shared = pairs.join(given.groupBy("Event_ID").agg(F.avg("part").alias("mean")), "Event_ID")
        received = shared.groupBy("HCP_ID").agg(F.sum("mean").alias("received"))
        missing = (1 - damping) * F.col("own_sales") + damping * F.col("received") - F.col("influence")
        step = keep * F.col("step") + take * missing
        state = reliable_checkpoint(state.join(received, "HCP_ID").select(
            "HCP_ID", "events", "own_sales", (F.col("influence") + step).alias("influence"), step.alias("step")), "influence")
        change = state.where("influence <> 0").agg(F.max(F.abs(F.col("step") / F.col("influence")))).first()[0]
        if (change or 0) <= PRECISION:
            return state.drop("step")
        following = 1 / (2 * middle / half - ratio)
        keep, take, ratio = following * ratio, 2 * following / half, following
