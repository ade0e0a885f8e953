"""Planned versus actual sales-rep calls.

Plans and actuals share one table, told apart by an exact Record_Type of
'Planned' or 'Actual'; other types (case or blank variants included) count
nowhere. Both sides come from one conditional aggregate instead of two
filtered aggregates and a full outer join: one scan and one shuffle.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions import below_target, guarded_ratio, trailing

PLANNED, ACTUAL = "Planned", "Actual"


def plan_vs_actual(calls: DataFrame, keys: Sequence[str], planned_name: str, actual_name: str,
                   start: datetime.date | None = None,
                   end: datetime.date | None = None) -> DataFrame:
    """Sum Planned_Calls over 'Planned' rows and Actual_Calls over 'Actual' rows per key.

    Null amounts count as 0 and repeated rows count each time. A key with only
    one side gets 0 for the other. Where any key is null the two sides are not
    matched: such rows are grouped separately by record type, as an outer join
    on a null key would leave them.
    """
    rt = F.col("Record_Type")
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    side = F.when(any_null, rt).alias("_side")
    window = trailing("Date", start, end) if start is not None or end is not None else F.lit(True)
    src = calls.where(rt.isin(PLANNED, ACTUAL) & window)
    agg = src.groupBy(*keys, side).agg(
        F.sum(F.when(rt == PLANNED, F.coalesce(F.col("Planned_Calls"), F.lit(0.0)))).alias(planned_name),
        F.sum(F.when(rt == ACTUAL, F.coalesce(F.col("Actual_Calls"), F.lit(0.0)))).alias(actual_name),
    )
    return agg.select(
        *keys,
        F.coalesce(F.col(planned_name), F.lit(0.0)).alias(planned_name),
        F.coalesce(F.col(actual_name), F.lit(0.0)).alias(actual_name),
    )


def quarterly_attainment(calls: DataFrame) -> DataFrame:
    """Per (HCP_ID, stored Quarter label): totals, attainment percent, below-70% flag.

    All history; the Quarter label is taken as stored, never derived from Date.
    """
    q = plan_vs_actual(calls, ["HCP_ID", "Quarter"], "Planned_Calls_Quarter", "Actual_Calls_Quarter")
    return q.select(
        "HCP_ID", "Quarter", "Planned_Calls_Quarter", "Actual_Calls_Quarter",
        guarded_ratio("Actual_Calls_Quarter", "Planned_Calls_Quarter", 100.0).alias("call_attainment_pct"),
        below_target("Actual_Calls_Quarter", "Planned_Calls_Quarter", 0.7).alias("flag_below_70pct"),
    )


def call_coverage(calls: DataFrame, start: datetime.date, end: datetime.date | None = None) -> DataFrame:
    """Per HCP: planned and actual calls dated in the window and actual/planned as a fraction."""
    c = plan_vs_actual(calls, ["HCP_ID"], "Planned_Calls_12m", "Actual_Calls_12m", start, end)
    return c.withColumn("Call_Coverage_12m", guarded_ratio("Actual_Calls_12m", "Planned_Calls_12m", 1.0))
