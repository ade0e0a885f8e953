"""The run's as-of date and the starts of its trailing windows.

The as-of date is the later of the last sales week and the last KOL event,
over all rows (unknown and null keys included); emails and calls do not move
it. With no sales date at all it is the current date.
"""

from __future__ import annotations

import calendar
import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def months_before(day: datetime.date, months: int) -> datetime.date:
    """``day`` minus whole calendar months, clamped to the target month's last day.

    Matches Spark's ``add_months`` (2024-02-29 minus 24 months is 2022-02-28).
    """
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return datetime.date(year, month + 1, min(day.day, last))


def as_of_frame(sales: DataFrame, kol: DataFrame, sales_months: int = 24,
                call_months: int = 12) -> DataFrame:
    """One row: as_of_date, start_24m, start_12m, computed in Spark.

    Each input contributes one global maximum; the two one-row aggregates are
    combined with a union, not a join.
    """
    maxima = (sales.select(F.col("Week_Start").alias("sales_day"), F.lit(None).cast("date").alias("kol_day"))
              .unionByName(kol.select(F.lit(None).cast("date").alias("sales_day"),
                                      F.col("Event_Date").alias("kol_day")))
              .agg(F.max("sales_day").alias("s"), F.max("kol_day").alias("k")))
    as_of = F.when(F.col("s").isNull(), F.current_date()).otherwise(F.greatest("s", "k"))
    return maxima.select(as_of.alias("as_of_date")).select(
        "as_of_date",
        F.add_months("as_of_date", -sales_months).alias("start_24m"),
        F.add_months("as_of_date", -call_months).alias("start_12m"),
    )


@dataclass(frozen=True)
class Windows:
    """Resolved run dates. ``end`` is set only for runs capped at the as-of date."""

    as_of: datetime.date
    start_sales: datetime.date
    start_email: datetime.date
    start_kol: datetime.date
    start_calls: datetime.date
    end: datetime.date | None = None


def resolve_windows(sales: DataFrame, kol: DataFrame, config) -> Windows:
    """Fix the run's dates as literals so window filters reach the Parquet scans.

    Without an override this runs one global max per feed (a single tiny row
    reaches the driver).
    """
    as_of = config.as_of
    if as_of is None:
        as_of = as_of_frame(sales, kol).first()["as_of_date"]
    return Windows(
        as_of=as_of,
        start_sales=months_before(as_of, config.sales_months),
        start_email=months_before(as_of, config.email_months),
        start_kol=months_before(as_of, config.kol_months),
        start_calls=months_before(as_of, config.call_months),
        end=as_of if config.cap_at_as_of else None,
    )
