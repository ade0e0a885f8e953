"""Monthly persona history: the persona table as of every month end in a range.

All months are scored in one pass over activity buckets (see ``buckets``), never
one full scan of the raw feeds per month. The buckets span the periods between the
edges of all months' windows, so few rows are copied to several months. The output is
written with one partition per ``as_of_date``, marked once it is complete; a rerun
after a stop computes only the months without a mark.
"""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import PersonaConfig
from engagekit.operators.roster import canonical_roster
from engagekit.plans.buckets import daily_buckets, score_as_of, widest_start, window_edges
from engagekit.sources.schemas import PERSONA_COLUMNS
from engagekit.sources.tables import Feeds

EXACT = PersonaConfig(exact_cuts=True)


def month_ends(first: datetime.date, last: datetime.date) -> list[datetime.date]:
    """Last day of every calendar month from ``first``'s month to ``last``'s, inclusive."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(datetime.date(y, m, calendar.monthrange(y, m)[1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _marker(spark: SparkSession, out_path: str, day: datetime.date):
    """The file system and the file that tells that the month is complete (readers skip it)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_path.rstrip('/')}/as_of_date={day}/_COMPLETE")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _is_complete(spark: SparkSession, out_path: str, day: datetime.date) -> bool:
    files, marker = _marker(spark, out_path, day)
    return files.exists(marker)


def backfill_monthly(feeds: Feeds, first: datetime.date, last: datetime.date, out_path: str,
                     config: PersonaConfig = EXACT) -> list[datetime.date]:
    """Write persona rows for each missing month end to ``out_path``; returns the months written."""
    spark = feeds.roster.sparkSession
    wanted = month_ends(first, last)
    todo = [d for d in wanted if not _is_complete(spark, out_path, d)]
    if not todo:
        return []
    buckets = daily_buckets(feeds, since=widest_start(todo, config), until=max(todo),
                            edges=window_edges(todo, config))
    scored = score_as_of(buckets, canonical_roster(feeds.roster), todo, config, capped=True)
    (scored.select("as_of_date", *PERSONA_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of_date").parquet(out_path))
    for day in todo:
        files, marker = _marker(spark, out_path, day)
        if files.exists(marker.getParent()):  # absent for an empty roster
            files.create(marker).close()
    return todo


def read_backfill(spark: SparkSession, out_path: str) -> DataFrame:
    """The stored history: as_of_date first, then the persona columns."""
    df = spark.read.parquet(out_path)
    return df.select(F.col("as_of_date").cast("date").alias("as_of_date"), *PERSONA_COLUMNS)


def persona_transitions(history: DataFrame) -> DataFrame:
    """Per pair of consecutive month ends: how many HCPs moved from one persona to another.

    Each month's rows meet the next month's rows of the same HCP through an
    equi-join on (HCP_ID, next month end): one partner per row, never all pairs.
    """
    cur = history.select("HCP_ID", F.col("as_of_date").alias("from_date"),
                         F.col("persona").alias("from_persona"),
                         F.last_day(F.add_months("as_of_date", 1)).alias("to_date"))
    nxt = history.select("HCP_ID", F.col("as_of_date").alias("to_date"), F.col("persona").alias("to_persona"))
    moved = cur.join(nxt, ["HCP_ID", "to_date"])
    return moved.groupBy("from_date", "to_date", "from_persona", "to_persona").agg(
        F.count(F.lit(1)).alias("hcp_count"))
