"""Stored tables maintained batch by batch: canonical roster, deduplicated email
events and the live persona table.

Layouts are plain Parquet folders. Re-running a batch after a stop is always
safe: each step either writes a new version of its table or rewrites exactly the
partitions it owns, and merges with operations that are idempotent (OR, MIN,
anti-join), so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from engagekit.config import PersonaConfig
from engagekit.operators.roster import ROSTER_COLUMNS, canonical_roster
from engagekit.plans.buckets import as_of_from_buckets, daily_buckets, merge_buckets, score_as_of
from engagekit.sources.schemas import EMAIL_COLUMNS, EMAIL_SCHEMA, PERSONA_COLUMNS
from engagekit.sources.tables import Feeds

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions under ``path``, unfinished ones included, in ascending order."""
    if not _exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(root)]
    return sorted(int(name.removeprefix("version-")) for name in names if name.startswith("version-"))


def write_version(table: DataFrame, path: str) -> None:
    """Write ``table`` as the next version of the stored table at ``path``.

    Earlier versions stay as they are, for readers and for the owner to expire. A write
    that stops halfway leaves a version that no reader takes.
    """
    number = max(_versions(table.sparkSession, path), default=-1) + 1
    table.write.parquet(f"{path.rstrip('/')}/version-{number}")


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the stored table, or None before the first."""
    for number in reversed(_versions(spark, path)):
        version = f"{path.rstrip('/')}/version-{number}"
        if _exists(spark, f"{version}/_SUCCESS"):
            return spark.read.parquet(version)
    return None


# --- canonical roster -------------------------------------------------------

def merge_roster_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge a batch of raw roster rows into the stored canonical roster by HCP_ID.

    A stored canonical row is itself a valid roster row whose flags and dates
    summarise everything seen so far, so re-canonicalising it together with
    the batch rows of the same HCP gives the canonical row over all rows. The
    merge is idempotent: any-Permanent, any-Active and earliest date do not
    change when a batch is merged twice.
    """
    rows = batch.select(*ROSTER_COLUMNS)
    stored = read_current(spark, path)
    if stored is not None:
        rows = rows.unionByName(stored)
    write_version(canonical_roster(rows), path)


# --- deduplicated email events ----------------------------------------------

#: Columns of stored events, those of their folders last.
STORED_EVENTS = StructType([*EMAIL_SCHEMA.fields, StructField("event_month", DateType()), StructField("batch_id", LongType())])


def _event_month() -> Column:
    return F.trunc(F.to_date(F.to_utc_timestamp(F.col("event_date"), F.current_timezone())), "month")


def new_events(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch's distinct events that no other batch has stored at ``path``.

    Only the months present in the batch are read for the comparison (the month list is
    bounded by the calendar, not the data). One aggregate finds both copies within the
    batch and events stored before, so each event is moved once.
    """
    events = batch.select(*EMAIL_COLUMNS, F.lit(False).alias("stored"))
    if _exists(spark, path):
        months = [r["event_month"] for r in batch.select(_event_month().alias("event_month")).distinct().collect()]
        cond = F.col("event_month").isin([m for m in months if m is not None])
        if None in months:
            cond = cond | F.col("event_month").isNull()
        others = spark.read.schema(STORED_EVENTS).parquet(path).where(cond & (F.col("batch_id") != batch_id))
        events = events.union(others.select(*EMAIL_COLUMNS, F.lit(True)))
    return (events.groupBy(*EMAIL_COLUMNS).agg(F.bool_or("stored").alias("stored"))
            .where("not stored").select(*EMAIL_COLUMNS))


def append_new_events(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's distinct events not already stored, under ``batch_id``.

    Stored events are partitioned by UTC event month, then batch id. Re-running a batch
    rewrites only its own partitions and compares against every other batch, so it adds
    nothing twice.
    """
    # Other batches are read while this one is written, which touches none of their folders.
    (new_events(spark, path, batch, batch_id)
     .select("*", _event_month().alias("event_month"), F.lit(batch_id).alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_month", "batch_id").parquet(path))


def read_events(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """The stored events, or those that one batch added."""
    events = spark.read.schema(STORED_EVENTS).parquet(path)
    return (events if batch_id is None else events.where(F.col("batch_id") == batch_id)).select(*EMAIL_COLUMNS)


# --- live persona table -----------------------------------------------------

def refresh_personas(feeds_new: Feeds, roster: DataFrame, state_dir: str, table_path: str,
                     version: int, config: PersonaConfig = PersonaConfig(exact_cuts=True)) -> None:
    """Fold newly arrived activity into the bucket state, then update the persona table.

    ``state_dir/v=<version>`` is built from ``v=<version-1>`` plus the new rows
    and never modified afterwards, so an interrupted refresh resumes by
    rebuilding (or reusing) the same version: new rows are counted exactly
    once. The as-of date and cut points are global, so any row may change: the
    persona table gets a new version, without HCPs that left the roster.
    """
    spark = roster.sparkSession
    state = f"{state_dir.rstrip('/')}/v={version}"
    if not _exists(spark, f"{state}/_SUCCESS"):
        fresh = daily_buckets(feeds_new)
        if version > 0:
            fresh = merge_buckets(spark.read.parquet(f"{state_dir.rstrip('/')}/v={version - 1}")
                                  .unionByName(fresh))
        fresh.write.mode("overwrite").parquet(state)
    buckets = spark.read.parquet(state)
    as_of = config.as_of or as_of_from_buckets(buckets)
    scored = score_as_of(buckets, canonical_roster(roster), [as_of], config, capped=config.cap_at_as_of)
    write_version(scored.select(*PERSONA_COLUMNS), table_path)
