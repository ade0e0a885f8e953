"""Typed CSV readers and replace-whole Parquet/CSV writers.

Readers always use the declared schema (columns bind by position whatever the
header says; malformed fields become null) and never infer types. Writers
replace the target folder whole, and the expensive computation finishes into
a staging folder first, so a failed run never leaves a half-written target or
a Parquet output from one run beside a CSV output from another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from engagekit.session import reliable_checkpoint
from engagekit.sources.schemas import FEED_SCHEMAS

# Read options: keep blanks inside fields, RFC 4180 doubled quotes, UTC times.
CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}

# Write options: a header in every part file, blanks kept, microsecond UTC times.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Headered CSV files read with a declared schema, bound by position."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_roster(spark: SparkSession, path) -> DataFrame:
    """Roster CSV: HCP_ID, Name, City, State, Specialty, Employment_Type, Status, Join_Date."""
    return read_csv(spark, path, FEED_SCHEMAS["hcp_demographics"])


def read_sales(spark: SparkSession, path) -> DataFrame:
    """Weekly sales CSV: HCP_ID, Week_Start, Our_Brand_Sales, Competitor_Brand_Sales, Channel."""
    return read_csv(spark, path, FEED_SCHEMAS["sales_weekly"])


def read_emails(spark: SparkSession, path) -> DataFrame:
    """Email events CSV: HCP_ID, transaction_id, event_date (UTC), activity_status, campaign_id."""
    return read_csv(spark, path, FEED_SCHEMAS["email_activity"])


def read_calls(spark: SparkSession, path) -> DataFrame:
    """Calls CSV; empty call counts become null."""
    return read_csv(spark, path, FEED_SCHEMAS["calls"])


def read_kol_events(spark: SparkSession, path) -> DataFrame:
    """KOL attendance CSV: HCP_ID, Event_ID, Event_Type, Event_Date, Title, Venue."""
    return read_csv(spark, path, FEED_SCHEMAS["kol_events"])


def publish(df: DataFrame, parquet_path: str | None = None, csv_path: str | None = None) -> None:
    """Write ``df`` to each target folder, replacing what is there once all is written.

    Both outputs are written whole beside their targets and hold the same rows. Only
    then do they take the targets' places, by renaming. An earlier output is never
    deleted: it stays beside its target as ``<name>.replaced-<id>``, for the owner to
    remove. If a write fails, the targets keep the earlier run.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex
    staged = reliable_checkpoint(df, "publish")
    targets = [path.rstrip("/") for path in (parquet_path, csv_path) if path]
    if parquet_path:
        staged.write.parquet(f"{parquet_path.rstrip('/')}.new-{run}")
    if csv_path:
        staged.write.options(**CSV_WRITE_OPTIONS).csv(f"{csv_path.rstrip('/')}.new-{run}")
    for target in targets:
        _move(spark, target, f"{target}.replaced-{run}", missing_ok=True)
        _move(spark, f"{target}.new-{run}", target)


def _move(spark: SparkSession, source: str, target: str, missing_ok: bool = False) -> None:
    old, new = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    files = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if missing_ok and not files.exists(old):
        return
    if not files.rename(old, new):
        raise OSError(f"{source} could not be renamed to {target}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as Parquet (many part files, no partition columns)."""
    publish(df, parquet_path=path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as headered CSV part files."""
    publish(df, csv_path=path)


def write_csv_direct(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV straight to ``path`` (for inputs that are cheap to redo)."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
