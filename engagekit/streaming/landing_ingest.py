"""Ingest landed CSV drop files as they appear.

The source is a stream of landed lines (file_name, line_no, line) where each
new file arrives whole. Every micro-batch is validated and routed:

  <out>/validation/     one verdict row per data line (feed, field_count, valid, reason)
  <out>/typed/<feed>/   valid lines as typed rows of their feed
  <out>/quarantine/     invalid lines with their raw text and reason
  <out>/file_counts/    valid and quarantined line counts per file

Each output is written under ``batch_id=<n>`` and replaced if the batch is
replayed, and the stream's checkpoint records which files each batch took,
so every file is processed exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.sources.landing import line_counts, route


def batch_router(out_dir: str):
    """foreachBatch function: validate and route one micro-batch of landed lines."""
    out = out_dir.rstrip("/")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            checked, typed, quarantine = route(batch)
            part = f"batch_id={batch_id}"
            checked.write.mode("overwrite").parquet(f"{out}/validation/{part}")
            for feed, rows in typed.items():
                rows.write.mode("overwrite").parquet(f"{out}/typed/{feed}/{part}")
            quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/{part}")
            line_counts(checked).write.mode("overwrite").parquet(f"{out}/file_counts/{part}")
        finally:
            batch.unpersist()

    return ingest


def start(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery."""
    w = lines.writeStream.foreachBatch(batch_router(out_dir)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_validation(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/validation").drop("batch_id")


def read_typed(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/typed/{feed}").drop("batch_id")


def route_once(lines: DataFrame, out_dir: str, run_id: int = 0) -> None:
    """Batch form of the ingest: validate and route every given line once.

    Writes the same four outputs as the stream, under ``batch_id=<run_id>``;
    running it again with the same id replaces that run's output.
    """
    batch_router(out_dir)(lines, run_id)


def read_file_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/file_counts").drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").drop("batch_id")
