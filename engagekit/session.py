"""Session helpers: durable scratch locations and lineage cuts.

Intermediate state that must survive lost executors (a materialised feature
table, stream checkpoints, incremental state) lives under the shared folder
that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    A session on a ``local`` master without one gets a temporary folder; on a
    cluster, where executors do not share the driver's disk, the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="engagekit-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/engagekit/{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    Used where a value is read twice and both reads must agree bit for bit (a
    floating-point sum that is both ranked and compared), and where recomputing
    after an executor loss would be expensive. Writing the table once is
    cheaper than ``checkpoint()``, which computes the plan a second time to
    save it unless it was cached first.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total on-disk size of the given files or folders (a metadata listing, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return total


def suggested_shuffle_partitions(total_bytes: int, target_bytes: int = 128 * 1024 * 1024,
                                 minimum: int = 8) -> int:
    """Shuffle partition count that keeps each partition near ``target_bytes`` of input.

    Adaptive execution then coalesces partitions that come out smaller, so
    erring high is cheap while erring low risks spills.
    """
    return max(minimum, -(-total_bytes // target_bytes))
